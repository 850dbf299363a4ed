"""Tests for streaming jobs. Each job is stopped and restarted between deliveries."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from motionmill import Settings, preprocess, read_samples
from motionmill.plans.upsert import read_incremental_epochs
from motionmill.schema import DELIVERY_SCHEMA, SAMPLE_SCHEMA
from motionmill.sources import files
from motionmill.streaming import alerts, monitoring
from motionmill.streaming.common import watch_folder
from motionmill.streaming.epochs import start_filtered_epochs, start_live_epochs
from motionmill.streaming.uploads import read_uploaded, start_upload_watch
from tests.helpers import (
    to_arrow_table,
    assert_same_table,
    time_at,
    frame,
    make_raw_csv,
    collect_sorted_rows,
    write_files,
)


class FeedHarness:
    """Writes each delivery to an input directory and runs a streaming job to process it."""

    def __init__(self, spark, base_dir, start, schema=DELIVERY_SCHEMA):
        self.spark = spark
        self.output = str(base_dir)
        self.start = start
        self.schema = schema
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()

    def deliver(self, *rows):
        name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(to_arrow_table(rows, self.schema), self.inbox / name)
        stream = watch_folder(self.spark, str(self.inbox), self.schema)
        self.start(stream, self.output).awaitTermination()

    def table(self, name):
        if name == "epochs":
            return read_incremental_epochs(self.spark, f"{self.output}/epochs")
        readers = {
            "sessions": monitoring.read_sessions,
            "status": monitoring.read_feed_health,
            "alerts": alerts.read_alerts,
        }
        return readers[name](self.spark, self.output)


def make_delivery(sample_idx, sample_seconds, az, received_seconds, recording=1):
    return (
        recording,
        sample_idx,
        None if sample_seconds is None else time_at(sample_seconds),
        0.0,
        0.0,
        az,
        time_at(received_seconds),
    )


def test_live_epochs_deduplicate_and_quarantine_late_samples(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, start_live_epochs)
    clock_skewed_row = make_delivery(0, 86400, 1.0, 1, recording=2)
    feed.deliver(
        make_delivery(0, 0, 2.0, 1), make_delivery(0, 0, 2.0, 1), clock_skewed_row
    )
    feed.deliver(
        make_delivery(0, 0, 2.0, 90),
        make_delivery(1, 1, 4.0, 601),
        make_delivery(2, 2, 9.0, 603),
        make_delivery(3, None, 9.0, 604),
    )
    epochs = collect_sorted_rows(
        feed.table("epochs"), "epoch_start", "n_samples", "svm"
    )
    assert epochs == [(time_at(0), 2, 2.0), (time_at(86400), 1, 0.0)]
    late_df = spark.read.parquet(f"{tmp_path}/late").drop("batch")
    assert collect_sorted_rows(late_df) == [make_delivery(2, 2, 9.0, 603)]


def test_retried_batch_identifies_same_new_samples(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise ConnectionError("stopped")

    large_id = 2**62 + 1
    dst_gap_seconds = 69 * 86400 + 9000
    rows = [
        make_delivery(large_id - n, dst_gap_seconds, 2.0 + n, dst_gap_seconds, large_id)
        for n in range(2)
    ]
    feed = FeedHarness(spark, tmp_path, start_live_epochs)
    feed.deliver(rows[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish", fail_publish)
        feed.deliver(*rows * 6000)
    feed.deliver(*rows)
    epochs = collect_sorted_rows(
        feed.table("epochs"), "recording_id", "epoch_start", "n_samples", "svm"
    )
    assert epochs == [(large_id, time_at(dst_gap_seconds), 2, 1.5)]


def test_filter_state_persists_across_batches_and_crash(
    spark, tmp_path, small_blocks, monkeypatch
):
    rows = [
        (key, n, time_at(4 * n), n % 7 * key, None if n == 9 else 3.0, n % 3)
        for n in range(60)
        for key in (1, 2)
        if key == 1 or not 15 < n < 45
    ]
    feed = FeedHarness(spark, tmp_path, start_filtered_epochs, SAMPLE_SCHEMA)
    feed.deliver(*rows[:35])
    original_publish = files.publish

    def fail_on_state_publish(session, staging_path, path):
        if "/states/" in path:
            raise ConnectionError("stopped")
        original_publish(session, staging_path, path)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish", fail_on_state_publish)
        feed.deliver(*rows[35:55])
    feed.deliver(*rows[55:])
    result = read_incremental_epochs(spark, f"{tmp_path}/epochs").drop(
        "n_samples", "last_load"
    )
    non_empty_epochs = preprocess(frame(spark, rows), Settings("30s")).where(
        "ax IS NOT NULL"
    )
    assert_same_table(result.toArrow(), non_empty_epochs.toArrow())


def test_late_sample_merges_two_sessions(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitoring.start_sessions)

    def collect_sessions():
        return collect_sorted_rows(
            feed.table("sessions"), "start_time", "end_time", "n_samples", "svm"
        )

    feed.deliver(
        make_delivery(0, 0, 2.0, 5),
        make_delivery(2, 1.5, 4.0, 5),
        make_delivery(3, 2.5, None, 5),
    )
    assert len(collect_sessions()) == 3
    feed.deliver(
        make_delivery(3, 2.5, None, 5), make_delivery(1, 0.75, None, 9 * 86400)
    )
    assert collect_sessions() == [
        (time_at(0), time_at(1.5), 3, 2.0),
        (time_at(2.5), time_at(2.5), 1, None),
    ]


def test_feed_health_keeps_one_row_per_device(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitoring.start_feed_health)
    feed.deliver(
        make_delivery(9, 0, 3.0, 1),
        make_delivery(0, 0, 2.0, 1, 2),
        make_delivery(1, 0, None, 2, 2),
    )
    feed.deliver(
        make_delivery(9, 0, 3.0, 30),
        make_delivery(1, 0, 1.0, 700),
        make_delivery(2, None, 1.0, 800),
    )
    assert collect_sorted_rows(feed.table("status")) == [
        (1, 4, 3, 1, 1, time_at(800), 9, 2.0),
        (2, 2, 2, 0, 1, time_at(2), 1, None),
    ]


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (start_live_epochs, "epochs"),
        (monitoring.start_sessions, "sessions"),
        (monitoring.start_feed_health, "status"),
    ],
)
def test_out_of_order_samples_are_counted_exactly_once(spark, tmp_path, start, table):
    feed = FeedHarness(spark, tmp_path, start)
    feed.deliver(
        make_delivery(0, 0, 2.0, 1), make_delivery(0, 1800, 2.0, 1801, recording=2)
    )
    late_duplicate = make_delivery(0, 0, 2.0, 3661)
    out_of_order_row = make_delivery(0, 0, 2.0, 1, 3)
    feed.deliver(late_duplicate, out_of_order_row)
    assert collect_sorted_rows(feed.table(table), "recording_id", "n_samples") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def make_activity_samples(pattern, recording=1, start=0):
    """Build samples 3 minutes apart: ``r`` is resting, ``A`` is active, and a space is a gap."""
    az_by_state = {"r": 1.03125, "A": 2.0}
    slots = ((n, time_at(start + 180 * n), state) for n, state in enumerate(pattern))
    return [
        (recording, n, time, 0.0, 0.0, az_by_state[state])
        for n, time, state in slots
        if state in az_by_state
    ]


def test_emits_one_alert_per_inactive_period(spark, tmp_path):
    # Four inactive periods: long, one epoch too short, split by a gap, and exactly the minimum.
    pattern = (
        "r" * 50 + "A" + "r" * 19 + "A" + "r" * 15 + " " + "r" * 15 + "A" + "r" * 20
    )
    rows = make_activity_samples(pattern, start=-900)
    last_start_epoch = len(pattern) - 25
    expected = [
        (1, time_at(180 * n), time_at(180 * n + 3600), 0.03125)
        for n in (-5, last_start_epoch)
    ]
    feed = FeedHarness(spark, tmp_path, alerts.start_alerts, SAMPLE_SCHEMA)
    for batch in (rows[:10], rows[10:30], rows[30:]):
        feed.deliver(*batch)
    assert collect_sorted_rows(feed.table("alerts")) == expected[:1]
    for _ in range(2):
        alerts.flush_pending_alerts(spark, str(tmp_path))
        assert collect_sorted_rows(feed.table("alerts")) == expected
    assert collect_sorted_rows(alerts.inactivity_alerts(frame(spark, rows))) == expected


def test_clock_skew_causes_no_missed_or_premature_alerts(spark, tmp_path):
    clock_skewed_rows = [
        (recording, -1, time_at(86400), 0.0, 0.0, 2.0) for recording in (1, 2, 9)
    ]
    first_batch = [*clock_skewed_rows, *make_activity_samples("r" * 20, recording=2)]
    last_epoch_active_row = (2, 20, time_at(3590), 0.0, 0.0, 3.0)
    second_batch = [*make_activity_samples("r" * 25), last_epoch_active_row]
    feed = FeedHarness(spark, tmp_path, alerts.start_alerts, SAMPLE_SCHEMA)
    feed.deliver(*first_batch)
    feed.deliver(*second_batch)
    alerts.flush_pending_alerts(spark, str(tmp_path))
    batch_mode_alerts = collect_sorted_rows(
        alerts.inactivity_alerts(frame(spark, first_batch + second_batch))
    )
    assert (
        collect_sorted_rows(feed.table("alerts"))
        == batch_mode_alerts
        == [(1, time_at(0), time_at(3600), 0.03125)]
    )


def test_rejects_uploads_with_duplicate_names(spark, tmp_path):
    def upload(**folders):
        for folder, contents in folders.items():
            write_files(tmp_path / "uploads" / folder, **contents)
        settings = Settings("1s", apply_filter=False)
        start_upload_watch(
            spark, f"{tmp_path}/uploads", str(tmp_path), settings
        ).awaitTermination()

    # The malformed upload is synthetic test data.
    upload(
        d1={"a": make_raw_csv(5), "b": make_raw_csv(5), "c": "broken"},
        d2={"a": make_raw_csv(5, 1)},
    )
    upload(d3={"b": make_raw_csv(5, 2), "c": make_raw_csv(5)})
    stored_df, rejected_df = read_uploaded(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df, "recording_id") == [("b",), ("c",)]
    reasons = collect_sorted_rows(rejected_df, "recording_id", "is_name_taken")
    assert reasons == [("a", True), ("b", True), ("c", False)]


@pytest.mark.parametrize("apply_filter", [True, False])
def test_uploaded_files_are_converted_once(spark, tmp_path, configure, apply_filter):
    configure("spark.sql.files.maxPartitionBytes", 5_000)
    settings = Settings("1s", apply_filter)
    # The malformed upload is synthetic test data.
    for contents in (
        {"a": make_raw_csv(300), "b": "broken"},
        {"c": make_raw_csv(150, 1)},
        {},
    ):
        upload_dir = write_files(tmp_path / "uploads", **contents)
        start_upload_watch(
            spark, upload_dir, str(tmp_path), settings
        ).awaitTermination()
    stored_df, rejected_df = read_uploaded(spark, str(tmp_path))
    expected = preprocess(read_samples(spark, upload_dir).rows, settings)
    assert_same_table(stored_df.toArrow(), expected.toArrow())
    assert collect_sorted_rows(rejected_df, "recording_id", "n_bad_time") == [("b", 1)]


def test_pending_alert_update_avoids_broadcast(spark, tmp_path):
    samples = frame(spark, make_activity_samples("r" * 25))
    rule = alerts.InactivityRule()
    alerts.IncrementalEpochTable(samples, f"{tmp_path}/sums", rule.binsize).add(
        samples, 0
    )
    empty_alerts = alerts.init_table(
        alerts.inactivity_alerts(samples), f"{tmp_path}/alerts"
    )
    pending_df = alerts._update_pending_spells(
        empty_alerts, samples, alerts.read_batches(spark, f"{tmp_path}/sums"), rule
    )
    assert [row.start_time for row in pending_df.collect()] == [time_at(0)]
    assert "Broadcast" not in pending_df._jdf.queryExecution().executedPlan().toString()
