"""Tests for persisted tables: merges, late-arriving loads, revisions and zoom-level reads."""

import math

import pytest
from pyspark.sql import functions as F

from motionmill import Settings, binsize_of, preprocess
from motionmill.plans.epoch_tables import compute_zoom_levels
from motionmill.plans.refresh import RevisableEpochs
from motionmill.plans.revisions import SampleStore, apply_revisions
from motionmill.plans.upsert import (
    IncrementalEpochTable,
    read_gap_filled_epochs,
    upsert_epochs,
)
from motionmill.sources import files
from motionmill.sources.batches import append_batch, read_batch, read_batches
from motionmill.sources.study import TABLE_SCHEMAS
from motionmill.workspace import write_table
from tests.helpers import assert_same_table, time_at, frame, collect_sorted_rows


def stop(*_):
    raise ConnectionError("stopped")


def test_append_batch_is_atomic_idempotent_and_isolated(spark, tmp_path, monkeypatch):
    def read_ids():
        return [
            row_id
            for (row_id,) in collect_sorted_rows(read_batches(spark, str(tmp_path)))
        ]

    append_batch(spark.range(2), str(tmp_path), "low")
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*/*")}
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish", stop)
        append_batch(spark.range(10, 12), str(tmp_path), 7)
    assert read_ids() == [0, 1]
    for _ in range(2):
        append_batch(spark.range(10, 12), str(tmp_path), 7)
    assert read_ids() == [0, 1, 10, 11]
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_batches(spark, f"{tmp_path}/nothing")


def test_samples_of_failed_load_are_not_attributed_to_later_load(
    spark, tmp_path, monkeypatch
):
    samples = frame(spark, [(1, 0, time_at(0), 0.0, 0.0, 2.0)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(IncrementalEpochTable, "add", stop)
        upsert_epochs(samples, 1, str(tmp_path))
    for load_id in (2, 1):
        upsert_epochs(samples, load_id, str(tmp_path))
    epochs = read_gap_filled_epochs(spark, f"{tmp_path}/epochs")
    assert collect_sorted_rows(epochs, "n_samples", "last_load") == [(1, 1)]


def test_late_loads_extend_series_and_deduplicate_samples(spark, tmp_path):
    def upsert_and_read(load_id, *samples):
        rows = [
            (1, index, time_at(seconds), 0.0, 0.0, az) for index, seconds, az in samples
        ]
        upsert_epochs(frame(spark, rows), load_id, str(tmp_path), "1min")
        epochs = read_gap_filled_epochs(spark, f"{tmp_path}/epochs")
        return collect_sorted_rows(
            epochs, "epoch_start", "n_samples", "svm", "last_load"
        )

    assert upsert_and_read(1, (63, 120, 2.0), (63, 120, 2.0)) == [
        (time_at(120), 1, 1.0, 1)
    ]
    second_load = [(63, 120, 2.0), (64, 121, 4.0), (-1, 0, 1.0), (500, 240, None)]
    expected = [
        (time_at(0), 1, 0.0, 2),
        (time_at(60), 0, None, None),
        (time_at(120), 2, 2.0, 2),
        (time_at(180), 0, None, None),
        (time_at(240), 1, None, 2),
    ]
    assert upsert_and_read(2, *second_load) == expected
    assert upsert_and_read(2, *second_load) == expected
    assert upsert_and_read(3, *second_load) == expected
    with pytest.raises(ValueError, match="bin size"):
        upsert_epochs(frame(spark, []), 4, str(tmp_path), "3min")


def make_revisions(spark, *rows):
    """Build revisions from ``(revised_at, recording_id, sample_idx, az)``; null az is a delete."""
    full_rows = [
        (t, time_at(t), az is None, key, n, time_at(n), 0.0, 0.0, az)
        for t, key, n, az in rows
    ]
    return frame(spark, full_rows, TABLE_SCHEMAS["sample_revisions"])


def test_merge_handles_out_of_order_and_duplicate_revisions(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    store.load(
        frame(spark, [(1, n, time_at(n), 0.0, 0.0, 1.0) for n in range(3)]), "first"
    )
    newer = make_revisions(
        spark, (5, 1, 0, 3.0), (6, 1, 1, None), (7, 1, 8, 2.0), (8, 1, 9, None)
    )
    report = store.merge(newer, "newer")
    store.merge(make_revisions(spark, (1, 1, 0, None), (2, 1, 1, 9.0)), "older")
    store.merge(newer, "newer-again")
    assert collect_sorted_rows(store.merge(newer, "newer")) == collect_sorted_rows(
        report
    )
    assert collect_sorted_rows(store.read(), "sample_idx", "az") == [
        (0, 3.0),
        (2, 1.0),
        (8, 2.0),
    ]
    assert collect_sorted_rows(
        report, "sample_idx", "outcome", "old_svm", "new_svm"
    ) == [
        (0, "updated", 0.0, 2.0),
        (1, "deleted", 0.0, None),
        (8, "inserted", None, 1.0),
        (9, "ignored", None, None),
    ]


def test_refresh_replaces_epochs_of_revised_recordings_only(spark, tmp_path):
    samples = frame(
        spark,
        [(key, n, time_at(n), 9.0, 0.0, 1.0) for key in (1, 2, 3) for n in range(4)],
    )
    recording_2_deletes = [(3, 2, n, None) for n in range(4)]
    revisions = make_revisions(
        spark, (1, 1, 0, 9.0), (2, 1, 3, None), *recording_2_deletes
    )
    settings = Settings("1s")
    table = RevisableEpochs(spark, str(tmp_path), settings)
    table.store(samples)
    expected = preprocess(apply_revisions(samples, revisions), settings)
    expected = expected.withColumn("was_revised", F.col("recording_id") != 3).toArrow()
    for version in (1, 2):
        # Recording 3 has no revisions, so the refresh does not need its samples.
        table.refresh(samples.where("recording_id != 3"), revisions, version)
        assert_same_table(table.read().toArrow(), expected)
    assert len(expected) == 3 + 4
    assert binsize_of(table.read()) == "1s"
    with pytest.raises(ValueError, match="other settings"):
        RevisableEpochs(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    "settings", [Settings("7s"), Settings("10s", apply_filter=False)]
)
def test_refresh_skips_blocks_before_first_change(
    spark, tmp_path, small_blocks, settings
):
    rows = [
        (1, n, None if n == 70 else time_at(n), 9 * math.sin(n), 0.0, 1.0)
        for n in range(100)
    ]
    samples = frame(spark, rows)
    table = RevisableEpochs(spark, str(tmp_path), settings)
    table.store(samples)
    changes = {
        70: [(1, 1, 72, 9.0), (2, 1, 99, None)],
        84: [(3, 1, 84, None), (4, 1, 130, 5.0)],
    }
    for version, (restart_idx, revision_rows) in enumerate(changes.items(), start=1):
        revisions = make_revisions(spark, *revision_rows)
        table.refresh(
            samples.where(F.col("sample_idx") >= restart_idx), revisions, version
        )
        assert collect_sorted_rows(
            read_batch(spark, str(tmp_path), version), "first_idx"
        )[0] == (restart_idx,)
        samples = apply_revisions(samples, revisions)
    refreshed = table.read().drop("was_revised").toArrow()
    assert_same_table(refreshed, preprocess(samples, settings).toArrow())


def test_zoom_level_partition_can_be_read_directly(spark, tmp_path):
    samples = frame(
        spark, [(1, n, time_at(n * n), 0.0, 0.0, 1.0 + n) for n in range(10)]
    )
    write_table(compute_zoom_levels(samples), str(tmp_path / "levels"), "binsize")
    daily_df = spark.read.parquet(str(tmp_path / "levels/binsize=1D"))
    assert collect_sorted_rows(daily_df) == [(1, time_at(0), 10, 10, 4.5, 9.0)]
