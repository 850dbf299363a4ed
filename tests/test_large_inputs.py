"""Tests that work stays bounded as tables and folders grow. Corrupt files are synthetic."""

import gzip
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from motionmill import Settings, preprocess, read_samples
from motionmill.operators.lookup import Lookup
from motionmill.plans.refresh import RevisableEpochs
from motionmill.plans.revisions import apply_revisions
from motionmill.schema import SAMPLE_SCHEMA
from motionmill.session import BROADCAST_BYTES_KEY, FILES_PER_SCAN_KEY
from motionmill.sources import raw_csv
from motionmill.sources.skipping import MAX_BOUND, prune_to_ranges
from motionmill.sources.study import TABLE_SCHEMAS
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

RANGE_SCHEMA = "recording_id bigint, low bigint, high bigint"


def corrupt_data_pages(path):
    """Corrupt a Parquet file's data but keep its footer, so a scan fails unless it is skipped."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )


@pytest.mark.parametrize(("n_spans", "max_boxes"), [(0, 4), (12, 12), (12, 4), (12, 1)])
def test_pruning_keeps_all_rows_in_range(spark, n_spans, max_boxes):
    rows = [(key, n) for key in range(20) for n in range(-5, 50)]
    range_specs = (
        np.random.default_rng(0)
        .integers((1, -3, 0), (19, 40, 6), (n_spans, 3))
        .tolist()
    )
    ranges = [
        (key, low, low + size if size < 4 else MAX_BOUND)
        for key, low, size in range_specs
    ]
    df = frame(spark, rows, "recording_id bigint, n bigint")
    actual = set(
        collect_sorted_rows(
            prune_to_ranges(df, "n", frame(spark, ranges, RANGE_SCHEMA), max_boxes)
        )
    )
    in_range = {
        (key, n) for key, low, high in ranges for n in range(low, min(high + 1, 50))
    }
    assert in_range <= actual < set(rows)
    assert actual == in_range or n_spans > max_boxes


def test_refresh_skips_earlier_blocks_of_each_recording(spark, tmp_path, small_blocks):
    folder, rows = tmp_path / "samples", []
    folder.mkdir()
    for key in (1, 2, 3):
        for start in (0, 21, 42):
            part = [
                (key, n, time_at(n), 9 * math.sin(n), 0.0, 1.0)
                for n in range(start, start + 21)
            ]
            pq.write_table(
                to_arrow_table(part, SAMPLE_SCHEMA), folder / f"{key}-{start}.parquet"
            )
            rows += part
    settings = Settings("10s")
    samples = spark.read.schema(SAMPLE_SCHEMA).parquet(str(folder))
    table = RevisableEpochs(spark, str(tmp_path / "epochs"), settings)
    table.store(samples)

    deletions = [(1, time_at(0), True, 1, 2), (2, time_at(0), True, 3, 45)]
    revisions = frame(spark, deletions, TABLE_SCHEMAS["sample_revisions"])
    for skipped_file in ("2-0", "2-21", "2-42", "3-0", "3-21"):
        corrupt_data_pages(folder / f"{skipped_file}.parquet")
    table.refresh(samples, revisions, version=1)
    expected = preprocess(apply_revisions(frame(spark, rows), revisions), settings)
    assert_same_table(table.read().drop("was_revised").toArrow(), expected.toArrow())


def test_large_folder_is_read_in_bounded_batches(
    spark, tmp_path, configure, monkeypatch
):
    csv_with_blanks = "\n" + make_raw_csv(40, 1).replace("\n", "\n \n", 9)
    source = write_files(
        tmp_path,
        a=csv_with_blanks,
        b="",
        c=make_raw_csv(3) + "no,sample\n",
        e=make_raw_csv(5),
    )
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(csv_with_blanks.encode()))
    (tmp_path / "f.csv.zip").write_bytes(b"no archive")
    unbatched = [collect_sorted_rows(df) for df in read_samples(spark, source)]

    batch_sizes, open_batch = [], raw_csv.open_batch

    def open_batch_spy(batch, dialect):
        batch_sizes.append(batch.listing.count())
        return open_batch(batch, dialect)

    monkeypatch.setattr(raw_csv, "open_batch", open_batch_spy)
    configure(FILES_PER_SCAN_KEY, 3)
    configure("spark.sql.files.maxPartitionBytes", 500)
    samples, rejected = read_samples(spark, source)
    assert [collect_sorted_rows(samples), collect_sorted_rows(rejected)] == unbatched
    assert len(unbatched[0]) == 85 and collect_sorted_rows(
        rejected, "recording_id"
    ) == [("c",), ("f",)]
    assert sum(batch_sizes) == 6 and max(batch_sizes) <= 3


@pytest.mark.parametrize(("limit", "is_broadcast"), [(4_000, True), (3_000, False)])
def test_struct_array_size_is_estimated_from_its_fields(
    spark, configure, limit, is_broadcast
):
    configure(BROADCAST_BYTES_KEY, limit)
    array_expr = "transform(sequence(1, 100), n -> struct(n AS a_long_name, id AS another)) AS records"
    joined = Lookup(spark.range(1).selectExpr("id", array_expr), ["id"]).join(
        spark.range(2)
    )
    assert (
        "_salt" not in joined._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast
    assert collect_sorted_rows(joined, "id") == [(0,)]


def test_upload_batch_task_count_does_not_grow_with_file_count(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 4)
    configure("spark.sql.files.maxPartitionBytes", 5_000)
    parallelism = max(spark.sparkContext.defaultParallelism, 8)
    for recording_id in range(5 * parallelism):
        write_files(
            tmp_path / f"uploads/recording_id={recording_id}", part=make_raw_csv(2)
        )
    query = start_upload_watch(
        spark, f"{tmp_path}/uploads", str(tmp_path), Settings("1s", False)
    )
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 2 * parallelism
    assert read_uploaded(spark, str(tmp_path)).rows.count() == 5 * parallelism
