"""Tests for per-task memory use when writing epoch files. Edge-case epochs are synthetic."""

import re

import pytest

from motionmill import write_epoch_csv
from motionmill.schema import EPOCH_SCHEMA
from motionmill.session import BLOCK_ROWS_KEY, get_sort_partitions
from tests.helpers import time_at, frame


def capture_write_plans(epochs, output_dir, method_name, monkeypatch):
    """Return the physical plans of the DataFrames on which the writer calls ``method_name``."""
    plans = []
    original_method = getattr(type(epochs), method_name)

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_method(df, *args)

    monkeypatch.setattr(type(epochs), method_name, capture_plan)
    write_epoch_csv(epochs, str(output_dir))
    return "".join(plans)


@pytest.fixture
def epochs(spark):
    rows = [
        (f"p{key}", time_at(n), n / 7, None, 1.0, 0.0)
        for key in range(20)
        for n in range(5)
    ]
    return frame(spark, rows, EPOCH_SCHEMA)


def test_sorts_before_csv_formatting_with_scaled_partition_count(
    epochs, tmp_path, monkeypatch
):
    monkeypatch.setattr("motionmill.session._ROWS_PER_SORT", 10)
    plan = capture_write_plans(epochs, tmp_path, "mapInArrow", monkeypatch)
    after_sort, _, before_sort = plan.partition("Sort [")
    assert "concat_ws" in after_sort and "concat_ws" not in before_sort
    assert re.search(r"hashpartitioning\(recording_id#\d+, 10\)", before_sort)


def test_file_sizes_are_computed_without_sorting(epochs, tmp_path, monkeypatch):
    plans = capture_write_plans(epochs, tmp_path, "checkpoint", monkeypatch)
    assert "HashAggregate" in plans and "Sort" not in plans


@pytest.mark.parametrize(
    ("partitions", "n_rows", "tasks"),
    [(8, 0, 8), (8, 10**7, 77), (8, 10**9, 200), (400, 10**7, 400), (400, 10**9, 7630)],
)
def test_sort_partitions_scale_with_row_count(
    spark, configure, partitions, n_rows, tasks
):
    configure("spark.sql.shuffle.partitions", partitions)
    assert get_sort_partitions(spark.range(1), n_rows) == tasks


@pytest.mark.parametrize("block", [2, 100])
def test_edge_case_output_is_independent_of_block_size(
    spark, tmp_path, configure, block
):
    configure(BLOCK_ROWS_KEY, block)
    schema = "recording_id string, epoch_start timestamp_ntz, path double, file string, svm double"
    duplicate_rows = [("a", time_at(1), 0.5, "x,y", 1.0)] * 2
    rows_with_nulls = [
        ("a", None, 1.0, None, 2.0),
        ("a", time_at(0), *[None] * 3),
        (None, time_at(0), 1.0, "z", 1.0),
    ]
    write_epoch_csv(
        frame(spark, duplicate_rows + rows_with_nulls, schema), str(tmp_path)
    )
    write_epoch_csv(frame(spark, [], schema), str(tmp_path))
    header = "Time,path,file,SVM"
    duplicate_lines = [f'{time_at(1)}.000000,0.5,"x,y",1.0'] * 2
    assert {
        f.parent.name: f.read_text().splitlines() for f in tmp_path.glob("*/*.csv")
    } == {
        "recording_id=a": [
            header,
            ",1.0,,2.0",
            f"{time_at(0)}.000000,,,",
            *duplicate_lines,
        ],
        "recording_id=__HIVE_DEFAULT_PARTITION__": [header],
    }
