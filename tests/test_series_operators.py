"""Tests that block-wise operators match standard windows and joins over the full series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from motionmill.functions.clock import SECOND, to_micros
from motionmill.operators.intervals import clip_to_recordings, join_covering_intervals
from motionmill.operators.lookup import Lookup
from motionmill.operators.median import exact_median
from motionmill.operators.ordering import (
    sample_order,
    with_range_window,
    with_lag_lead,
    with_row_number,
)
from motionmill.operators.runs import merge_runs
from motionmill.operators.segments import with_segments
from motionmill.session import BROADCAST_BYTES_KEY
from tests.helpers import time_at, frame, collect_sorted_rows, to_pandas

pytestmark = pytest.mark.usefixtures("small_blocks")


def recording_window():
    return Window.partitionBy("recording_id").orderBy("sample_idx")


@pytest.fixture
def series(spark):
    """Return one long series, two short ones and a single row, with index gaps and nulls."""
    rng = np.random.default_rng(0)
    rows = [
        (key, int(n), time_at(int(n)), None if n % 5 == 0 else float(n % 11))
        for key, count in enumerate([300, 40, 5, 1])
        for n in rng.choice(range(-200, 200), count, replace=False)
    ]
    schema = (
        "recording_id bigint, sample_idx bigint, sample_time timestamp_ntz, x double"
    )
    return frame(spark, rows, schema)


def test_lag_lead(series):
    result = with_lag_lead(
        series, sample_order(series), previous=["x"], following=["x"]
    )
    expected = series.withColumns(
        {
            "a": F.lag("x").over(recording_window()),
            "b": F.lead("x").over(recording_window()),
        }
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_row_numbers(series):
    result = with_row_number(series, sample_order(series), "n")
    expected = series.withColumn("n", F.row_number().over(recording_window()) - 1)
    assert collect_sorted_rows(result, *expected.columns) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("reach", [2 * SECOND, 30 * SECOND])
def test_range_window(series, reach):
    def rolling_sum(window):
        return {"total": F.sum("x").over(window.rangeBetween(-reach, reach))}

    expected = series.withColumns(
        rolling_sum(recording_window().orderBy(to_micros("sample_time")))
    )
    assert collect_sorted_rows(
        with_range_window(series, "sample_time", SECOND, reach, rolling_sum)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("max_gap", [1, 3])
def test_segments(series, max_gap):
    result = to_pandas(
        with_segments(series, max_gap * SECOND), "recording_id", "sample_idx"
    )
    is_start = ~(result.groupby("recording_id")["sample_idx"].diff() <= max_gap)
    assert list(result["segment_no"]) == list(
        is_start.groupby(result["recording_id"]).cumsum()
    )
    positions = result.groupby(["recording_id", "segment_no"]).cumcount()
    assert list(result["segment_pos"]) == list(positions)


@pytest.mark.parametrize("max_gap", [0, 1, 3, 10])
def test_merge_runs(spark, max_gap):
    rng = np.random.default_rng(max_gap)
    starts = rng.integers(-500, 500, 150)
    ends = starts + rng.choice([0, 0, 0, 1, 2, 7, 25], len(starts))
    ranges = sorted(
        (n % 2, *map(int, pair), 1) for n, pair in enumerate(zip(starts, ends))
    )
    expected = []
    for key, start, end, count in ranges:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))
    runs = frame(
        spark, ranges, "key bigint, run_first bigint, run_last bigint, n bigint"
    )
    assert (
        collect_sorted_rows(merge_runs(runs, ["key"], max_gap, {"n": F.sum}))
        == expected
    )


def test_exact_median(spark):
    groups = [
        [5.0],
        [1.0, 1e300],
        [-3.0, -1.0, 0.0, 0.0, 5e-324, None],
        [2.0, 2.0, 2.0, 7.0],
        [2.0, 2.0, 7.0, 7.0],
        [1 + n * 1e-9 for n in range(100)],
        np.random.default_rng(0).normal(size=501).tolist(),
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    result = exact_median(
        frame(spark, rows, "key bigint, value double"), ["key"], "value"
    )
    expected = [
        (key, s.count(), s.median()) for key, s in enumerate(map(pd.Series, groups))
    ]
    assert collect_sorted_rows(result) == expected


def test_join_covering_intervals(spark, series):
    bounds = [(-1e9, -150), (-20, 0), (-5, 31), (40, 40), (60, 50), (190, 1e11)]
    rows = [
        (key, time_at(start), time_at(end), f"{start}")
        for key in (0, 1, 9)
        for start, end in bounds
    ]
    schema = "recording_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, name string"
    intervals = frame(spark, rows, schema)
    clipped = clip_to_recordings(intervals, series, "sample_time", "sample_time")
    result = join_covering_intervals(
        series, clipped, "sample_time", "sample_time", 10 * SECOND
    )
    join_condition = F.expr(
        "recording_id = key AND start_time <= sample_time AND sample_time < end_time"
    )
    expected = series.join(
        intervals.withColumnRenamed("recording_id", "key"), join_condition, "left"
    )
    columns = ("recording_id", "sample_idx", "name")
    assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
        expected, *columns
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [0, 10_000])
def test_broadcast_and_salted_lookups_match_standard_join(
    spark, series, configure, how, limit
):
    configure(BROADCAST_BYTES_KEY, limit)
    lookup_df = frame(
        spark,
        [(0, "a"), (0, "b"), (2, None), (9, "c")],
        "recording_id bigint, s string",
    )
    result = Lookup(lookup_df, ["recording_id"]).join(series, how)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        series.join(lookup_df, "recording_id", how)
    )
