"""Tests for the band-pass filter on Spark."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from motionmill import Passband, bandpass, filter_axes
from motionmill.operators.bandpass import (
    bandpass_incremental,
    bandpass_tuned,
    filter_both_ways,
)
from motionmill.session import BLOCK_ROWS_KEY
from tests.helpers import frame, collect_sorted_rows, to_pandas
from tests.plain_versions import filter_by_loop

SCHEMA = "recording_id string, sample_idx bigint, x double"
SIGNAL = np.random.default_rng(0).normal(1, 1, 400)
# The index starts negative and has many small gaps plus one very large gap.
INDEX = [3 * n - 50 + (n > 200) * 2**61 for n in range(len(SIGNAL))]


@pytest.fixture(autouse=True, params=[8, 100], ids=["one scan", "split scan"])
def cluster_size(request, configure):
    configure("spark.sql.shuffle.partitions", request.param)


@pytest.fixture
def two_recordings(spark):
    rows = [("a", n, x) for n, x in zip(INDEX, SIGNAL)]
    rows += [("b", n, -2 * x) for n, x in enumerate(SIGNAL)]
    return frame(spark, rows, SCHEMA)


def values(df, *sort_columns):
    return to_pandas(df, *sort_columns, "recording_id", "sample_idx")["x"].to_numpy()


def expected_filter_output(band):
    filtered = filter_by_loop(SIGNAL, band)
    return np.r_[filtered, -2 * filtered]


@pytest.mark.parametrize("block_rows", [1, 7, 64, 65536])
def test_result_is_independent_of_block_size(two_recordings, configure, block_rows):
    configure(BLOCK_ROWS_KEY, block_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    result = values(bandpass(two_recordings, columns=["x"]))
    np.testing.assert_allclose(result, expected_filter_output(Passband()), atol=1e-8)


@pytest.mark.parametrize(
    ("place", "missing"), [(0, None), (6, math.nan), (7, math.inf)]
)
def test_missing_value_propagates_only_within_its_column(
    spark, small_blocks, place, missing
):
    rows = [("a", n, missing if n == place else 1.0, 1.0) for n in range(30)]
    result = bandpass(frame(spark, rows, f"{SCHEMA}, y double"), columns=["x", "y"])
    null_flags = collect_sorted_rows(
        result.select("sample_idx", F.isnull("x"), F.isnull("y"))
    )
    assert null_flags == [(n, n >= place, False) for n in range(30)]


def test_preserves_passthrough_columns_and_their_nulls(spark, small_blocks):
    rows = [("a", n, n, f"note {n}" if n % 3 else None, None) for n in range(20)]
    schema = "recording_id string, sample_idx bigint, x bigint, note string, lux double"
    result = bandpass(frame(spark, rows, schema), columns=["x"])
    assert result.columns == ["recording_id", "sample_idx", "x", "note", "lux"]
    assert collect_sorted_rows(result, "sample_idx", "note", "lux") == [
        (row[1], *row[3:]) for row in rows
    ]


def test_treats_input_without_keys_as_single_recording(two_recordings, small_blocks):
    unkeyed_df = two_recordings.where("recording_id = 'a'").drop("recording_id")
    result = to_pandas(bandpass(unkeyed_df, columns=["x"], keys=()), "sample_idx")
    np.testing.assert_allclose(
        result["x"], filter_by_loop(SIGNAL, Passband()), atol=1e-8
    )


def test_applies_multiple_filters_to_same_input(two_recordings, small_blocks):
    def add_high_cutoffs(df):
        return df.withColumn("high_cutoff", F.explode(F.lit([10.0, 30.0])))

    result = values(
        bandpass_tuned(two_recordings, add_high_cutoffs, Passband(1.0), ["x"]),
        "high_cutoff",
    )
    expected = [expected_filter_output(Passband(1.0, high)) for high in (10, 30)]
    np.testing.assert_allclose(result, np.concatenate(expected), atol=1e-8)


def test_incremental_filter_resumes_from_saved_state(two_recordings, small_blocks):
    is_first_batch = F.col("sample_idx") < 100
    first_df, states = bandpass_incremental(
        two_recordings.where(is_first_batch), None, columns=["x"]
    )
    second_df, _ = bandpass_incremental(
        two_recordings.where(~is_first_batch), states, columns=["x"]
    )
    np.testing.assert_allclose(
        values(first_df.union(second_df)), expected_filter_output(Passband()), atol=1e-8
    )


def test_zero_phase_filter_preserves_peak_position(spark, small_blocks):
    impulse = frame(spark, [("a", n, float(n == 100)) for n in range(300)], SCHEMA)
    assert values(bandpass(impulse, columns=["x"])).argmax() == 102
    assert values(filter_both_ways(impulse, columns=["x"])).argmax() == 100


def test_empty_input_returns_no_rows(spark):
    assert filter_axes(frame(spark, [])).count() == 0


@pytest.mark.parametrize("row", [(None, 0, 1.0), ("a", None, 1.0)])
def test_null_key_or_index_fails_job(spark, row):
    with pytest.raises(PySparkException, match="null key or index"):
        bandpass(frame(spark, [row], SCHEMA), columns=["x"]).collect()


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="sample_time, ay, az"):
        filter_axes(frame(spark, []).drop("sample_time", "ay", "az"))
