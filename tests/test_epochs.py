"""Tests for time binning, using pandas resampling as the reference."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from motionmill import binsize_of, epoch_means
from motionmill.operators.epochs import epoch_means_at
from tests.helpers import time_at, frame, collect_sorted_rows, to_pandas
from tests.plain_versions import resample

SCHEMA = "recording_id bigint, sample_time timestamp_ntz, value double"
# Recording start times covering weekends, period ends, a leap day and a date before 1970.
START_TIMES = pd.to_datetime(
    [
        "2023-09-30 23:59:59",
        "2023-12-29 12:00:00",
        "2024-01-01 00:00:00",
        "2024-01-15 00:10:00",
        "2024-02-29 08:00:00",
        "2024-03-10 02:30:00",
        "2024-06-01 10:00:00",
        "1969-11-30 22:00:00",
    ]
)


def make_random_samples(duration_seconds):
    rng = np.random.default_rng(0)
    return [
        (
            recording_id,
            start_time + pd.Timedelta(microseconds=int(offset * 1e6)),
            rng.normal(),
        )
        for recording_id, start_time in enumerate(START_TIMES)
        for offset in [0, *rng.uniform(0, duration_seconds, 150)]
    ]


def assert_matches_pandas(result, rows, binsize):
    samples = pd.DataFrame(rows, columns=["recording_id", "sample_time", "value"])
    expected = pd.concat(
        resample(group, binsize) for _, group in samples.groupby("recording_id")
    )
    assert list(result.iloc[:, -2]) == list(expected.index), binsize
    np.testing.assert_allclose(
        result["value"], expected["value"], atol=1e-12, err_msg=binsize
    )


@pytest.mark.parametrize(
    ("seconds", "binsizes"),
    [
        (0.01, "250us 7U 1ms"),
        (30, "250ms 500L 2s500ms 11S 0.7s"),
        (2e5, "3T 7T 1.5min 1h30min 7H 5h D"),
        (4e7, "2D 36h 10D W W-MON 2W-WED 3W-SAT"),
        (7e7, "M ME 2ME 5ME MS 2MS Q QE-JAN 2QE QS QS-FEB 3QS"),
        (2e8, "A Y YE-JUN 2YE AS YS-APR 2YS"),
        (9e6, "B 3B C SMS 3SMS SMS-10 SME 2SME SME-20 WOM-3FRI 2WOM-1MON"),
        (7e7, "BME 2BME BMS 2BMS BQE BQS BQE-FEB BYE BYS CBME CBMS"),
    ],
)
def test_bins_match_pandas_resample(spark, small_blocks, seconds, binsizes):
    rows = make_random_samples(seconds)
    epochs = epoch_means_at(frame(spark, rows, SCHEMA), binsizes.split())
    result = to_pandas(epochs, "recording_id", "epoch_label")
    for binsize in binsizes.split():
        assert_matches_pandas(result[result["binsize"] == binsize], rows, binsize)


@pytest.mark.parametrize("binsize", ["6H", "7H", "W", "2ME"])
def test_bin_size_metadata_survives_parquet_round_trip(spark, tmp_path, binsize):
    rows = make_random_samples(9e6)
    epoch_means(frame(spark, rows, SCHEMA), binsize).write.parquet(
        str(tmp_path / "epochs")
    )
    stored = spark.read.parquet(str(tmp_path / "epochs"))
    assert binsize_of(stored) == binsize
    assert_matches_pandas(
        to_pandas(stored, "recording_id", "epoch_start"), rows, binsize
    )


def test_skips_missing_values_per_column(spark):
    rows = [
        (1, time_at(1), 1.0, 10, True),
        (1, time_at(2), math.nan, 20, False),
        (1, time_at(2), math.inf, None, None),
        (1, None, 9.0, 90, True),
        (1, time_at(60), None, None, None),
        (2, None, 1.0, 1, True),
    ]
    samples = frame(spark, rows, f"{SCHEMA}, steps bigint, is_worn boolean")
    assert collect_sorted_rows(
        epoch_means(samples.withColumnRenamed("steps", "step count"), "30S")
    ) == [
        (1, time_at(0), 1.0, 15.0, 0.5),
        (1, time_at(30), None, None, None),
        (1, time_at(60), None, None, None),
    ]


def test_treats_input_without_keys_as_single_recording(spark):
    samples = frame(
        spark, [(1, time_at(600), 1.0), (1, time_at(1320), 2.0)], SCHEMA
    ).drop("recording_id")
    result = epoch_means(samples, "7T", keys=())
    assert collect_sorted_rows(result) == [
        (time_at(420), 1.0),
        (time_at(840), None),
        (time_at(1260), 2.0),
    ]


def test_gap_filling_after_clock_reset_avoids_partition_skew(spark):
    samples = frame(
        spark, [(1, datetime(1970, 1, 1), 1.0), (1, time_at(0), 2.0)], SCHEMA
    )
    partition_counts = (
        epoch_means(samples, "3T").groupBy(F.spark_partition_id()).count()
    )
    counts = [count for (count,) in collect_sorted_rows(partition_counts, "count")]
    assert sum(counts) == (time_at(0) - datetime(1970, 1, 1)).days * 480 + 1
    assert max(counts) < sum(counts) / 4


@pytest.mark.parametrize(
    "binsize", ["", " ", None, "fast", "3 minutes", "0T", "-3T", "10ns"]
)
def test_rejects_invalid_bin_sizes(spark, binsize):
    with pytest.raises(ValueError, match="Bin size"):
        epoch_means(frame(spark, [], SCHEMA), binsize)


def test_rejects_string_value_columns(spark):
    with pytest.raises(ValueError, match="note"):
        epoch_means(frame(spark, [], f"{SCHEMA}, note string"), "3T")


def test_rejects_timezone_aware_timestamps(spark):
    tz_aware_df = frame(spark, [], SCHEMA).withColumn(
        "sample_time", F.current_timestamp()
    )
    with pytest.raises(ValueError, match="timestamp_ntz"):
        epoch_means(tz_aware_df, "3T")
