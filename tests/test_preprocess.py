"""Tests for the DataFrame preprocessing pipeline, its steps and its input validation."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from motionmill import Settings, binsize_of, preprocess, with_svm, with_wall_clock
from motionmill.operators.times import screen_time_formats
from motionmill.plans.preprocess import preprocess_at_declared_rates
from motionmill.sources.study import read_table
from tests.helpers import time_at, frame, collect_sorted_rows, to_pandas
from tests.plain_versions import reference_epochs


def test_svm_is_clamped_at_zero_and_null_for_missing_axes(spark):
    axes = [
        (0, 0, 1),
        (0, 0, 0.5),
        (3, 4, 0),
        (-1, -2, 2),
        (None, 0, 1),
        (0, math.nan, 1),
    ]
    samples = frame(spark, [(1, n, None, *reading) for n, reading in enumerate(axes)])
    assert collect_sorted_rows(with_svm(samples), "sample_idx", "svm") == [
        *enumerate([0, 0, 4, 2, None, None])
    ]


def test_unfiltered_epochs_match_hand_computed_values(spark):
    rows = [
        ("2024-01-01 00:01:40.000", 0, 0, 3),
        ("2024-01-01 00:00:05.000", 3, 4, 0),
        ("2024-01-01 00:00:29.990", 0, 0, 0.5),
        ("2024-01-01 00:00:30.000", -1, -2, 2),
        ("2024-01-01 00:00:31.000", None, 0, 1),
        (None, 9, 9, 9),
    ]
    samples = frame(spark, rows, "sample_time string, ax double, ay double, az double")
    assert collect_sorted_rows(
        preprocess(samples, Settings("30S", apply_filter=False), keys=())
    ) == [
        (time_at(0), 1.5, 2, 0.25, 2),
        (time_at(30), -1, -1, 1.5, 2),
        (time_at(60), None, None, None, None),
        (time_at(90), 0, 0, 3, 2),
    ]


@pytest.mark.parametrize(
    "settings", [Settings("2S"), Settings("11S", True, 50.0, 1.0, 10.0)]
)
def test_filtered_epochs_match_in_memory_reference(spark, small_blocks, settings):
    rng = np.random.default_rng(0)
    times = [
        None if n % 50 == 0 else time_at(n / 20 + 30 * (300 < n < 400))
        for n in range(600)
    ]
    samples = frame(
        spark, [(1, n, t, *rng.normal(0, 2, 3)) for n, t in enumerate(times)]
    )
    epochs = preprocess(samples, settings)
    assert binsize_of(epochs) == settings.binsize
    result = (
        to_pandas(epochs, "epoch_start")
        .set_index("epoch_start")
        .drop(columns="recording_id")
    )
    expected = reference_epochs(to_pandas(samples, "sample_idx"), settings)
    assert list(result.index) == list(expected.index)
    np.testing.assert_allclose(result, expected, atol=1e-8)


@pytest.mark.parametrize(
    ("value", "kind", "time_format"),
    [
        ("2024-03-10T02:30:00.250+09:00", "string", None),
        ("03/10/2024 02:30:00.25", "string", None),
        ("1710037800250000999", "string", None),
        ("10.03.2024, 02:30:00:250", "string", "dd.MM.yyyy, HH:mm:ss:SSS"),
        (1710037800250000999, "bigint", None),
        (pd.Timestamp("2024-03-10 02:30:00.25"), "timestamp_ntz", None),
    ],
)
def test_timestamps_are_parsed_as_wall_clock_time(spark, value, kind, time_format):
    samples = frame(spark, [(value,), (None,)], f"sample_time {kind}")
    expected = [(None,), (datetime(2024, 3, 10, 2, 30, 0, 250000),)]
    assert collect_sorted_rows(with_wall_clock(samples, time_format)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_timestamp_raises(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="Cannot read the time 2023-02-29"):
        with_wall_clock(
            frame(spark, [("2023-02-29 00:00:00",)], "sample_time string")
        ).collect()


def test_reports_recordings_with_invalid_timestamps(spark, awkward_study, caplog):
    _, rejected = screen_time_formats(
        read_table(spark, awkward_study, "export_samples")
    )
    assert collect_sorted_rows(rejected) == [(3,), (4,), (5,), (6,), (7,), (8,)]
    assert "Refused 6 recordings" in caplog.text


def test_reports_recordings_with_unsupported_sample_rates(spark, awkward_study):
    tables = (
        read_table(spark, awkward_study, name)
        for name in ("accel_samples", "recordings")
    )
    _, rejected = preprocess_at_declared_rates(*tables)
    assert collect_sorted_rows(rejected, "recording_id") == [
        (3,),
        (4,),
        (6,),
        (8,),
        (9,),
    ]


@pytest.mark.parametrize("step", [preprocess, with_svm])
def test_error_lists_all_missing_columns(spark, step):
    with pytest.raises(ValueError, match="sample_time, ay, az"):
        step(frame(spark, []).drop("sample_time", "ay", "az"))


@pytest.mark.parametrize(
    "changes", [{"binsize": ""}, {"binsize": "fast"}, {"sample_rate": 30}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings(**changes)


@pytest.mark.parametrize(
    "numbers", [(-5.0, 0.5, 20.0), (100.0, 9.0, 1.0), (100.0, 0.0, 20.0)]
)
def test_rejects_invalid_rate_or_cutoffs_even_with_filter_disabled(numbers):
    with pytest.raises(ValueError):
        Settings("30S", False, *numbers)


def test_time_format_may_vary_between_but_not_within_recordings(spark):
    texts = [
        "2024-01-01 09:30",
        "2024-01-01",
        "2024/01/01 09:30:00",
        "1/1/2024 9:30:00",
    ]
    schema = "recording_id bigint, sample_time string, ax double, ay double, az double"
    rows = [(n, text, 0.0, 0.0, 1.0) for n, text in enumerate(texts)]
    epochs = preprocess(frame(spark, rows, schema), Settings(apply_filter=False))
    assert collect_sorted_rows(epochs, "epoch_start") == [
        (time_at(0),),
        *[(time_at(34_200),)] * 3,
    ]
    mixed = frame(spark, [*rows, (0, "20240101093001", 0.0, 0.0, 1.0)], schema)
    with pytest.raises(ValueError, match="mixes time formats"):
        preprocess(mixed, Settings(apply_filter=False))


def test_allows_cutoff_above_nyquist_with_filter_disabled():
    assert Settings(apply_filter=False, sample_rate=30).sample_rate == 30
