"""Tests for time zones, date formats and external epoch files. Malformed files are synthetic."""

import warnings
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from motionmill import (
    MANY_SITES,
    MIXED_FLEET,
    Settings,
    convert_folder,
    import_epoch_files,
    preprocess,
    with_wall_clock,
    write_epoch_csv,
)
from motionmill.functions.clock import MINUTE
from motionmill.functions.zones import utc_to_instant
from motionmill.plans.preprocess import precompute_daily_sums
from motionmill.plans.sites import epochs_in_detected_formats, zoned_epoch_files
from motionmill.session import BROADCAST_BYTES_KEY
from tests.helpers import time_at, frame, collect_sorted_rows, to_pandas, write_files
from tests.plain_versions import reference_epochs


def make_dst_samples(zone):
    """Return samples 97 minutes apart that span both DST transitions of a year."""
    rng = np.random.default_rng(0)
    times = pd.date_range(
        "2023-09-28 15:20", "2024-04-10", freq="97min", tz="UTC"
    ).tz_convert(zone)
    axes = {name: rng.normal(size=len(times)) for name in ("Ax", "Ay", "Az")}
    return pd.DataFrame({"Time": times.as_unit("us"), **axes})


def resample_with_pandas(samples, binsize):
    magnitude = (np.linalg.norm(samples[["Ax", "Ay", "Az"]], axis=1) - 1).clip(0)
    with warnings.catch_warnings(action="ignore", category=FutureWarning):
        return samples.assign(SVM=magnitude).set_index("Time").resample(binsize).mean()


def assert_csv_matches(path, expected):
    actual = pd.read_csv(path, index_col="Time")
    assert list(actual.index) == list(map(str, expected.index))
    np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize(
    ("zone", "binsize"),
    [
        *(("America/New_York", binsize) for binsize in ("1H", "24h", "2D")),
        *(("Australia/Lord_Howe", binsize) for binsize in ("100min250ms", "W")),
        ("+05:45", "ME"),
    ],
)
def test_zoned_epoch_files_match_pandas(spark, tmp_path, zone, binsize):
    samples = make_dst_samples(zone)
    zoned_df = spark.createDataFrame(pa.table(samples.assign(recording_id=1)))
    write_epoch_csv(
        preprocess(zoned_df, Settings(binsize, False, zone=zone)), str(tmp_path)
    )
    assert_csv_matches(
        *tmp_path.glob("*/*.csv"), resample_with_pandas(samples, binsize)
    )


def test_utc_offsets_in_raw_files_disambiguate_repeated_dst_hour(spark, tmp_path):
    samples = make_dst_samples("America/St_Johns")
    utc_samples = samples.assign(
        Time=samples["Time"].dt.tz_convert("UTC").dt.strftime("%FT%TZ")
    )
    unix_ns_samples = samples.assign(Time=samples["Time"].dt.as_unit("ns").astype(int))
    tables = {"local": samples, "utc": utc_samples, "counts": unix_ns_samples}
    contents = {
        name: table.to_csv(header=False, index=False) for name, table in tables.items()
    }
    settings = Settings("1h", apply_filter=False, zone="America/St_Johns")
    source = write_files(tmp_path / "raw", **contents)
    convert_folder(spark, source, str(tmp_path), settings, MIXED_FLEET)
    for name in tables:
        assert_csv_matches(
            *tmp_path.glob(f"epochs/*={name}/*.csv"),
            resample_with_pandas(samples, "1h"),
        )


@pytest.mark.parametrize("zone", ["Mars/Olympus", "", "+25:00", "../etc", "America"])
def test_rejects_unknown_time_zone(zone):
    with pytest.raises(ValueError, match="zone"):
        Settings(zone=zone)


def test_preprocess_accepts_raw_headers_and_dotted_column_name(spark):
    rows = [
        {"Time": time_at(n / 100), "Ax": n % 7 * 1.0, "Ay": 0.0, "Az": 1.0}
        for n in range(300)
    ]
    samples = pd.DataFrame(rows).assign(**{"temp.c": np.arange(300.0)})
    raw_df = spark.createDataFrame(samples.astype({"Time": str}))
    epochs = to_pandas(preprocess(raw_df, Settings("1s")), "epoch_start")
    renamed_samples = samples.set_axis(
        ["sample_time", "ax", "ay", "az", "temp"], axis=1
    )
    expected = reference_epochs(renamed_samples, Settings("1s"))
    np.testing.assert_allclose(epochs[expected.columns], expected, atol=1e-8)
    assert list(epochs["temp.c"]) == [49.5, 149.5, 249.5]


SITE_FILES = {
    "month_first": '"01/02/2024 00:30:00",0,0,2\n"01/25/2024 00:00:00",0,0,',
    "day_first": "02/01/2024 00:30:00.5,0,0,2\n,1,1,1\n25/01/2024 00:00:00,0,0,3",
    "either": "01/02/2024 00:30:00,0,0,2",
    "compact": "20240102003000,0,0,2",
    "offset": "2024-01-02 00:30:00-0930,0,0,2",
    "spelled": '"Jan 2, 2024 00:30:00",0,0,"2"',
    "both_orders": "01/25/2024 00:00:00,0,0,2\n25/01/2024 00:00:00,0,0,2",
    "impossible": "30/02/2024 00:00:00,0,0,2",
    "bad_axis": "20240102003000,0,0,2\n,x",
    "no_times": ",1,2,3",
}


def test_detects_format_per_file_from_all_timestamps(spark, tmp_path, caplog):
    epochs, files = epochs_in_detected_formats(
        spark, write_files(tmp_path, **SITE_FILES)
    )
    jan_2 = time_at(86400)
    jan_25 = time_at(24 * 86400)
    assert collect_sorted_rows(epochs) == [
        ("compact", jan_2, 2, False, 1, 1.0),
        ("day_first", jan_2, 1, False, 1, 1.0),
        ("day_first", jan_25, 1, False, 1, 2.0),
        ("either", jan_2, 0, True, 1, 1.0),
        ("month_first", jan_2, 0, False, 1, 1.0),
        ("month_first", jan_25, 0, False, 1, None),
        ("offset", jan_2, 3, False, 1, 1.0),
        ("spelled", jan_2, 4, False, 1, 1.0),
    ]
    assert collect_sorted_rows(files.where("status != 'decided'").drop("path")) == [
        ("bad_axis", ["yyyyMMddHHmmss"], "malformed"),
        ("both_orders", [], "no_format"),
        ("either", ["MM/dd/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm:ss"], "ambiguous"),
        ("impossible", [], "no_format"),
        ("no_times", None, "untimed"),
    ]
    assert "Read 1 files in the first of several formats" in caplog.text


def test_format_detection_preserves_line_order_for_filtering(
    spark, tmp_path, configure
):
    configure(BROADCAST_BYTES_KEY, -1)
    samples = pd.DataFrame(
        {"sample_time": time_at(2e6 + n / 100), "ax": n % 7} for n in range(250)
    )
    text = "\n".join(
        f"{time:%d/%m/%Y %H:%M:%S.%f},{ax},0,0" for time, ax in samples.to_numpy()
    )
    source = write_files(tmp_path / "raw", a=text)
    file_report = convert_folder(
        spark, source, str(tmp_path), Settings("1s"), MANY_SITES
    )
    assert collect_sorted_rows(file_report, "time_formats") == [
        (["dd/MM/yyyy HH:mm:ss"],)
    ]
    expected = reference_epochs(samples.assign(ay=0.0, az=0.0), Settings("1s"))
    assert_csv_matches(*tmp_path.glob("epochs/*/*.csv"), expected)


def test_rejects_ambiguous_timestamp_strings_in_dataframe(spark):
    def parse_time(text, time_format=None):
        return collect_sorted_rows(
            with_wall_clock(frame(spark, [(text,)], "sample_time string"), time_format)
        )

    with pytest.raises(ValueError, match="name the time format"):
        parse_time("20240101000001")
    with pytest.raises(ValueError, match="Not exactly one format"):
        parse_time("01/02/2024 00:00:00", "detect")
    assert parse_time("20240101000001", "detect") == [(time_at(1),)]
    assert parse_time("13.01.24", ("MM.dd.yy", "dd.MM.yy")) == [(time_at(12 * 86400),)]


def test_external_epoch_files_are_resampled_to_common_grid(spark, tmp_path):
    def make_csv(header, *rows):
        return "\n".join(
            [header, *(f"{value},{time_at(60 * minute)}" for minute, value in rows)]
        )

    contents = {
        "good": make_csv('"SVM",Time', (30, 1), (70, ""), (110, 4)),
        "days": "Time,SVM\n2024-01-01,2\n2024-01-03,2\n",
        "no_svm": make_csv("Ax,Time", (0, 1), (1, 1)),
        "no_time": "",
        "bad_line": make_csv("SVM,Time", (0, 1), (1, "much")),
        "too_few_bins": make_csv("SVM,Time", (0, 1)),
        "uneven_steps": make_csv("SVM,Time", (0, 1), (2, 1), (3, 1), (6, 1)),
    }
    source = write_files(tmp_path / "files", **contents)
    hourly_df, rejected_df = import_epoch_files(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(hourly_df) == [
        *(
            ("days", time_at(3600 * hour), 2880 * MINUTE, 60 * MINUTE, 2.0)
            for hour in range(96)
        ),
        ("good", time_at(0), 40 * MINUTE, 30 * MINUTE, 1.0),
        ("good", time_at(3600), 40 * MINUTE, 20 * MINUTE, 2.5),
        ("good", time_at(7200), 40 * MINUTE, 30 * MINUTE, 4.0),
    ]
    reasons = sorted(contents.keys() - {"good", "days"})
    assert collect_sorted_rows(rejected_df, "recording_id", "reason") == list(
        zip(reasons, reasons)
    )


def test_zoned_samples_are_aggregated_without_staging(spark, monkeypatch):
    monkeypatch.delattr("motionmill.operators.lookup.stage")
    samples = frame(
        spark, [(1, n, time_at(60 * n), 0.0, 0.0, 2.0 + n // 60) for n in range(120)]
    )
    epochs = preprocess(samples, Settings("1h", False, zone="Australia/Adelaide"))
    assert collect_sorted_rows(epochs, "svm") == [(1.0,), (2.0,)]


def edge_case_samples(spark):
    """Return synthetic samples with a DST transition, duplicates, nulls and local mean time."""
    dst_rows = [
        (1, n, time_at(-58 * 86400 + 2900 * n), n / 4, 0.0, 0.0) for n in range(90)
    ]
    lmt_rows = [
        (2, n, datetime(1883, 11, 17 + n, 4, 58), 2.0, 0.0, 0.0) for n in range(3)
    ]
    null_rows = [(None, 0, time_at(0), 2.0, 0.0, 0.0), (3, 0, None, 2.0, 0.0, 0.0)]
    return frame(
        spark,
        [
            *dst_rows,
            *dst_rows[:5],
            *lmt_rows,
            *null_rows,
            (4, 0, time_at(0), None, np.inf, 1.0),
        ],
    )


@pytest.mark.parametrize("binsize", ["1H", "1D", "2W", "BH"])
def test_precomputed_daily_sums_produce_same_epochs(spark, binsize):
    samples = edge_case_samples(spark).withColumn(
        "sample_time", utc_to_instant("sample_time")
    )
    for zone, daily_sums in precompute_daily_sums(
        samples, ["America/New_York", "Australia/Adelaide"]
    ).items():
        settings = Settings(binsize, False, zone=zone)
        expected = collect_sorted_rows(preprocess(samples, settings))
        assert (
            expected
            and collect_sorted_rows(preprocess(samples, settings, days=daily_sums))
            == expected
        )


def test_daily_sums_require_known_zones_zoned_timestamps_and_no_filter(spark):
    samples = edge_case_samples(spark)
    with pytest.raises(ValueError, match="unknown"):
        precompute_daily_sums(samples, ["Mars/Olympus"])
    with pytest.raises(ValueError, match="zoned timestamps"):
        precompute_daily_sums(samples, ["UTC"])
    with pytest.raises(ValueError, match="unfiltered"):
        preprocess(samples, Settings(zone="UTC"), days=samples)


@pytest.mark.parametrize("is_empty", [False, True])
def test_four_zoned_exports_scan_samples_three_times(
    spark, tmp_path, monkeypatch, is_empty
):
    samples = frame(spark, [] if is_empty else [(1, 0, time_at(0), 0.0, 0.0, 2.0)])
    samples.write.parquet(str(tmp_path / "logger_samples.parquet"))
    materialized = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = type(samples).checkpoint

    def spy_write(writer, *args, **kwargs):
        materialized.append(writer._df)
        original_write(writer, *args, **kwargs)

    def spy_checkpoint(df):
        materialized.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(type(samples), "checkpoint", spy_checkpoint)
    epochs = zoned_epoch_files(spark, str(tmp_path))
    assert [row.svm for row in epochs.collect()] == ([] if is_empty else [1.0] * 4)
    assert (
        sum("logger_samples" in str(df.inputFiles()) for df in (*materialized, epochs))
        == 3
    )
