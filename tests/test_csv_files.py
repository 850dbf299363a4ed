"""Tests for reading raw CSV files and writing epoch CSV files. Malformed lines are synthetic."""

import gzip
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from motionmill import Dialect, read_epoch_csv, read_samples, write_epoch_csv
from motionmill.sources.raw_csv import parse_lines, read_untimed_samples
from tests.helpers import (
    time_at,
    frame,
    make_raw_csv,
    collect_sorted_rows,
    to_pandas,
    write_files,
)

TIME = "2024-01-01 00:00:00"
EPOCH_SCHEMA = "recording_id string, epoch_start timestamp_ntz, ax double, ay double, az double, svm double"


def test_parse_lines_casts_and_validates_fields(spark):
    valid_lines = {
        f"{TIME},1,-2.5,3e-1": (time_at(0), 1.0, -2.5, 0.3),
        " 2024-01-01T00:00:00.5 , +1. ,.5, 1E+1 ": (time_at(0.5), 1.0, 0.5, 10.0),
        "NA,N/A,NaN,nan": (None, None, None, None),
        "NULL,null,None,": (None, None, None, None),
        f"{TIME},1": (time_at(0), 1.0, None, None),
    }
    invalid_lines = {
        f"{TIME},1,2,3,": "extra_fields",
        "x,x,x,x,x": "extra_fields",
        "Time,Ax,Ay,Az": "bad_axis",
        **{
            f"{TIME},0,{text}": "bad_axis"
            for text in ("−1", "1d", "inf", "1.2.3", "none", "١")
        },
        f"{TIME},{'1' * 20_000}x": "bad_axis",
        "2023-02-29 00:00:00,1,2,3": "bad_time",
        "2024-01-01 24:00:00,1,2,3": "bad_time",
        "2024-01-01,1,2,3": "bad_time",
    }
    parsed = parse_lines(
        frame(
            spark, [(line,) for line in valid_lines | invalid_lines], "line_text string"
        )
    )
    accepted = collect_sorted_rows(
        parsed.where("reason IS NULL"), "line_text", "sample_time", "ax", "ay", "az"
    )
    assert {line: tuple(values) for line, *values in accepted} == valid_lines
    assert (
        dict(
            collect_sorted_rows(
                parsed.where("reason IS NOT NULL"), "line_text", "reason"
            )
        )
        == invalid_lines
    )


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
def test_preserves_line_order_across_input_splits(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 6)
    texts = {
        "long": make_raw_csv(500, 1).replace("7\n", "7\n\n"),
        "short": make_raw_csv(3, 2),
    }
    samples, _ = read_samples(spark, write_files(tmp_path, **texts))
    result = to_pandas(samples, "recording_id", "sample_idx")
    expected = pd.concat(
        pd.read_csv(io.StringIO(text), header=None) for text in texts.values()
    )
    assert list(result["sample_idx"]) == list(expected.index)
    np.testing.assert_array_equal(result[["ax", "ay", "az"]], expected[[1, 2, 3]])


def test_derives_recording_id_from_file_path(spark, tmp_path):
    write_files(tmp_path, **{"007": f"{TIME},1\r\n", "wrist 1+2.é": f"\ufeff{TIME},2"})
    write_files(tmp_path / "recording_id=a%2Fb.c", part=f"{TIME},3\n{TIME},4\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(f"{TIME},6\n".encode()))
    samples, _ = read_samples(spark, str(tmp_path))
    assert collect_sorted_rows(samples, "ax", "recording_id", "sample_idx") == [
        (1, "007", 0),
        (2, "wrist 1+2.é", 0),
        (3, "a/b.c", 0),
        (4, "a/b.c", 1),
        (6, "packed", 0),
    ]


def test_rejects_duplicate_recording_ids(spark, tmp_path):
    for site in ("north", "south"):
        write_files(tmp_path / site, P1=make_raw_csv(1))
    with pytest.raises(ValueError, match="both hold recording P1"):
        read_samples(spark, str(tmp_path))


def test_rejects_only_files_with_malformed_lines(spark, tmp_path, caplog):
    valid_csv = make_raw_csv(2)
    source = write_files(
        tmp_path,
        good=valid_csv,
        header=f"Time,Ax,Ay,Az\n{valid_csv}",
        late=f"{valid_csv}noon,1",
    )
    samples, rejected = read_samples(spark, source)
    assert collect_sorted_rows(samples, "recording_id") == [("good",)] * 2
    error_counts = collect_sorted_rows(
        rejected, "recording_id", "n_lines", "n_bad_axis", "n_bad_time"
    )
    assert error_counts == [("header", 3, 1, 0), ("late", 3, 0, 1)]
    assert "Refused 2 files" in caplog.text
    assert collect_sorted_rows(
        read_untimed_samples(spark, source).refused, "recording_id"
    ) == [("header",)]


def test_reads_custom_dialect(spark, tmp_path):
    source = write_files(tmp_path, a='"1704067201000000000",-999,\t1,"2"\n')
    samples, _ = read_samples(spark, source, Dialect("nanos", ("-999",), padding='"\t'))
    assert collect_sorted_rows(samples) == [("a", 0, time_at(1), None, 1.0, 2.0)]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_samples(spark, str(tmp_path / "nothing"))


def read_recording_csv(folder, recording_id):
    (file,) = folder.glob(f"recording_id={recording_id}/*.csv")
    return file.read_text()


def test_epoch_csv_matches_pandas_output(spark, tmp_path):
    steps = {"days": 86400, "hours": 3600, "millis": 0.25, "micros": 0.00025}
    rows = [
        (name, time_at(69 * 86400 + n * step), n / 7, None, -1.5, 0.0)
        for name, step in steps.items()
        for n in range(50)
    ]
    write_epoch_csv(frame(spark, rows, EPOCH_SCHEMA), str(tmp_path))
    expected = pd.DataFrame(rows, columns=["name", "Time", "Ax", "Ay", "Az", "SVM"])
    for name, epochs in expected.set_index("Time").groupby("name"):
        assert (
            read_recording_csv(tmp_path, name) == epochs.drop(columns="name").to_csv()
        )


def test_epoch_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        ("007", time_at(0), 1e-300, 0.1 + 0.2, None, 1e22),
        ("a/b c", time_at(0.5), *[None] * 4),
    ]
    write_epoch_csv(frame(spark, rows, EPOCH_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(read_epoch_csv(spark, str(tmp_path))) == rows


def test_write_overwrites_only_affected_partitions(spark, tmp_path):
    def make_epoch(recording_id, seconds):
        return (recording_id, time_at(seconds), 1.0, 1.0, 1.0, 1.0)

    (tmp_path / "_notes.txt").write_text("keep")
    write_epoch_csv(
        frame(spark, [make_epoch("a", 0), make_epoch("b", 0)], EPOCH_SCHEMA),
        str(tmp_path),
    )
    write_epoch_csv(frame(spark, [make_epoch("b", 5)], EPOCH_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(read_epoch_csv(spark, str(tmp_path))) == [
        make_epoch("a", 0),
        make_epoch("b", 5),
    ]
    assert (tmp_path / "_notes.txt").exists()


def test_write_requires_svm_column(spark, tmp_path):
    with pytest.raises(ValueError, match="svm"):
        write_epoch_csv(frame(spark, [], EPOCH_SCHEMA).drop("svm"), str(tmp_path))


def test_infers_extra_channels_from_header(spark, tmp_path):
    schema = "recording_id string, epoch_start timestamp_ntz, lux double, svm double"
    write_epoch_csv(frame(spark, [("a", time_at(0), 80.0, 0.5)], schema), str(tmp_path))
    assert collect_sorted_rows(read_epoch_csv(spark, str(tmp_path)), "lux", "svm") == [
        (80.0, 0.5)
    ]


def test_many_epoch_files_bypass_spark_csv_reader_and_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameReader, "csv")
    monkeypatch.delattr(DataFrameWriter, "csv")
    rows = [
        (f"a/{k:02} %", time_at(n / 2), k / 7, None, -1e-9, 1e22)
        for k in range(40)
        for n in (0, 1)
    ]
    write_epoch_csv(frame(spark, rows, EPOCH_SCHEMA), str(tmp_path))
    write_files(
        tmp_path / "recording_id=b",
        other='Time,Ax,Ay,Az,SVM\n\n"2024-01-01",.5,"1",,2e0',
    )
    handwritten_row = ("b", time_at(0), 0.5, 1.0, None, 2.0)
    assert collect_sorted_rows(read_epoch_csv(spark, str(tmp_path))) == [
        *rows,
        handwritten_row,
    ]

    write_files(
        tmp_path / "recording_id=b", other="Time,SVM,Ax,Ay,Az\n2024-01-01,1,2,3,4"
    )
    with pytest.raises(Exception, match="The header is not"):
        read_epoch_csv(spark, str(tmp_path), ["ax", "ay", "az", "svm"]).collect()
