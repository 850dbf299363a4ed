"""Tests for large folders whose files are opened directly by tasks. Invalid times are synthetic."""

import re
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from motionmill.functions.timetext import SITE_FORMATS, time_in_format
from motionmill.plans.sites import epochs_in_detected_formats
from motionmill.session import FILES_PER_SCAN_KEY
from motionmill.sources import many_files
from tests.helpers import time_at, frame, collect_sorted_rows, write_files


def test_byte_ranges_of_any_length_yield_each_line_once(tmp_path):
    rng = np.random.default_rng(0)
    file = tmp_path / "lines.csv"
    for _ in range(500):
        text = "".join(rng.choice(list("aé\r\n"), rng.integers(30)))
        range_length, chunk_size = rng.integers(1, 12, 2).tolist()
        file.write_bytes(("\ufeff" * rng.integers(2) + text).encode())
        offsets = range(0, file.stat().st_size, range_length)
        rows = [
            r
            for n in offsets
            for r in many_files._read_range_chunks(
                f"file:{file}", n, range_length, chunk_size
            )
        ]
        lines = [
            line
            for row in rows
            for line in re.split("\r\n|\r|\n", row["chunk"].decode())
        ]
        assert lines == text.splitlines()


def test_write_preserves_line_order_across_arrow_batches(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        (key, n, f"é{n}" if n != 2 else None) for key in range(12) for n in range(key)
    ]
    lines = frame(spark, rows, "id bigint, n bigint, line_text string")
    targets = spark.range(12).selectExpr(
        "id", f"concat('file:{tmp_path}/', id, '.csv') AS path"
    )
    many_files.write_whole(lines, targets, ["id"], "n", "title\n")
    assert {
        file.name: file.read_text("utf-8").splitlines() for file in tmp_path.iterdir()
    } == {
        f"{key}.csv": [
            "title",
            *(text or "" for row_key, _, text in rows if row_key == key),
        ]
        for key in range(12)
    }


def test_site_time_formats_are_parsed_without_from_csv(spark):
    leap_day = datetime(2024, 2, 29, 23, 5, 9)
    valid = {
        "02/29/2024 23:05:09.123456789": (0, leap_day.replace(microsecond=123456)),
        "29/02/2024 23:05:09": (1, leap_day),
        "20240229230509.5": (2, leap_day.replace(microsecond=500000)),
        "2024-03-10 02:30:00-0930": (3, datetime(2024, 3, 10, 2, 30)),
        "FEB 29, 2024 23:05:09": (4, leap_day),
        "Dec 1, 2024 00:00:00": (4, datetime(2024, 12, 1)),
    }
    invalid = [
        "02/29/2023 00:00:00",
        "20240101240000",
        "20240101000060",
        "Jan 0, 2024 00:00:00",
    ]
    candidates = F.array(
        *(time_in_format(F.col("text"), name) for name in SITE_FORMATS)
    )
    texts = frame(
        spark, [(text,) for text in (*valid, *invalid)], "text string"
    ).repartition(1)
    parsed = texts.select("text", candidates)
    matches = {
        text: [match for match in enumerate(times) if match[1]]
        for text, times in parsed.collect()
    }
    assert matches == {text: [match] for text, match in valid.items()} | dict.fromkeys(
        invalid, []
    )
    assert "from_csv" not in parsed._jdf.queryExecution().analyzed().toString()


def test_detects_formats_of_many_files_without_spark_text_reader(
    spark, tmp_path, configure, monkeypatch
):
    configure(FILES_PER_SCAN_KEY, 3)
    monkeypatch.delattr(DataFrameReader, "text")
    texts = {
        f"p{n:02}": f'"Jan 2, 2024 00:{n:02}:00",0,0,{n + 1}\n,1,1,1' for n in range(40)
    }
    epochs, _ = epochs_in_detected_formats(
        spark, write_files(tmp_path, **texts, empty="")
    )
    assert collect_sorted_rows(epochs) == [
        (name, time_at(86400), 4, False, 1, n) for n, name in enumerate(texts)
    ]
