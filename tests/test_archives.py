"""Tests for directory listing and compressed or very large files. Corrupt files are synthetic."""

import gzip
import io
import lzma
import re
import tracemalloc
import zipfile

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionmill import (
    Settings,
    convert_folder,
    read_epoch_csv,
    read_samples,
    write_epoch_csv,
)
from motionmill.plans.convert import SAME_AS_SOURCE
from motionmill.schema import EPOCH_SCHEMA
from motionmill.session import BLOCK_ROWS_KEY
from motionmill.sources import archives
from motionmill.sources.listing import iter_file_batches, list_recordings, list_files
from tests.helpers import time_at, frame, make_raw_csv, collect_sorted_rows, write_files


def compress_text(text, codec):
    buffer = io.BytesIO()
    with archives.packed_into(buffer, f"raw.csv.{codec}") as stream:
        stream.write(text.encode())
    return buffer.getvalue()


def make_zip(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in members:
            archive.writestr(name, "" if name.endswith("/") else make_raw_csv(5))
    return buffer.getvalue()


@pytest.mark.parametrize("folders_per_task", [0, 256])
def test_list_files_matches_spark_file_discovery(spark, tmp_path, folders_per_task):
    for folder in ("", "a", "a/b c/100%", "d/_k=v", "_hidden", ".hidden"):
        write_files(tmp_path / folder, full="12345", empty="", _SUCCESS="")
    expected = [
        (f"file:{tmp_path / folder / name}.csv", size)
        for folder in ("", "a", "a/b c/100%", "d/_k=v")
        for name, size in (("full", 5), ("empty", 0))
    ]
    assert collect_sorted_rows(
        list_files(spark, str(tmp_path), folders_per_task)
    ) == sorted(expected)
    assert collect_sorted_rows(list_files(spark, f"{tmp_path}/f*.csv")) == expected[:1]


def test_file_batches_are_ordered_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    names = [f"p{number:02}" for number in range(30)]
    listing = list_recordings(spark, write_files(tmp_path, **dict.fromkeys(names, "")))
    batches = [batch.plain_paths for batch in iter_file_batches(listing, 8)]
    assert max(map(len, batches)) == 8 and len(batches) == 6
    assert sum(map(sorted, batches), []) == [
        f"file:{tmp_path}/{name}.csv" for name in names
    ]


@given(st.text("a\r\n", max_size=30), st.integers(1, 8))
def test_chunking_preserves_lines_for_any_chunk_size(text, chunk_size):
    chunks = list(archives._iter_chunks(io.BytesIO(f"﻿{text}".encode()), chunk_size))
    lines = [
        line for row in chunks for line in re.split("\r\n|\r|\n", row["chunk"].decode())
    ]
    assert lines == text.splitlines()


@pytest.mark.parametrize(
    ("line_end", "problem"), [(b"\n", None), (b",", "endless_line")]
)
def test_large_archive_is_read_in_bounded_memory(tmp_path, line_end, problem):
    (tmp_path / "huge.gz").write_bytes(
        gzip.compress((b"0" * 63 + line_end) * (1 << 14)) * 300
    )
    tracemalloc.start()
    rows = archives._read_archive_rows(f"file:{tmp_path}/huge.gz", "gz", 1 << 20)
    assert {row.get("problem") for row in rows} == {problem}
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 << 20


def test_compressed_and_uncompressed_files_produce_same_epochs(spark, tmp_path):
    text = make_raw_csv(3000)
    source = tmp_path / "raw"
    write_files(source / "deep/er", plain=text)
    valid = {
        f"in_{codec}.csv.{codec}": compress_text(text, codec)
        for codec in archives.COMPRESSION_FORMATS
    }
    corrupt = {f"cut_{name}": content[:-40] for name, content in valid.items()}
    corrupt |= {
        f"flipped_{name}": data[:900] + b"flip" + data[904:]
        for name, data in valid.items()
    }
    corrupt |= {
        f"text_{codec}.{codec}": b"no archive" for codec in archives.COMPRESSION_FORMATS
    }
    unsupported = {"two.zip": make_zip("a", "b"), "none.zip": make_zip("d/")}
    edge_cases = {"nested.ZIP": make_zip("d/", "d/a"), "empty.xz": lzma.compress(b"")}
    contents = valid | corrupt | unsupported | edge_cases
    for name, content in contents.items():
        (source / "deep" / name).write_bytes(content)

    status_df = convert_folder(
        spark, str(source), str(tmp_path), Settings("1s"), packing=SAME_AS_SOURCE
    )
    problems = dict.fromkeys(corrupt, "damaged") | dict.fromkeys(
        unsupported, "not_one_file"
    )
    assert collect_sorted_rows(
        status_df.where("packing IS NOT NULL"), "path", "size", "problem", "status"
    ) == [
        (
            f"file:{source}/deep/{name}",
            len(content),
            problem,
            "rejected" if problem else "done",
        )
        for name, content in sorted(contents.items())
        for problem in [problems.get(name)]
    ]
    output_files = {
        file.parent.name[13:]: file for file in tmp_path.glob("epochs/*/[!.]*")
    }
    assert set(output_files) == {
        "plain",
        "nested",
        *(f"in_{codec}" for codec in archives.COMPRESSION_FORMATS),
    }
    for codec in archives.COMPRESSION_FORMATS:
        assert output_files[f"in_{codec}"].name == f"epochs.csv.{codec}"
        tables = (pd.read_csv(output_files[name]) for name in (f"in_{codec}", "plain"))
        pd.testing.assert_frame_equal(*tables, rtol=0, atol=1e-10)


def test_reading_archive_preserves_sample_order(spark, tmp_path):
    text = make_raw_csv(2000)
    (tmp_path / "packed.zip").write_bytes(compress_text(text, "zip"))
    (tmp_path / "broken.gz").write_bytes(b"no archive")
    samples, rejected = read_samples(spark, write_files(tmp_path, plain=text))
    rows = collect_sorted_rows(samples)
    assert [row[1:] for row in rows[:2000]] == [row[1:] for row in rows[2000:]]
    assert collect_sorted_rows(rejected, "recording_id", "problem") == [
        ("broken", "damaged")
    ]


def test_merged_part_files_are_byte_identical_to_single_write(
    spark, tmp_path, configure
):
    rows = [
        ("a/b: c%", time_at(n / 4 + n // 299 / 1e6), n / 7, None, -1e-9, 1e22)
        for n in range(300)
    ]
    epochs = frame(spark, [*rows, ("short", time_at(0), *[None] * 4)], EPOCH_SCHEMA)
    epochs = epochs.withColumnRenamed("ay", "temp.c")

    def read_output_files():
        return sorted(
            (file.parent.name, file.read_bytes()) for file in tmp_path.glob("*/[!.]*")
        )

    write_epoch_csv(epochs, str(tmp_path))
    expected = read_output_files()
    configure(BLOCK_ROWS_KEY, 7)
    write_epoch_csv(epochs, str(tmp_path))
    assert (
        read_output_files() == expected
        and len(list(tmp_path.glob("*/epochs.csv"))) == 1
    )
    write_epoch_csv(epochs, str(tmp_path), packing="zip")
    assert len(read_output_files()) == 2
    assert (
        collect_sorted_rows(read_epoch_csv(spark, str(tmp_path)).toDF(*"abcdef"))[:-1]
        == rows
    )


def test_rejects_unknown_compression_format(spark, tmp_path):
    with pytest.raises(ValueError, match="rar"):
        convert_folder(spark, str(tmp_path), str(tmp_path), packing="rar")


def test_small_compressed_files_need_no_part_or_placeholder_files(
    spark, tmp_path, monkeypatch
):
    for method in (
        "DataFrameWriter.text",
        "DataFrameWriter.csv",
        "DataFrameReader.csv",
    ):
        monkeypatch.delattr(f"pyspark.sql.{method}")
    rows = [
        (f"p{key:02}", time_at(n), n / 7, None, 1.0, 0.0)
        for key in range(40)
        for n in range(3)
    ]
    rows_with_codec = [
        (*row, archives.COMPRESSION_FORMATS[int(row[0][1:]) % 4]) for row in rows
    ]
    write_epoch_csv(
        frame(spark, rows_with_codec, f"{EPOCH_SCHEMA}, packing string"), str(tmp_path)
    )
    names = sorted(file.name for file in tmp_path.glob("*/*"))
    assert names == sorted(
        f"epochs.csv.{codec}" for codec in archives.COMPRESSION_FORMATS * 10
    )
    assert collect_sorted_rows(read_epoch_csv(spark, str(tmp_path))) == rows
