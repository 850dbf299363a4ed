"""Read and write one text file per recording, for thousands of recordings.

Given many paths, Spark's reader launches a listing task for each, and its writer commits files
sequentially on the driver. Here a fixed number of tasks open the files directly. They only handle
byte I/O: Spark still splits, parses, formats and sorts the lines.
"""

import codecs
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.session import get_shuffle_partitions
from motionmill.sources.archives import (
    CHUNK_BYTES,
    CHUNK_SCHEMA,
    to_chunk_batches,
    packed_into,
)
from motionmill.sources.task_files import resolve_path

# Spark's reader lists up to this many paths without launching a job.
MAX_NATIVE_READER_FILES = 32
# Extensions of files that only Spark's native reader can decompress.
SPARK_CODEC_PATTERN = r"(?i)\.(deflate|gzip|lz4|lzo|snappy|zstd?)$"

_RANGE_BYTES = 4 << 20
_LINE_END = re.compile(rb"\r\n?|\n")


def needs_spark_codec() -> Column:
    """Return whether the ``path`` column matches ``SPARK_CODEC_PATTERN``."""
    return F.col("path").rlike(SPARK_CODEC_PATTERN)


def read_chunks(listing: DataFrame, range_bytes: int = _RANGE_BYTES) -> DataFrame:
    """Read uncompressed files, listed by ``path`` and ``size``, as chunks of complete lines.

    Chunks have the same schema as those read from archives. Large files are split into byte ranges
    that are read in parallel. Each line belongs to the range in which it starts.
    """
    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = listing.where("size > 0").select(
        "path", F.explode(start_offsets).alias("start")
    )
    repartitioned = ranges.repartition(get_shuffle_partitions(listing), "path", "start")
    return repartitioned.mapInArrow(partial(_read_ranges, range_bytes), CHUNK_SCHEMA)


def write_whole(
    lines: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    order: str,
    header: str = "",
    line: Column | str = "line_text",
    tasks: int | None = None,
) -> None:
    """Write one file per key, containing ``header`` followed by its ``lines`` sorted by ``order``.

    Each file is written by a single task; ``tasks`` sets the number of partitions. ``targets`` must
    have one row per key in ``lines``, with the qualified output ``path`` and an optional
    ``stand_in`` placeholder path (see :func:`new_file`). ``line`` is the expression for a row's
    text. It is evaluated after the sort, since numbers use less memory than their string form.
    """
    placeholder_path = (
        F.col("stand_in")
        if "stand_in" in targets.columns
        else F.lit(None).cast("string")
    )
    header_rows = targets.select(
        *keys, F.struct("path", placeholder_path.alias("stand_in")).alias("_target")
    )
    rows = lines.unionByName(header_rows, allowMissingColumns=True)
    is_data_row = F.isnull("_target")
    repartitioned = rows.repartition(tasks or get_shuffle_partitions(lines), *keys)
    terminated_line = F.concat(F.concat_ws("", line), F.when(is_data_row, "\n"))
    text = F.coalesce(terminated_line, F.lit(header)).alias("text")
    sorted_rows = repartitioned.sortWithinPartitions(*keys, is_data_row, order).select(
        "_target.*", text
    )
    sorted_rows.mapInArrow(_write_files, "path string").count()


@contextmanager
def new_file(path: str, placeholder_path: str | None = None) -> Iterator[BinaryIO]:
    """Open an output stream to a temporary file that is moved to ``path`` once complete.

    The extension of ``path`` determines the compression. The file replaces ``placeholder_path``,
    which the caller may have created in the same directory beforehand.
    """
    fs, target = resolve_path(path)
    parent, _, name = target.rpartition("/")
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with (
        fs.open_output_stream(temp_path, compression=None) as raw_stream,
        packed_into(raw_stream, name) as stream,
    ):
        yield stream
    if placeholder_path and fs.get_file_info(resolve_path(placeholder_path)[1]).is_file:
        fs.move(resolve_path(placeholder_path)[1], target)
    fs.move(temp_path, target)


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the ``text`` column to files, starting a new file at each non-null ``path``."""
    with ExitStack() as stack:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset :]
            is_file_start = batch["path"].is_valid()
            for start, stop in pairwise(
                sorted({0, *np.flatnonzero(is_file_start), len(batch)})
            ):
                if path := batch["path"][start].as_py():
                    stack.close()
                    stream = stack.enter_context(
                        new_file(path, batch["stand_in"][start].as_py())
                    )
                stream.write(memoryview(data)[offsets[start] : offsets[stop]])
            yield batch.select(["path"]).filter(is_file_start)


def _read_ranges(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in batch.to_pylist())
    return to_chunk_batches(
        chunk for row in ranges for chunk in _read_range_chunks(**row, length=length)
    )


def _read_range_chunks(
    path: str, start: int, length: int, size: int = CHUNK_BYTES
) -> Iterator[dict]:
    fs, fs_path = resolve_path(path)
    with fs.open_input_file(fs_path) as file:
        aligned_start = _find_line_start(file, start)
        data = file.read_at(
            max(_find_line_start(file, start + length) - aligned_start, 0),
            aligned_start,
        )
    pos = 0
    while pos < len(data):
        # Merge a short remainder into the preceding chunk: line numbering needs room between
        # chunk offsets.
        line_end = _LINE_END.search(data, pos + size)
        stop = (
            line_end.end()
            if line_end and line_end.end() + size <= len(data)
            else len(data)
        )
        chunk = data[pos:stop].removesuffix(b"\n").removesuffix(b"\r")
        yield {"path": path, "split_start": aligned_start + pos, "chunk": chunk}
        pos = stop


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        bom = codecs.BOM_UTF8
        return len(bom) if file.read_at(len(bom), 0) == bom else 0
    for pos in range(offset - 1, file.size(), CHUNK_BYTES):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        line_end = _LINE_END.search(file.read_at(CHUNK_BYTES + 1, pos))
        if line_end and line_end.start() < CHUNK_BYTES:
            return pos + line_end.end()
    return file.size()
