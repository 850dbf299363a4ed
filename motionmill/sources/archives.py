"""Stream zipped and compressed files in bounded memory, inferring the format from the extension.

These files are not splittable, so each is decompressed by a single task. That task only splits the
stream into line-aligned chunks, which are then parsed in parallel like the splits of an
uncompressed file. A corrupt file yields an error row, whereas Spark's codecs would fail the job.
"""

import bz2
import codecs
import gzip
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.sources.lines import with_file_key
from motionmill.sources.task_files import resolve_path

COMPRESSION_FORMATS = ("zip", "xz", "gz", "bz2")

_STREAM_OPENERS = {"xz": lzma.open, "gz": gzip.open, "bz2": bz2.open}
CHUNK_SCHEMA = "path string, split_start bigint, chunk binary, problem string"
_ARROW_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split_start": pa.int64(),
        "chunk": pa.binary(),
        "problem": pa.string(),
    }
)
# Chunks are stored as Parquet, which Spark reads in batches of 4,096 rows: 128 MB at this size.
CHUNK_BYTES = 32 << 10
# No valid recording has a line this long, and buffering it further could exhaust memory.
_MAX_LINE_BYTES = 32 << 20
# zipfile raises ``RuntimeError`` for encryption or an unknown method, ``ValueError`` for a bad offset.
_CORRUPTION_ERRORS = (
    *(EOFError, RuntimeError, ValueError),
    *(gzip.BadGzipFile, lzma.LZMAError, zipfile.BadZipFile, zlib.error),
)


class _UnusableArchiveError(Exception):
    """Raised when an archive is intact but does not contain a usable recording."""


def detect_compression(path: Column | str) -> Column:
    """Return the entry of ``COMPRESSION_FORMATS`` that matches the file extension, or null."""
    cases = (
        (F.rlike(path, F.lit(rf"(?i)\.{extension}\z")), extension)
        for extension in COMPRESSION_FORMATS
    )
    return F.coalesce(*(F.when(*case) for case in cases))


def decompress_archives(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decompress each ``path``, in its ``packing`` format, to ``path, split_start, chunk`` rows.

    For an unusable file, the last row has ``problem`` set to ``damaged``, ``not_one_file`` or
    ``endless_line``. That file's earlier chunks must not be trusted.
    """
    files = archives.select("path", "packing")
    return files.mapInArrow(partial(_decompress_batches, chunk_bytes), CHUNK_SCHEMA)


def explode_lines(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``chunks`` into lines, with the columns of a plain-text scan plus ``extra_columns``."""
    text = F.col("chunk").cast("string")
    # Splitting on a single character avoids the regex engine.
    lines = F.split(text, F.when(text.contains("\r"), r"\r\n|\r|\n").otherwise("\n"))
    source_columns = "source_file", "split_start", "file_key"
    return with_file_key(chunks).select(
        F.explode(lines).alias("line_text"), *source_columns, *extra_columns
    )


def to_chunk_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Group ``CHUNK_SCHEMA`` rows into small Arrow record batches."""
    while batch_rows := list(islice(rows, 64)):
        yield pa.RecordBatch.from_pylist(batch_rows, _ARROW_CHUNK_SCHEMA)


@contextmanager
def packed_into(target: BinaryIO, file_name: str) -> Iterator[BinaryIO]:
    """Yield a stream that writes to ``target``, compressed per the extension of ``file_name``."""
    member_name, _, extension = file_name.rpartition(".")
    if extension == "zip":
        with (
            zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive,
            archive.open(member_name, "w", force_zip64=True) as stream,
        ):
            yield stream
    elif extension in _STREAM_OPENERS:
        with _STREAM_OPENERS[extension](target, "wb") as stream:
            yield stream
    else:
        yield target


def _decompress_batches(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(*batch.to_pydict().values(), strict=True)
    )
    rows = (
        {"path": file[0], **row}
        for file in files
        for row in _read_archive_rows(*file, chunk_bytes)
    )
    return to_chunk_batches(rows)


def _read_archive_rows(path: str, compression: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, fs_path = resolve_path(path)
    with filesystem.open_input_file(fs_path) as raw_file:
        try:
            with _open_decompressed(raw_file, compression) as stream:
                yield from _iter_chunks(stream, chunk_bytes)
        except _UnusableArchiveError as error:
            yield {"problem": str(error)}
        except _CORRUPTION_ERRORS:
            yield {"problem": "damaged"}
        except OSError as error:
            # bzip2 signals corruption only by this message. Storage errors must fail the task.
            if str(error) != "Invalid data stream":
                raise
            yield {"problem": "damaged"}


def _open_decompressed(raw_file: pa.NativeFile, compression: str) -> BinaryIO:
    if compression in _STREAM_OPENERS:
        return _STREAM_OPENERS[compression](raw_file, "rb")
    archive = zipfile.ZipFile(raw_file)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise _UnusableArchiveError("not_one_file")
    return archive.open(members[0])


def _iter_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield line-aligned chunks with their byte offsets, stripping each one's final line ending."""
    offset = 0
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while buffer := buffer + (data := stream.read(chunk_bytes)):
        # A carriage return at the end of the buffer may be the first half of a CRLF.
        end = (
            max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
            if data
            else len(buffer)
        )
        if end:
            chunk = buffer[:end].removesuffix(b"\n").removesuffix(b"\r")
            yield {"split_start": offset, "chunk": chunk}
            offset, buffer = offset + end, buffer[end:]
        elif len(buffer) > _MAX_LINE_BYTES:
            raise _UnusableArchiveError("endless_line")
