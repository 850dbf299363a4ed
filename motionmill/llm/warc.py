"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each
record id to its bundle, frame and offset within that frame. Every task attempt writes bundles under
unique names, and Spark commits the index rows of only one attempt. Readers use the index, so
orphaned files from a lost executor are never read.

Tasks open bundles through PyArrow, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motionmill.llm.corpus import read_table, text_or_empty
from motionmill.llm.seekable import FrameWriter, read_frame, read_seek_table
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.operators.lookup import Lookup
from motionmill.schema import require_columns
from motionmill.session import get_shuffle_partitions
from motionmill.sources.files import qualify_path
from motionmill.workspace import new_scratch_path, stage, write_table

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset int, length int"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary"
)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100 AND page_id > first_id, first_id, NULL) AS refers_to
FROM payloads
"""

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 2
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing an archive.

    Reading one record decompresses one frame, of uncompressed size ``frame_bytes``. A bundle rolls
    over after ``bundle_bytes`` of compressed frames. Payloads under ``revisit_bytes`` are not
    deduplicated because a copy is cheaper than a reference. ``captured_at`` is used as the date of
    all records, since pages have no timestamp.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3
    revisit_bytes: int = 100
    captured_at: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` to a new archive and return its index.

    Among pages with identical payloads, the one with the smallest id is written as a response and
    the rest as revisits of it. Null ids sort last. A null html becomes an empty payload, a null url
    becomes ``about:blank``, and whitespace and control characters in a url are percent-encoded.
    Duplicate rows produce identical records with the same record id. Other columns are ignored, and
    empty input produces no bundles.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    payloads_df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    originals = (
        payloads_df.where(F.octet_length("payload") >= config.revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )
    joined = BloomFilteredLookup(stage(originals, "originals"), "digest").join(
        payloads_df, "left"
    )
    folder = qualify_path(pages.sparkSession, f"{path}/bundles")
    return write_table(
        _map_rows(joined, partial(_write_bundles, folder, config), INDEX_SCHEMA),
        f"{path}/index",
    )


def read_archive(
    spark: SparkSession,
    path: str,
    record_ids: DataFrame | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read an archive as ``RECORD_SCHEMA`` rows, optionally only those listed in ``record_ids``.

    ``record_ids`` must have a ``record_id`` column. Only frames containing the requested records
    are read, and each bundle is split across tasks. Responses are validated against their digests.
    Revisits have no payload of their own; see :func:`resolve_revisits`. If ``payloads`` is false,
    payloads are still validated and their sizes reported, but they are not returned.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "semi")
    locations = (
        index.select("bundle", "frame", "offset", "length")
        .repartition(
            get_shuffle_partitions(index),
            "bundle",
            F.expr(f"frame div {_FRAMES_PER_READ}"),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    return _map_rows(
        locations,
        partial(_read_records, qualify_path(spark, f"{path}/bundles"), payloads),
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding the payload and the page id as ``refers_to``."""
    records = stage(records, "records")
    is_revisit = F.col("record_type") == "revisit"
    payload_columns = ["payload_bytes", "payload"]
    revisits = records.where(is_revisit).drop(*payload_columns)
    responses = records.where(~is_revisit)
    id_aliases = "record_id AS refers_to_record", "page_id AS refers_to"
    targets = responses.selectExpr(*id_aliases, *payload_columns)
    targets = targets.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    lookup = Lookup(stage(targets.distinct(), "targets"), ["refers_to_record"])
    return responses.unionByName(
        lookup.join(revisits, "left"), allowMissingColumns=True
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and return each page's record metadata."""
    path = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, corpus_dir, "pages"), path)
    records = resolve_revisits(read_archive(spark, path, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _map_rows(df: DataFrame, func: partial, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += 1024 + len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _write_bundles(
    folder: str, config: ArchiveConfig, pages: Iterator[dict]
) -> Iterator[dict]:
    fs, folder = _resolve_file_system(folder)
    for first_page in pages:
        fs.create_dir(folder)
        bundle_id = uuid.uuid4()
        bundle = f"{bundle_id.hex}.warc.zst"
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as stream:
            writer = FrameWriter(stream, config.frame_bytes, config.level)
            info_fields = {
                "WARC-Filename": bundle,
                "Content-Type": "application/warc-fields",
            }
            info_block = b"software: motionmill\r\n"
            writer.add(
                _serialize_record(
                    "warcinfo", bundle_id.urn, config, info_fields, info_block
                )
            )
            for page in chain([first_page], pages):
                record_id, record = _build_page_record(page, config)
                frame, offset = writer.add(record)
                location = {
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {"record_id": record_id, "page_id": page["page_id"], **location}
                if writer.written >= config.bundle_bytes:
                    break
            writer.finish()


def _read_records(
    folder: str, payloads: bool, locations: Iterable[dict]
) -> Iterator[dict]:
    fs, folder = _resolve_file_system(folder)
    for bundle, bundle_locations in groupby(locations, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            frames = read_seek_table(stream)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                content = read_frame(stream, frames[frame_index])
                for location in frame_locations:
                    record = _parse_record(
                        content[
                            location["offset"] : location["offset"] + location["length"]
                        ]
                    )
                    yield record if payloads else record | {"payload": None}


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _DEFAULT_URL
    )


def _build_page_record(page: dict, config: ArchiveConfig) -> tuple[str, bytes]:
    record_id = _make_record_id(page["page_id"], page["url"], page["digest"])
    fields = {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if page["first_id"] in (None, page["page_id"]):
        return record_id, _serialize_record(
            "response", record_id, config, fields, block + page["payload"]
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_make_record_id(page['first_id'], page['first_url'], page['digest'])}>",
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["first_url"]),
        "WARC-Refers-To-Date": config.captured_at,
    }
    return record_id, _serialize_record("revisit", record_id, config, fields, block)


def _serialize_record(
    record_type: str, record_id: str, config: ArchiveConfig, fields: dict, block: bytes
) -> bytes:
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": config.captured_at,
    }
    header = _serialize_header(
        "WARC/1.1", required_fields | fields | {"Content-Length": len(block)}
    )
    return header + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != "WARC/1.1" or rest[length:] != _BLANK_LINE:
        raise ValueError("The index does not point at a whole WARC record")
    parsed = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }
    if parsed["record_type"] == "revisit":
        return parsed | {"refers_to_record": fields["WARC-Refers-To"].strip("<>")}
    payload = rest[:length].partition(_BLANK_LINE)[2]
    if hashlib.sha256(payload).hexdigest() != parsed["payload_digest"]:
        raise ValueError(
            f"The payload of {parsed['record_id']} does not match its digest"
        )
    return parsed | {"payload_bytes": len(payload), "payload": payload}
