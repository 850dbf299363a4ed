"""Test WARC archives: lossless round trips, the file format, and random access to frames."""

import hashlib
import io

import pytest
import zstandard
from pyspark.errors import PythonException

from motionmill.llm.seekable import read_seek_table
from motionmill.llm.warc import (
    ARCHIVED_PAGES_SQL,
    ArchiveConfig,
    archived_pages,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.helpers import assert_same_table
from tests.llm.texts import bag, make_corpus, sort_rows, random_text

SCHEMA = "page_id long, url string, html string"


def test_sample_pages_match_sql(spark, study, corpus_sql):
    assert_same_table(
        archived_pages(spark, study).toArrow(), corpus_sql(ARCHIVED_PAGES_SQL)
    )


def test_report_marks_large_duplicate_payloads_as_revisits(spark, tmp_path):
    pages = [
        (1, None, None),
        (2, "x" * 99, None),
        (3, "x" * 99, None),
        (4, "é" * 50, None),
    ]
    pages += [(page_id, "é" * 50, 4) for page_id in (5, 6)]
    rows = [(page_id, None, html) for page_id, html, _ in pages]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert bag(archived_pages(spark, str(tmp_path)), *columns) == [
        (
            n,
            len(raw),
            hashlib.sha256(raw).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for n, raw, refers_to in (
            (n, (html or "").encode(), refers_to) for n, html, refers_to in pages
        )
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    # Synthetic inputs: a payload that mimics a record boundary, and a URL with header injection.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    unsafe_url = "http://a.test/é\r\nWARC-Type: x"
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    pages = [
        (5, unsafe_url, html_100_bytes, None),
        (5, unsafe_url, html_100_bytes, None),
        *((n, None, html_100_bytes, 5) for n in (None, *range(100, 130))),
        *(
            (n, "", html, None)
            for n, html in enumerate(
                [html_99_bytes, html_99_bytes, None, "", fake_boundary]
            )
        ),
        (-(2**40), "http://b.test", random_text(200_000, 0), None),
    ]
    path = str(tmp_path / "an archive")
    write_archive(
        make_corpus(spark, [page[:3] for page in pages], SCHEMA),
        path,
        ArchiveConfig(2000, 500),
    )
    records = resolve_revisits(read_archive(spark, path))
    assert bag(records, "page_id", "payload", "refers_to", "record_type") == sort_rows(
        (
            page_id,
            (html or "").encode(),
            refers_to,
            "revisit" if refers_to else "response",
        )
        for page_id, _, html, refers_to in pages
    )
    urls = {url for (url,) in bag(records, "url")}
    assert urls == {
        "about:blank",
        "http://b.test",
        "http://a.test/é%0D%0AWARC-Type:%20x",
    }


@pytest.fixture
def archive(spark, tmp_path):
    pages = make_corpus(
        spark,
        [(n, f"http://a.test/{n}", random_text(50, n)) for n in range(40)],
        SCHEMA,
    )
    index = write_archive(
        pages.coalesce(1), str(tmp_path), ArchiveConfig(frame_bytes=3000)
    )
    (bundle,) = tmp_path.glob("bundles/*.warc.zst")
    return index, bundle


def test_bundle_decompresses_to_plain_warc_with_standard_zstd_reader(archive):
    _, bundle = archive
    with zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes()) as reader:
        content = reader.read()
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert content.count(b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n") == 40


def test_record_lookup_reads_only_its_frame(spark, archive, tmp_path):
    index, bundle = archive
    content = bundle.read_bytes()
    frames = read_seek_table(io.BytesIO(content))
    assert 5 < len(frames) < 20
    index_entry = index.where("page_id = 17")
    # Zero out all other frames, and add a truncated bundle like one left by a failed task.
    corrupted = bytearray(content)
    for start, length in set(frames) - {frames[index_entry.first().frame]}:
        corrupted[start : start + length] = bytes(length)
    bundle.write_bytes(corrupted)
    (bundle.parent / "unfinished.warc.zst").write_bytes(content[:100])
    assert bag(read_archive(spark, str(tmp_path), index_entry), "payload") == [
        (random_text(50, 17).encode(),)
    ]
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_archive(spark, tmp_path):
    write_archive(make_corpus(spark, [], SCHEMA), str(tmp_path))
    assert bag(resolve_revisits(read_archive(spark, str(tmp_path)))) == []
