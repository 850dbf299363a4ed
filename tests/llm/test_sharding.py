"""Test the permutation and the resulting shard and slot assignments."""

import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionmill.llm.sharding import (
    Permutation,
    assign_shards,
    shuffled_shards,
    write_shards,
)
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    sort_rows,
    random_text,
)


@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert (
        sorted(positions)
        == list(row_numbers)
        == list(permutation.row_numbers(positions))
    )


def test_permutation_scales_to_a_trillion_rows():
    permutation = Permutation(10**12)
    row_numbers = np.arange(10**12 - 10_000, 10**12)
    positions = permutation.positions(row_numbers)
    assert list(permutation.row_numbers(positions)) == list(row_numbers)
    assert np.bincount(positions // 10**11).min() > 850
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05
    assert not np.any(positions == Permutation(10**12, seed=1).positions(row_numbers))
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.positions([10**12])


def test_sample_corpus_assignments_are_determined_by_doc_id(spark, study, given_texts):
    result = shuffled_shards(spark, study).toPandas().sort_values("doc_id")
    positions = Permutation(len(given_texts)).positions(np.arange(len(given_texts)))
    assert list(result["slot"] * 40 + result["shard"]) == list(positions)
    assert list(result["size"]) == [
        len(given_texts[n].encode()) + 16 for n in sorted(given_texts)
    ]


def test_edge_case_assignments_are_independent_of_partitioning(
    spark, configure, tmp_path
):
    rows = [
        *enumerate([*BLANKS, random_text(100_000, 0)]),
        (None, "a"),
        (None, "b"),
        *[(7, "same")] * 20,
    ]
    documents = make_corpus(spark, rows).selectExpr("*", "'earlier' AS shard")
    sharded = assign_shards(documents, 4)
    assignments = bag(sharded, "slot", "shard", "doc_id", "text")
    assert [row[:2] for row in assignments] == [divmod(n, 4) for n in range(len(rows))]
    assert sort_rows(row[2:] for row in assignments) == sort_rows(rows)
    assert_extra_columns_preserved(sharded)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    resharded = assign_shards(documents.repartition(5), 4).select(
        "slot", "shard", "doc_id", "text"
    )
    assert bag(resharded) == assignments
    write_shards(resharded, f"{tmp_path}/shards")
    assert list(pd.read_parquet(tmp_path / "shards/shard=1")["slot"]) == list(range(7))


def test_report_handles_blank_and_non_ascii_texts(spark, tmp_path):
    texts = [*BLANKS, "größe \U0001f600"]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = shuffled_shards(spark, str(tmp_path)).drop("shard")
    payloads = enumerate((text or "").encode() for text in texts)
    expected = [
        (n, len(raw) + 16, zlib.crc32(raw), "rows", 0, None) for n, raw in payloads
    ]
    assert bag(report) == expected


def test_empty_corpus(spark):
    assert bag(assign_shards(make_corpus(spark, [])), "shard", "slot") == []
