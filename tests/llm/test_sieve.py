"""Test Bloom-filtered joins against plain joins."""

import pytest

from motionmill.llm import sieve
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.operators.lookup import Lookup
from tests.llm.texts import bag


@pytest.fixture
def rows(spark):
    """Rows with int join keys (the lookup uses long); a third are null, the rest appear twice."""
    return spark.range(3000).selectExpr(
        "int(if(id % 3 = 0, NULL, id div 3 - 500)) AS doc_id", "id"
    )


@pytest.fixture
def findings(spark):
    return spark.range(-600, 600, 10).selectExpr(
        "nullif(id, 0) AS doc_id", "array(id) AS cuts"
    )


@pytest.mark.parametrize(
    "cells", [1 << 20, 4, 1], ids=["roomy", "crowded", "overloaded"]
)
def test_results_match_plain_joins(rows, findings, no_broadcasts, monkeypatch, cells):
    monkeypatch.setattr(sieve, "_CELLS", cells)
    lookup = BloomFilteredLookup(findings, "doc_id")
    for how in ("inner", "left", "semi", "anti"):
        assert bag(lookup.join(rows, how)) == bag(rows.join(findings, "doc_id", how))


def test_unmatched_rows_are_filtered_before_shuffle(
    rows, findings, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(Lookup, "join", lambda self, shuffled, how, where: shuffled)
    assert bag(BloomFilteredLookup(findings, "doc_id").join(rows)) == bag(
        rows.join(findings, "doc_id", "semi")
    )


def test_empty_lookup_table_matches_no_rows(rows, findings, no_broadcasts):
    assert bag(
        BloomFilteredLookup(findings.limit(0), "doc_id").join(rows, "anti")
    ) == bag(rows)
