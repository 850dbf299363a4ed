"""Test source mixing: targets against SQL and hand-computed values, and schedule properties."""

from collections import Counter

import numpy as np
import pytest

from motionmill.llm.corpus import read_table
from motionmill.llm.mixing import (
    SOURCE_TARGETS_SQL,
    cyclic_weights,
    apply_mix,
    plan_mix,
    source_mix,
)
from tests.helpers import assert_same_table
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    random_text,
)

SCHEMA = "doc_id long, text string, source string"


def test_sample_corpus_meets_targets_without_python_udfs(spark, study, corpus_sql):
    result = source_mix(spark, study)
    table = result.toArrow()
    expected = corpus_sql(SOURCE_TARGETS_SQL)
    assert_same_table(table.select(expected.column_names), expected)
    usage = table.to_pandas()
    source_totals = usage.groupby("source").agg({"taken": "sum", "target": "first"})
    np.testing.assert_allclose(
        source_totals["taken"], source_totals["target"], atol=0.5
    )
    assert (usage["taken"] <= 3 * usage["size"]).all()
    assert "Python" not in result._jdf.queryExecution().toString()


def test_every_slot_range_has_target_proportions(spark, study, configure):
    documents = read_table(spark, study, "documents")
    pieces = plan_mix(documents, cyclic_weights(documents), block_words=64).pieces
    slots = pieces.toPandas().groupby(["slot", "source"])["n_words"].sum().reset_index()
    assert list(slots["slot"]) == list(range(len(slots)))
    for source, source_slots in slots.groupby("source"):
        assert (source_slots["n_words"][:-1] == 64).all()
        deviation = (slots["source"] == source).cumsum() - (slots["slot"] + 1) * len(
            source_slots
        ) / len(slots)
        assert deviation.max() - deviation.min() < 6

    baseline = bag(pieces)
    configure("spark.sql.shuffle.partitions", 3)
    repartitioned_plan = plan_mix(
        documents.repartition(5), cyclic_weights(documents), block_words=64
    )
    assert bag(repartitioned_plan.pieces) == baseline


def test_first_slots_follow_golden_ratio_sequence(spark):
    sources = ["a"] * 21 + ["b"] * 4 + ["c"] * 30
    documents = make_corpus(
        spark,
        [(n, random_text(5, n), source) for n, source in enumerate(sources)],
        SCHEMA,
    )
    weights = make_corpus(spark, Counter(sources).items(), "source string, weight int")
    usage = plan_mix(documents, weights, block_words=5).usage
    # With 55 slots, the stride closest to the golden ratio is the preceding Fibonacci number, 34.
    expected = [(slot, sources[34 * slot % 55], 5) for slot in range(55)]
    assert bag(usage, "first_slot", "source", "taken") == expected


def test_excess_is_redistributed_until_no_cap_is_exceeded(spark, no_broadcasts):
    sizes = {"B": 100_000, "a": 100, "é": 24_000, None: 30_000}
    rows = [
        (n, random_text(size, n), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    documents = make_corpus(
        spark, [*rows, *((9, blank, "a") for blank in BLANKS)], SCHEMA
    )
    usage = plan_mix(documents, cyclic_weights(documents)).usage
    assert bag(usage, "doc_id", "target", "taken") == [
        (0, 40_900, 40_900),
        (1, 300, 300),
        (2, 72_000, 72_000),
        (3, 40_900, 40_900),
        *[(9, 300, 0)] * 3,
    ]


def test_apply_mix_repeats_documents_as_planned(spark):
    rows = [(n, random_text(10, n), "large") for n in range(20)]
    rows += [
        (None, random_text(10, "x"), "small"),
        *[(50, random_text(10, "y"), "small")] * 2,
    ]
    rows += [(60, random_text(10, "z"), "unweighted"), (61, None, "small")]
    documents = make_corpus(spark, rows, SCHEMA)
    weights = make_corpus(
        spark, [("large", 1), ("small", 1), ("gone", 5)], "source string, weight int"
    )
    mixed = apply_mix(documents, plan_mix(documents, weights, block_words=7))
    counts = Counter(bag(mixed, "source", "doc_id"))
    assert (counts.pop(("small", None)), counts.pop(("small", 50))) == (3, 6)
    assert [source for source, _ in counts.elements()] == ["large"] * 15 and len(
        counts
    ) == 15
    assert_extra_columns_preserved(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_corpus(spark, rows):
    documents = make_corpus(spark, rows, SCHEMA)
    usage = plan_mix(documents, cyclic_weights(documents)).usage
    assert bag(usage) == [(1, 0, 0, 0, 0, None, None)] * len(rows)
