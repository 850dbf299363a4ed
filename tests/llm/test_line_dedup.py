"""Test the suffix array and line deduplication against naive in-memory references."""

import random
from itertools import pairwise
from os.path import commonprefix

import pytest

from motionmill.llm.corpus import read_table
from motionmill.llm.line_dedup import (
    line_dedup,
    remove_repeated_lines,
    find_repeated_line_runs,
)
from motionmill.llm.suffix_array import build_suffix_array
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    sort_rows,
)


def reference_line_dedup(texts, min_lines):
    """Return ``(doc_id, text, n_lines_removed)`` for each document in ``texts``."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            *(non_blank_indices[offset:] for offset in range(min_lines)), strict=False
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed_indices.update(indices)
            seen.add(window)
        for adjacent_pair in pairwise(non_blank_indices):
            if removed_indices.issuperset(adjacent_pair):
                removed_indices.update(range(*adjacent_pair))
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        rows.append((doc_id, text and deduplicated_text, len(removed_indices)))
    return rows


def test_suffix_array_is_sorted_with_exact_lcp(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices([-(2**63), 0, 2**63 - 1], k=rng.randint(1, 25)) for _ in range(30)
    ]
    sequences += [
        [0] * 21,
        [0, 5] * 9,
        sequences[0],
        sequences[0] + sequences[1],
        sequences[1][2:],
    ]
    sequences_df = spark.createDataFrame(
        enumerate(sequences), "sequence long, symbols array<long>"
    )
    rows = bag(
        build_suffix_array(sequences_df), "position", "sequence", "offset", "lcp"
    )
    expected = sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    assert [position for position, *_ in rows] == list(range(len(expected)))
    assert [sequences[sequence][offset:] for _, sequence, offset, _ in rows] == expected
    adjacent_pairs = zip([[], *expected], expected, strict=False)
    assert [lcp for *_, lcp in rows] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_maximal_runs_match_brute_force(spark):
    rng = random.Random(0)
    docs = ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(25)]
    docs += ["a" * 15, docs[3], f"x{docs[4]}y{docs[5][1:]}"]
    positions = [
        (doc_id, offset)
        for doc_id, doc in enumerate(docs)
        for offset in range(len(doc))
    ]
    expected, last_run_end = [], None
    for i, (doc_id, offset) in enumerate(positions):
        prefixes = (
            commonprefix([docs[doc_id][offset:], docs[n][k:]]) for n, k in positions[:i]
        )
        if (length := max(map(len, prefixes), default=0)) and last_run_end != (
            doc_id,
            offset + length,
        ):
            expected.append((doc_id, offset, offset + length, length))
            last_run_end = doc_id, offset + length
    runs = bag(
        find_repeated_line_runs(make_corpus(spark, enumerate(map("\n".join, docs))))
    )
    assert [run[:4] for run in runs] == expected
    for doc_id, start, stop, _, source_id, source_start, _ in runs:
        assert (source_id, source_start) < (doc_id, start)
        assert docs[source_id].startswith(docs[doc_id][start:stop], source_start)


def test_study_corpus_matches_reference(spark, study, given_texts):
    expected = reference_line_dedup(given_texts, 1)
    assert (
        bag(line_dedup(spark, study), "doc_id", "text", "n_lines_removed") == expected
    )


def test_study_corpus_matches_reference_with_two_line_minimum(
    spark, study, given_texts
):
    expected = reference_line_dedup(given_texts, 2)
    assert 0.05 < sum(n_removed > 0 for *_, n_removed in expected) / len(expected) < 0.5
    result_df = remove_repeated_lines(read_table(spark, study, "documents"), 2)
    assert bag(result_df, "doc_id", "text", "n_lines_removed") == expected


def test_removes_single_repeated_lines(spark, tmp_path):
    rows = [
        (1, "a\nfooter\nb"),
        (2, "c\nfooter\nd"),
        (3, "only"),
        (4, "only"),
        (5, "e\nf\ne"),
    ]
    columns = (
        "doc_id",
        "text",
        "'en' AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    make_corpus(spark, rows).selectExpr(*columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert bag(
        line_dedup(spark, str(tmp_path)), "doc_id", "text", "n_lines_removed"
    ) == [
        (1, "a\nfooter\nb", 0),
        (2, "c\nd", 1),
        (3, "only", 0),
        (4, "", 1),
        (5, "e\nf", 1),
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_edge_case_rows_and_shared_header(spark, no_broadcasts, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", " a\r", "", "d"]
    docs = [
        "\n".join(["x", "y", "z", f"{n}", *rng.choices(lines, k=8)]) for n in range(40)
    ]
    long_text = "\n".join(map(str, range(100, 50_000))) + "\nx\n\ny\nz\n"
    texts_by_id = dict(enumerate([*BLANKS, *docs, "x\ny\nz", long_text], start=-5))
    invalid_id_rows = [(None, docs[0]), (-9, docs[0]), (-9, docs[1])]
    documents_df = make_corpus(
        spark, [*texts_by_id.items(), *invalid_id_rows, (-2, texts_by_id[-2])]
    )
    result_df = remove_repeated_lines(documents_df, min_lines)
    expected = reference_line_dedup(texts_by_id, min_lines)
    extra_rows = [expected[3], *((*row, 0) for row in invalid_id_rows)]
    assert bag(result_df, "doc_id", "text", "n_lines_removed") == sort_rows(
        expected + extra_rows
    )
    assert_extra_columns_preserved(result_df)


def test_empty_corpus(spark):
    assert bag(remove_repeated_lines(make_corpus(spark, [])), "text", "n_runs") == []
