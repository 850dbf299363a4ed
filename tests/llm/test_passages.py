"""Test match chaining and passage deduplication against brute-force search and injected edits."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionmill.llm.chaining import Match, _edit_distance, find_chains
from motionmill.llm.corpus import read_table
from motionmill.llm.passages import (
    PassageConfig,
    find_passages,
    remove_passages,
    substring_dedup,
)
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    replace_words,
    sort_rows,
    random_text,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def embed_in_random_text(passage, seed):
    return f"{random_text(30, ('before', seed))} {passage} {random_text(30, ('after', seed))}"


POSITIONS = st.integers(0, 120)


@given(
    st.lists(
        st.builds(Match, POSITIONS, POSITIONS, st.integers(1, 12)),
        min_size=1,
        max_size=30,
    )
)
def test_first_chain_has_optimal_score(matches):
    def gap_sizes(left, right):
        return right.here - left.ends()[0], right.there - left.ends()[1]

    best_scores = {}
    for match in sorted(matches):
        predecessors = (
            other for other in best_scores if min(gap_sizes(other, match)) >= 0
        )
        gains = [
            best_scores[other] - sum(gap_sizes(other, match)) / 8
            for other in predecessors
        ]
        best_scores[match] = match.length + max([0, *gains])
    chains = list(find_chains(matches, 1 / 8))
    gaps = [gap for pair in pairwise(chains[0]) for gap in gap_sizes(*pair)]
    assert min(gaps, default=0) >= 0
    assert sum(match.length for match in chains[0]) - sum(gaps) / 8 == max(
        best_scores.values()
    )
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
def test_edit_distance_matches_reference(left, right):
    assert _edit_distance(left, right) == edit_distance(left, right)


def test_sample_corpus_passages_cover_exact_repeats_within_edit_limit(
    spark, study, given_texts
):
    words_by_doc = {
        doc_id: text.lower().split() for doc_id, text in given_texts.items()
    }
    first_doc_by_hash, repeated = {}, set()
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))

    passages = find_passages(read_table(spark, study, "documents")).collect()
    assert repeated <= {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.stop)
    }
    short_passages = [row for row in passages if row.stop - row.start < 300]
    assert any(row.edits for row in short_passages)
    for row in short_passages:
        copy_words = words_by_doc[row.doc_id][row.start : row.stop]
        source_words = words_by_doc[row.source_doc_id][
            row.source_start : row.source_stop
        ]
        assert (
            row.source_doc_id < row.doc_id
            and min(len(copy_words), len(source_words)) >= 50
        )
        assert (
            edit_distance(copy_words, source_words)
            <= row.edits
            <= 0.2 * max(len(copy_words), len(source_words))
        )


def test_finds_passages_with_substitutions_insertions_and_deletions(spark):
    rng, rows = random.Random(0), []
    for n in range(100):
        edited = random_text(120, n).split()
        for pos in range(105, 10, -15):
            choices = [["changed"], [], ["two", "added", edited[pos]]]
            edited[pos : pos + 1] = rng.choice(choices)
        rows += [
            (n, embed_in_random_text(random_text(120, n), n)),
            (n + 100, embed_in_random_text(" ".join(edited), -n - 1)),
        ]
    actual = bag(
        find_passages(make_corpus(spark, rows)),
        "source_doc_id",
        "source_start",
        "source_stop",
    )
    assert actual == [(n, 30, 150) for n in range(100)]


def test_finds_short_passages_with_up_to_20_percent_edits(spark):
    rng = random.Random(0)
    edit_specs = [
        (size, range(3, size - 1, step)) for size in (50, 100, 400) for step in (5, 8)
    ]
    edit_specs += [(50, range(start, start + 10)) for start in (1, 20, 39)]
    for size, percent, _ in product((50, 60, 100), (10, 15, 20), range(20)):
        edit_specs.append((size, rng.sample(range(1, size - 1), size * percent // 100)))
    rows = []
    for n, (size, positions) in enumerate([*edit_specs, (50, range(4, 48, 4))]):
        # Synthetic passages with injected edits. The last one exceeds the edit limit by one.
        edited = replace_words(random_text(size, n), positions)
        rows += [
            (n, embed_in_random_text(random_text(size, n), n)),
            (n + 1000, embed_in_random_text(edited, -n - 1)),
        ]
    removed = defaultdict(set)
    for row in find_passages(make_corpus(spark, rows)).collect():
        removed[row.doc_id - 1000].update(range(row.start - 30, row.stop - 30))
    assert sorted(removed) == list(range(len(edit_specs)))
    fractions = [
        len(removed[n] & set(range(size))) / size
        for n, (size, _) in enumerate(edit_specs)
    ]
    assert min(fractions) > 0.8 and sum(fractions) / len(fractions) > 0.97


def removed_fractions(spark, cases):
    """Return the removed fraction of each case's last passage, with one document per passage."""
    texts = [
        (case_id, passage)
        for case_id, passages in enumerate(cases)
        for passage in passages
    ]
    rows = [
        (doc_id, embed_in_random_text(passage, doc_id))
        for doc_id, (_, passage) in enumerate(texts)
    ]
    removed = defaultdict(set)
    for row in find_passages(make_corpus(spark, rows)).collect():
        removed[row.doc_id].update(range(row.start - 30, row.stop - 30))
    last_by_case = {
        case_id: (doc_id, len(text.split()))
        for doc_id, (case_id, text) in enumerate(texts)
    }
    return [
        len(removed[doc_id] & set(range(size))) / size
        for doc_id, size in last_by_case.values()
    ]


def test_finds_duplicates_despite_earlier_quotes_and_long_gaps(spark):
    rng, cases = random.Random(0), []
    edit_specs = [
        (60, range(4, 59, 8), 35),
        (80, [40], 45),
        (50, [], 30),
        (50, [], 47),
        (70, [], 8),
    ]
    for (size, edits, quote_len), count, _ in product(edit_specs, (0, 30), range(4)):
        source = random_text(size, len(cases))
        starts = [
            0,
            size - quote_len,
            *(rng.randint(0, size - quote_len) for _ in range(2 * count)),
        ]
        quotes = [
            " ".join(source.split()[start : start + quote_len]) for start in starts
        ]
        cases.append(
            [
                *quotes[: count + 2],
                source,
                *quotes[count + 2 :],
                replace_words(source, edits),
            ]
        )
    for pos in range(10, 71, 10):
        base_text = random_text(100, ("changed", pos))
        base_words = random_text(80, ("widened", pos)).split()
        cases.append([base_text, replace_words(base_text, range(pos, pos + 20))])
        cases.append(
            [
                " ".join(base_words),
                " ".join([*base_words[:pos], random_text(20, -pos), *base_words[pos:]]),
            ]
        )
    assert min(removed_fractions(spark, cases)) == 1


def has_similar_passage(left, right):
    """Return whether any two spans of 50+ words with matching end words differ by at most 20%."""
    index_pairs = product(range(len(left)), range(len(right)))
    anchors = [(i, j) for i, j in index_pairs if left[i] == right[j]]
    for (left_start, right_start), (left_end, right_end) in product(
        anchors, reversed(anchors)
    ):
        left_span = left[left_start : left_end + 1]
        right_span = right[right_start : right_end + 1]
        min_len, max_len = sorted((len(left_span), len(right_span)))
        is_candidate = (
            min_len >= 50
            and 5 * sum(map(set(right_span).__contains__, left_span)) >= 4 * max_len
        )
        if is_candidate and 5 * edit_distance(left_span, right_span) <= max_len:
            return True
    return False


def test_report_matches_all_pairs_alignment(spark, tmp_path):
    rng, texts = random.Random(1), []
    for n in range(60):
        edited = random_text(56, n % 20).split()
        for pos in sorted(rng.sample(range(56), rng.randint(0, 12)), reverse=True):
            edited[pos : pos + 1] = rng.choice(
                [[f"new{n}"], [], [f"new{n}", edited[pos]]]
            )
        texts.append(embed_in_random_text(" ".join(edited), n).split())
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    make_corpus(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = bag(substring_dedup(spark, str(tmp_path)))
    expected = [
        any(has_similar_passage(words, other) for other in texts[:n])
        for n, words in enumerate(texts)
    ]
    assert 10 < sum(expected) < 40
    assert [n_passages for _, _, n_passages, _ in result] == expected
    assert all(
        len(texts[n]) - len(text.split()) == n_removed
        for n, text, _, n_removed in result
    )


def test_config_rejects_seed_length_that_could_miss_passages():
    with pytest.raises(ValueError, match="would miss passages"):
        PassageConfig(seed_words=5)


def test_edge_case_rows_and_high_frequency_passage(spark, no_broadcasts):
    common = random_text(50, 1)
    too_short = random_text(49, 2)
    other = random_text(70, 3)
    long_text = random_text(200_000, 4)
    unique = random_text(31, "own")
    fragments = [" ".join(other.split()[start : start + 40]) for start in (0, 15, 30)]
    unchanged = [
        *BLANKS,
        *fragments,
        f"{common} {random_text(20, 5)} {other}",
        too_short,
        too_short,
        long_text,
    ]
    unchanged += [
        replace_words(common, range(0, 50, 3)),
        "ha " * 500,
        f"{random_text(60, 6)} {random_text(60, 6)}",
    ]
    cases = [(text, text) for text in unchanged] + [
        (f"  Quote:\n{common.upper()}\t{unique}\n{other}", f"  Quote:\n{unique}\n"),
        (f"{common} {random_text(20, 5)} {other}", ""),
        (replace_words(long_text, range(500, 200_000, 1000)), ""),
        ("ha " * 900, ""),
        *(
            (
                embed_in_random_text(common, n),
                embed_in_random_text("", n).replace("  ", " "),
            )
            for n in range(900)
        ),
    ]
    ids = [*range(len(cases)), None, -1, -1, 6]
    cases += [(common, common), (common, common), (other, other), cases[6]]
    documents = make_corpus(spark, zip(ids, (text for text, _ in cases), strict=True))
    result = remove_passages(documents, find_passages(documents))
    expected = zip(ids, (remaining for _, remaining in cases), strict=True)
    assert bag(result, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_corpus(spark, rows):
    documents = make_corpus(spark, rows)
    assert (
        bag(remove_passages(documents, find_passages(documents)), "doc_id", "text")
        == rows
    )
