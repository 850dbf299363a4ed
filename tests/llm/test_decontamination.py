"""Test benchmark leak detection against a brute-force reference."""

import os
import re
from collections import Counter

import pyarrow as pa
import pytest

from motionmill.llm import decontamination
from motionmill.llm.corpus import read_table
from motionmill.llm.decontamination import (
    MatchConfig,
    benchmark_leaks,
    drop_contaminated,
    find_leaks,
)
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    replace_words,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"


def best_window_similarity(text, item, shingle_counts=Counter()):
    """Return the maximum weighted Jaccard similarity between the item and any same-length window."""

    def weight_shingles(words):
        shingles = Counter(zip(words, words[1:], words[2:], strict=False))
        weights = {
            key: len("".join(key)) / max(shingle_counts[key], 1) for key in shingles
        }
        return Counter({key: count * weights[key] for key, count in shingles.items()})

    words = text.split()
    size = len(item.split())
    item_weights = weight_shingles(item.split())
    windows = (
        weight_shingles(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
    )
    return max(
        (window & item_weights).total() / (window | item_weights).total()
        for window in windows
    )


def test_study_corpus_matches_reference(spark, study, given_texts):
    def normalize(text):
        return f" {' '.join(re.sub(r'[^\w\s]', '', text.casefold()).split())} "

    items = {
        item_id: normalize(text)
        for item_id, text in bag(read_table(spark, study, "benchmark"))
    }
    texts = {doc_id: normalize(text) for doc_id, text in given_texts.items()}
    expected = sorted(
        (doc, item) for doc in texts for item in items if items[item] in texts[doc]
    )
    assert (
        expected and bag(benchmark_leaks(spark, study), "doc_id", "item_id") == expected
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(threshold=0.6)])
def test_reports_exact_similarity_for_edited_items(spark, matching):
    items = {n: random_text(20 + n % 40, n) for n in range(240)}
    texts = {
        n: f"{random_text(9, -n - 1)} {replace_words(item, range(2, 4 * (n % 6), 4))} {random_text(9, n + 0.5)}"
        for n, item in items.items()
    }
    leaks_df = find_leaks(
        make_corpus(spark, texts.items()),
        make_corpus(spark, items.items(), ITEM_SCHEMA),
        matching,
    )
    actual = {
        row[:2]: row[2] for row in bag(leaks_df, "doc_id", "item_id", "similarity")
    }
    similarities = {(n, n): best_window_similarity(texts[n], items[n]) for n in items}
    expected_pairs = {
        pair for pair, value in similarities.items() if value >= matching.threshold
    }
    assert 100 < len(expected_pairs) < len(items)
    assert actual == pytest.approx(
        {pair: similarities[pair] for pair in expected_pairs}
    )


def test_detects_embedded_short_items_with_two_edits_and_partial_items(spark):
    items = {n: random_text(20 if n < 50 else 59, n) for n in range(100)}
    # Synthetic items, corrupted or truncated for the test.
    excerpts = [replace_words(items[n], (5, 13)) for n in range(50)]
    excerpts += [" ".join(items[n].split()[n % 20 :][:40]) for n in range(50, 100)]
    texts = [
        f"{random_text(30, -n - 1)} {excerpt} {random_text(30, n + 0.5)}"
        for n, excerpt in enumerate(excerpts)
    ]
    input_dfs = make_corpus(spark, enumerate(texts)), make_corpus(
        spark, items.items(), ITEM_SCHEMA
    )
    expected = [
        (n, n, pytest.approx(best_window_similarity(texts[n], items[n]))) for n in items
    ]
    assert bag(find_leaks(*input_dfs), "doc_id", "item_id", "similarity") == expected


def test_detects_documents_shorter_than_the_item(spark):
    item = random_text(60, "item")
    words = item.split()
    excerpts = [words[:-1], words[10:], words[:30] + words[31:], words[:20], words[:2]]
    texts = dict(enumerate(map(" ".join, excerpts)))
    leaks_df = find_leaks(
        make_corpus(spark, texts.items()), make_corpus(spark, [(1, item)], ITEM_SCHEMA)
    )
    expected = [
        (n, pytest.approx(best_window_similarity(texts[n], item)), 0) for n in range(3)
    ]
    assert bag(leaks_df, "doc_id", "similarity", "first_word") == expected


@pytest.mark.parametrize(
    ("threshold", "halves"), [(0.6, []), (MatchConfig().threshold, [4, 5])]
)
def test_edge_case_rows_with_sharded_benchmark(spark, no_broadcasts, threshold, halves):
    item = f"Große {random_text(19, 'item')}"
    long_item = random_text(300, "other")
    items = [
        (1, item),
        (None, long_item),
        (3, "too short"),
        *((4, blank) for blank in BLANKS),
    ]
    rows = [
        *enumerate([*BLANKS, "too short", item[:60], item[60:]]),
        (10, f"-- Q: {item.upper().replace(' ', ',\n ')}?"),
        *[(11, f"{random_text(200_000, 0)} {long_item}")] * 2,
        *((None, text) for text in (item, "clean")),
    ]
    input_dfs = make_corpus(spark, rows), make_corpus(spark, items, ITEM_SCHEMA)
    matching = MatchConfig(threshold, portion_bytes=200)
    assert bag(find_leaks(*input_dfs, matching)) == [
        (None, 1, 1, 0, 19),
        (3, 3, 1, 0, 1),
        *(
            (
                n,
                1,
                pytest.approx(best_window_similarity(text, item.casefold())),
                0,
                len(text.split()) - 1,
            )
            for n, text in ((n, rows[n][1].casefold()) for n in halves)
        ),
        (10, 1, 1, 2, 21),
        *[(11, None, 1, 200_000, 200_299)] * 2,
    ]
    clean_df = drop_contaminated(*input_dfs, MatchConfig(threshold))
    assert bag(clean_df, "doc_id", "text") == [
        (None, "clean"),
        *rows[:3],
        *rows[4 : 6 - len(halves)],
    ]
    assert_extra_columns_preserved(clean_df)


def test_shared_prompt_is_not_a_leak_and_long_words_get_full_weight(spark):
    prompt = random_text(22, "prompt")
    long_words = " ".join(letter * 40 for letter in "abcdefg")
    items = {n: f"{prompt} {random_text(15, n)}" for n in range(300)}
    items[300] = f"{long_words} {random_text(30, 'x')}"
    excerpts = {
        0: items[0],
        1: random_text(15, 1),
        2: replace_words(items[2], [3, 30]),
        300: long_words,
    }
    excerpts |= {-n: prompt for n in range(1, 50)} | {
        7: f"{items[7]} and again {items[7]}"
    }
    texts = {
        n: f"{random_text(3, n + 0.5)} {excerpt} {random_text(3, n + 0.25)}"
        for n, excerpt in excerpts.items()
    }
    tokenized_items = map(str.split, items.values())
    shingle_counts = Counter(
        key for words in tokenized_items for key in zip(words, words[1:], words[2:])
    )
    input_dfs = make_corpus(spark, texts.items()), make_corpus(
        spark, items.items(), ITEM_SCHEMA
    )
    leaks_df = find_leaks(*input_dfs, MatchConfig(portion_bytes=50_000))
    assert bag(leaks_df, "doc_id", "item_id", "similarity") == [
        (
            n,
            n,
            pytest.approx(best_window_similarity(texts[n], items[n], shingle_counts)),
        )
        for n in (0, 1, 2, 7, 300)
    ]
    assert bag(leaks_df.where("doc_id = 7"), "first_word") == [(3,)]


def test_phrase_shared_by_all_items_is_not_indexed():
    phrase, count = random_text(6, "phrase"), 20_000
    items = {
        "item_id": range(count),
        "text": [f"{phrase} {random_text(12, n)}" for n in range(count)],
    }
    hashes = decontamination._shingle_texts(pa.array([phrase]), 3).hashes
    common_shingles = pa.table(
        {"hash": hashes.view("int64"), "holders": [count] * len(hashes)}
    )
    index = decontamination._index(pa.table(items), common_shingles, MatchConfig())
    assert len(index.keys) == 12 * count and set(hashes).isdisjoint(index.keys)


def test_items_are_indexed_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_index = decontamination._index

    def index_on_executor(*args):
        assert os.getpid() != driver_pid
        return original_index(*args)

    monkeypatch.setattr(decontamination, "_index", index_on_executor)
    rows = [(1, random_text(20, 0))]
    assert bag(
        find_leaks(make_corpus(spark, rows), make_corpus(spark, rows, ITEM_SCHEMA))
    ) == [(1, 1, 1, 0, 19)]


def test_empty_tables(spark):
    rows = [(1, random_text(20, 0))]
    assert (
        bag(find_leaks(make_corpus(spark, []), make_corpus(spark, rows, ITEM_SCHEMA)))
        == []
    )
    assert (
        bag(find_leaks(make_corpus(spark, rows), make_corpus(spark, [], ITEM_SCHEMA)))
        == []
    )
