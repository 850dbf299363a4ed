"""Test the Jaccard similarity join and its building blocks against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from motionmill.llm.chosen_path import SearchConfig
from motionmill.llm.components import connected_components
from motionmill.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    similarity_classes,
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


def brute_force_classes(texts):
    """Return ``(doc_id, class_id, n_links)`` for each document in ``texts``."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    classes, link_counts = {doc_id: {doc_id} for doc_id in shingle_sets}, Counter()
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if 5 * overlap >= 4 * (len(left_set) + len(right_set) - overlap):
            link_counts.update((left_id, right_id))
            if right_id not in classes[left_id]:
                merged = classes[left_id] | classes[right_id]
                classes |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(classes[doc_id]), link_counts[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def test_study_corpus_matches_reference(spark, study, given_texts):
    expected = brute_force_classes(given_texts)
    assert len({class_id for _, class_id, _ in expected}) < len(
        set(given_texts.values())
    )
    assert bag(jaccard_join(spark, study)) == expected


def test_edge_case_rows_and_pairs_at_threshold(spark, no_broadcasts):
    base_words = random_text(54, "base").split()
    long_text = random_text(150_000, "long")
    texts = [
        *BLANKS,
        *(" ".join(base_words[:count]) for count in (54, 44, 35)),
        *("two words", "Two  WORDS\n", "two other words"),
        *(
            long_text,
            replace_words(long_text, range(0, 150_000, 100)),
            long_text[:500_000] + random_text(70_000, "tail"),
        ),
    ]
    texts_by_id = {2**40 - i: text for i, text in enumerate(texts)}
    invalid_id_rows = [
        (None, "two words"),
        (-1, "two words"),
        (-1, "one id, two texts"),
    ]
    result_df = similarity_classes(
        make_corpus(spark, [*texts_by_id.items(), *invalid_id_rows, (2**40, None)])
    )
    expected = brute_force_classes(texts_by_id)
    assert [n_links for _, _, n_links in reversed(expected)] == [
        2,
        2,
        2,
        1,
        1,
        0,
        1,
        1,
        0,
        1,
        1,
        0,
    ]
    extra_rows = [expected[-1], *((doc_id, doc_id, 0) for doc_id, _ in invalid_id_rows)]
    assert bag(result_df) == sort_rows(expected + extra_rows)


@pytest.fixture(scope="module")
def crowd():
    """Return duplicates, partly linked near-duplicates, and texts that share only a long footer."""
    rng = random.Random(0)
    base_text = random_text(200, "crowd")
    footer = random_text(100, "footer")
    near_duplicates = [
        replace_words(base_text, rng.sample(range(200), n % 5), n) for n in range(150)
    ]
    return dict(
        enumerate(
            [*near_duplicates, *(f"{random_text(30, n)} {footer}" for n in range(150))]
        )
    )


def test_splits_oversized_buckets_without_losing_links(spark, crowd):
    result_df = similarity_classes(
        make_corpus(spark, crowd.items()), search=SearchConfig(bucket_rows=24)
    )
    assert bag(result_df) == brute_force_classes(crowd)


def test_keeps_one_row_per_class(spark, crowd):
    rows = [*crowd.items(), (0, crowd[0]), (None, crowd[0])]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, rows), search=SearchConfig(bucket_rows=100)
    )
    representatives = {(class_id,) for _, class_id, _ in brute_force_classes(crowd)}
    assert bag(deduplicated_df, "doc_id") == sort_rows([*representatives, (None,)])
    assert_extra_columns_preserved(deduplicated_df)


def test_meets_target_recall_for_pairs_exactly_at_threshold(spark):
    tokenized_texts = (random_text(54, seed).split() for seed in range(1000))
    rows = enumerate(
        " ".join(words[:count]) for words in tokenized_texts for count in (54, 44)
    )
    result_df = similarity_classes(make_corpus(spark, rows))
    assert (
        result_df.where("n_links = 1 AND class_id = doc_id - doc_id % 2").count()
        >= 0.995 * 2000
    )


def test_deeper_searches_need_more_repetitions():
    config = SearchConfig()
    assert config.recall_after([3] * 8) >= config.recall > config.recall_after([12] * 8)
    assert config.recall_after([12] * 30) >= config.recall


def test_empty_corpus(spark):
    assert bag(similarity_classes(make_corpus(spark, []))) == []


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(40)),
        *((999, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(40)] + [
        (node, 100) for node in (*range(100, 140), 999)
    ]
    assert (
        bag(connected_components(spark.createDataFrame(edges, "a long, b long")))
        == expected
    )
