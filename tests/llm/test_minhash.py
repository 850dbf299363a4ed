"""Test BayesLSH pruning against its error bounds, and components against an all-pairs reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from motionmill.llm.bayes_lsh import (
    SimilarityConfig,
    compute_signatures,
    surviving_pairs,
)
from motionmill.llm.minhash import drop_duplicates, duplicate_components, minhash_dedup
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    replace_words,
    sort_rows,
    random_text,
)

RULE = SimilarityConfig(0.85, 3)


def reference_components(texts):
    """Compute the expected ``duplicate_components`` rows from exact pairwise Jaccard similarity."""
    shingle_sets, inverted_index, component_ids = {}, defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        offsets = range(max(len(words) - 2, bool(words)))
        shingle_sets[doc_id] = shingles = {tuple(words[i : i + 3]) for i in offsets}
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        matched_components = {
            component_ids[other_id]
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= 85 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        }
        component_ids[doc_id] = min_id = min(matched_components, default=doc_id)
        if len(matched_components) > 1:
            component_ids = {
                key: min_id if label in matched_components else label
                for key, label in component_ids.items()
            }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (key, len(shingle_sets[key]), label, key == label)
        for key, label in component_ids.items()
    ]


def make_signature_pairs(n_shared, n_unique, count=400):
    """Return signatures for set pairs with ``n_shared`` common elements and ``n_unique`` more each."""
    values = np.random.default_rng(n_shared).integers(
        0, 2**64, (count, n_shared + 2 * n_unique), np.uint64
    )
    sets = np.stack([values[:, : n_shared + n_unique], values[:, n_unique:]], axis=1)
    offsets = np.arange(2 * count) * (n_shared + n_unique)
    return compute_signatures(sets.ravel(), offsets, RULE.places).reshape(count, 2, -1)


def test_posterior_assumes_uniform_prior():
    rates = np.linspace(0, 1, 400_001)
    for n_matches in (20, 27, 32):
        density = rates**n_matches * (1 - rates) ** (32 - n_matches)
        expected = density[rates >= RULE.agreement].sum() / density.sum()
        assert RULE.posterior(32)[n_matches] == pytest.approx(expected, rel=1e-3)


def test_pair_at_threshold_is_rarely_pruned():
    probabilities = np.ones(1)
    for min_matches in RULE.least_agreements:
        for _ in range(RULE.batch_size):
            probabilities = np.convolve(
                probabilities, [1 - RULE.agreement, RULE.agreement]
            )
        probabilities[:min_matches] = 0
    assert 1 - probabilities.sum() < 20 * RULE.miss


@pytest.mark.parametrize(
    ("common", "own", "survives"), [(34, 3, True), (340, 30, True), (50, 25, False)]
)
def test_signature_matches_behave_like_independent_trials(common, own, survives):
    pairs = make_signature_pairs(common, own)
    similarity = common / (common + 2 * own)
    match_rates = (pairs[:, 0] == pairs[:, 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / RULE.places, rel=0.25
    )
    assert {surviving_pairs(list(map(bytes, pair)), RULE)[0, 1] for pair in pairs} == {
        survives
    }


def test_rejects_signatures_too_short_for_target_recall():
    with pytest.raises(ValueError, match="chance of a miss"):
        SimilarityConfig(batches=1, batch_size=4)


def test_study_corpus_matches_reference(spark, study, given_texts):
    expected = reference_components(given_texts)
    assert not all(is_kept for *_, is_kept in expected)
    assert bag(minhash_dedup(spark, study)) == expected


def test_dense_clusters_chains_and_pairs_at_threshold(spark, no_broadcasts):
    rng = random.Random(0)
    base_text = random_text(150, "base")
    passage = random_text(80, "passage")
    texts = [
        replace_words(base_text, rng.sample(range(150), 7 - n % 8), n)
        for n in range(200)
    ]
    texts += [f"{passage} {random_text(n % 30, n)}" for n in range(150)]
    texts += [
        " ".join(random_text(400, "drift").split()[i : i + 100])
        for i in range(0, 300, 6)
    ]
    texts += [random_text(count, "edge") for count in (102, 87)] + [
        random_text(n, "under") for n in (102, 86)
    ]
    texts = dict(enumerate(texts))
    expected = reference_components(texts)
    assert [is_kept for *_, is_kept in expected[-4:]] == [True, False, True, True]
    assert (
        bag(
            duplicate_components(make_corpus(spark, texts.items()), RULE, block_rows=16)
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = random_text(200_000, "long")
    texts = [
        *BLANKS,
        *BLANKS,
        "One",
        "one",
        "a b",
        "A\tb",
        "É",
        "é",
        "ha " * 9,
        "ha ha ha",
    ]
    texts = dict(
        enumerate([*texts, long_text, replace_words(long_text, [7])], start=-3)
    )
    invalid_id_rows = [(None, "one"), (50, "one"), (50, "a b")]
    documents_df = make_corpus(
        spark, [*texts.items(), (3, "One"), (4, "one"), *invalid_id_rows]
    )
    expected = [*reference_components(texts), (3, 1, 3, True), (4, 1, 3, False)]
    expected += [(doc_id, None, doc_id, True) for doc_id, _ in invalid_id_rows]
    assert bag(duplicate_components(documents_df, RULE)) == sort_rows(expected)


def test_drop_duplicates_keeps_one_row_with_all_columns(spark):
    text = random_text(100, 0)
    deduplicated_df = drop_duplicates(
        make_corpus(
            spark, [(1, text), (1, text), (2, replace_words(text, [0])), (3, None)]
        )
    )
    assert bag(deduplicated_df, "doc_id") == [(1,), (3,)]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_corpus(spark):
    assert bag(duplicate_components(make_corpus(spark, []))) == []
