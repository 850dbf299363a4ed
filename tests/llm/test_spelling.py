"""Test spelling variant grouping against a brute-force comparison of all word pairs."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionmill.llm.reduced_alphabet import neighbour_keys, own_keys
from motionmill.llm.spelling import (
    VariantConfig,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.texts import BLANKS, bag, make_corpus

LETTERS = "abcdé\U0001f600"


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    first_diff = next(
        (n for n, letter in enumerate(shorter) if letter != longer[n]), len(shorter)
    )
    return (
        word != other
        and shorter[first_diff + (len(shorter) == len(longer)) :]
        == longer[first_diff + 1 :]
    )


def reference_groups(counts, neighbours):
    """Return the expected ``group_variants`` rows, given each word's count and neighbours."""
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            form and counts[form],
        )
        for word, form in sorted(forms.items())
    ]


@given(st.text(LETTERS, min_size=2, max_size=12), st.integers(1, 8))
def test_neighbour_keys_cover_all_words_within_one_edit(word, symbols):
    splits = [
        (word[:pos], word[pos + skip :])
        for pos in range(len(word) + 1)
        for skip in (0, 1)
    ]
    variants = [
        head + letter + tail for head, tail in splits for letter in ["", *LETTERS]
    ]
    probe_keys = set(neighbour_keys(symbols, pa.array(["padding", word]))[1].as_py())
    assert all(
        probe_keys.intersection(keys)
        for keys in own_keys(symbols, pa.array(variants)).to_pylist()
    )


@pytest.mark.parametrize("symbols", [1, 4])
def test_dense_vocabulary_matches_all_pairs_reference(spark, no_broadcasts, symbols):
    rng = random.Random(symbols)
    words = {"".join(rng.choices("abÉ", k=rng.randint(5, 8))) for _ in range(900)}
    counts = {word: rng.choice([4, 5, 5, 25, 25, 125, 700]) for word in sorted(words)}
    documents = make_corpus(
        spark, ((1, f"{word} " * count) for word, count in counts.items())
    )
    eligible = [word for word, count in counts.items() if len(word) >= 6 and count >= 5]
    neighbours = {
        word: [other for other in eligible if is_one_edit_apart(word, other)]
        for word in eligible
    }
    expected = reference_groups(counts, neighbours)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert (
        bag(
            group_variants(
                extract_word_occurrences(documents), VariantConfig(symbols=symbols)
            )
        )
        == expected
    )


def test_resolves_roots_for_long_chains_and_very_long_words(spark):
    chain = {"x" * n + "y" * (9 - n): 2**n for n in range(10)}
    long_word = "ab" * 100_000
    counts = chain | {long_word: 2, f"{long_word}c": 1}
    documents = make_corpus(spark, enumerate(Counter(counts).elements()))
    groups = group_variants(
        extract_word_occurrences(documents), VariantConfig(min_count=1, dominance=2)
    )
    expected = dict.fromkeys(chain, "x" * 9) | {
        long_word: long_word,
        f"{long_word}c": long_word,
    }
    assert dict(bag(groups, "word", "root")) == expected


def test_tokenizes_latin_runs_and_lowercases_only_ascii(spark):
    rows = [*enumerate(BLANKS), *[(None, "ÉCOLE's 3×GoĀz")] * 2]
    expected = [(None, word) for word in ("s", "z", "École", "×go") for _ in range(2)]
    assert bag(extract_word_occurrences(make_corpus(spark, rows))) == expected


def test_empty_corpus(spark):
    groups = group_variants(extract_word_occurrences(make_corpus(spark, [])))
    assert (groups.columns, bag(groups)) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        [],
    )
