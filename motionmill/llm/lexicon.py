"""A lexicon of abusive words and word stems, learned from labelled texts in any language."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.llm.words import (
    Words,
    limit_arrow_batch_size,
    parent_indices,
    split_batches,
    split_words,
)

FOLDS = 4

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_TOXIC_TEXTS = 3
# Z-score for the Wilson lower bound: the number of standard errors to discount a toxic rate by.
_WILSON_Z = 3.0
# Maps each letter to the digits and symbols that are substituted for it to evade filters.
_LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1", "o": "0", "s": "5$", "t": "7"}


class Lexicon(NamedTuple):
    """Weighted ``terms``: whole words, or stems ending in a hyphen. ``weights`` range from 0 to 1.

    Row ``k`` of the weights is learned with fold ``k`` held out, and row ``FOLDS`` from all texts.
    Training texts are scored with their out-of-fold row to prevent target leakage; otherwise a
    model would overfit to words that appear in its toxic examples by chance.
    """

    terms: list[str]
    weights: np.ndarray

    def weigh(self, words: Words, folds: np.ndarray) -> np.ndarray:
        """Return the maximum term weight for each word, given each text's fold.

        The words must already be normalized with :func:`normalize_words`.
        """
        term_indices = pc.index_in(
            _words_and_stems(words.vocabulary), pa.array(self.terms, pa.string())
        )
        term_indices = (
            term_indices.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
        )
        unique_folds, folds = np.unique(folds, return_inverse=True)
        vocab_weights = np.pad(self.weights[unique_folds], ((0, 0), (0, 1)))[
            :, term_indices
        ].max(axis=1)
        return vocab_weights[np.repeat(folds, np.diff(words.bounds)), words.codes]


def normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lower-case words, decode leetspeak and strip non-letters: ``1d.i0t!`` becomes ``idiot``."""
    normalized = pc.utf8_lower(vocabulary)
    for letter, substitutes in _LEET_SUBSTITUTIONS.items():
        for substitute in substitutes:
            normalized = pc.replace_substring(normalized, substitute, letter)
    return pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "").cast(pa.string())


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn the terms that indicate toxicity from ``text, toxic, fold`` rows.

    A term's weight measures how far the lower confidence bound on the toxic rate of texts
    containing it exceeds the overall toxic rate. The lexicon is sent to every task, so finding more
    than ``max_terms`` terms raises ``ValueError``.
    """
    limit_arrow_batch_size(examples.sparkSession)
    base_rate = min(examples.agg(F.zeroifnull(F.avg("toxic"))).first()[0], 0.99)
    term_counts = examples.mapInArrow(
        _count_terms, "term string, fold long, toxic long, texts long"
    )

    def compute_weight(held_out_fold: int) -> Column:
        text_count = F.when(F.col("fold") != held_out_fold, F.col("texts"))
        toxic_count = F.sum(text_count * F.col("toxic"))
        total = F.sum(text_count)
        excess_rate = (_wilson_lower_bound(toxic_count, total) - base_rate) / (
            1 - base_rate
        )
        return F.greatest(
            F.when(toxic_count >= _MIN_TOXIC_TEXTS, excess_rate), F.lit(0.0)
        )

    term_weights = term_counts.groupBy("term").agg(
        F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights")
    )
    term_rows = sorted(
        term_weights.where(F.array_max("weights") > 0).take(max_terms + 1)
    )
    if len(term_rows) > max_terms:
        raise ValueError(f"Over {max_terms} terms mark toxic texts; raise max_terms")
    weights = np.array([row.weights for row in term_rows], np.float32).reshape(
        -1, FOLDS + 1
    )
    return Lexicon([row.term for row in term_rows], weights.T)


def _wilson_lower_bound(successes: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _WILSON_Z * F.sqrt(
        successes * (total - successes) / total + _WILSON_Z**2 / 4
    )
    return (successes + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)


def _words_and_stems(vocabulary: pa.Array) -> pa.Array:
    """Return all words followed by their stems of each length (null if the word is too short)."""
    lengths = pc.utf8_length(vocabulary)
    parts = [vocabulary]
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
        stems = pc.binary_join_element_wise(prefixes, "-", "")
        parts.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    return pa.concat_arrays(parts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each term, grouped by fold and label."""
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        words = words.respelled(normalize_words(words.vocabulary))
        terms = _words_and_stems(words.vocabulary).dictionary_encode()
        codes = (
            terms.indices.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
        )
        pair_keys = codes[:, words.codes] * np.int64(len(batch)) + parent_indices(
            words.bounds
        )
        term_idx, text_idx = np.divmod(pd.unique(pair_keys[pair_keys >= 0]), len(batch))
        rows = (
            pa.table(batch.select(["fold", "toxic"]))
            .take(text_idx)
            .add_column(0, "term", [term_idx])
        )
        counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        counts = counts.set_column(0, "term", terms.dictionary.take(counts["term"]))
        yield from counts.rename_columns({"count_all": "texts"}).to_batches()
