"""MinHash signatures and a sequential test that uses them to prune candidate pairs.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Two signatures match at a given
position with probability equal to the Jaccard similarity of their sets. Positions are compared in
batches, and a pair is pruned as soon as its posterior probability of reaching the threshold is
negligible. Most false positives are therefore pruned after one batch.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from motionmill.llm.words import mix64

# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. ``miss`` bounds both the probability that such a pair
    shares no LSH band and the posterior probability that a pruned pair was a near duplicate.
    A signature consists of ``batches`` batches of ``batch_size`` hashes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-6
    batches: int = 8
    batch_size: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss < 1):
            raise ValueError("threshold and miss must lie between 0 and 1")
        if min(self.shingle_words, self.batches, self.batch_size) < 1:
            raise ValueError("shingle_words, batches and batch_size must be positive")
        if not self.band_width:
            raise ValueError(
                "Signatures this short cannot keep the chance of a miss so low"
            )

    @property
    def places(self) -> int:
        """The number of hashes in a signature."""
        return self.batches * self.batch_size

    @property
    def agreement(self) -> float:
        """The probability that a pair at the threshold matches at a given position."""
        return self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY

    @property
    def band_width(self) -> int:
        """The largest (most selective) band width that satisfies ``miss``, or 0 if none does."""
        widths = range(1, self.places + 1)
        valid_widths = (
            w
            for w in widths
            if (1 - self.agreement**w) ** (self.places // w) <= self.miss
        )
        return max(valid_widths, default=0)

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid pruning."""
        hash_counts = range(self.batch_size, self.places + 1, self.batch_size)
        return [bisect_left(self.posterior(count), self.miss) for count in hash_counts]

    def posterior(self, num_hashes: int) -> list[float]:
        """Return P(similarity >= threshold) given 0, 1, ... matches out of ``num_hashes``.

        Under a uniform prior the match rate has a beta distribution, whose upper tail equals the
        lower tail of a binomial distribution with one more trial.
        """
        trials = num_hashes + 1
        log_p = math.log(self.agreement)
        log_q = math.log(1 - self.agreement)
        log_combs = (math.log(math.comb(trials, n)) for n in range(trials))
        log_pmf = (
            log_comb + n * log_p + (trials - n) * log_q
            for n, log_comb in enumerate(log_combs)
        )
        return list(accumulate(map(math.exp, log_pmf)))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of MinHash bytes per non-empty set of hashed shingles starting at ``offsets``."""
    values = shingles.astype(np.uint32) | 1
    multipliers = mix64(np.arange(num_hashes, dtype=np.uint64)).astype(np.uint32) | 1
    min_hashes = np.empty((num_hashes, len(offsets)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(min_hashes, multipliers, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets, out=row
        )
    return mix64(min_hashes.T.astype(np.uint64, order="C")).astype(np.uint8)


def surviving_pairs(signed: Sequence[bytes], rule: SimilarityConfig) -> np.ndarray:
    """Return a symmetric boolean matrix marking the pairs that are not pruned by any batch.

    Each value in ``signed`` must start with a signature.
    """
    signatures = b"".join(value[: rule.places] for value in signed)
    batches = (
        np.frombuffer(signatures, np.uint8)
        .reshape(len(signed), rule.batches, -1)
        .swapaxes(0, 1)
    )
    left, right = np.triu_indices(len(signed), 1)
    match_counts = np.zeros(len(left), np.int64)
    for batch, min_matches in zip(batches, rule.least_agreements, strict=True):
        match_counts += (batch[left] == batch[right]).sum(axis=1)
        keep_mask = match_counts >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
        if not len(left):
            break
    pair_mask = np.zeros((len(signed), len(signed)), bool)
    pair_mask[left, right] = pair_mask[right, left] = True
    return pair_mask
