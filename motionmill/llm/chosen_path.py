"""Candidate generation for the chosen-path join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is reduced to a sketch of ``SKETCH_TOKENS`` MinHash tokens. Two sets agree on a token with
probability equal to their Jaccard similarity. A *run* starts with all sets in one bucket. Each
bucket samples ``1 / threshold`` sketch positions on average and is split by the token at each one.
A similar pair therefore shares about one bucket at every depth, while other pairs are separated at
a geometric rate. A bucket is compared by brute force once it is small, or so dense that further
splitting would not help.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionmill.llm import tiles
from motionmill.llm.corpus import union_all
from motionmill.llm.words import counts_to_offsets, parent_indices, concat_ranges, mix64
from motionmill.operators.lookup import Lookup
from motionmill.workspace import stage

SKETCH_TOKENS = 128

# A set's child buckets do not depend on other rows, so this many splits can share one shuffle.
_SPLITS_PER_STEP = 3


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the candidate search.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; more similar
    pairs have higher recall. ``bucket_rows`` is the largest bucket compared without being split.
    """

    threshold: float = 0.8
    recall: float = 0.995
    bucket_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_rows > 1
        ):
            raise ValueError(
                "Need 0.2 <= threshold <= 1, 0 < recall < 1 and bucket_rows > 1"
            )

    def least_agreement(self) -> float:
        """Return the minimum fraction of matching tokens for a candidate pair.

        This cutoff uses a tenth of the false-negative budget.
        """
        return (
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 10)
            / SKETCH_TOKENS
        )

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        match_rates = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        min_samples, extra_prob = divmod(1 / self.threshold, 1)
        miss_probs = [np.zeros(SKETCH_TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            branch_miss = 1 - match_rates * (1 - miss_probs[-1])
            miss_probs.append(
                branch_miss**min_samples * (1 - extra_prob + extra_prob * branch_miss)
            )
        hit_probs = 1 - np.prod([miss_probs[depth] for depth in depths], axis=0)
        return float(
            np.sum(
                self._agreements() * hit_probs * (match_rates >= self.least_agreement())
            )
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial distribution of matching token counts for a pair at the threshold."""
        p_match = self.threshold
        counts = range(SKETCH_TOKENS + 1)
        probs = (
            p_match**count * (1 - p_match) ** (SKETCH_TOKENS - count)
            for count in counts
        )
        return np.array(
            [math.comb(SKETCH_TOKENS, count) * prob for count, prob in enumerate(probs)]
        )


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a MinHash sketch (two bytes per token) of each non-empty set of hashed elements."""
    elements = (elements >> 32).astype(np.uint32)
    factors = mix64(np.arange(SKETCH_TOKENS, dtype=np.uint64)).astype(np.uint32) | 1
    min_hashes = np.stack(
        [np.minimum.reduceat(elements * factor, offsets[:-1]) for factor in factors]
    )
    return [
        row.tobytes() for row in mix64(min_hashes.T.astype(np.uint64)).astype(np.uint16)
    ]


def candidate_edges(sketches: DataFrame, config: SearchConfig) -> DataFrame:
    """Return edges ``(a, b)`` connecting likely similar rows of a staged ``id, sketch`` table.

    Runs are batched so that they share shuffles. Deeper runs miss more pairs, and depth depends
    on the data, so batches are added until the target recall is guaranteed.
    """
    link_dfs, depths = [], []
    while config.recall_after(depths) < config.recall:
        planned_depths = [max([2 * _SPLITS_PER_STEP, *depths])]
        while config.recall_after(depths + planned_depths) < config.recall:
            planned_depths.append(planned_depths[0])
        batch_links, depth = _run(
            sketches, range(len(depths), len(depths) + len(planned_depths)), config
        )
        link_dfs += batch_links
        depths += [depth] * len(planned_depths)
    return union_all(link_dfs).selectExpr("id AS a", "root AS b")


def _run(
    sketches: DataFrame, run_ids: range, config: SearchConfig
) -> tuple[list[DataFrame], int]:
    """Execute a batch of runs and return the links found and the maximum bucket depth."""

    @F.arrow_udf("array<long>")
    def split_buckets(payloads: pa.Array, buckets: pa.Array) -> pa.Array:
        return _child_buckets(
            _decode_sketches(payloads.to_pylist()), buckets, config.threshold
        )

    payloads = sketches.selectExpr("id", "1L AS copies", "sketch AS payload")
    root_buckets = F.array(
        *(F.xxhash64(F.lit(config.seed), F.lit(run_id)) for run_id in run_ids)
    )
    frontier = payloads.withColumn("buckets", root_buckets)
    link_dfs = []
    cutoff = config.least_agreement()
    while True:
        assignments = frontier.select(
            "id", F.explode_outer(split_buckets("payload", "buckets")).alias("group")
        )
        members = tiles.with_group_size(
            stage(assignments, "buckets"), config.bucket_rows, F.lit(0)
        )
        members = stage(members.join(payloads, "id"), "members")
        small = members.where("NOT crowded")
        oversized = members.where("crowded")
        dense = sparse = None
        if not oversized.isEmpty():
            oversized = tiles.with_core_flag(oversized, _sketch_similarities, cutoff)
            density = oversized.groupBy("group").agg(
                F.expr("avg(int(core)) >= 0.5").alias("dense")
            )
            oversized = Lookup(stage(density, "density"), ["group"]).join(oversized)
            dense = oversized.where("dense")
            sparse = oversized.where("NOT dense")
        link_dfs.append(
            tiles.link_similar_members(small, dense, _sketch_similarities, cutoff)
        )
        if sparse is None or sparse.isEmpty():
            return link_dfs, len(link_dfs) * _SPLITS_PER_STEP
        frontier = sparse.withColumn("buckets", F.array("group"))


def _child_buckets(
    tokens: np.ndarray, buckets: pa.ListArray, threshold: float
) -> pa.ListArray:
    """Return each set's buckets after one step of splits. The bucket id seeds the sampling."""
    rows = parent_indices(counts_to_offsets(buckets.value_lengths().to_numpy()))
    bucket_ids = buckets.flatten().to_numpy().view(np.uint64)
    for _ in range(_SPLITS_PER_STEP):
        counts = (1 / threshold + mix64(~bucket_ids) / 2.0**64).astype(np.int64)
        sample_indices = concat_ranges(np.zeros_like(counts), counts).astype(np.uint64)
        rows = np.repeat(rows, counts)
        samples = mix64(np.repeat(bucket_ids, counts) + sample_indices)
        bucket_ids = mix64(samples ^ tokens[rows, samples % SKETCH_TOKENS])
    offsets = counts_to_offsets(np.bincount(rows, minlength=len(tokens)))
    return pa.ListArray.from_arrays(offsets, bucket_ids.view(np.int64))


def _decode_sketches(sketches: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, SKETCH_TOKENS)


def _sketch_similarities(sketches: Sequence[bytes]) -> np.ndarray:
    tokens = _decode_sketches(sketches)
    chunks = (
        tokens[start : start + 32, None] == tokens
        for start in range(0, len(tokens), 32)
    )
    return (
        np.concatenate([chunk.sum(axis=2, dtype=np.uint8) for chunk in chunks])
        / SKETCH_TOKENS
    )
