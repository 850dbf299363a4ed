"""Build candidate chains for alignment from a document's seed matches.

Short seeds often match by chance, but such matches are isolated. The seeds of a duplicated passage
cluster in a *band*: they are close together and on nearly the same diagonal (offset between the
two texts). A band is *solid* if it reaches the minimum seed coverage guaranteed for any passage.

A *mosaic* is a long span of duplicated words that no single source covers. This happens when parts
of a passage were quoted before it first appeared in full, because its seeds then point to the
quotes.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from motionmill.llm.chaining import Match, find_chains, chain_to_alignment
from motionmill.llm.parcels import group_by_bucket, deserialize_records
from motionmill.llm.seeds import MATCH_DTYPE, PassageConfig
from motionmill.llm.words import mix64

CANDIDATES_SCHEMA = "doc_id long, source_doc_id long, chains array<array<array<long>>>, start int, stop int"

_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "chains": pa.list_(pa.list_(pa.list_(pa.int64()))),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)


class _Ranges(NamedTuple):
    """Word ranges for many groups on one axis, with the group ID packed in the upper 32 bits."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, matches: np.ndarray, group_ids: np.ndarray) -> "_Ranges":
        lows = (group_ids << 32) + matches["here"]
        return cls(lows, lows + matches["length"])

    def where(self, selector: np.ndarray) -> "_Ranges":
        return _Ranges(self.lows[selector], self.highs[selector])

    def lengths(self) -> np.ndarray:
        return self.highs - self.lows

    def inside(self, others: "_Ranges") -> np.ndarray:
        """Return a mask of the ranges that are fully contained in one of ``others``."""
        lows, highs = others.where(np.argsort(others.lows))
        max_highs = np.append(-1, np.maximum.accumulate(highs))
        return max_highs[np.searchsorted(lows, self.lows, "right")] >= self.highs

    def merged(self, max_gap: int) -> tuple["_Ranges", np.ndarray, np.ndarray]:
        """Merge ranges that are at most ``max_gap`` apart into runs.

        Return the runs, the run ID of each input range, and the number of words covered per run.
        """
        order = np.argsort(self.lows)
        run_ids = np.empty(len(self.lows), np.int64)
        lows, highs = self.where(order)
        prev_highs = np.append(-(1 << 32), np.maximum.accumulate(highs))[:-1]
        is_run_start = lows > prev_highs + max_gap
        run_ids[order], run_starts = np.cumsum(is_run_start) - 1, np.flatnonzero(
            is_run_start
        )
        coverage = np.add.reduceat(
            np.maximum(highs - np.maximum(lows, prev_highs), 0), run_starts
        )
        return (
            _Ranges(lows[run_starts], np.maximum.reduceat(highs, run_starts)),
            run_ids,
            coverage,
        )


def find_candidates(
    config: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``chains`` per document pair and ``start, stop`` per mosaic from serialized matches."""
    for _, payloads in group_by_bucket(batches):
        matches = np.concatenate(
            [deserialize_records(payload, MATCH_DTYPE) for payload in payloads]
        )
        matches, mosaics = _sift(_merge_adjacent_matches(matches), config)
        yield pa.RecordBatch.from_pylist(
            [*_build_pair_chains(matches, config), *mosaics], _ARROW_SCHEMA
        )


def _diagonal_keys(matches: np.ndarray) -> np.ndarray:
    """Encode each match's document pair and offset as one key that increases with the offset."""
    pair_ids, _ = pd.factorize(
        mix64(matches["doc"].astype("u8")) + matches["source"].astype("u8")
    )
    return (pair_ids << 33) + matches["there"] - matches["here"]


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping matches on the same diagonal."""
    spans, run_ids, _ = _Ranges.of(
        matches, pd.factorize(_diagonal_keys(matches))[0]
    ).merged(0)
    representatives = np.empty(len(spans.lows), np.intp)
    representatives[run_ids] = np.arange(len(matches))
    merged = matches.take(representatives)
    starts = spans.lows.astype(np.int32)
    merged["there"] += starts - merged["here"]
    merged["here"], merged["length"] = starts, spans.lengths()
    return merged


def _sift(matches: np.ndarray, config: PassageConfig) -> tuple[np.ndarray, list[dict]]:
    """Return the matches that are in a solid band or complete a mosaic, and the mosaic rows."""
    diagonals = _diagonal_keys(matches)
    band_ids = np.empty(len(matches), np.int64)
    order = np.argsort(diagonals)
    band_ids[order] = np.cumsum(
        np.diff(diagonals[order], prepend=0) > config.most_edits()
    )
    bands, run_ids, coverage = _Ranges.of(matches, band_ids).merged(config.min_words)
    is_solid = coverage[run_ids] >= config.least_seeded()

    doc_indices, doc_ids = pd.factorize(matches["doc"])
    match_ranges = _Ranges.of(matches, doc_indices)
    solid = _Ranges(
        *((doc_indices << 32) + bounds[run_ids].astype(np.int32) for bounds in bands)
    ).where(is_solid)
    # A run of consecutive matched seeds counts as duplicated even if their sources differ.
    _, run_ids, coverage = match_ranges.merged(1 - config.seed_words)
    duplicated = match_ranges.where(
        is_solid | (coverage[run_ids] >= config.least_seeded())
    )
    spans = duplicated.merged(config.min_words // 2)[0]
    attributed = solid.where(solid.lengths() >= config.min_words).merged(
        config.seed_words
    )[0]
    trimmed_spans = _Ranges(
        spans.lows + config.seed_words, spans.highs - config.seed_words
    )
    is_unattributed = ~spans.inside(solid) & ~trimmed_spans.inside(attributed)
    mosaics = spans.where(is_unattributed & (spans.lengths() >= config.least_equal()))

    bounds = {
        "start": mosaics.lows.astype(np.int32),
        "stop": mosaics.highs.astype(np.int32),
    }
    mosaic_rows = pa.record_batch(
        {"doc_id": doc_ids[mosaics.lows >> 32], **bounds}
    ).to_pylist()
    return (
        matches.compress(
            is_solid | match_ranges.inside(mosaics) & ~match_ranges.inside(solid)
        ),
        mosaic_rows,
    )


def _build_pair_chains(matches: np.ndarray, config: PassageConfig) -> Iterator[dict]:
    """Yield each document pair's chains, skipping those contained in a confirmed passage."""
    matches = matches.take(np.lexsort((matches["source"], matches["doc"])))
    _, doc_starts = np.unique(matches["doc"], return_index=True)
    for start, stop in pairwise([*doc_starts, len(matches)]):
        matches_by_source, doc_id = {}, int(matches["doc"][start])
        for _, source, *match in matches[start:stop].tolist():
            matches_by_source.setdefault(source, []).append(Match(*match))
        candidates = [
            (key, chain)
            for key, group in matches_by_source.items()
            for chain in _non_redundant_chains(group, config)
        ]
        confirmed_spans, chains_by_source = [], {}
        for source, chain in sorted(
            candidates, key=lambda item: -chain_to_alignment(item[1]).lengths()[0]
        ):
            span = chain_to_alignment(chain)
            if not any(
                other.start <= span.start and span.stop <= other.stop
                for other in confirmed_spans
            ):
                chains_by_source.setdefault(source, []).append(chain)
                if span.meets(config.min_words, config.identity):
                    confirmed_spans.append(span)
        for source, chains in chains_by_source.items():
            yield {"doc_id": doc_id, "source_doc_id": source, "chains": chains}


def _non_redundant_chains(
    matches: list[Match], config: PassageConfig
) -> Iterator[list[Match]]:
    """Yield the chains that match at least ``seed_words`` words not covered by a better chain."""
    if len(matches) == 1:
        yield matches
        return
    covered = bytearray(max(match.ends()[0] for match in matches))
    for chain in find_chains(matches, config.gap_cost):
        new_word_count = sum(
            covered.count(0, start, start + length) for start, _, length in chain
        )
        if new_word_count >= config.seed_words:
            for start, _, length in chain:
                covered[start : start + length] = b"\1" * length
            yield chain
