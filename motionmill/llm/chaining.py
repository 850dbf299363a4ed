"""Match chaining and word-level alignment between a target (later) and a source (earlier) text.

Chaining uses the sweep-line algorithm of Abouelhoda and Ohlebusch (JDA 2005) with a linear gap
cost. Gaps are aligned with the bit-vector algorithm of Myers (JACM 1999), and ends are extended
with the greedy X-drop algorithm of Zhang, Schwartz, Wagner and Miller (JCB 2000).
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

_Words = Sequence[int]

# Longer gaps are aligned in chunks, which bounds memory but may slightly overcount edits.
_CHUNK_WORDS = 4096


class Match(NamedTuple):
    """A match of ``length`` words, starting at ``here`` in the target, ``there`` in the source."""

    here: int
    there: int
    length: int

    def ends(self) -> tuple[int, int]:
        """Return the exclusive end positions in the target and the source."""
        return self.here + self.length, self.there + self.length


class Alignment(NamedTuple):
    """Two word ranges and the number of substitutions, insertions and deletions between them."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    def lengths(self) -> tuple[int, int]:
        """Return the word counts of the target and source ranges."""
        return self.stop - self.start, self.source_stop - self.source_start

    def meets(self, min_words: int, min_identity: float) -> bool:
        """Check that both ranges have ``min_words`` and the identity reaches ``min_identity``."""
        shorter, longer = sorted(self.lengths())
        return shorter >= min_words and (longer - self.edits) / longer >= min_identity


class _MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries over an array whose entries only increase."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def greatest(self, index: int) -> tuple:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def find_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Partition ``matches`` into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its number of matched words minus ``gap_cost`` per word skipped in either
    text. The gap cost separates into one term per match, so the best predecessor is a prefix
    maximum over the matches already swept, and the total running time is O(n log n).
    """
    matches = sorted(matches)
    source_ends = sorted({match.ends()[1] for match in matches})
    tree = _MaxFenwickTree(len(source_ends), (-np.inf, None))
    pending = []
    scores, predecessors = [], []
    for index, match in enumerate(matches):
        while pending and pending[0][0] <= match.here:
            target_end, source_end, prev_index = heapq.heappop(pending)
            priority = scores[prev_index] + gap_cost * (target_end + source_end)
            tree.raise_to(bisect_right(source_ends, source_end), (priority, prev_index))
        gain, prev_index = tree.greatest(bisect_right(source_ends, match.there))
        gain -= gap_cost * (match.here + match.there)
        scores.append(match.length + max(gain, 0))
        predecessors.append(prev_index if gain > 0 else None)
        heapq.heappush(pending, (*match.ends(), index))

    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def chain_to_alignment(chain: Sequence[Match]) -> Alignment:
    """Convert a chain to an alignment, counting all words between its matches as edits."""
    gaps = (
        max(right.here - left.here, right.there - left.there) - left.length
        for left, right in pairwise(chain)
    )
    stop, source_stop = chain[-1].ends()
    return Alignment(chain[0].here, stop, chain[0].there, source_stop, sum(gaps))


def may_align(
    target: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> bool:
    """Cheaply check whether the words around a short chain share a long enough subsequence."""
    span = chain_to_alignment(chain)
    margin = round(min_words / min_identity) - min(span.lengths())
    if margin <= 0:
        return True
    target_window = target[max(span.start - margin, 0) : span.stop + margin]
    source_window = source[
        max(span.source_start - margin, 0) : span.source_stop + margin
    ]
    # An edit breaks at most two bigrams, so counting shared bigrams is an even cheaper prefilter.
    target_bigrams, source_bigrams = (
        (3 * words[:-1] + words[1:]).tolist()
        for words in (target_window, source_window)
    )
    if (
        sum(map(set(target_bigrams).__contains__, source_bigrams)) + 2
        <= (2 * min_identity - 1) * min_words
    ):
        return False
    *_, lcs_bits = _lcs_bit_vectors(target_window.tolist(), source_window.tolist())
    return lcs_bits.bit_count() / min_words >= min_identity


def align(
    target: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
    x_drop: int,
) -> Iterator[Alignment]:
    """Align two texts along a chain and extend both ends to maximize the score.

    The chain is repeatedly split at the gap with the most edits while its identity is below
    ``min_identity``, so longer chains can bridge longer gaps. Extension beyond the chain tolerates
    ``x_drop`` consecutive edits. Extensions that satisfy ``min_words`` and ``min_identity`` are
    always preferred. They are ranked with half the edit penalty so that heavily edited ends are
    included.
    """
    match_edits = [
        np.count_nonzero(
            target[target_pos : target_pos + length]
            != source[source_pos : source_pos + length]
        )
        for target_pos, source_pos, length in chain
    ]
    target, source = memoryview(target), memoryview(source)
    gap_edits = [
        _edit_distance(
            target[left.ends()[0] : right.here], source[left.ends()[1] : right.there]
        )
        for left, right in pairwise(chain)
    ]
    forward = (target, source)
    backward = (target[::-1], source[::-1])
    penalty = 1 / (1 - min_identity)

    def score_alignment(candidate: Alignment) -> tuple[bool, float]:
        return (
            candidate.meets(min_words, min_identity),
            min(candidate.lengths()) - penalty / 2 * candidate.edits,
        )

    segments, aligned_stop = [(0, len(chain) - 1)], 0
    while segments:
        first, last = segments.pop()
        (start, source_start, _), (stop, source_stop) = chain[first], chain[last].ends()
        if stop <= aligned_stop:
            continue
        edits = sum(match_edits[first : last + 1] + gap_edits[first:last])
        max_gap_edits = max(gap_edits[first:last], default=0)
        core = Alignment(start, stop, source_start, source_stop, edits)
        if max_gap_edits and not core.meets(0, min_identity):
            split = gap_edits.index(max_gap_edits, first)
            segments += [(split + 1, last), (first, split)]
            continue
        backward_starts = len(target) - start, len(source) - source_start
        is_passage = core.meets(min_words, min_identity)
        left_extensions, right_extensions = (
            (
                [(0, 0, 0)]
                if is_passage and not _extension_may_improve(*args)
                else _find_extensions(*args)
            )
            for args in (
                (*backward, *backward_starts, penalty, x_drop),
                (*forward, stop, source_stop, penalty, x_drop),
            )
        )
        candidates = (
            Alignment(
                start - left[0],
                stop + right[0],
                source_start - left[1],
                source_stop + right[1],
                int(edits) + left[2] + right[2],
            )
            for left, right in product(left_extensions, right_extensions)
        )
        best = max(candidates, key=score_alignment)
        if best.meets(min_words, min_identity):
            aligned_stop = best.stop
        yield best


def _wavefronts(
    target: _Words, source: _Words, target_start: int, source_start: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest ``target`` position on each diagonal for 0, 1, 2, ... edits.

    The caller can prune a diagonal by deleting it from the yielded dict.
    """
    wavefront = {source_start - target_start: target_start}
    target_len = len(target)
    source_len = len(source)
    while wavefront:
        for diagonal, pos in wavefront.items():
            limit = (
                source_len - diagonal
                if source_len - diagonal < target_len
                else target_len
            )
            while pos < limit and target[pos] == source[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        prev_wavefront, wavefront = wavefront, {}
        for diagonal, pos in prev_wavefront.items():
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if (
                    wavefront.get(next_diagonal, -1) < next_pos <= target_len
                    and next_pos + next_diagonal <= source_len
                ):
                    wavefront[next_diagonal] = next_pos


def _position_bitmasks(words: _Words) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks = {}
    for pos, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << pos
    return masks


def _lcs_bit_vectors(target: _Words, source: _Words) -> Iterator[int]:
    """For each ``source`` prefix, yield a bitmask of ``target`` positions where the LCS grows."""
    masks, unmatched = _position_bitmasks(target), -1
    for word in source:
        hits = unmatched & masks.get(word, 0)
        unmatched = (unmatched + hits) | (unmatched - hits)
        yield ~unmatched


def _extension_may_improve(
    target: _Words,
    source: _Words,
    target_start: int,
    source_start: int,
    penalty: float,
    x_drop: int,
) -> bool:
    """Check whether :func:`_find_extensions` could gain more words than half the edit penalties.

    Most passages are followed by unrelated text, which an LCS upper bound rules out cheaply.
    """
    lookahead = math.ceil((penalty + 2) * x_drop) + 1
    windows = (
        target[target_start : target_start + lookahead],
        source[source_start : source_start + lookahead],
    )
    for length, lcs_bits in enumerate(_lcs_bit_vectors(*windows), start=1):
        max_edits = math.floor(round(2 * length / penalty, 6))
        if (lcs_bits & (1 << length + max_edits) - 1).bit_count() >= length - max_edits:
            return True
        if length - penalty * (length - lcs_bits.bit_count()) < -(x_drop + 1) * penalty:
            break
    return False


def _edit_distance(target: _Words, source: _Words) -> int:
    """Compute the edit distance, storing each DP column as bit vectors of +1 and -1 deltas."""
    if min(len(target), len(source)) == 0:
        return max(len(target), len(source))
    if len(target) > _CHUNK_WORDS:
        target_mid = len(target) // 2
        source_mid = len(source) // 2
        return _edit_distance(
            target[:target_mid], source[:source_mid]
        ) + _edit_distance(target[target_mid:], source[source_mid:])
    masks = _position_bitmasks(target)
    column_mask = (1 << len(target)) - 1
    vert_pos, vert_neg = column_mask, 0
    for word in source:
        match_mask = masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = diag_zero & horiz_pos & column_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def _find_extensions(
    target: _Words,
    source: _Words,
    target_start: int,
    source_start: int,
    penalty: float,
    x_drop: int,
) -> list[tuple[int, int, int]]:
    """Return ``(target words, source words, edits)`` for extensions that end on a matching word.

    Extensions with fewer edits than the best-scoring one (words gained minus penalties) are
    dropped. A path is pruned once it falls more than ``x_drop`` penalties below the best score,
    which keeps the number of active paths small.
    """
    extensions, best_score = [(0, 0, 0)], 0.0
    for edits, wavefront in enumerate(
        _wavefronts(target, source, target_start, source_start)
    ):
        cost = round(penalty * edits, 6)
        new_extensions = []
        has_new_best = False
        for diagonal, pos in list(wavefront.items()):
            gains = pos - target_start, pos + diagonal - source_start
            score = min(gains) - cost
            if score < best_score - x_drop * penalty:
                del wavefront[diagonal]
            elif all(gains) and target[pos - 1] == source[pos + diagonal - 1]:
                new_extensions.append((*gains, edits))
                if score >= best_score:
                    best_score, has_new_best = score, True
        if has_new_best:
            extensions.clear()
        extensions += new_extensions
    return extensions
