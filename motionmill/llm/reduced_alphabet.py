"""Find words at edit distance 1 using a reduced alphabet (Boytsov, ACM JEA 2011).

Characters are hashed to a few symbols. Words one edit apart remain at most one edit apart in the
reduced alphabet, and a reduced word has few enough neighbours to enumerate, whatever the script.

Many words share a reduced form, increasingly so as the vocabulary grows. A single edit leaves half
of a word unchanged, so each key also includes that half in its original characters, which splits
large buckets without missing a pair. Keys are rolling hashes, so the cost is linear in word length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motionmill.llm.words import counts_to_offsets, parent_indices, mix64, hash_windows

# Any odd number with well-mixed bits works as the base of the rolling hash.
_HASH_BASE = 0xD6E8FEB86659FD93
_FORWARD = np.uint64(_HASH_BASE)
_BACK = np.uint64(pow(_HASH_BASE, -1, 1 << 64))


def own_keys(symbols: int, words: pa.Array) -> pa.Array:
    """Return the two index keys of each word: its reduced form combined with each of its halves."""
    encoded = _EncodedWords(words, symbols)
    keys = mix64(encoded.reduced)[:, None] ^ encoded.halves(0)
    return _to_key_lists(keys, np.arange(len(words) + 1))


def neighbour_keys(symbols: int, words: pa.Array) -> pa.Array:
    """Return keys, with duplicates, for each insertion, substitution and deletion per reduced word."""
    encoded = _EncodedWords(words, symbols)
    offsets = counts_to_offsets(encoded.lengths + 1)
    word_index = parent_indices(offsets)
    edit_pos = np.arange(len(word_index)) - offsets[word_index]
    start = encoded.bounds[word_index]
    length = encoded.lengths[word_index]
    prefix_sums = encoded.sums
    end_sum = encoded.sums[start + length]

    prefix = prefix_sums[start + edit_pos] - prefix_sums[start]
    suffix = end_sum - prefix_sums[start + edit_pos]
    next_suffix = end_sum - prefix_sums[start + np.minimum(edit_pos + 1, length)]
    symbol_terms = encoded.powers[edit_pos, None] * np.arange(
        1, symbols + 1, dtype=np.uint64
    )
    hashes_by_length_delta = {
        1: (prefix + suffix * _FORWARD)[:, None] + symbol_terms,
        0: (prefix + next_suffix)[:, None] + symbol_terms,
        -1: (prefix + next_suffix * _BACK)[:, None],
    }
    keys = []
    for length_delta, reduced_hashes in hashes_by_length_delta.items():
        unchanged_half = (edit_pos < (length + length_delta) // 2).astype(np.intp)
        keys.append(
            mix64(reduced_hashes)
            ^ encoded.halves(length_delta)[word_index, unchanged_half, None]
        )
    keys = np.hstack(keys)
    # There is nothing to substitute or delete after the last character.
    keys[edit_pos == length, symbols:] = keys[edit_pos == length, :1]
    return _to_key_lists(keys, offsets)


class _EncodedWords:
    """The concatenated characters of a batch of words, with prefix ``sums`` of the reduced hash."""

    def __init__(self, words: pa.Array, symbols: int) -> None:
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.letters = mix64(code_points.astype(np.uint64))
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.bounds = counts_to_offsets(self.lengths)
        self.powers = np.cumprod(np.full(self.lengths.max(initial=0) + 1, _FORWARD))
        positions = np.arange(len(code_points)) - np.repeat(
            self.bounds[:-1], self.lengths
        )
        terms = (self.letters % np.uint64(symbols) + np.uint64(1)) * self.powers[
            positions
        ]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self.reduced = np.diff(self.sums[self.bounds])

    def halves(self, length_delta: int) -> np.ndarray:
        """Hash the prefix and suffix halves that a word longer by ``length_delta`` may share."""
        starts = self.bounds[:-1]
        stops = self.bounds[1:]
        target_lengths = self.lengths + length_delta
        prefix_lengths, suffix_lengths = (
            np.clip(half, 0, self.lengths)
            for half in (target_lengths // 2, target_lengths - target_lengths // 2)
        )
        prefix_hashes = hash_windows(self.letters, starts, starts + prefix_lengths)
        return np.column_stack(
            [prefix_hashes, ~hash_windows(self.letters, stops - suffix_lengths, stops)]
        )


def _to_key_lists(keys: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Flatten ``keys`` into one int64 list per row range in ``row_offsets``."""
    list_offsets = pa.array(row_offsets * keys.shape[1], pa.int32())
    return pa.ListArray.from_arrays(list_offsets, keys.ravel().view(np.int64))
