"""Vectorized tokenization and word n-gram hashing for batches of texts, for use on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class WordWindows(NamedTuple):
    """Ranges of word indices. Text ``i`` has the windows at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into ``vocabulary``.

    Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``. String operations are applied to the
    vocabulary, so they run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def each(self, entry_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word."""
        return entry_values.to_numpy(zero_copy_only=False)[self.codes]

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Replace the vocabulary element-wise and drop words that become empty."""
        is_nonempty = self.each(pc.binary_length(vocabulary)) > 0
        return Words(
            vocabulary,
            self.codes[is_nonempty],
            counts_to_offsets(is_nonempty)[self.bounds],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[
            self.codes
        ]

    def windows(self, width: int, whole_if_short: bool = False) -> WordWindows:
        """Return all sliding windows of ``width`` words.

        A shorter text has no windows, or is a single window if ``whole_if_short`` is set.
        """
        counts = np.maximum(np.diff(self.bounds) - width + 1, int(whole_if_short))
        starts = concat_ranges(self.bounds[:-1], counts)
        stops = np.minimum(starts + width, np.repeat(self.bounds[1:], counts))
        return WordWindows(starts, stops, counts_to_offsets(counts))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    words = encode(pc.ascii_split_whitespace(texts.fill_null("")))
    return words.respelled(words.vocabulary)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase the words."""
    words = split_words(texts)
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def encode(word_lists: pa.ListArray) -> Words:
    """Dictionary-encode lists of words, with one list per text."""
    encoded = word_lists.flatten().dictionary_encode()
    offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each range of word hashes, in O(1) per range."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_GOLDEN, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ values >> 30) * np.uint64(_MIX_1)
    values = (values ^ values >> 27) * np.uint64(_MIX_2)
    return values ^ values >> 31


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per text."""
    return np.diff(counts_to_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about 1 MiB of ``text`` to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, chunk_starts = np.unique(
            counts_to_offsets(sizes)[:-1] // _CHUNK_BYTES, return_index=True
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:stop]
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few chunks, unless the session already sets a limit.

    Spark's default suits short rows. With texts, it would buffer tens of megabytes multiple times.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * _CHUNK_BYTES)


def make_text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``kernel`` on each chunk from :func:`split_batches`.

    The first column must be the text. Any further columns are passed to ``kernel`` as well.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        names = ["text", *map(str, range(1, len(columns)))]
        chunks = split_batches([pa.record_batch(list(columns), names=names)])
        return pa.concat_arrays([kernel(*chunk.columns) for chunk in chunks])

    return apply
