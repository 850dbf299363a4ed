"""Match the word k-mers (seeds) of all texts to their first occurrences.

A seed starts at every word and is short enough that the allowed edits cannot break every seed of a
passage. Each occurrence is joined only to the first one, so a passage in a million documents yields
a million pairs rather than a quadratic number. In larger corpora, more short seeds have an earlier
occurrence by chance, so two longer seeds are also joined at each minimizer (Roberts et al.,
Bioinformatics 2004).

A seed that is very frequent within a task is matched locally, and only its occurrences in the first
document are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionmill.llm.parcels import (
    PARCEL_SCHEMA,
    group_by_bucket,
    concat_records,
    shuffle_by_bucket,
    serialize_buckets,
    make_records,
    deserialize_records,
)
from motionmill.llm.words import (
    Words,
    limit_arrow_batch_size,
    split_lowercase_words,
    counts_to_offsets,
    parent_indices,
    split_batches,
    concat_ranges,
    mix64,
    hash_windows,
)

_SEED_DTYPE = np.dtype([("key", "u4"), ("doc", "i8"), ("here", "i4"), ("length", "i4")])
MATCH_DTYPE = np.dtype(
    [("doc", "i8"), ("source", "i8"), ("here", "i4"), ("there", "i4"), ("length", "i4")]
)

# Seed records and the bucket id of each.
_BucketedSeeds = tuple[np.ndarray, np.ndarray]

# Number of seeds a task buffers before serializing them; also the target bucket size.
_BUFFER_SIZE = 1 << 20
# Maximum occurrences of one seed sent to a bucket per buffer flush, unless all are in one document.
_FREQUENT_SEED_THRESHOLD = 64


@dataclass(frozen=True)
class PassageConfig:
    """Parameters for defining and seeding repeated passages.

    A passage has at least ``min_words`` words on both sides, of which the fraction ``identity``
    must match without edits. It begins and ends with matching words, and case is ignored. Seeds
    have ``seed_words`` words, and longer seeds start at least once every ``spacing`` words.
    ``gap_cost`` is the chaining penalty per skipped word.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 4
    spacing: int = 12
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if not (0 < self.identity < 1 and min(self.seed_words, self.spacing) > 0):
            raise ValueError(
                "Need 0 < identity < 1, and positive seed_words and spacing"
            )
        if self.least_seeded() < 2 * self.seed_words:
            raise ValueError("Seeds this long would miss passages of min_words")

    def least_equal(self) -> int:
        """Return the minimum number of matching words in a passage."""
        return math.ceil(round(self.identity * self.min_words, 6))

    def least_seeded(self) -> int:
        """Return the minimum number of words covered by intact seeds, wherever the edits fall."""
        return self.min_words - self.seed_words * (self.min_words - self.least_equal())

    def most_edits(self) -> int:
        """Return the maximum number of edits in a passage with one side of minimum length."""
        return math.floor(round(self.min_words / self.identity, 6)) - self.min_words


def find_seed_matches(
    texts: DataFrame, n_words: int, config: PassageConfig
) -> DataFrame:
    """Return parcels of serialized ``MATCH_DTYPE`` records, bucketed by document.

    ``texts`` has ``doc_id`` and ``text``, with about ``n_words`` words in total. If it also has
    ``stretches``, only those word ranges are seeded.
    """
    limit_arrow_batch_size(texts.sparkSession)
    n_buckets = n_words // _BUFFER_SIZE + 8
    seeds = shuffle_by_bucket(
        texts.mapInArrow(partial(_emit_seeds, config, n_buckets), PARCEL_SCHEMA),
        n_buckets,
    )
    return shuffle_by_bucket(
        seeds.mapInArrow(partial(_join_seeds, n_buckets), PARCEL_SCHEMA), n_buckets
    )


def _emit_seeds(
    config: PassageConfig, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialized seeds, plus map-side matches under negative bucket ids."""
    for seeds, buckets in _buffer_seeds(
        _extract_seeds(config, n_buckets, batch) for batch in split_batches(batches)
    ):
        candidates = _frequent_seed_candidates(seeds["key"])
        matches, matched_indices = _match_to_first_occurrences(
            seeds.take(candidates), _FREQUENT_SEED_THRESHOLD
        )
        yield from serialize_buckets(matches, ~_bucket_by_document(matches, n_buckets))
        yield from serialize_buckets(
            *(
                _swap_remove(column, candidates[matched_indices])
                for column in (seeds, buckets)
            )
        )


def _join_seeds(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, parcels in group_by_bucket(batches):
        if bucket < 0:
            yield from (
                pa.record_batch({"bucket": [~bucket], "parcel": [payload]})
                for payload in parcels
            )
            continue
        # Oversized buckets are caused by frequent seeds, so match those incrementally.
        buffered = []
        remaining_capacity = 3 * _BUFFER_SIZE
        for parcel in parcels:
            buffered.append(deserialize_records(parcel, _SEED_DTYPE))
            remaining_capacity -= len(buffered[-1])
            if remaining_capacity < 0:
                matches, matched_indices = _match_to_first_occurrences(
                    seeds := concat_records(buffered), _FREQUENT_SEED_THRESHOLD
                )
                buffered = [_swap_remove(seeds, matched_indices)]
                remaining_capacity = _BUFFER_SIZE
                yield from serialize_buckets(
                    matches, _bucket_by_document(matches, n_buckets)
                )
        matches, _ = _match_to_first_occurrences(concat_records(buffered), 1)
        yield from serialize_buckets(matches, _bucket_by_document(matches, n_buckets))


def _extract_seeds(
    config: PassageConfig, n_buckets: int, batch: pa.RecordBatch
) -> _BucketedSeeds:
    """Return a batch's seeds and their bucket ids.

    The key and the bucket use separate halves of the hash, so both help distinguish seeds.
    """
    words = split_lowercase_words(batch["text"])
    hashes = words.hashes()
    word_rows = parent_indices(words.bounds)
    if "stretches" in batch.column_names:
        seed_types = _stretch_seeds(config, words, batch["stretches"])
    else:
        seed_types = _full_text_seeds(config, words, hashes)
    starts, lengths = zip(*seed_types, strict=True)
    counts = list(map(len, starts))
    salts = mix64(np.arange(len(starts), dtype=np.uint64))
    starts = np.concatenate(starts)
    lengths = np.repeat(lengths, counts)
    keys = hash_windows(hashes, starts, starts + lengths) ^ salts.repeat(counts)
    seed_rows = word_rows[starts]
    locations = batch["doc_id"].to_numpy()[seed_rows], starts - words.bounds[seed_rows]
    return make_records(_SEED_DTYPE, keys, *locations, lengths), _bucket_by_hash(
        keys, n_buckets
    )


def _full_text_seeds(
    config: PassageConfig, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the start offsets and length of each seed type, for texts long enough for a passage.

    In a run of one repeated word, the short seeds after the first few are skipped: they would only
    produce the same match shifted by a word. The longest seeds are enough to cover such a run.
    """
    word_counts = np.diff(words.bounds)
    remaining_words = np.repeat(words.bounds[1:], word_counts) - np.arange(len(hashes))
    remaining_words[np.repeat(word_counts < config.min_words, word_counts)] = 0
    k = config.seed_words
    is_minimizer = _minimizers(hashes, config.spacing)
    run_ids = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    is_inside_run = np.zeros(len(hashes), bool)
    is_inside_run[k : -2 * k] = run_ids[: -3 * k] == run_ids[3 * k :]
    yield np.flatnonzero(~is_inside_run & (remaining_words >= k)), k
    yield np.flatnonzero(
        ~is_inside_run & is_minimizer & (remaining_words >= 2 * k)
    ), 2 * k
    yield np.flatnonzero(
        is_minimizer & (remaining_words >= config.min_words)
    ), config.min_words


def _stretch_seeds(
    config: PassageConfig, words: Words, spans: pa.ListArray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the seeds of all ``spans``, then a second seed type for passage-length spans only."""
    text_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
    starts, stops = (
        text_offsets + endpoints.to_numpy() for endpoints in spans.flatten().flatten()
    )
    for min_length in (0, config.min_words):
        counts = (stops - starts >= min_length) * (
            stops - starts - config.seed_words + 1
        )
        yield concat_ranges(starts, counts), config.seed_words


def _minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the words that start the minimum-hash bigram of some sliding window."""
    bigram_hashes = (3 * hashes + np.roll(hashes, -1)).astype(np.uint32)
    n_windows = max(len(bigram_hashes) - window_size + 1, 0)
    window_mins = reduce(
        np.minimum, (bigram_hashes[i : i + n_windows] for i in range(window_size))
    )
    is_minimizer = np.zeros(len(bigram_hashes), bool)
    for i in range(window_size):
        is_minimizer[i : i + n_windows] |= (
            bigram_hashes[i : i + n_windows] == window_mins
        )
    return is_minimizer


def _buffer_seeds(chunks: Iterable[_BucketedSeeds]) -> Iterator[_BucketedSeeds]:
    """Batch seeds in a reused buffer, since allocating on every flush costs more than copying."""
    seeds = np.empty(_BUFFER_SIZE, _SEED_DTYPE)
    buckets = np.empty(_BUFFER_SIZE, np.int32)
    size = 0
    for new_seeds, new_buckets in chunks:
        while count := min(len(new_seeds), _BUFFER_SIZE - size):
            seeds[size : size + count].view(np.uint8)[:] = new_seeds[:count].view(
                np.uint8
            )
            buckets[size : size + count] = new_buckets[:count]
            new_seeds = new_seeds[count:]
            new_buckets = new_buckets[count:]
            size = (size + count) % _BUFFER_SIZE
            if not size:
                yield seeds, buckets
    if size:
        yield seeds[:size], buckets[:size]


def _frequent_seed_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all frequent seeds in a buffer, with a few false positives."""
    sorted_keys = np.sort(keys)
    is_frequent = np.zeros(1 << 16, bool)
    is_frequent[
        sorted_keys[_FREQUENT_SEED_THRESHOLD:][
            sorted_keys[_FREQUENT_SEED_THRESHOLD:]
            == sorted_keys[:-_FREQUENT_SEED_THRESHOLD]
        ].astype(np.uint16)
    ] = True
    return np.flatnonzero(is_frequent[keys.astype(np.uint16)])


def _swap_remove(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Remove the rows at ``indices`` in place by overwriting them with rows from the end."""
    new_size = len(rows) - len(indices)
    rows[indices[indices < new_size]] = np.delete(
        rows[new_size:], indices[indices >= new_size] - new_size
    )
    return rows[:new_size]


def _match_to_first_occurrences(
    seeds: np.ndarray, count_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match seeds that occur more than ``count_threshold`` times to their first occurrence.

    Returns the matches and the indices of the matched seeds.
    """
    packed_keys = np.sort(
        seeds["key"].astype(np.uint64) << 32 | np.arange(len(seeds), dtype=np.uint64)
    )
    starts = np.flatnonzero(
        np.append(True, (packed_keys[1:] ^ packed_keys[:-1]) >> 32 > 0)
    )
    counts = np.diff(starts, append=len(seeds))
    starts = starts[counts > count_threshold]
    counts = counts[counts > count_threshold]
    indices = packed_keys[concat_ranges(starts, counts)].astype(np.uint32)
    repeated = seeds.take(indices)
    group_starts = counts_to_offsets(counts)[:-1]
    doc_ids = repeated["doc"]
    offsets = repeated["here"]

    source_ids = np.minimum.reduceat(doc_ids, group_starts).repeat(counts)
    is_later_doc = doc_ids > source_ids
    source_offsets = np.minimum.reduceat(
        np.where(is_later_doc, np.iinfo(np.int32).max, offsets), group_starts
    )
    matches = make_records(
        MATCH_DTYPE,
        doc_ids,
        source_ids,
        offsets,
        source_offsets.repeat(counts),
        repeated["length"],
    )
    return matches.compress(is_later_doc), indices[is_later_doc]


def _bucket_by_document(matches: np.ndarray, n_buckets: int) -> np.ndarray:
    return _bucket_by_hash(mix64(matches["doc"].astype(np.uint64)), n_buckets)


def _bucket_by_hash(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)
