"""Detect benchmark items in documents, including reformatted or lightly edited copies.

A window of exactly the item's length slides over each text one word at a time and is scored by the
exact weighted Jaccard similarity of its shingles to the item's. An inverted index from shingles to
items gives an upper bound on the shared weight, and a window is pruned only if that bound rules out
a match. Shingles common to many items weigh too little to produce a match on their own and are
omitted from the index.

The index is built on the executors and broadcast, so the documents are never shuffled. A large
benchmark is split into portions of bounded size, each requiring one pass over the corpus.
"""

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.corpus import (
    pack_document,
    read_table,
    text_or_empty,
    union_all,
    unpack_document,
)
from motionmill.llm.numbering import block_id_by_hash, with_prefix_sum
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.llm.words import (
    limit_arrow_batch_size,
    counts_to_offsets,
    parent_indices,
    make_text_udf,
    split_batches,
    concat_ranges,
    split_words,
    segment_sums,
    hash_windows,
)
from motionmill.operators.ordering import Ordering
from motionmill.schema import require_columns
from motionmill.workspace import new_scratch_path, stage, write_table

_LEAKS_SCHEMA = "doc_id long, text_key long, item_id long, similarity double, first_word int, last_word int"
# Weight per letter. Weights are integers, and this value is divisible by every integer up to 16.
_LETTER_WEIGHT = 720_720
_PREFILTER_BITS = 24
_WINDOWS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and search parameters for benchmark items.

    Words are compared ignoring case and punctuation. A shingle has ``shingle_words`` words. Its
    weight is its letter count, divided by the number of distinct items that contain it, if any.
    This down-weights sequences of short words and, even more so, prompts shared by many items.

    A window matches if its similarity is at least ``threshold``; there are no false negatives. The
    default corresponds to sharing half the weight. With equal weights, a 15-word item with two
    words changed scores at least 0.37, and two thirds of a long item embedded in other text scores
    0.5. Items are indexed ``portion_bytes`` at a time.
    """

    threshold: float = 1 / 3
    shingle_words: int = 3
    portion_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("Need 0 < threshold <= 1")
        if min(self.shingle_words, self.portion_bytes) < 1:
            raise ValueError("shingle_words and portion_bytes must be positive")


class _Shingles(NamedTuple):
    """Concatenated shingles of several texts, with each one's first and last word index in its text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    first_words: np.ndarray
    last_words: np.ndarray

    def bag(self, start: int, count: int) -> Counter:
        hashes, weights = (array[start : start + count].tolist() for array in self[:2])
        return Counter(zip(hashes, weights, strict=True))

    def discount(self, positions: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Divide the weights at ``positions`` by their item counts in place, and return the counts.

        ``common`` has two rows: the sorted hashes that occur in multiple items, and the number of
        items containing each.
        """
        hashes = self.hashes[positions]
        item_counts = np.ones(len(positions), np.int64)
        indices = np.searchsorted(common[0], hashes)
        is_common = np.searchsorted(common[0], hashes, "right") > indices
        item_counts[is_common] = common[1, indices[is_common]]
        self.weights[positions] = -(-self.weights[positions] // item_counts)
        return item_counts


class _BenchmarkIndex(NamedTuple):
    """Inverted index for one benchmark portion. Item ``holders[i]`` contains shingle ``keys[i]``.

    ``unlisted`` is each item's total weight of shingles omitted from ``keys``.
    """

    ids: list[int | None]
    shingles: _Shingles
    known: np.ndarray
    weights: np.ndarray
    keys: np.ndarray
    holders: np.ndarray
    unlisted: np.ndarray
    common: np.ndarray


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best matching window for each document row and benchmark item.

    The output columns are ``doc_id, item_id, similarity, first_word, last_word``. Words are split
    on whitespace and indexed from 0. Ties go to the earliest window. A text shorter than an item is
    compared as a whole. An item shorter than a shingle would match too many texts by chance, so it
    only matches a text that consists solely of that item. Texts and items with no words, including
    nulls, never match. Each row of either table is processed independently, even if its id is null
    or duplicated. Other columns are ignored.
    """
    return _compute_leaks(documents, benchmark, matching).drop("text_key")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` match, preserving their columns."""
    leaked_keys = _compute_leaks(documents, benchmark, matching).select("text_key")
    return unpack_document(
        BloomFilteredLookup(leaked_keys, "text_key").join(
            pack_document(documents, _text_key()), "anti"
        )
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each matching document and benchmark item, with the position and similarity."""
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(*tables)


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    require_columns(documents, ["doc_id", "text"], "documents")
    require_columns(benchmark, ["item_id", "text"], "benchmark items")
    items = benchmark.select("item_id", text_or_empty().alias("text")).selectExpr(
        "*", "xxhash64(item_id, text) AS draw", "octet_length(text) + 64 AS room"
    )
    items = with_prefix_sum(
        items, Ordering([], "draw", block_id_by_hash(items, "draw")), "room", "at"
    )
    items = items.selectExpr(
        "item_id", "text", f"at div {matching.portion_bytes} AS portion"
    )
    path = new_scratch_path(documents.sparkSession, "indexes")
    indexes = write_table(_build_indexes(items, matching), path, "portion")
    portion_ids = [row.portion for row in indexes.select("portion").collect()]
    if not portion_ids:
        return documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA)

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), _text_key(), "text")
    leak_dfs = []
    for portion_id in portion_ids:
        (pickled,) = (
            indexes.where(F.col("portion") == portion_id).select("pickled").first()
        )
        index = documents.sparkSession.sparkContext.broadcast(pickled)
        leak_dfs.append(
            stage(
                texts.mapInArrow(
                    partial(_search_batches, index, matching), _LEAKS_SCHEMA
                ),
                "leaks",
            )
        )
        index.unpersist()
    return union_all(leak_dfs)


def _build_indexes(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build the ``pickled`` index for each ``portion`` on the executors."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles = _shingle_texts(texts, matching.shingle_words)
        return pa.ListArray.from_arrays(shingles.bounds, shingles.hashes.view(np.int64))

    def build_portion_index(portion: pa.Table, common: pa.Table) -> pa.Table:
        # Pickle plain tuples so that executors do not need this package installed.
        ids, shingles, *rest = _index(portion, common, matching)
        pickled = pickle.dumps((ids, tuple(shingles), *rest))
        return pa.table({"portion": portion["portion"][:1], "pickled": [pickled]})

    items = stage(
        items.withColumn("hashes", make_text_udf(hash_shingles, "array<long>")("text")),
        "items",
    )
    item_hashes = items.selectExpr(
        "portion AS part", "xxhash64(hashes) item", "explode(hashes) hash"
    )
    counts = item_hashes.groupBy("hash").agg(F.count_distinct("item").alias("holders"))
    common = (
        item_hashes.select("part", "hash")
        .distinct()
        .join(counts.where("holders > 1"), "hash")
    )
    cogrouped = items.groupBy("portion").cogroup(common.groupBy("part"))
    return cogrouped.applyInArrow(build_portion_index, "portion long, pickled binary")


def _shingle_texts(texts: pa.Array, width: int) -> _Shingles:
    raw_words = split_words(texts)
    casefolded = pc.replace_substring(pc.utf8_lower(raw_words.vocabulary), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", "")
    words = raw_words.respelled(normalized)
    starts, stops, offsets = words.windows(width, whole_if_short=True)
    has_words = stops > starts
    starts = starts[has_words]
    stops = stops[has_words]
    offsets = counts_to_offsets(has_words)[offsets]
    cum_weights = (
        counts_to_offsets(words.each(pc.utf8_length(normalized))) * _LETTER_WEIGHT
    )
    word_indices = np.flatnonzero(raw_words.each(pc.binary_length(normalized)))
    word_indices -= np.repeat(raw_words.bounds[:-1], np.diff(words.bounds))
    hashes = hash_windows(words.hashes(), starts, stops)
    weights = cum_weights[stops] - cum_weights[starts]
    return _Shingles(
        hashes, weights, offsets, word_indices[starts], word_indices[stops - 1]
    )


def _index(items: pa.Table, common: pa.Table, matching: MatchConfig) -> _BenchmarkIndex:
    shingles = _shingle_texts(items["text"].combine_chunks(), matching.shingle_words)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[shingles.hashes >> 64 - _PREFILTER_BITS] = True
    common = np.stack([common["hash"], common["holders"]]).astype(np.uint64)
    common = np.unique(common, axis=1).copy()
    item_counts = shingles.discount(np.arange(len(shingles.hashes)), common)
    item_idx = parent_indices(shingles.bounds)
    weights = segment_sums(shingles.weights, shingles.bounds)

    # Omit an item's most common shingles while they total under half the weight a match requires.
    order = np.lexsort((-item_counts, item_idx))
    cum_weights = counts_to_offsets(shingles.weights[order])
    item_cum_weights = cum_weights[1:] - cum_weights[shingles.bounds[item_idx]]
    is_indexed = (item_counts[order] == 1) | (
        item_cum_weights >= matching.threshold / 2 * weights[item_idx]
    )
    unindexed_weights = segment_sums(
        shingles.weights[order] * ~is_indexed, shingles.bounds
    )
    postings = np.stack([shingles.hashes[order], item_idx.astype(np.uint64)])[
        :, is_indexed
    ]
    ids, (keys, posting_items) = (
        items["item_id"].to_pylist(),
        np.unique(postings, axis=1).copy(),
    )
    prefilter = np.packbits(prefilter)
    posting_items = posting_items.astype(np.int64)
    return _BenchmarkIndex(
        ids,
        shingles,
        prefilter,
        weights,
        keys,
        posting_items,
        unindexed_weights,
        common,
    )


def _search_batches(
    index: Broadcast, matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids, item_shingles, prefilter, *rest = pickle.loads(index.value)
    items = _BenchmarkIndex(
        ids, _Shingles(*item_shingles), np.unpackbits(prefilter), *rest
    )
    item_sizes = np.diff(items.shingles.bounds)
    for batch in split_batches(batches):
        shingles = _shingle_texts(batch["text"], matching.shingle_words)
        passes_prefilter = items.known[shingles.hashes >> 64 - _PREFILTER_BITS]
        shingles.discount(np.flatnonzero(passes_prefilter), items.common)
        text_indices = parent_indices(shingles.bounds)
        best_matches = {}
        for chunk_start in range(0, len(text_indices), _WINDOWS_PER_CHUNK):
            candidates = _candidate_windows(
                shingles, text_indices, chunk_start, items, matching
            )
            for upper_bound, start, size, item_idx in candidates:
                key = text_indices[start], item_idx
                if key in best_matches and (upper_bound, -start) < best_matches[key]:
                    continue
                item_bag = items.shingles.bag(
                    items.shingles.bounds[item_idx], item_sizes[item_idx]
                )
                match = _similarity(shingles.bag(start, size), item_bag), -start, size
                if match[0] >= matching.threshold:
                    best_matches[key] = max(best_matches.get(key, match), match)
        if best_matches:
            yield _build_leak_batch(batch, shingles, items, best_matches)


def _candidate_windows(
    shingles: _Shingles,
    text_indices: np.ndarray,
    chunk_start: int,
    items: _BenchmarkIndex,
    matching: MatchConfig,
) -> Iterator[tuple[float, int, int, int]]:
    """Return the windows that start in one chunk and could reach the similarity threshold.

    Each is ``(upper_bound, start, size, item_idx)``, in descending order of the similarity bound.
    """
    item_sizes = np.diff(items.shingles.bounds)
    hits = chunk_start + _find_shingle_hits(
        shingles.hashes[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + item_sizes.max(initial=0)
        ],
        items,
    )
    item_idx, position = np.divmod(hits, 1 << 32)
    size = item_sizes[item_idx]
    cum_hit_weights = counts_to_offsets(shingles.weights[position])
    lookahead_weight = (
        cum_hit_weights[np.searchsorted(hits, hits + size)] - cum_hit_weights[:-1]
    )
    can_match = (lookahead_weight + items.unlisted[item_idx]) / items.weights[
        item_idx
    ] >= matching.threshold

    # Expand each hit into the windows in which it is the first hit for its item.
    text_start = shingles.bounds[text_indices[position]]
    text_end = shingles.bounds[text_indices[position] + 1]
    gap = np.minimum(size, np.diff(hits, prepend=-1))
    low = np.maximum(position - gap + 1, np.maximum(text_start, chunk_start))
    high = np.minimum(
        np.clip(text_end - size, text_start, position) + 1,
        chunk_start + _WINDOWS_PER_CHUNK,
    )
    counts = can_match * np.maximum(high - low, 0)
    hit_idx = parent_indices(counts_to_offsets(counts))
    starts = concat_ranges(low, counts)
    item_idx = item_idx[hit_idx]
    stops = np.minimum(starts + size[hit_idx], text_end[hit_idx])

    indexed_weight = (
        cum_hit_weights[np.searchsorted(hits, (item_idx << 32) + stops)]
        - cum_hit_weights[hit_idx]
    )
    max_overlap = indexed_weight + items.unlisted[item_idx]
    max_overlap = np.minimum(max_overlap, items.weights[item_idx])
    cum_weights = counts_to_offsets(shingles.weights)
    upper_bound = max_overlap / (
        cum_weights[stops] - cum_weights[starts] + items.weights[item_idx] - max_overlap
    )
    order = np.argsort(-upper_bound, kind="stable")[
        : np.count_nonzero(upper_bound >= matching.threshold)
    ]
    columns = upper_bound, starts, stops - starts, item_idx
    return zip(*(column[order].tolist() for column in columns), strict=True)


def _find_shingle_hits(hashes: np.ndarray, items: _BenchmarkIndex) -> np.ndarray:
    """Look up ``hashes`` in the index and return sorted hits, as ``item_idx << 32 | position``."""
    positions = np.flatnonzero(items.known[hashes >> 64 - _PREFILTER_BITS])
    starts = np.searchsorted(items.keys, hashes[positions])
    counts = np.searchsorted(items.keys, hashes[positions], "right") - starts
    return np.sort(
        items.holders[concat_ranges(starts, counts)] << 32
        | np.repeat(positions, counts)
    )


def _similarity(window_bag: Counter, item_bag: Counter) -> float:
    intersection_weight, union_weight = (
        sum(weight * count for (_, weight), count in bag.items())
        for bag in (window_bag & item_bag, window_bag | item_bag)
    )
    return intersection_weight / union_weight


def _build_leak_batch(
    batch: pa.RecordBatch,
    shingles: _Shingles,
    items: _BenchmarkIndex,
    best_matches: dict,
) -> pa.RecordBatch:
    rows, item_indices = map(np.array, zip(*best_matches, strict=True))
    similarities, negated_starts, sizes = map(
        np.array, zip(*best_matches.values(), strict=True)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "text_key": batch["text_key"].take(rows),
            "item_id": pa.array(
                [items.ids[item_idx] for item_idx in item_indices], pa.int64()
            ),
            "similarity": similarities,
            "first_word": shingles.first_words[-negated_starts].astype(np.int32),
            "last_word": shingles.last_words[sizes - negated_starts - 1].astype(
                np.int32
            ),
        }
    )
