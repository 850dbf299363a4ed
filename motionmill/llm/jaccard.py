"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

Exact duplicates are collapsed first. The chosen-path search then clusters the distinct texts into
candidate groups, shuffling only their sketches. Finally, the full shingle sets are compared within
each group, so every link is verified exactly.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm import tiles
from motionmill.llm.chosen_path import SearchConfig, candidate_edges, sketch_sets
from motionmill.llm.components import connected_components
from motionmill.llm.corpus import (
    unambiguous_texts,
    pack_document,
    read_table,
    unpack_document,
    drop_duplicate_rows,
)
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.llm.words import (
    split_lowercase_words,
    counts_to_offsets,
    parent_indices,
    make_text_udf,
    hash_windows,
)
from motionmill.operators.lookup import Lookup
from motionmill.workspace import new_scratch_path, short_lived, stage, write_table

_MATRIX_CELLS = 4 << 20


def similarity_classes(
    documents: DataFrame, shingle_words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row.

    Two documents are linked if their sets of lower-case shingles have a Jaccard similarity of at
    least ``search.threshold``. ``n_links`` counts the linked documents, including exact duplicates.
    A class is a connected component of the link graph, identified by its smallest id.

    A text with fewer than ``shingle_words`` words is a single shingle, so all null, empty and blank
    texts are duplicates of each other. A row with a null or ambiguous id (see :mod:`.corpus`) has
    its own id as its class and no links. Repeated rows are not linked to themselves.
    """
    # By the triangle inequality, two sets within half the Jaccard radius of a pivot must be linked.
    linked = _linked_documents(
        documents, shingle_words, search, (1 + search.threshold) / 2
    )
    return linked.join(documents.select("doc_id"), "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Keep one row per class from :func:`similarity_classes`, choosing the smallest ``doc_id``."""
    # Link counts are not needed here, so sets linked to a pivot need not be compared to each other.
    linked = _linked_documents(documents, shingle_words, search, search.threshold)
    rows = linked.join(pack_document(drop_duplicate_rows(documents), "doc_id"), "left")
    return unpack_document(rows.where("class_id IS NULL OR class_id = doc_id"))


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and threshold 0.8."""
    return similarity_classes(read_table(spark, corpus_dir, "documents"))


def _linked_documents(
    documents: DataFrame, width: int, search: SearchConfig, core_threshold: float
) -> Lookup:
    """Return a ``doc_id, class_id, n_links`` lookup of the documents with at least one link."""
    if width < 1:
        raise ValueError("A shingle has at least one word")
    path = new_scratch_path(documents.sparkSession, "classes")
    with short_lived(documents.sparkSession):
        texts = unambiguous_texts(documents)
        signature_udf = make_text_udf(
            partial(_signatures, width), "digest binary, sketch binary"
        )
        signatures = texts.withColumn("signature", signature_udf("text")).select(
            "doc_id", "signature.*"
        )
        signatures = stage(signatures, "signed")
        distinct = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        distinct = stage(distinct, "distinct")

        groups = connected_components(
            candidate_edges(distinct.select("id", "sketch"), search)
        )
        candidates = groups.join(distinct, "id").selectExpr(
            "id", "component AS group", "copies"
        )
        links = _verify_candidates(texts, candidates, width, search, core_threshold)

        classes = connected_components(links.selectExpr("id AS a", "root AS b"))
        link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        digest_classes = distinct.join(link_counts.join(classes, "id"), "id", "left")
        digest_classes = digest_classes.where(
            "copies > 1 OR component IS NOT NULL"
        ).select(
            "digest",
            F.coalesce("component", "id").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        members = Lookup(stage(digest_classes, "found"), ["digest"]).join(
            signatures.select("doc_id", "digest")
        )
        linked = write_table(members.drop("digest"), path)
    return BloomFilteredLookup(linked, "doc_id")


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    width: int,
    search: SearchConfig,
    core_threshold: float,
) -> DataFrame:
    shingle_udf = make_text_udf(partial(_shingle_sets, width), "binary")
    members = BloomFilteredLookup(stage(candidates, "candidates"), "id").join(
        texts.toDF("id", "text")
    )
    members = stage(
        members.withColumn("payload", shingle_udf("text")).drop("text"), "shingles"
    )
    members = tiles.with_group_size(
        members, search.bucket_rows, F.octet_length("payload")
    )
    oversized = stage(members.where("crowded"), "crowded")
    oversized = (
        None
        if oversized.isEmpty()
        else tiles.with_core_flag(oversized, _pairwise_jaccard, core_threshold)
    )
    links = tiles.link_similar_members(
        members.where("NOT crowded"), oversized, _pairwise_jaccard, search.threshold
    )
    return stage(links, "links")


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_lowercase_words(texts)
    starts, stops, offsets = words.windows(width, whole_if_short=True)
    return hash_windows(words.hashes(), starts, stops), offsets


def _signatures(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = _hash_shingles(width, texts)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets)
    ]
    sketches = sketch_sets(shingles, offsets)
    return pa.StructArray.from_arrays([digests, sketches], ["digest", "sketch"])


def _shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = _hash_shingles(width, texts)
    sorted_rows = (np.sort(shingles[start:stop]) for start, stop in pairwise(offsets))
    return pa.array(
        [row[np.append(True, row[1:] != row[:-1])].tobytes() for row in sorted_rows]
    )


def _pairwise_jaccard(sets: Sequence[bytes]) -> np.ndarray:
    """Compute all-pairs Jaccard similarity by multiplying the set-shingle matrix in chunks.

    The matrix only has columns for shingles that occur in more than one set.
    """
    sizes = np.array([len(shingles) // 8 for shingles in sets])
    shingles = np.frombuffer(b"".join(sets), np.uint64)
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    column_offsets = counts_to_offsets(counts > 1)
    rows = parent_indices(counts_to_offsets(sizes))[is_shared]
    columns = column_offsets[codes[is_shared]]
    intersections = np.zeros((len(sets), len(sets)))
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, column_offsets[-1], chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        chunk = np.zeros(
            (len(sets), min(chunk_size, column_offsets[-1] - start)), np.float32
        )
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += chunk @ chunk.T
    return intersections / (sizes[:, None] + sizes - intersections)
