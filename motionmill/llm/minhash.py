"""Remove near duplicates using banded MinHash LSH with sequential Bayesian verification.

1. Texts with identical shingle sets are deduplicated.
2. Sets whose signatures match in a band share that band's bucket and become candidate pairs.
3. Candidates are pruned in batches (:mod:`.bayes_lsh`). Up to here, only signatures are shuffled.
4. The shingle sets of the surviving pairs are fetched, once each, and those pairs are verified.

Pairs are only materialized inside tasks, in the bounded tiles of :mod:`.tiles`. In a large bucket
or group, members that are linked to a central pivot need not be compared with each other.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm import tiles
from motionmill.llm.bayes_lsh import (
    SimilarityConfig,
    compute_signatures,
    surviving_pairs,
)
from motionmill.llm.components import connected_components
from motionmill.llm.corpus import (
    join_by_doc_id,
    unambiguous_texts,
    read_table,
    unpack_document,
    drop_duplicate_rows,
)
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.llm.words import (
    counts_to_offsets,
    make_text_udf,
    concat_ranges,
    split_words,
    segment_sums,
    hash_windows,
)
from motionmill.operators.lookup import Lookup
from motionmill.workspace import new_scratch_path, short_lived, stage, write_table

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, signature binary"


def duplicate_components(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, kept`` for every row.

    Words are split on whitespace, with ASCII letters lowercased. A text shorter than a shingle
    counts as one shingle. A null or blank text has no shingles and matches nothing. Each connected
    component of the similarity graph is identified by its smallest id, which is the document that
    is kept. A row that its id does not identify (see :mod:`.corpus`) is kept as a singleton, with
    null ``n_shingles``. ``block_rows`` sets the tile size and never causes a match to be missed.
    """
    spark = documents.sparkSession
    path = new_scratch_path(documents.sparkSession, "components")
    with short_lived(spark):
        texts = unambiguous_texts(documents)
        signatures = texts.withColumn(
            "signed",
            make_text_udf(partial(_compute_minhash, rule), _SIGNATURE_SCHEMA)("text"),
        )
        signatures = stage(signatures.select("doc_id", "signed.*"), "signed")
        unique_sets = signatures.where("n_shingles > 0").groupBy("digest")
        unique_sets = unique_sets.agg(
            F.min("doc_id").alias("id"), F.first("signature").alias("signature")
        )
        unique_sets = stage(unique_sets, "sets")

        candidates = stage(_bucket_members(unique_sets, rule), "candidates")
        survivors = connected_components(
            _build_edges(candidates, partial(surviving_pairs, rule=rule), block_rows)
        )
        members = stage(_with_shingles(survivors, candidates, texts, rule), "shingles")
        components = connected_components(
            _build_edges(members, partial(_verify_pairs, rule), block_rows)
        )

        labels = unique_sets.join(components, "id", "left").selectExpr(
            "digest", "nvl(component, id) AS name"
        )
        labeled = signatures.join(stage(labels, "names"), "digest", "left")
        rows = documents.select("doc_id").join(labeled, "doc_id", "left")
        component_expr = "coalesce(name, doc_id)"
        columns = (
            "n_shingles",
            f"{component_expr} AS component_id",
            f"doc_id <=> {component_expr} AS kept",
        )
        return write_table(rows.selectExpr("doc_id", *columns), path)


def drop_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document kept by :func:`duplicate_components`."""
    duplicate_ids = (
        duplicate_components(documents, rule)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return unpack_document(
        join_by_doc_id(drop_duplicate_rows(documents), duplicate_ids, "anti")
    )


def minhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near duplicates at a Jaccard threshold of 0.85 on three-word shingles."""
    return duplicate_components(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(0.85, 3)
    )


def _bucket_members(unique_sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``group, company, id, payload`` for the members of LSH buckets with multiple sets.

    ``company`` is the bucket size. Similar sets collide in most bands, so buckets with identical
    members are deduplicated.
    """
    width = rule.band_width
    starts = F.explode(
        F.sequence(F.lit(1), F.lit(rule.places - width + 1), F.lit(width))
    )
    bucket = F.xxhash64("start", F.substring("signature", F.col("start"), width))
    bands = unique_sets.withColumn("start", starts).select(
        bucket.alias("group"), "id", "signature"
    )
    buckets = bands.groupBy("group").agg(
        F.count("*").alias("company"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    by_members = buckets.where("company > 1").groupBy("company", "members")
    unique_buckets = stage(
        by_members.agg(F.min("group").alias("group")).drop("members"), "buckets"
    )
    return (
        BloomFilteredLookup(unique_buckets, "group")
        .join(bands)
        .withColumnRenamed("signature", "payload")
    )


def _with_shingles(
    survivors: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return survivors as members of their components, with signature + shingle set as payload."""
    summaries = candidates.groupBy("id").agg(
        F.sum("company").alias("company"), F.first("payload").alias("signature")
    )
    survivor_lookup = BloomFilteredLookup(
        stage(survivors.join(summaries, "id"), "survivors"), "id"
    )
    shingles = make_text_udf(partial(_serialize_shingle_sets, rule), "binary")("text")
    payload = F.concat("signature", shingles).alias("payload")
    survivor_texts = survivor_lookup.join(texts.toDF("id", "text"))
    return survivor_texts.select(
        F.col("component").alias("group"), "company", "id", payload
    )


def _build_edges(
    members: DataFrame, similarity_fn: tiles.SimilarityFn, block_rows: int
) -> DataFrame:
    """Return edges ``a, b`` with the same connectivity as the similar pairs in each ``group``.

    The pivot of an oversized (``crowded``) group is the member with the highest ``company`` (total
    bucket size), which tends to be near the group's center.
    """
    members = members.withColumn("copies", F.lit(1))
    members = tiles.with_group_size(members, block_rows, F.octet_length("payload"))
    oversized = stage(members.where("crowded").drop("pivot"), "crowded")
    if oversized.isEmpty():
        oversized = None
    else:
        pivot = F.max_by("id", F.struct("company", "id")).alias("pivot")
        pivots = Lookup(
            stage(oversized.groupBy("group").agg(pivot), "centres"), ["group"]
        )
        oversized = tiles.with_core_flag(
            pivots.join(oversized), similarity_fn, closeness=1
        )
    edges = tiles.link_similar_members(
        members.where("NOT crowded"), oversized, similarity_fn, threshold=1
    )
    return edges.selectExpr("id AS a", "root AS b")


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    hashes = words._replace(vocabulary=pc.ascii_lower(words.vocabulary)).hashes()
    starts, stops, offsets = words.windows(width, whole_if_short=True)
    has_words = stops > starts
    shingles = hash_windows(hashes, starts[has_words], stops[has_words])
    text_ranges = pairwise(counts_to_offsets(has_words)[offsets])
    sorted_shingles = (np.sort(shingles[start:stop]) for start, stop in text_ranges)
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
        for row in sorted_shingles
    ]


def _compute_minhash(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = _shingle_sets(texts, rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = iter(
        compute_signatures(
            np.concatenate(sets), counts_to_offsets(sizes)[:-1][sizes > 0], rule.places
        )
    )
    columns = {
        "n_shingles": sizes,
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets)),
        "signature": pa.array(
            next(signatures).tobytes() if size else b"" for size in sizes
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _serialize_shingle_sets(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    return pa.array(
        shingles.tobytes() for shingles in _shingle_sets(texts, rule.shingle_words)
    )


def _verify_pairs(rule: SimilarityConfig, payloads: Sequence[bytes]) -> np.ndarray:
    """Verify surviving pairs by exact Jaccard similarity, skipping pairs already connected."""
    candidate_pairs = np.triu(surviving_pairs(payloads, rule))
    sets = [np.frombuffer(payload[rule.places :], np.uint64) for payload in payloads]
    sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = counts_to_offsets(sizes)
    last_seen_row = np.full(len(unique_shingles), -1)
    adjacency = np.zeros_like(candidate_pairs)
    labels = np.arange(len(sets))
    for row in np.flatnonzero(candidate_pairs.any(axis=1)):
        others = np.flatnonzero(candidate_pairs[row] & (labels != labels[row]))
        if len(others):
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[codes[concat_ranges(offsets[others], sizes[others])]]
                == row
            )
            n_shared = segment_sums(is_shared, counts_to_offsets(sizes[others]))
            others = others[
                n_shared / (sizes[row] + sizes[others] - n_shared) >= rule.threshold
            ]
            adjacency[row, others] = adjacency[others, row] = True
            labels[np.isin(labels, labels[others])] = labels[row]
    return adjacency
