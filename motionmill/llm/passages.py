"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Identical texts are deduplicated: each later copy is reported as one whole-document passage.
2. All word k-mers are joined to their first occurrences (:mod:`.seeds`).
3. The seed matches of each document pair are chained (:mod:`.candidates`).
4. Earlier quotes of parts of a passage would prevent its copies from matching each other, so steps
   2 and 3 run again on only the spans that are composed from multiple sources.
5. The words along each chain are fetched and aligned (:mod:`.chaining`).
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.candidates import CANDIDATES_SCHEMA, find_candidates
from motionmill.llm.chaining import Alignment, Match, align, may_align
from motionmill.llm.corpus import (
    join_by_doc_id,
    unambiguous_texts,
    read_table,
    union_all,
    unpack_document,
)
from motionmill.llm.seeds import PassageConfig, find_seed_matches
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.llm.spans import collect_cut_spans, merge_spans, remove_cut_spans
from motionmill.llm.words import split_lowercase_words, make_text_udf
from motionmill.session import get_shuffle_partitions
from motionmill.workspace import new_scratch_path, short_lived, stage, write_table

_PAIR_KEYS = ("doc_id", "source_doc_id")
_WORD_BYTES = 4
# Typical size of a word plus its space. Only used to size the seed buckets.
_TEXT_BYTES_PER_WORD = 5
_PAIRS_PER_TASK = 20_000
# The first pass fetches only a small margin of words around a pair's chains. The rare pair whose
# alignment comes within ``_CLEARANCE`` words of a truncated edge is retried with the full text.
_CLEARANCE, _WHOLE_TEXT = 64, 1 << 27


def find_passages(
    documents: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id, source_doc_id, start, stop, source_start, source_stop, edits`` per passage.

    The source is the document with the smaller id; repeats within one document are ignored. If
    several earlier documents contain a passage, at least one is reported. Words are split on
    whitespace and indexed from 0, and ``stop`` is exclusive. Null and short texts have no passages.
    See :mod:`motionmill.llm.corpus` for the handling of null or duplicate ids and extra columns.
    """
    spark = documents.sparkSession
    path = new_scratch_path(documents.sparkSession, "passages")
    with short_lived(spark):
        texts, duplicates, n_bytes = _split_exact_duplicates(
            unambiguous_texts(documents), config
        )
        pairs = _find_candidate_pairs(texts, n_bytes // _TEXT_BYTES_PER_WORD, config)
        word_hashes = stage(_hash_paired_documents(pairs, texts), "words")
        passage_dfs = [duplicates]
        for margin in (2 * config.min_words + _CLEARANCE, _WHOLE_TEXT):
            aligned = stage(
                _align_pairs(pairs, word_hashes, margin, config), "alignments"
            )
            passage_dfs.append(aligned.select(*_PAIR_KEYS, F.inline("passages")))
            pairs = aligned.where("passages IS NULL").drop("passages")
            if pairs.isEmpty():
                break
        return write_table(union_all(passage_dfs).distinct(), path)


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from ``text`` and add ``n_passages`` and ``n_words_removed``.

    Overlapping passages count as one. Every row is returned, even if its text becomes empty, and
    texts without passages are unchanged.
    """
    spans_by_doc = merge_spans(passages).groupBy("doc_id")
    cuts = spans_by_doc.agg(
        collect_cut_spans(),
        F.expr("count(*) count"),
        F.expr("sum(stop - start) removed"),
    )
    words_with_whitespace = F.regexp_extract_all(
        "document.text", F.lit(r"\s*+\S++\s*+"), 0
    )
    joined = join_by_doc_id(documents, cuts)
    joined = joined.withColumn(
        "words", F.when(F.isnotnull("cuts"), words_with_whitespace)
    )
    text = F.coalesce(F.array_join(remove_cut_spans("words"), ""), "document.text")
    counts = {
        "n_passages": F.zeroifnull("count"),
        "n_words_removed": F.zeroifnull("removed"),
    }
    return unpack_document(joined, {"text": text, **counts})


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each text the passages of 50 or more words that occur in an earlier document."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return remove_passages(documents, find_passages(documents))


def _split_exact_duplicates(
    texts: DataFrame, config: PassageConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return the deduplicated texts, the later copies as passages, and the input size in bytes."""
    digests = texts.selectExpr(
        "doc_id", "unhex(md5(text)) AS digest", "octet_length(text) AS size"
    )
    digests = stage(digests, "digests")
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_doc_id"), F.max("doc_id")
    )
    originals = stage(
        originals.where("source_doc_id < `max(doc_id)`").drop("max(doc_id)"),
        "originals",
    )
    duplicates = (
        digests.join(originals, "digest")
        .where("source_doc_id < doc_id")
        .select(*_PAIR_KEYS)
    )
    duplicates = BloomFilteredLookup(stage(duplicates, "copies"), "doc_id")
    word_counts = duplicates.join(texts).select(
        *_PAIR_KEYS, F.regexp_count("text", F.lit(r"\S+")).alias("stop")
    )
    full_span_exprs = (
        "0 AS start",
        "stop",
        "0 AS source_start",
        "stop AS source_stop",
        "0 AS edits",
    )
    long_duplicates = stage(word_counts, "lengths").where(
        F.col("stop") >= config.min_words
    )
    n_bytes = digests.selectExpr("coalesce(sum(size), 0)").first()[0]
    return (
        duplicates.join(texts, "anti"),
        long_duplicates.selectExpr(*_PAIR_KEYS, *full_span_exprs),
        n_bytes,
    )


def _find_candidate_pairs(
    texts: DataFrame, n_words: int, config: PassageConfig
) -> DataFrame:
    """Find ``chains`` per document pair, first in all texts and then in multi-source spans."""

    def search(input_texts: DataFrame, estimated_words: int) -> DataFrame:
        matches = find_seed_matches(input_texts, estimated_words, config)
        return stage(
            matches.mapInArrow(partial(find_candidates, config), CANDIDATES_SCHEMA),
            "chains",
        )

    candidates = search(texts, n_words)
    multi_source_spans = candidates.where("start IS NOT NULL")
    if n_span_words := multi_source_spans.selectExpr("sum(stop - start)").first()[0]:
        spans_by_doc = multi_source_spans.groupBy("doc_id").agg(
            collect_cut_spans().alias("stretches")
        )
        texts_with_spans = BloomFilteredLookup(
            stage(spans_by_doc, "mosaics"), "doc_id"
        ).join(texts)
        candidates = candidates.union(search(texts_with_spans, 2 * n_span_words))
    return candidates.where("source_doc_id IS NOT NULL").select(*_PAIR_KEYS, "chains")


def _hash_paired_documents(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of every document that appears in a pair."""

    def hash_words(batch: pa.Array) -> pa.Array:
        words = split_lowercase_words(batch)
        hashes = words.hashes().astype(np.uint32)
        return pa.array(
            [hashes[start:stop].tobytes() for start, stop in pairwise(words.bounds)]
        )

    paired_ids = pairs.select(
        F.explode(F.array(*_PAIR_KEYS)).alias("doc_id")
    ).distinct()
    texts = BloomFilteredLookup(stage(paired_ids, "involved"), "doc_id").join(
        texts, "semi"
    )
    return texts.select(
        "doc_id", make_text_udf(hash_words, "binary")("text").alias("words")
    )


def _align_pairs(
    pairs: DataFrame, word_hashes: DataFrame, margin: int, config: PassageConfig
) -> DataFrame:
    """Add each pair's ``passages``, or null if ``margin`` words around its chains are too few."""

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: int' for name in Alignment._fields)}>>"
    )
    def align_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        result_type = pa.list_(pa.struct(dict.fromkeys(Alignment._fields, pa.int32())))
        return pa.array([_align_chains(config, *row) for row in rows], result_type)

    n_partitions = max(get_shuffle_partitions(pairs), pairs.count() // _PAIRS_PER_TASK)
    for side, (key, name) in enumerate(
        zip(_PAIR_KEYS, ("ours", "theirs"), strict=True)
    ):
        start_sql = f"array_min(transform(flatten(chains), match -> match[{side}]))"
        stop_sql = (
            f"array_max(transform(flatten(chains), match -> match[{side}] + match[2]))"
        )
        bound_exprs = (
            f"greatest({start_sql} - {margin}, 0) AS start",
            f"{stop_sql} + {margin} AS stop",
        )
        excerpt_sql = f"substring(words, {_WORD_BYTES} * start + 1, {_WORD_BYTES} * (stop - start))"
        joined = pairs.selectExpr("*", *bound_exprs).join(
            word_hashes.toDF(key, "words"), key
        )
        pairs = joined.selectExpr(
            *pairs.columns, f"struct(start, stop, {excerpt_sql} AS words) AS {name}"
        )
    # Repartition to avoid skew: a heavily copied source is cheap to join but expensive to align.
    repartitioned = pairs.repartition(n_partitions, *_PAIR_KEYS)
    return repartitioned.select(
        *_PAIR_KEYS, "chains", align_batch("chains", "ours", "theirs").alias("passages")
    )


def _align_chains(
    config: PassageConfig, pair_chains: list, *excerpts: dict
) -> list[Alignment] | None:
    """Align a pair's chains, best first, skipping those already covered by a passage."""
    doc_words, source_words = (
        np.frombuffer(excerpt["words"], np.uint32) for excerpt in excerpts
    )
    doc_offset, source_offset = (excerpt["start"] for excerpt in excerpts)
    passages = []
    covered = np.zeros(len(doc_words), bool)
    thresholds = config.min_words, config.identity
    for matches in pair_chains:
        chain = [
            Match(doc_pos - doc_offset, source_pos - source_offset, length)
            for doc_pos, source_pos, length in matches
        ]
        is_covered = covered[chain[0].here : chain[-1].ends()[0]].all()
        if is_covered or not may_align(doc_words, source_words, chain, *thresholds):
            continue
        for alignment in align(
            doc_words, source_words, chain, *thresholds, config.most_edits()
        ):
            passage = Alignment(
                *np.add(
                    alignment, (doc_offset, doc_offset, source_offset, source_offset, 0)
                ).tolist()
            )
            if any(map(_is_near_truncated_edge, excerpts, (passage[:2], passage[2:4]))):
                return None
            if passage.meets(*thresholds):
                covered[alignment.start : alignment.stop] = True
                passages.append(passage)
    return list(dict.fromkeys(passages))


def _is_near_truncated_edge(excerpt: dict, span: tuple[int, int]) -> bool:
    """Return whether a word span is close to an edge where the excerpt truncates the text."""
    is_full_length = len(excerpt["words"]) == _WORD_BYTES * (
        excerpt["stop"] - excerpt["start"]
    )
    is_near_start = excerpt["start"] > 0 and span[0] - excerpt["start"] < _CLEARANCE
    return is_near_start or (is_full_length and excerpt["stop"] - span[1] < _CLEARANCE)
