"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Only word counts are shuffled, after map-side aggregation; all later steps run on the vocabulary.
"""

import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.corpus import read_table
from motionmill.llm.reduced_alphabet import neighbour_keys, own_keys
from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.llm.words import make_text_udf
from motionmill.operators.lookup import Lookup
from motionmill.schema import require_columns
from motionmill.session import get_shuffle_partitions
from motionmill.workspace import new_scratch_path, short_lived, stage, write_table

LATIN_WORD = "[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for selecting words and treating one as a variant of another.

    A word needs at least ``min_length`` code points and ``min_count`` occurrences. Its preferred
    form must occur at least ``dominance`` times as often. ``symbols`` is the size of the reduced
    alphabet: larger values give more keys and fewer false positives, but never change the result.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5
    symbols: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.symbols) < 1
            or self.dominance <= 1
        ):
            raise ValueError(
                "Need positive min_length, min_count and symbols, and dominance > 1"
            )


def extract_word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, with A to Z lowercased.

    Null texts yield no words. Every row counts regardless of its id, and other columns are ignored.
    """
    require_columns(documents, ["doc_id", "text"], "documents")
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return documents.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` per word, given one row per occurrence.

    ``n`` is the word's frequency, and ``n_near`` is its number of neighbours: words that differ by
    one inserted, deleted or substituted code point. ``form`` is the most frequent neighbour, with
    ties broken by code point order, or null if it is not frequent enough. ``root`` is the last word
    in the chain of forms. Null words are ignored.
    """
    require_columns(occurrences, ["word"], "occurrences")
    spark = occurrences.sparkSession
    path = new_scratch_path(occurrences.sparkSession, "variants")
    eligible = occurrences.where(F.length("word") >= config.min_length)
    counts = eligible.groupBy("word").agg(F.count("*").alias("n"))
    with short_lived(spark):
        vocabulary = stage(counts.where(F.col("n") >= config.min_count), "vocabulary")
        neighbours = find_one_edit_pairs(vocabulary, config.symbols).groupBy("word")
        top_neighbour = F.min(
            F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")
        )
        neighbours = neighbours.agg(
            F.count("*").alias("n_near"), top_neighbour.alias("best")
        )
        dominant = F.when(
            F.col("best.near_n") >= config.dominance * F.col("n"), F.col("best")
        )
        forms = vocabulary.join(neighbours, "word", "left").select(
            "word",
            dominant["near"].alias("form"),
            F.coalesce(dominant["near"], "word").alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            dominant["near_n"].alias("form_n"),
        )
        return write_table(_resolve_roots(stage(forms, "forms")), path)


def find_one_edit_pairs(
    vocabulary: DataFrame, alphabet_size: int = VariantConfig.symbols
) -> DataFrame:
    """Return ``word, near, near_n`` for all ordered pairs of words at edit distance 1.

    The words in ``vocabulary`` must be distinct. A word's key count grows with its length, so probe
    keys are shuffled with a numeric id instead of the word itself.
    """
    repartitioned = vocabulary.select("word", "n").repartition(
        get_shuffle_partitions(vocabulary), "word"
    )
    words = stage(
        repartitioned.withColumn("id", F.monotonically_increasing_id()), "words"
    )
    index_key, probe_key = (
        F.explode(
            F.array_distinct(
                make_text_udf(partial(key_fn, alphabet_size), "array<long>")("word")
            )
        )
        for key_fn in (own_keys, neighbour_keys)
    )
    key_index = stage(
        words.select(index_key, "word", "n").toDF("key", "near", "near_n"), "entries"
    )
    candidates = BloomFilteredLookup(key_index, "key").join(
        words.select("id", probe_key.alias("key"))
    )
    pairs = candidates.join(words, "id").where(_is_one_edit())
    return pairs.select("word", "near", "near_n").distinct()


def spelling_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every frequent word of six or more letters with its dominant spelling, if any."""
    return group_variants(
        extract_word_occurrences(read_table(spark, corpus_dir, "documents"))
    )


def _is_one_edit() -> Column:
    """Check whether ``word`` and ``near`` are at edit distance 1.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so very long words are
    instead checked by comparing their suffixes after the first mismatch.
    """
    mismatch_pos = "int(array_position(zip_with(split(word, ''), split(near, ''), (a, b) -> a <=> b), false))"
    word_suffix = f"substring(word, {mismatch_pos} + int(length(word) >= length(near)))"
    near_suffix = f"substring(near, {mismatch_pos} + int(length(near) >= length(word)))"
    short_word_check = F.when(
        F.octet_length("word") <= 1000, F.levenshtein("word", "near", 1) == 1
    )
    return short_word_check.otherwise(
        F.expr(f"word != near AND {word_suffix} = {near_suffix}")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``root`` by pointer jumping, which doubles the distance covered per iteration.

    Frequencies grow geometrically along a chain of forms, so chains are short and acyclic.
    """
    while True:
        parents = forms.where("root != word").selectExpr(
            "word AS root", "root AS further"
        )
        joined = stage(Lookup(parents, ["root"]).join(forms, "left"), "roots")
        forms = joined.withColumn("root", F.coalesce("further", "root")).drop("further")
        if joined.where("further IS NOT NULL").isEmpty():
            return forms
