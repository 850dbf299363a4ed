"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones, and a code forum has more symbols than a newspaper. Each
metric is therefore sketched per language and source, and a document fails if it is an outlier in
its own group. The thresholds are Tukey fences, based on the interquartile range (IQR) rather than a
fixed percentile, so a clean group loses no documents.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm import quantiles
from motionmill.llm.corpus import (
    null_safe_key,
    pack_document,
    read_table,
    unpack_document,
)
from motionmill.llm.words import (
    coverage_mask,
    encode,
    parent_indices,
    make_text_udf,
    split_words,
    segment_sums,
    hash_windows,
)
from motionmill.operators.lookup import Lookup
from motionmill.schema import require_columns
from motionmill.workspace import stage

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_nonletters",
)

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) AS found
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows WHERE found > 1)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

_REPEAT_WINDOW = 8
# Sketches are rolled up at three levels: language and source (0), language (1) and corpus (2).
_WHOLE_CORPUS = 2


class Rule(NamedTuple):
    """A ratio of two ``COUNT_COLUMNS`` that fails if unusually high or, when two-sided, low.

    Many ratios are zero for most documents, so ``least_spread`` sets a lower bound on the IQR.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the ratio, which is null for a text without words."""
        return F.try_divide(self.count, self.per)


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.02),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.08),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.06),
    "capitals": Rule("n_capitals", "word_chars", 0.03),
    "nonletters": Rule("n_nonletters", "word_chars", 0.05),
}


@dataclass(frozen=True)
class QualityPolicy:
    """Fixed thresholds for the base checks, and parameters for the adaptive fences.

    A fence lies ``reach`` IQRs beyond its quartile. The quartiles of a language and source are
    shrunk toward the language's, and those toward the whole corpus's. The parent group is weighted
    as ``prior_documents`` documents, so it dominates for a tiny source and matters less as the
    source grows.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 4.0
    prior_documents: float = 10


def with_text_counts(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` of each full text (0 for a null text) and ``base_failed``."""
    require_columns(documents, ["text"], "documents")
    counts_udf = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    new_columns = {name: F.col("counts")[name] for name in COUNT_COLUMNS}
    new_columns["base_failed"] = (new_columns["n_words"] < policy.min_words) | (
        100 * new_columns["n_repeat_words"]
        > policy.max_repeat_percent * new_columns["n_words"]
    )
    return unpack_document(
        pack_document(documents, counts_udf("text").alias("counts")), new_columns
    )


def sketch_rules(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang, source, rule`` from documents passing the base checks."""
    ratios = F.create_map(
        *(part for name, r in RULES.items() for part in (F.lit(name), r.ratio()))
    )
    passed = metrics.where("NOT base_failed")
    values = passed.select("lang", "source", F.explode(ratios).alias("rule", "value"))
    return quantiles.build_sketch(values, ["lang", "source", "rule"])


def compute_fences(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute ``lang, source, rule, low, high`` from any union of :func:`sketch_rules` outputs."""
    rollup_keys = F.posexplode(
        F.array(null_safe_key("lang", "source"), null_safe_key("lang"), F.lit("all"))
    )
    exploded = stage(sketches, "sketches").select(
        "*", rollup_keys.alias("breadth", "pool")
    )
    quartiles = quantiles.estimate_quantiles(
        exploded, ["pool", "rule"], {"lower": 0.25, "upper": 0.75}
    )
    group_levels = exploded.select(
        "lang", "source", "rule", "breadth", "pool"
    ).distinct()
    group_levels = Lookup(stage(quartiles, "quartiles"), ["pool", "rule"]).join(
        group_levels
    )

    def shrink_quartile(name: str, level: int = 0) -> Column:
        quartile, count = (
            F.max(F.when(F.col("breadth") == level, F.col(c))) for c in (name, "count")
        )
        if level == _WHOLE_CORPUS:
            return quartile
        prior_weight = policy.prior_documents / (count + policy.prior_documents)
        return quartile + prior_weight * (shrink_quartile(name, level + 1) - quartile)

    groups = group_levels.groupBy("lang", "source", "rule")
    groups = groups.agg(
        *(shrink_quartile(name).alias(name) for name in ("lower", "upper"))
    )
    min_iqr_cases = (
        F.when(F.col("rule") == name, rule.least_spread) for name, rule in RULES.items()
    )
    min_iqr = F.coalesce(*min_iqr_cases)
    margin = policy.reach * F.greatest(F.col("upper") - F.col("lower"), min_iqr)
    two_sided = F.col("rule").isin(
        [name for name, rule in RULES.items() if rule.two_sided]
    )
    low = F.when(two_sided, F.col("lower") - margin)
    high = F.col("upper") + margin
    return groups.select("lang", "source", "rule", low.alias("low"), high.alias("high"))


def apply_fences(metrics: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``kept`` and comma-separated ``failed_rules``. A group without fences fails no rule."""
    group_fences = fences.groupBy(null_safe_key("lang", "source").alias("key")).pivot(
        "rule", list(RULES)
    )
    group_fences = group_fences.agg(
        F.min("low").alias("low"), F.min("high").alias("high")
    )
    ratios = (rule.ratio().alias(name) for name, rule in RULES.items())
    packed = pack_document(
        metrics, null_safe_key("lang", "source").alias("key"), "base_failed", *ratios
    )
    joined = Lookup(stage(group_fences, "fences"), ["key"]).join(packed, "left")
    outlier_conditions = (
        F.expr(f"{name} < {name}_low OR {name} > {name}_high") for name in RULES
    )
    violations = map(F.when, outlier_conditions, RULES)
    failed_rules = F.concat_ws(",", *violations)
    is_kept = ~F.col("base_failed") & (failed_rules == "")
    return unpack_document(joined, {"kept": is_kept, "failed_rules": failed_rules})


def assess_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``doc_id, lang, source``, text counts and quality check results.

    Texts are read once and never shuffled. A null language or source forms its own group. Null and
    empty texts fail the base checks. Every row is included, even if its id is null or duplicated,
    and a value exactly on a fence passes. Other columns are ignored.
    """
    require_columns(documents, ["doc_id", "text", "lang", "source"], "documents")
    metrics = with_text_counts(
        documents.select("doc_id", "lang", "source", "text"), policy
    )
    metrics = stage(metrics.drop("text"), "measures")
    return apply_fences(metrics, compute_fences(sketch_rules(metrics), policy))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    results = assess_quality(read_table(spark, corpus_dir, "documents"))
    return results.select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "failed_rules"
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def count_chars(pattern: str) -> np.ndarray:
        return segment_sums(
            words.each(pc.count_substring_regex(words.vocabulary, pattern)),
            words.bounds,
        )

    starts, stops, offsets = words.windows(_REPEAT_WINDOW)
    window_keys = hash_windows(words.hashes(), starts, stops) + parent_indices(
        offsets
    ).astype(np.uint64)
    is_duplicate_window = pd.Index(window_keys).duplicated(keep=False)
    is_repeated_word = coverage_mask(
        starts[is_duplicate_window], stops[is_duplicate_window], len(words.codes)
    )

    lines = encode(pc.split_pattern(texts.fill_null(""), "\n"))
    lines = lines.respelled(pc.ascii_trim_whitespace(lines.vocabulary))
    is_duplicate_line = pd.Index(
        parent_indices(lines.bounds) * len(lines.vocabulary) + lines.codes
    ).duplicated()
    counts = [
        np.diff(words.bounds),
        segment_sums(words.each(pc.utf8_length(words.vocabulary)), words.bounds),
        count_chars("[#*$%&|<>]"),
        segment_sums(is_duplicate_line, lines.bounds),
        segment_sums(is_repeated_word, words.bounds),
        np.diff(lines.bounds),
        count_chars(r"\p{Lu}"),
        count_chars(r"[^\pL\pM]"),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)
