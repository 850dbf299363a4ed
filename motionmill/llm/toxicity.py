"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Features are derived from the text only: the density and weight of abusive terms, their proximity
to second-person pronouns, and rates of capitalization, punctuation and obfuscated spelling.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.corpus import (
    pack_document,
    read_table,
    text_or_empty,
    unpack_document,
)
from motionmill.llm.lexicon import FOLDS, Lexicon, learn_lexicon, normalize_words
from motionmill.llm.numbering import block_id_by_hash
from motionmill.llm.words import (
    Words,
    counts_to_offsets,
    parent_indices,
    make_text_udf,
    split_words,
    segment_sums,
)
from motionmill.operators.ordering import Ordering, with_row_number
from motionmill.schema import require_columns
from motionmill.session import get_shuffle_partitions
from motionmill.workspace import short_lived, stage

# Second-person pronouns in English, German, French and Spanish, without apostrophes.
_SECOND_PERSON_WORDS = (
    "you your yours yourself yourselves youre u ur "
    "du dich dir dein deine deiner euch euer "
    "tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

# Patterns counted in each word before normalization: uppercase letters, all-caps runs, punctuation,
# runs of exclamation and question marks, symbols between letters, and repeated letters.
_STYLE_PATTERNS = (
    r"\p{Lu}",
    r"\p{Lu}{3,}",
    r"[\pP\pS]",
    r"[!?]{2,}",
    r"\pL[0-9@$*._]+\pL",
    "|".join(f"{letter}{{3,}}" for letter in ascii_lowercase),
)
_WEIGHT_TIERS = (0.1, 0.3, 0.6)
_TOP_K = 3
_NEARBY_WORDS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and limits on the training data.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. One fold is held
    out from tree training and used for calibration. The lexicon is never truncated; fitting fails
    if it would exceed ``max_terms``.
    """

    max_examples: int = 30_000
    max_terms: int = 500_000
    trees: int = 20
    depth: int = 3
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A fitted model. If either class was absent, it has no trees and predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null ids and other label values are ignored. Identical texts are deduplicated into one example,
    which is toxic if any of the duplicates is.
    """
    require_columns(documents, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "toxic"], "labels")
    with short_lived(documents.sparkSession):
        examples = _build_training_examples(documents, labels, config)
        base_rate = examples.agg(F.zeroifnull(F.avg("toxic"))).first()[0]
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)
        lexicon = learn_lexicon(examples, config.max_terms)
        features = _build_feature_vector(lexicon, F.col("fold"))
        features_df = stage(
            examples.select("draw", "toxic", "fold", features), "features"
        )
        # The data fits in one partition: a bounded number of examples with about a dozen features
        # each. A fixed row order makes the trees reproducible on any cluster.
        train_df = (
            features_df.where("fold != 0").repartition(1).sortWithinPartitions("draw")
        )
        classifier = GBTClassifier(
            labelCol="toxic",
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=0.25,
            minInstancesPerNode=5,
            checkpointInterval=-1,
            seed=config.seed,
        )
        gbt_model = classifier.fit(stage(train_df, "fitting"))
        holdout_df = _with_toxic_probability(
            gbt_model, features_df.where("fold = 0")
        ).select("vote", "toxic")
        # Anchor the curve at (0, 0) and (1, 1) so it is not constant if the fold lacks a class.
        anchors = documents.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id)", "id"
        )
        isotonic = IsotonicRegression(
            featuresCol="vote", labelCol="toxic", predictionCol="score"
        )
        return ToxicityModel(
            base_rate, lexicon, gbt_model, isotonic.fit(holdout_df.union(anchors))
        )


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, without a shuffle.

    The score depends only on ``text``, so identical texts get identical scores. A null text is
    scored as an empty string.
    """
    require_columns(documents, ["text"], "documents")
    if model.trees is None:
        return unpack_document(
            pack_document(documents), {"score": F.lit(float(model.base_rate))}
        )
    predictions = _with_toxic_probability(
        model.trees,
        pack_document(documents, _build_feature_vector(model.lexicon, F.lit(FOLDS))),
    )
    # Isotonic calibration has flat steps. Blend in a little of the raw probability to break ties.
    score = F.col("score") + (F.col("vote") - F.col("score")) / 1000
    return unpack_document(model.calibration.transform(predictions), {"score": score})


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = with_toxicity_score(pack_document(documents, "text"), model)
    return unpack_document(scored.where(F.col("score") < threshold))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids that are excluded from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Load the corpus labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score and classify every document with a model trained without the held-out labels."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    scored = with_toxicity_score(
        documents,
        fit_toxicity_model(documents, load_training_labels(spark, corpus_dir)),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts with ``toxic``, a text hash ``draw`` and a stratified ``fold``."""
    valid_labels = labels.where("toxic IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = stage(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")),
        "labels",
    )
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    # Downsample before the limit so that each task does not send its own top ``max_examples`` rows.
    candidates = valid_labels.where(
        id_hash / 2.0**64 + 0.5
        <= 2 * config.max_examples / max(valid_labels.count(), 1)
    )
    sampled_labels = F.broadcast(
        candidates.orderBy(id_hash, "doc_id").limit(config.max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.withColumn("draw", F.xxhash64("text")).repartition(
        get_shuffle_partitions(texts), "doc_id"
    )
    texts = stage(texts, "labelled-texts")
    deduplicated = texts.groupBy("draw").agg(
        F.expr("min(doc_id) doc_id"), F.expr("max(toxic) toxic")
    )
    ordering = Ordering(["toxic"], "draw", block_id_by_hash(texts, "draw"))
    numbered = with_row_number(deduplicated, ordering, "turn")
    fold_assignments = F.broadcast(
        numbered.selectExpr(*deduplicated.columns, f"(turn + 1) % {FOLDS} AS fold")
    )
    return texts.select("doc_id", "text").join(fold_assignments, "doc_id")


def _with_toxic_probability(
    gbt_model: GBTClassificationModel, df: DataFrame
) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "vote", vector_to_array(F.col("probability"))[1]
    )


def _build_feature_vector(lexicon: Lexicon, fold: Column) -> Column:
    features_udf = make_text_udf(partial(_extract_features, lexicon), "array<double>")
    return array_to_vector(features_udf("text", fold)).alias("features")


def _extract_features(lexicon: Lexicon, texts: pa.Array, folds: pa.Array) -> pa.Array:
    raw_words = split_words(texts)
    word_counts = np.maximum(np.diff(raw_words.bounds), 1)
    style_counts = (
        pc.count_substring_regex(raw_words.vocabulary, pattern)
        for pattern in _STYLE_PATTERNS
    )
    columns = [
        segment_sums(raw_words.each(counts), raw_words.bounds) / word_counts
        for counts in style_counts
    ]

    words = raw_words._replace(vocabulary=normalize_words(raw_words.vocabulary))
    weights = lexicon.weigh(words, folds.to_numpy())
    positions = np.flatnonzero(weights)
    weights = weights[positions].astype(float)
    text_indices = parent_indices(words.bounds)[positions]
    for tier in _WEIGHT_TIERS:
        hits = np.bincount(text_indices[weights >= tier], minlength=len(texts))
        columns += [hits, hits / word_counts]
    columns += [*_top_k_per_text(weights, text_indices, len(texts))]
    proximity_weights = weights * _second_person_proximity(
        words, positions, text_indices
    )
    columns.append(_top_k_per_text(proximity_weights, text_indices, len(texts))[0])
    offsets = np.arange(len(texts) + 1) * len(columns)
    return pa.ListArray.from_arrays(offsets, np.column_stack(columns).ravel())


def _top_k_per_text(
    values: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Return each text's top k values, zero-padded. Unlike densities, length cannot dilute them."""
    order = np.lexsort((-values, text_indices))
    rank = (
        np.arange(len(text_indices))
        - counts_to_offsets(np.bincount(text_indices, minlength=texts))[text_indices]
    )
    top_values = np.zeros((_TOP_K, texts))
    in_top_k = rank < _TOP_K
    top_values[rank[in_top_k], text_indices[in_top_k]] = values[order][in_top_k]
    return top_values


def _second_person_proximity(
    words: Words, positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest second-person pronoun in its text."""
    is_second_person = words.each(
        pc.is_in(words.vocabulary, pa.array(_SECOND_PERSON_WORDS))
    )
    proximity = np.zeros(len(positions))
    for distance in range(_NEARBY_WORDS, 0, -1):
        for neighbors in (positions - distance, positions + distance):
            in_bounds = (neighbors >= words.bounds[text_indices]) & (
                neighbors < words.bounds[text_indices + 1]
            )
            proximity[in_bounds & is_second_person.take(neighbors, mode="clip")] = (
                1 / distance
            )
    return proximity
