"""Train, save and apply a random forest classifier over named feature columns."""

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.magnitude import finite_or_null
from motionmill.sources import files

# Replaces missing features. Trees split on thresholds, so any value below the valid range works.
_MISSING_SENTINEL = -1e9


def train_forest(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    path: str,
    trees: int,
    depth: int,
    balanced: bool = False,
    max_classes: int = 1_000,
) -> None:
    """Train on the rows with a non-null ``label_col`` and save the model to a new ``path``.

    ``balanced`` gives every class the same total weight. ``df`` is scanned several times. Rows are
    partitioned and sorted by value, so the model does not depend on ids, input order or the
    cluster. No class is dropped; more than ``max_classes`` raises ``ValueError``, since that
    indicates free-text labels that need cleaning first.
    """
    labelled = df.select(
        _build_feature_vector(features).alias("values"), F.col(label_col).cast("string")
    )
    labelled = labelled.dropna(subset=label_col)
    class_counts = dict(labelled.groupBy(label_col).count().take(max_classes + 1))
    if len(class_counts) > max_classes:
        raise ValueError(
            f"There are more than {max_classes} different values of {label_col} to learn"
        )
    classes = sorted(class_counts)
    if len(classes) > 1:
        label_index = F.array_position(F.lit(classes), F.col(label_col)) - 1
        weights = [
            max(class_counts.values()) / class_counts[name] if balanced else 1.0
            for name in classes
        ]
        num_partitions = math.isqrt(sum(class_counts.values()) // 4_000) + 1
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        training = (
            labelled.repartition(num_partitions, "values")
            .sortWithinPartitions(F.xxhash64("values", label_col))
            .select(
                array_to_vector("values").alias("features"),
                label_index.cast("double").alias("label", metadata=label_metadata),
                F.lit(weights)[label_index].alias("weight"),
            )
        )
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, weightCol="weight", seed=0
        )
        forest.fit(training).save(f"{path}/forest")
    model_card = json.dumps({"features": list(features), "classes": classes})
    files.write_text_atomic(df.sparkSession, f"{path}/card.json", model_card)


def with_class_probabilities(df: DataFrame, path: str) -> DataFrame:
    """Add ``chances``, a map from class to probability, using the model saved at ``path``.

    The map is empty if the model was trained without any labelled rows.
    """
    model_card = json.loads(files.read_text(df.sparkSession, f"{path}/card.json"))
    classes = model_card["classes"]
    scored = df
    probabilities = F.lit([1.0] * len(classes))
    if len(classes) > 1:
        model = RandomForestClassificationModel.load(f"{path}/forest")
        features_df = df.withColumn(
            "features", array_to_vector(_build_feature_vector(model_card["features"]))
        )
        scored = model.transform(features_df)
        probabilities = vector_to_array("probability")
    probability_map = F.map_from_arrays(F.lit(classes), probabilities).cast(
        "map<string, double>"
    )
    return scored.select(*df.columns, probability_map.alias("chances"))


def most_probable_class() -> Column:
    """Return the class with the highest probability in ``chances``, or null if the map is empty."""
    return F.expr("array_max(arrays_zip(map_values(chances), map_keys(chances)))['1']")


def _build_feature_vector(features: Sequence[str]) -> Column:
    """Build the feature array, replacing missing and non-finite values with the sentinel.

    Casting to float drops the low-order digits, which vary with the order of a distributed sum.
    """
    values = (
        F.coalesce(finite_or_null(F.col(name).cast("float")), F.lit(_MISSING_SENTINEL))
        for name in features
    )
    return F.array(*values)
