"""Calibrate intensity thresholds for a study's devices from observer labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionmill.analysis.labels import normalize_labels
from motionmill.functions.clock import MINUTE
from motionmill.functions.magnitude import svm
from motionmill.operators.epochs import group_by_epoch
from motionmill.operators.intervals import clip_to_recordings, join_covering_intervals
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.ordering import rows_before_current
from motionmill.operators.register import with_register_columns
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import stage

# Intensity grade of each activity: 0 for rest, 1 for moderate and 2 for vigorous.
INTENSITY_GRADES = {
    **dict.fromkeys(["sitting", "standing", "lying"], 0),
    **dict.fromkeys(["walking", "cycling", "stairs"], 1),
    **dict.fromkeys(["running", "jumping"], 2),
}

_CUTPOINT_KEYS = ("wear_site", "min_grade")


def grade_seconds(
    samples: DataFrame, labels: DataFrame, grades: Mapping[str, int] = INTENSITY_GRADES
) -> DataFrame:
    """Return the ``level`` (integer mg) and ``grade`` of each second whose labels agree on it."""
    seconds = group_by_epoch(filter_usable_samples(samples), "1s").agg(
        F.floor(1000 * F.avg(svm())).alias("level"),
        F.min("sample_time").alias("first_time"),
        F.max("sample_time").alias("last_time"),
    )
    seconds = stage(seconds, "seconds")
    grade_map = F.map_from_arrays(F.lit(list(grades)), F.lit(list(grades.values())))
    graded_labels = (
        normalize_labels(labels)
        .withColumn("grade", grade_map[F.col("activity")])
        .dropna()
    )
    clipped_labels = clip_to_recordings(
        graded_labels, seconds, "first_time", "last_time"
    )
    return (
        join_covering_intervals(
            seconds, clipped_labels, "first_time", "last_time", MINUTE
        )
        .where("grade IS NOT NULL")
        .groupBy(*RECORDING_KEYS, "epoch_start", "level")
        .agg(F.min("grade").alias("grade"), F.max("grade").alias("highest"))
        .where("grade = highest")
        .drop("highest")
    )


def find_optimal_cutpoints(seconds: DataFrame, recordings: DataFrame) -> DataFrame:
    """Find each wear site's best cut points for grade >= 1 and grade >= 2.

    ``seconds`` is the output of :func:`grade_seconds`. A cut point maximises the sum of sensitivity
    and specificity (Youden, 1950), with ties going to the lowest level. Seconds are pre-aggregated
    by level, so each ROC curve has at most a few thousand points.
    """
    counts = seconds.groupBy(*RECORDING_KEYS, "level", "grade").count()
    class_counts = (
        with_register_columns(counts, recordings, "wear_site")
        .fillna({"wear_site": "unknown"})
        .withColumn("min_grade", F.explode(F.lit([1, 2])))
        .groupBy(*_CUTPOINT_KEYS, "level")
        .agg(
            F.expr("sum(if(grade >= min_grade, count, 0))").alias("positives"),
            F.expr("sum(if(grade < min_grade, count, 0))").alias("negatives"),
        )
    )
    roc_window = Window.partitionBy(*_CUTPOINT_KEYS)
    roc_points = class_counts.withColumns(
        {
            "n_positive": F.sum("positives").over(roc_window),
            "n_negative": F.sum("negatives").over(roc_window),
            "caught": F.sum("positives").over(roc_window.orderBy(F.desc("level"))),
            "cleared": F.zeroifnull(
                F.sum("negatives").over(
                    rows_before_current(roc_window.orderBy("level"))
                )
            ),
        }
    )
    # Compare integer numerators over a common denominator, so that ties are exact.
    true_positives, true_negatives = (
        F.col(name).cast("decimal(18, 0)") for name in ("caught", "cleared")
    )
    score = F.struct(
        true_positives * F.col("n_negative") + true_negatives * F.col("n_positive"),
        -F.col("level"),
    )
    valid_points = roc_points.where("n_positive > 0 AND n_negative > 0")
    return valid_points.groupBy(*_CUTPOINT_KEYS, "n_positive", "n_negative").agg(
        F.max_by("level", score).alias("cut_mg"),
        F.max_by(F.expr("caught / n_positive"), score).alias("sensitivity"),
        F.max_by(F.expr("cleared / n_negative"), score).alias("specificity"),
        F.expr(
            "sum(positives * (cleared + negatives / 2)) / n_positive / n_negative"
        ).alias("auc"),
    )


def intensity_cutpoints(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each wear site's moderate and vigorous activity thresholds, with ROC metrics."""
    samples, labels, recordings = (
        read_table(spark, study_dir, name)
        for name in ("accel_samples", "activity_labels", "recordings")
    )
    return find_optimal_cutpoints(grade_seconds(samples, labels), recordings)
