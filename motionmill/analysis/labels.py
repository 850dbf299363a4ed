"""Join samples to the activity labels recorded by observers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.clock import MINUTE, SECOND
from motionmill.functions.magnitude import svm
from motionmill.operators.intervals import clip_to_recordings, join_covering_intervals
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.runs import merge_periods
from motionmill.schema import RECORDING_KEYS, require_columns
from motionmill.sources.study import read_table


def normalize_labels(labels: DataFrame) -> DataFrame:
    """Trim and lowercase ``activity``, dropping labels where it is null or empty."""
    require_columns(
        labels, [*RECORDING_KEYS, "start_time", "end_time", "activity"], "labels"
    )
    return labels.selectExpr(
        *RECORDING_KEYS, "start_time", "end_time", "lower(trim(activity)) AS activity"
    ).where("activity != ''")


def magnitude_by_activity(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the sample count and the mean and max ``svm`` per recording and labelled activity.

    Overlapping labels for the same activity are merged first to avoid double-counting samples.
    Samples not covered by any label are reported as ``unlabelled``.
    """
    usable_samples = filter_usable_samples(samples).withColumn("svm", svm())
    clipped_labels = clip_to_recordings(
        normalize_labels(labels), samples, "sample_time", "sample_time"
    )
    periods = merge_periods(
        clipped_labels, 0, {}, SECOND, [*RECORDING_KEYS, "activity"]
    )
    return (
        join_covering_intervals(
            usable_samples, periods, "sample_time", "sample_time", MINUTE
        )
        .fillna({"activity": "unlabelled"})
        .groupBy(*RECORDING_KEYS, "activity")
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("svm").alias("mean_svm"),
            F.max("svm").alias("max_svm"),
        )
    )


def labelled_activity_summary(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise high-rate ``svm`` per labelled activity, to validate labels and set thresholds."""
    samples = read_table(spark, study_dir, "accel_samples")
    return magnitude_by_activity(
        samples, read_table(spark, study_dir, "activity_labels")
    )
