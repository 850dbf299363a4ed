"""Activity recognition on 2-second windows, trained on observer labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.analysis.labels import normalize_labels
from motionmill.functions.clock import MINUTE
from motionmill.functions.magnitude import norm
from motionmill.models.forest import (
    most_probable_class,
    train_forest,
    with_class_probabilities,
)
from motionmill.operators.epochs import group_by_epoch
from motionmill.operators.intervals import clip_to_recordings, join_covering_intervals
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.sources.study import HOLDOUT_START_DATE, read_table
from motionmill.workspace import materialise, new_scratch_path

MIN_WINDOW_SAMPLES = 20

# Means capture posture, standard deviations capture intensity, and the distribution shape of the
# vector magnitude m captures impacts.
FEATURES = {
    **{f"mean_{axis}": f"avg({axis})" for axis in (*AXES, "m")},
    **{f"sd_{axis}": f"stddev_pop({axis})" for axis in (*AXES, "m")},
    "sd_total": "sqrt(var_pop(ax) + var_pop(ay) + var_pop(az))",
    "vertical_share": "try_divide(var_pop(m), var_pop(ax) + var_pop(ay) + var_pop(az))",
    "min_m": "min(m)",
    "max_m": "max(m)",
    "skewness_m": "skewness(m)",
    "kurtosis_m": "kurtosis(m)",
}

_WINDOW_KEYS = [*RECORDING_KEYS, "window_start"]


def compute_window_features(samples: DataFrame, binsize: str = "2s") -> DataFrame:
    """Compute ``FEATURES`` for each clock-aligned window that has enough usable samples."""
    windows = group_by_epoch(
        filter_usable_samples(samples).withColumn("m", norm()), binsize
    ).agg(
        F.count("*").alias("n_samples"),
        F.min("sample_time").alias("first_time"),
        F.max("sample_time").alias("last_time"),
        *(F.expr(sql_expr).alias(name) for name, sql_expr in FEATURES.items()),
    )
    valid_windows = windows.where(F.col("n_samples") >= MIN_WINDOW_SAMPLES)
    return valid_windows.withColumnRenamed("epoch_start", "window_start")


def with_observed_activity(windows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the activity as ``observed`` where all labels that fully cover a window agree."""
    clipped_labels = clip_to_recordings(
        normalize_labels(labels), windows, "first_time", "last_time"
    )
    labelled_windows = join_covering_intervals(
        windows, clipped_labels.distinct(), "first_time", "last_time", MINUTE
    )
    consensus_activity = F.expr(
        "if(min(activity) = max(activity), min(activity), NULL) AS observed"
    )
    return windows.join(
        labelled_windows.groupBy(*_WINDOW_KEYS).agg(consensus_activity), _WINDOW_KEYS
    )


def predict_activities(windows: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted`` activity to :func:`compute_window_features` output."""
    scored = with_class_probabilities(windows, model_path)
    return scored.withColumn("predicted", most_probable_class()).drop("chances")


def train_and_predict_activities(
    samples: DataFrame,
    labels: DataFrame,
    model_path: str,
    test_start_date: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save a model on labelled windows before ``test_start_date``; predict on all."""
    windows = materialise(
        with_observed_activity(materialise(compute_window_features(samples)), labels)
    )
    windows = windows.withColumn(
        "is_test", F.to_date("window_start") >= test_start_date
    )
    train_forest(
        windows.where("NOT is_test"),
        FEATURES,
        "observed",
        model_path,
        trees=30,
        depth=9,
    )
    return predict_activities(windows, model_path).select(
        *_WINDOW_KEYS, "n_samples", "is_test", "observed", "predicted"
    )


def activity_classifier(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the observed and predicted activity per 2-second window of high-rate recordings."""
    samples = read_table(spark, study_dir, "accel_samples")
    labels = read_table(spark, study_dir, "activity_labels")
    return train_and_predict_activities(
        samples, labels, new_scratch_path(spark, "activity-model")
    )
