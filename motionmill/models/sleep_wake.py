"""Sleep/wake classification of epochs, trained on wearers' sleep diaries."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.clock import DAY, MINUTE, to_micros
from motionmill.functions.magnitude import svm, tilt_degrees
from motionmill.models.forest import train_forest, with_class_probabilities
from motionmill.operators.epochs import group_by_epoch, get_bin_width
from motionmill.operators.intervals import clip_to_recordings, join_covering_intervals
from motionmill.operators.lookup import Lookup
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.ordering import with_range_window
from motionmill.operators.runs import merge_periods
from motionmill.schema import AXES, RECORDING_KEYS, require_columns
from motionmill.sources.study import HOLDOUT_START_DATE, read_table
from motionmill.workspace import new_scratch_path, stage

FEATURES = (
    *("svm", "tilt", "clock_cos", "clock_sin"),
    *("svm_before", "svm_after", "turning_before", "turning_after"),
)

_CONTEXT_WINDOW = 30 * MINUTE


def compute_sleep_features(samples: DataFrame, binsize: str = "3min") -> DataFrame:
    """Compute movement, posture and time-of-day features for each non-empty epoch.

    Includes rolling features over the preceding and following 30 minutes.
    """
    time_of_day_angle = math.tau * F.pmod(to_micros("epoch_start"), F.lit(DAY)) / DAY
    epochs = (
        group_by_epoch(filter_usable_samples(samples), binsize)
        .agg(F.avg(svm()).alias("svm"), *(F.avg(axis).alias(axis) for axis in AXES))
        .select(*RECORDING_KEYS, "epoch_start", "svm", tilt_degrees().alias("tilt"))
    )

    def build_rolling_features(window: WindowSpec) -> dict:
        columns = {}
        for side, bounds in (
            ("before", (-_CONTEXT_WINDOW, 0)),
            ("after", (0, _CONTEXT_WINDOW)),
        ):
            frame = window.rangeBetween(*bounds)
            columns[f"svm_{side}"] = F.avg("svm").over(frame)
            columns[f"turning_{side}"] = F.max("tilt").over(frame) - F.min("tilt").over(
                frame
            )
        return columns

    windowed = with_range_window(
        epochs,
        "epoch_start",
        get_bin_width(epochs),
        _CONTEXT_WINDOW,
        build_rolling_features,
    )
    return windowed.withColumns(
        {"clock_cos": F.cos(time_of_day_angle), "clock_sin": F.sin(time_of_day_angle)}
    )


def with_diary_labels(epochs: DataFrame, diaries: DataFrame) -> DataFrame:
    """Add the ``diary_asleep`` label, which is null for recordings with no valid diary entry.

    An entry is valid if its ``bed_time`` is before its ``wake_time``.
    """
    require_columns(diaries, [*RECORDING_KEYS, "bed_time", "wake_time"], "diaries")
    valid_entries = diaries.where("bed_time < wake_time").selectExpr(
        *RECORDING_KEYS, "bed_time AS start_time", "wake_time AS end_time"
    )
    clipped = clip_to_recordings(valid_entries, epochs, "epoch_start", "epoch_start")
    sleep_periods = merge_periods(clipped, 0, {}, MINUTE)
    diary_recordings = valid_entries.select(
        *RECORDING_KEYS, F.lit(True).alias("has_diary")
    ).distinct()
    joined = join_covering_intervals(
        epochs, sleep_periods, "epoch_start", "epoch_start", DAY
    )
    is_asleep = F.expr("if(has_diary, start_time IS NOT NULL, NULL) AS diary_asleep")
    return (
        Lookup(diary_recordings, RECORDING_KEYS)
        .join(joined, "left")
        .select(*epochs.columns, is_asleep)
    )


def score_sleep(epochs: DataFrame, model_path: str) -> DataFrame:
    """Add ``sleep_score`` and ``predicted_asleep`` using the model saved at ``model_path``.

    ``epochs`` must have the columns produced by :func:`compute_sleep_features`.
    """
    score = F.expr("least(coalesce(try_element_at(chances, 'true'), 0d), 1d)")
    scored = with_class_probabilities(epochs, model_path).withColumn(
        "sleep_score", score
    )
    return scored.withColumn("predicted_asleep", F.col("sleep_score") >= 0.5).drop(
        "chances"
    )


def train_and_score_sleep(
    samples: DataFrame,
    diaries: DataFrame,
    model_path: str,
    test_start_date: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on labelled epochs before ``test_start_date``, save the model and score all epochs."""
    features = stage(compute_sleep_features(samples), "sleep-features")
    is_test = F.to_date("epoch_start") >= test_start_date
    epochs = with_diary_labels(features, diaries).withColumn("is_test", is_test)
    training = epochs.where("NOT is_test")
    train_forest(
        training, FEATURES, "diary_asleep", model_path, trees=10, depth=6, balanced=True
    )
    return score_sleep(epochs, model_path).select(
        *RECORDING_KEYS,
        "epoch_start",
        "is_test",
        "diary_asleep",
        "sleep_score",
        "predicted_asleep",
    )


def sleep_wake_classifier(spark: SparkSession, study_dir: str) -> DataFrame:
    """Score sleep per 3-minute epoch for all logger recordings, including those without a diary."""
    samples = read_table(spark, study_dir, "logger_samples")
    diaries = read_table(spark, study_dir, "sleep_diaries")
    return train_and_score_sleep(
        samples, diaries, new_scratch_path(spark, "sleep-model")
    )
