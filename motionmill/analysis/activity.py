"""Physical activity metrics: volume, intensity and bouts."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.clock import HOUR, MINUTE, epochs_to_minutes
from motionmill.operators.epochs import (
    with_epoch_bounds,
    group_by_day,
    drop_empty_epochs,
    compute_svm_epochs,
    get_bin_width,
)
from motionmill.operators.ordering import with_range_window
from motionmill.operators.runs import merge_periods
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table

# Lower svm bound of each intensity, in g: the standard cut points for wrist-worn devices.
INTENSITIES = {"inactive": 0.0, "light": 0.04, "moderate": 0.1, "vigorous": 0.4}

_BINS_PER_G = 40


def minutes_by_intensity(bin_width: int) -> list[Column]:
    """Build the ``<intensity>_minutes`` aggregates for epochs of ``bin_width`` microseconds."""
    svm = F.col("svm")
    bounds = pairwise([*INTENSITIES.values(), math.inf])
    return [
        epochs_to_minutes(F.count_if((svm >= low) & (svm < high)), bin_width).alias(
            f"{name}_minutes"
        )
        for name, (low, high) in zip(INTENSITIES, bounds)
    ]


def summarise_days(epochs: DataFrame, min_valid_hours: int = 16) -> DataFrame:
    """Compute coverage, mean ``svm`` and minutes per intensity for each calendar day with data."""
    bin_width = get_bin_width(epochs)
    return group_by_day(drop_empty_epochs(epochs)).agg(
        F.count("*").alias("n_epochs"),
        F.avg("svm").alias("mean_svm"),
        *minutes_by_intensity(bin_width),
        (F.count("*") * bin_width >= min_valid_hours * HOUR).alias("is_valid_day"),
    )


def find_bouts(
    epochs: DataFrame,
    threshold: float = INTENSITIES["moderate"],
    max_gap_epochs: int = 1,
    min_active_epochs: int = 4,
) -> DataFrame:
    """Find bouts of at least ``min_active_epochs`` epochs at or above ``threshold``.

    A bout tolerates gaps of up to ``max_gap_epochs`` consecutive inactive or empty epochs.
    """
    bin_width = get_bin_width(epochs)
    active_epochs = with_epoch_bounds(
        drop_empty_epochs(epochs).where(F.col("svm") >= threshold)
    ).withColumns({"n_active": F.lit(1), "max_svm": F.col("svm")})
    aggregations = {"n_active": F.sum, "svm": F.sum, "max_svm": F.max}
    return (
        merge_periods(
            active_epochs, max_gap_epochs * bin_width, aggregations, bin_width
        )
        .where(F.col("n_active") >= min_active_epochs)
        .withColumn("mean_svm", F.expr("svm / n_active"))
        .select(
            *RECORDING_KEYS, "start_time", "end_time", "n_active", "mean_svm", "max_svm"
        )
    )


def fit_intensity_gradient(epochs: DataFrame) -> DataFrame:
    """Fit the log-log slope of minutes spent against intensity (Rowlands et al., 2018).

    The metric needs no thresholds. Recordings with fewer than three non-empty levels are omitted.
    """
    level = F.floor(_BINS_PER_G * F.col("svm")).alias("level")
    level_counts = drop_empty_epochs(epochs).groupBy(*RECORDING_KEYS, level).count()
    log_intensity = F.log((F.col("level") + 0.5) / _BINS_PER_G)
    log_minutes = F.log(epochs_to_minutes(F.col("count"), get_bin_width(epochs)))
    return (
        level_counts.groupBy(*RECORDING_KEYS)
        .agg(
            F.sum("count").alias("n_epochs"),
            F.count("*").alias("n_levels"),
            F.regr_slope(log_minutes, log_intensity).alias("gradient"),
            F.regr_intercept(log_minutes, log_intensity).alias("intercept"),
        )
        .where("n_levels >= 3")
    )


def compute_transition_probabilities(
    epochs: DataFrame, threshold: float = INTENSITIES["light"]
) -> DataFrame:
    """Compute each recording's active-to-rest and rest-to-active transition probabilities.

    Fragmented activity indicates fatigue even when total activity is normal (Schrack et al.,
    2019). Only adjacent epochs count as a transition.
    """
    bin_width = get_bin_width(epochs)

    def previous_state(window: WindowSpec) -> dict:
        return {
            "was_active": F.max("is_active").over(
                window.rangeBetween(-bin_width, -bin_width)
            )
        }

    states = drop_empty_epochs(epochs).withColumn(
        "is_active", F.col("svm") >= threshold
    )
    transitions = with_range_window(
        states, "epoch_start", bin_width, bin_width, previous_state
    ).dropna(subset="was_active")
    return transitions.groupBy(*RECORDING_KEYS).agg(
        F.expr("count(*) AS n_transitions"),
        F.expr("avg(int(NOT is_active)) FILTER (WHERE was_active) AS active_to_rest"),
        F.expr("avg(int(is_active)) FILTER (WHERE NOT was_active) AS rest_to_active"),
    )


def compute_mx_metrics(
    epochs: DataFrame, minutes: Sequence[int] = (15, 30, 60, 480)
) -> DataFrame:
    """Compute the minimum ``svm`` of each day's most active ``minutes``, consecutive or not.

    These MX metrics (Rowlands et al., 2019) can later be compared with any activity guideline. A
    metric is null if the day has less recorded time than the metric's duration.
    """
    bin_width = get_bin_width(epochs)
    svm_desc = F.sort_array(F.collect_list("svm"), asc=False)
    mx_columns = (
        F.get(svm_desc, (n * MINUTE - 1) // bin_width).alias(f"top_{n}_svm")
        for n in minutes
    )
    return group_by_day(drop_empty_epochs(epochs)).agg(
        F.count("*").alias("n_epochs"), *mx_columns
    )


def daily_activity(spark: SparkSession, study_dir: str) -> DataFrame:
    """Summarise each day of the logger recordings from its 3-minute epochs."""
    return summarise_days(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )


def activity_bouts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find bouts with at least 12 minutes of moderate or vigorous activity in the logger data."""
    return find_bouts(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )


def intensity_gradient(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the intensity gradient of each logger recording."""
    return fit_intensity_gradient(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )


def activity_fragmentation(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the transition probabilities between rest and activity per logger recording."""
    return compute_transition_probabilities(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )


def most_active_minutes(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the intensity of each logger day's most active 15, 30, 60 and 480 minutes."""
    return compute_mx_metrics(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )
