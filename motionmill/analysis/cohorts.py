"""Comparisons between study cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.analysis.activity import summarise_days
from motionmill.functions.magnitude import has_axes, svm
from motionmill.operators.epochs import drop_empty_epochs, compute_svm_epochs
from motionmill.operators.lookup import with_group_aggregates
from motionmill.operators.median import exact_median
from motionmill.operators.register import with_cohort
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import materialise


def compute_hourly_profiles(epochs: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute each cohort's activity by hour of day, separately for weekdays and weekends.

    Epochs are averaged per recording first, so that long and short recordings have equal weight.
    """
    day_type = F.expr("if(weekday(epoch_start) >= 5, 'weekend', 'weekday') AS day_type")
    by_hour = drop_empty_epochs(epochs).groupBy(
        *RECORDING_KEYS, day_type, F.hour("epoch_start").alias("hour_of_day")
    )
    hourly_means = materialise(
        with_cohort(by_hour.agg(F.avg("svm").alias("svm")), recordings)
    )
    group_keys = ["cohort", "day_type", "hour_of_day"]
    moments = hourly_means.groupBy(*group_keys).agg(
        F.avg("svm").alias("mean_svm"), F.stddev_samp("svm").alias("sd_svm")
    )
    return moments.join(
        exact_median(hourly_means, group_keys, "svm"), group_keys
    ).selectExpr(
        *group_keys,
        "n_values AS n_recordings",
        "mean_svm",
        "median AS median_svm",
        "sd_svm"
    )


def sample_percentiles(
    samples: DataFrame,
    recordings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of unfiltered ``svm`` over each cohort's complete samples.

    Percentiles come from mergeable sketches. Each is an observed value whose rank error is at most
    ``relative_error`` times the cohort's sample count.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    by_cohort = with_cohort(samples.where(has_axes()), recordings).groupBy("cohort")
    cohort_percentiles = by_cohort.agg(
        F.count("*").alias("n_samples"),
        F.percentile_approx(svm(), quantiles, int(1 / relative_error)).alias("svm"),
    )
    return (
        cohort_percentiles.withColumn("pct", F.lit(list(percentiles)))
        .select("cohort", "n_samples", F.inline(F.arrays_zip("pct", "svm")))
        .select("cohort", "pct", "n_samples", "svm")
    )


def estimate_day_reliability(
    days: DataFrame, recordings: DataFrame, reliability: float = 0.8
) -> DataFrame:
    """Estimate, per cohort, the valid wear days needed to measure mean activity reliably.

    A one-way ANOVA splits the variance of daily ``mean_svm`` into within-recording and
    between-recording components. ``icc`` is the single-day reliability, and ``days_needed`` is
    derived from it with the Spearman-Brown formula. Both are null if there is no between-recording
    variance. A cohort needs at least two recordings, one of them with two or more valid days.
    """
    per_recording = (
        days.where("is_valid_day")
        .groupBy(*RECORDING_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("mean_svm").alias("mean"),
            F.var_pop("mean_svm").alias("spread"),
        )
    )
    cohort_recordings = with_cohort(per_recording, recordings)
    with_grand_mean = with_group_aggregates(
        cohort_recordings, ["cohort"], {"overall": F.expr("sum(n * mean) / sum(n)")}
    )
    anova_sums = with_grand_mean.groupBy("cohort").agg(
        F.count("*").alias("n_recordings"),
        F.sum("n").alias("n_days"),
        F.expr("sum(n * spread)").alias("within"),
        F.expr("sum(n * pow(mean - overall, 2))").alias("among"),
        F.expr("sum(n) - sum(n * n) / sum(n)").alias("weight"),
    )
    var_within = F.expr("within / (n_days - n_recordings)")
    excess_sum_squares = F.col("among") - (F.col("n_recordings") - 1) * var_within
    var_between = F.greatest(excess_sum_squares / F.col("weight"), F.lit(0.0))
    has_variance = var_between >= 1e-12
    odds = reliability / (1 - reliability)
    return anova_sums.where("n_days > n_recordings AND n_recordings > 1").select(
        "cohort",
        "n_recordings",
        "n_days",
        var_within.alias("var_within"),
        var_between.alias("var_between"),
        F.when(has_variance, var_between / (var_between + var_within)).alias("icc"),
        F.when(has_variance, odds * var_within / var_between).alias("days_needed"),
    )


def wear_days_reliability(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the logger wear days each cohort needs to reach a reliability of 0.8."""
    days = summarise_days(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )
    return estimate_day_reliability(days, read_table(spark, study_dir, "recordings"))


def cohort_day_profile(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each cohort's hourly activity profile from the 3-minute logger epochs."""
    epochs = compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    return compute_hourly_profiles(epochs, read_table(spark, study_dir, "recordings"))


def svm_percentiles(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each cohort's reference percentiles for the ``svm`` of high-rate samples."""
    samples = read_table(spark, study_dir, "accel_samples")
    return sample_percentiles(samples, read_table(spark, study_dir, "recordings"))
