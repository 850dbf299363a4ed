"""Unfiltered epoch tables for a study, with bin sizes from 250 milliseconds to a year."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.bins import clock_width
from motionmill.functions.clock import bin_start, floor_to, from_micros, to_micros
from motionmill.functions.sums import merge_sums, means_from_sums, sums
from motionmill.operators.epochs import epoch_means_at
from motionmill.operators.magnitude import with_svm
from motionmill.operators.times import screen_time_formats
from motionmill.plans.preprocess import Settings, preprocess
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import new_scratch_path, write_table

ZOOM_LEVELS = ("1S", "30S", "3T", "1H", "1D")


def compute_zoom_levels(
    samples: DataFrame, binsizes: Sequence[str] = ZOOM_LEVELS
) -> DataFrame:
    """Compute counts, mean and max ``svm`` of non-empty bins at several clock-aligned sizes.

    The samples are scanned once. Every level is rolled up from the finest-grained sums, so samples
    are weighted equally at every level.
    """
    widths = {binsize: clock_width(binsize) for binsize in binsizes}
    cell_start = bin_start("sample_time", math.gcd(*widths.values())).alias(
        "cell_start"
    )
    cells = (
        with_svm(samples)
        .groupBy(*RECORDING_KEYS, cell_start)
        .agg(
            F.count("*").alias("n_samples"),
            F.max("svm").alias("max_svm"),
            *sums(["svm"]),
        )
    )
    levels = F.map_from_arrays(F.lit(list(widths)), F.lit(list(widths.values())))
    epoch_start = from_micros(floor_to(to_micros("cell_start"), F.col("width")))
    return (
        cells.select("*", F.explode(levels).alias("binsize", "width"))
        .groupBy(*RECORDING_KEYS, "binsize", epoch_start.alias("epoch_start"))
        .agg(
            F.expr("sum(n_samples) n_samples"),
            F.expr("max(max_svm) peak"),
            *merge_sums(["svm"]),
        )
        .select(
            *RECORDING_KEYS,
            "binsize",
            "epoch_start",
            "n_samples",
            F.col("svm_count").alias("n_valid"),
            *means_from_sums(["svm"]),
            F.col("peak").alias("max_svm"),
        )
    )


def epoch_pyramid(spark: SparkSession, study_dir: str) -> DataFrame:
    """Write and return the high-rate recordings at five zoom levels, partitioned by bin size."""
    levels = compute_zoom_levels(read_table(spark, study_dir, "accel_samples"))
    return write_table(levels, new_scratch_path(spark, "epoch-pyramid"), "binsize")


def epoch_all_columns(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate logger axes, temperature, light and magnitude into 90-minute epochs."""
    samples = read_table(spark, study_dir, "logger_samples")
    return preprocess(samples, Settings("1h30min", apply_filter=False))


def epoch_anchored(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate high-rate recordings into 7-minute epochs anchored at each one's first midnight."""
    samples = read_table(spark, study_dir, "accel_samples")
    return preprocess(samples, Settings("7T", apply_filter=False))


def epoch_subsecond(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate exported clips with valid timestamps into 250-millisecond epochs."""
    samples, _ = screen_time_formats(read_table(spark, study_dir, "export_samples"))
    return preprocess(samples, Settings("250ms", apply_filter=False))


def epoch_weekly(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate logger recordings by week ending Sunday and by fortnight ending Wednesday."""
    return _compute_logger_epochs(spark, study_dir, ["W", "2W-WED"])


def epoch_monthly(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate logger recordings by month, two-month period, quarter and year."""
    return _compute_logger_epochs(
        spark, study_dir, ["ME", "QE", "YE", "MS", "QS", "2ME", "2MS"]
    )


def epoch_business_periods(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate logger recordings by business day, half month and fiscal quarter."""
    return _compute_logger_epochs(spark, study_dir, ["B", "SMS", "QE-JAN"])


def epoch_business_hours(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate logger recordings by business hour.

    Night and weekend samples are assigned to the preceding business hour.
    """
    samples = read_table(spark, study_dir, "logger_samples").drop("temperature", "lux")
    return preprocess(samples, Settings("BH", apply_filter=False))


def _compute_logger_epochs(
    spark: SparkSession, study_dir: str, binsizes: Sequence[str]
) -> DataFrame:
    samples = read_table(spark, study_dir, "logger_samples")
    return epoch_means_at(
        with_svm(samples.select(*RECORDING_KEYS, "sample_time", *AXES)), binsizes
    )
