"""Diary-free sleep detection from sustained inactivity (based on van Hees et al., 2015, 2018)."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.clock import HOUR, MINUTE, micros_between, epochs_to_minutes
from motionmill.functions.magnitude import tilt_degrees
from motionmill.operators.epochs import with_epoch_bounds, group_by_epoch, get_bin_width
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.ordering import with_range_window
from motionmill.operators.runs import merge_periods
from motionmill.schema import AXES, RECORDING_KEYS, require_columns
from motionmill.sources.study import read_table

_NIGHT_KEYS = [*RECORDING_KEYS, "night_date"]


def find_main_sleep_periods(
    samples: DataFrame,
    binsize: str = "3min",
    max_tilt_change: float = 5.0,
    min_block_duration: int = 15 * MINUTE,
    max_wake_gap: int = HOUR,
) -> DataFrame:
    """Return the longest sleep period of each night, where a night runs from noon to noon.

    An epoch is quiet if the device's tilt changed by less than ``max_tilt_change`` degrees since
    the previous epoch. Consecutive quiet epochs lasting at least ``min_block_duration``
    microseconds form a block, and blocks at most ``max_wake_gap`` apart merge into one period.
    """
    epoch_tilts = (
        group_by_epoch(filter_usable_samples(samples), binsize)
        .agg(*(F.avg(axis).alias(axis) for axis in AXES))
        .select(*RECORDING_KEYS, "epoch_start", tilt_degrees().alias("tilt"))
    )
    width = get_bin_width(epoch_tilts)

    def tilt_change_columns(window: WindowSpec) -> dict:
        prev_tilt = F.max("tilt").over(window.rangeBetween(-width, -width))
        return {"turn": F.abs(F.col("tilt") - prev_tilt), "n_quiet": F.lit(1)}

    tilt_changes = with_range_window(
        epoch_tilts, "epoch_start", width, width, tilt_change_columns
    )
    quiet_epochs = with_epoch_bounds(
        tilt_changes.where(F.col("turn") < max_tilt_change)
    )
    blocks = (
        merge_periods(quiet_epochs, 0, {"n_quiet": F.sum}, width)
        .where(F.col("n_quiet") * width >= min_block_duration)
        .withColumn("n_blocks", F.lit(1))
    )
    periods = merge_periods(
        blocks, max_wake_gap, {"n_blocks": F.sum, "n_quiet": F.sum}, width
    )
    return (
        _longest_per_night(periods, "start_time", "end_time")
        .withColumn("quiet_minutes", epochs_to_minutes(F.col("n_quiet"), width))
        .select(*_NIGHT_KEYS, "start_time", "end_time", "n_blocks", "quiet_minutes")
    )


def compare_with_diaries(periods: DataFrame, diaries: DataFrame) -> DataFrame:
    """Compare each night's longest diary entry with its :func:`find_main_sleep_periods` estimate.

    Errors are positive when the estimate is later, and null when there is no estimate. ``overlap``
    is the intersection over union of the two intervals.
    """
    require_columns(diaries, [*RECORDING_KEYS, "bed_time", "wake_time"], "diaries")
    nights = _longest_per_night(
        diaries.where("bed_time < wake_time"), "bed_time", "wake_time"
    )
    start_cols = ("start_time", "bed_time")
    end_cols = ("end_time", "wake_time")
    intersection = micros_between(F.greatest(*start_cols), F.least(*end_cols))
    union = micros_between(F.least(*start_cols), F.greatest(*end_cols))
    has_overlap = F.expr("start_time < wake_time AND bed_time < end_time")
    return nights.join(periods, _NIGHT_KEYS, "left").select(
        *_NIGHT_KEYS,
        "bed_time",
        "wake_time",
        (micros_between("bed_time", "start_time") / MINUTE).alias(
            "onset_error_minutes"
        ),
        (micros_between("wake_time", "end_time") / MINUTE).alias("wake_error_minutes"),
        F.when(has_overlap, intersection / union).otherwise(0.0).alias("overlap"),
    )


def _longest_per_night(periods: DataFrame, start: str, end: str) -> DataFrame:
    """Keep the longest period starting in each ``night_date``, breaking ties by earliest start."""
    rank_window = Window.partitionBy(*_NIGHT_KEYS).orderBy(
        F.col(start) - F.col(end), start
    )
    return (
        periods.withColumn("night_date", F.expr(f"date({start} - INTERVAL 12 HOUR)"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where("rank = 1")
    )


def sleep_windows(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report each night's main sleep period in the logger recordings."""
    return find_main_sleep_periods(read_table(spark, study_dir, "logger_samples"))


def sleep_diary_agreement(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report the nightly agreement between estimated and self-reported sleep."""
    diaries = read_table(spark, study_dir, "sleep_diaries")
    return compare_with_diaries(sleep_windows(spark, study_dir), diaries)
