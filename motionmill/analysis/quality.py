"""Pre-conversion data quality checks: missing values, timestamps, sample rates, sensor faults."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionmill.functions.bins import clock_width
from motionmill.functions.clock import (
    SECOND,
    floor_to,
    micros_between,
    int_div,
    to_micros,
)
from motionmill.functions.magnitude import finite_or_null, has_axes
from motionmill.operators.median import exact_median
from motionmill.operators.ordering import (
    rows_before_current,
    sample_order,
    rows_through_current,
    with_lag_lead,
)
from motionmill.operators.register import with_register_columns, with_sample_rate
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.sources.study import read_table

# Minimum number of consecutive samples required to report each fault type.
MIN_FAULT_SAMPLES = {"missing": 1, "stuck": 50, "clipped": 3}


def audit_recordings(
    samples: DataFrame, binsize: str = "3min", max_gap: int = SECOND
) -> DataFrame:
    """Compute data quality metrics and the expected epoch count for each recording.

    ``n_lost_to_filter`` counts the samples from the first incomplete one onwards. ``n_backward``
    and ``n_gaps`` compare each non-null timestamp with the previous one. ``n_epochs`` includes
    empty epochs, so it reveals an outlier timestamp before it inflates the conversion output.
    """
    width = clock_width(binsize)
    span = floor_to(to_micros("last_time"), width) - floor_to(
        to_micros("first_time"), width
    )
    time_stats = samples.groupBy(*RECORDING_KEYS).agg(
        (F.count("sample_time") - F.count_distinct("sample_time")).alias(
            "n_repeated_times"
        ),
        F.min("sample_time").alias("first_time"),
        F.max("sample_time").alias("last_time"),
    )
    metrics = _ordered_counts(samples, max_gap).join(time_stats, [*RECORDING_KEYS])
    return metrics.withColumn(
        "n_epochs", F.coalesce(int_div(span, width) + 1, F.lit(0))
    )


def _ordered_counts(samples: DataFrame, max_gap: int) -> DataFrame:
    """Compute order-dependent counts per block, then adjust for state from preceding blocks."""
    order = sample_order(samples)
    block_window = order.within_block()
    cross_block_window = order.across_blocks()
    rows = order.cut(samples).withColumn("incomplete", ~has_axes())
    prev_time = F.last("sample_time", ignorenulls=True).over(
        rows_before_current(block_window)
    )
    block_stats = (
        rows.withColumns(
            {
                "step": micros_between(prev_time, "sample_time"),
                "lost": F.max("incomplete").over(rows_through_current(block_window)),
            }
        )
        .groupBy(*RECORDING_KEYS, "_block")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(sample_time IS NULL) AS untimed"),
            F.expr("count_if(incomplete) AS incomplete"),
            F.expr("count_if(lost) AS lost"),
            F.expr("count_if(step < 0) AS backward"),
            F.expr(f"count_if(step > {max_gap}) AS gaps"),
            F.expr(
                "min_by(sample_time, nvl2(sample_time, sample_idx, NULL)) AS opening_time"
            ),
            F.expr(
                "max_by(sample_time, nvl2(sample_time, sample_idx, NULL)) AS closing_time"
            ),
        )
    )
    prev_time = F.last("closing_time", ignorenulls=True).over(
        rows_before_current(cross_block_window)
    )
    return (
        block_stats.withColumns(
            {
                "step": micros_between(prev_time, "opening_time"),
                "all_lost": F.sum("incomplete").over(
                    rows_before_current(cross_block_window)
                )
                > 0,
            }
        )
        .groupBy(*RECORDING_KEYS)
        .agg(
            F.expr("sum(size) AS n_samples"),
            F.expr("sum(untimed) AS n_untimed"),
            F.expr("sum(incomplete) AS n_incomplete"),
            F.expr("sum(if(all_lost, size, lost)) AS n_lost_to_filter"),
            F.expr("sum(backward) + count_if(step < 0) AS n_backward"),
            F.expr(f"sum(gaps) + count_if(step > {max_gap}) AS n_gaps"),
        )
    )


def measure_rates(
    samples: DataFrame, recordings: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Compare the sample rate assumed by the filter with the rate measured from timestamps.

    The measured rate uses the median positive interval between non-null timestamps, which makes it
    robust to gaps, duplicate timestamps and clock resets.
    """
    timestamped = samples.where("sample_time IS NOT NULL")
    intervals = with_lag_lead(
        timestamped, sample_order(timestamped), previous=["sample_time"]
    ).withColumn("micros", micros_between("prev_sample_time", "sample_time"))
    medians = exact_median(intervals.where("micros > 0"), RECORDING_KEYS, "micros")
    assumed_rates = with_sample_rate(
        samples.select(*RECORDING_KEYS).distinct(), recordings
    )
    return assumed_rates.join(medians, [*RECORDING_KEYS], "left").selectExpr(
        *RECORDING_KEYS,
        "coalesce(n_values, 0) AS n_intervals",
        "median AS median_micros",
        f"{SECOND} / median AS measured_rate",
        "sample_rate AS assumed_rate",
        f"abs({SECOND} / median - sample_rate) > {tolerance}d * sample_rate AS mismatch",
    )


def find_faults(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """Find runs of consecutive samples in which a sensor was ``missing``, ``stuck`` or ``clipped``.

    A stuck sensor repeats the same reading. A clipped sensor reaches the recording's ``range_g`` on
    at least one axis. Runs of different fault types may overlap.

    The samples are scanned and shuffled once. Runs are detected within each block, and only those
    touching a block boundary are merged per recording. An ``end`` marker row for each block
    supplies the block sizes needed to compute their positions within the recording.
    """
    order = sample_order(samples)
    block_window = order.within_block()
    peak = F.greatest(*(F.abs(finite_or_null(axis)) for axis in AXES))
    with_clipping = with_register_columns(samples, recordings, "range_g").withColumn(
        "clipped", (F.col("range_g") > 0) & (peak >= F.col("range_g"))
    )

    def may_match_neighbour(shift_fn: Callable[[str], Column]) -> Column:
        # The window cannot see adjacent blocks, so keep each block's first and last samples.
        ax, ay, az = (shift_fn(axis).over(block_window) == F.col(axis) for axis in AXES)
        return F.coalesce(ax & ay & az, F.lit(True))

    flagged = order.cut(with_clipping).withColumns(
        {
            "position": F.row_number().over(block_window),
            "missing": ~has_axes(),
            "stuck": has_axes()
            & (may_match_neighbour(F.lag) | may_match_neighbour(F.lead)),
            "end": F.lead("sample_idx").over(block_window).isNull(),
        }
    )
    flag_cols = [*MIN_FAULT_SAMPLES, "end"]
    faults = F.array(*(F.when(F.col(flag), flag) for flag in flag_cols))
    candidates = (
        flagged.where(F.greatest(*flag_cols))
        .withColumn("fault", F.explode(F.array_compact(faults)))
        .selectExpr(
            *RECORDING_KEYS,
            "_block",
            "fault",
            *(f"if(fault = 'stuck', {axis}, 0d) AS {axis}" for axis in AXES),
            "position",
            "`end` AS ends_block",
            "1L AS n_samples",
            "sample_idx AS first_idx",
            "sample_idx AS last_idx",
            "sample_time AS start_time",
            "sample_time AS end_time",
        )
    )
    enclosing_block = F.expr("if(position = n_samples OR ends_block, NULL, _block)")
    block_runs = _merge_adjacent_runs(candidates, "_block").withColumn(
        "enclosing", enclosing_block
    )
    offset_window = Window.partitionBy(*RECORDING_KEYS, "enclosing").orderBy("_block")
    block_size = F.expr("if(fault = 'end', position, NULL)")
    block_offset = F.sum(block_size).over(
        offset_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    offset_runs = block_runs.withColumn(
        "position", F.col("position") + F.zeroifnull(block_offset)
    )
    min_length_conditions = (
        f"fault = '{fault}' AND n_samples >= {count}"
        for fault, count in MIN_FAULT_SAMPLES.items()
    )
    return (
        _merge_adjacent_runs(offset_runs, "enclosing")
        .where(" OR ".join(min_length_conditions))
        .select(
            *RECORDING_KEYS,
            "fault",
            "first_idx",
            "last_idx",
            "n_samples",
            "start_time",
            "end_time",
        )
    )


def _merge_adjacent_runs(runs: DataFrame, partition_col: str) -> DataFrame:
    """Merge contiguous runs of the same fault (gaps and islands). ``position`` is a run's end."""
    keys = [*RECORDING_KEYS, partition_col, "fault", *AXES]
    running_count = F.sum("n_samples").over(
        rows_through_current(Window.partitionBy(*keys).orderBy("position"))
    )
    return (
        runs.withColumn("others_before", F.col("position") - running_count)
        .groupBy(*keys, "others_before")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            *(F.min(name).alias(name) for name in ("first_idx", "start_time")),
            *(F.max(name).alias(name) for name in ("position", "ends_block")),
            *(F.max(name).alias(name) for name in ("last_idx", "end_time")),
        )
    )


def recording_quality(spark: SparkSession, study_dir: str) -> DataFrame:
    """Audit every fast recording, also those that are unlisted or listed without samples."""
    metrics = audit_recordings(read_table(spark, study_dir, "accel_samples"))
    recordings = read_table(spark, study_dir, "recordings").select(
        *RECORDING_KEYS, "source_kind"
    )
    count_names = (
        "samples untimed incomplete lost_to_filter repeated_times backward gaps".split()
    )
    return (
        metrics.join(recordings, [*RECORDING_KEYS], "full")
        .where("n_samples IS NOT NULL OR source_kind = 'accel'")
        .selectExpr(
            *RECORDING_KEYS,
            "source_kind IS NOT NULL AS is_listed",
            *(f"n_{name}" for name in count_names),
            "first_time",
            "last_time",
            "n_epochs",
        )
        .fillna(0)
    )


def sample_rate_check(spark: SparkSession, study_dir: str) -> DataFrame:
    """Flag high-rate recordings whose measured and assumed sample rates differ by over 2%."""
    samples = read_table(spark, study_dir, "accel_samples")
    return measure_rates(samples, read_table(spark, study_dir, "recordings"))


def sensor_fault_runs(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report runs of missing, stuck or clipped samples in the high-rate recordings."""
    samples = read_table(spark, study_dir, "accel_samples")
    return find_faults(samples, read_table(spark, study_dir, "recordings"))
