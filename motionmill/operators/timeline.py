"""Deduplicate a recording's samples by timestamp and resample them to a uniform rate."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.clock import MILLISECOND, SECOND, from_micros, to_micros
from motionmill.functions.magnitude import finite_or_null
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.ordering import time_order, with_range_window, with_row_number
from motionmill.schema import AXES, RECORDING_KEYS, require_columns
from motionmill.sources.study import read_table
from motionmill.workspace import new_scratch_path, write_table

_TYPICAL_SPACING = 10 * MILLISECOND


def deduplicate_by_time(samples_df: DataFrame) -> DataFrame:
    """Keep one sample per recording and timestamp, numbered in time order from 0 in ``sample_no``.

    Of the ``n_copies`` samples that share a timestamp, the row with the most finite axes is kept,
    with ties broken by the lowest ``sample_idx``. Samples without a timestamp are dropped.
    """
    require_columns(samples_df, [*RECORDING_KEYS, "sample_idx", "sample_time", *AXES])
    timestamped_df = samples_df.where("sample_time IS NOT NULL").withColumns(
        {a: finite_or_null(a) for a in AXES}
    )
    null_count = F.expr(
        "int(ax IS NULL) + int(ay IS NULL) + int(az IS NULL) AS missing"
    )
    deduplicated_df = timestamped_df.groupBy(*RECORDING_KEYS, "sample_time").agg(
        F.min(F.struct(null_count, "sample_idx", *AXES)).alias("best"),
        F.count("*").alias("n_copies"),
    )
    ordering = time_order(deduplicated_df, "sample_time", _TYPICAL_SPACING)
    return with_row_number(deduplicated_df, ordering, "sample_no").select(
        *RECORDING_KEYS,
        "sample_time",
        "sample_no",
        *(f"best.{name}" for name in ("sample_idx", *AXES)),
        "n_copies",
    )


def interpolate_to_grid(
    samples_df: DataFrame, step: int = _TYPICAL_SPACING, max_gap: int = SECOND
) -> DataFrame:
    """Linearly interpolate the axes at every timestamp that is a multiple of ``step`` microseconds.

    Samples that share a timestamp are averaged. Nothing is extrapolated, and gaps longer than
    ``max_gap`` are not filled.
    """
    points_df = (
        filter_usable_samples(samples_df)
        .groupBy(*RECORDING_KEYS, "sample_time")
        .agg(*(F.avg(axis).alias(axis) for axis in AXES))
        .withColumn("at", to_micros("sample_time"))
    )

    def build_lead_columns(window: WindowSpec) -> dict:
        return {f"next_{name}": F.lead(name).over(window) for name in ("at", *AXES)}

    intervals_df = with_range_window(
        points_df, "sample_time", step, max_gap, build_lead_columns
    ).selectExpr(
        "*",
        f"at + pmod(-at, {step}) AS first_tick",
        f"if(next_at - at <= {max_gap}, next_at - 1, at) AS last_tick",
    )
    grid_df = intervals_df.where("first_tick <= last_tick").withColumn(
        "tick", F.expr(f"explode(sequence(first_tick, last_tick, {step}))")
    )
    weight = "(tick - at) / (next_at - at)"
    return grid_df.select(
        *RECORDING_KEYS,
        from_micros("tick").alias("grid_time"),
        *(
            F.expr(f"if(tick = at, {a}, {a} + (next_{a} - {a}) * {weight}) AS {a}")
            for a in AXES
        ),
        F.expr("tick != at AS interpolated"),
    )


def sample_time_cleanup(spark: SparkSession, study_dir: str) -> DataFrame:
    """Deduplicate and renumber ``accel_samples`` by time, write them and return the stored table."""
    cleaned_df = deduplicate_by_time(read_table(spark, study_dir, "accel_samples"))
    return write_table(cleaned_df, new_scratch_path(spark, "cleaned-samples"))


def resample_uniform(spark: SparkSession, study_dir: str) -> DataFrame:
    """Resample ``accel_samples`` to the uniform 100 Hz grid that the default filter assumes."""
    return interpolate_to_grid(read_table(spark, study_dir, "accel_samples"))
