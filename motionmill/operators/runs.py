"""Merge nearby rows into runs of any length (the gaps-and-islands problem)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionmill.functions.clock import floor_to, from_micros, to_micros
from motionmill.operators.ordering import rows_before_current, rows_through_current
from motionmill.schema import RECORDING_KEYS
from motionmill.session import block_rows

Aggregations = Mapping[str, Callable[[str], Column]]


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Aggregations,
    spacing: int = 1,
) -> DataFrame:
    """Merge the integer ranges ``run_first..run_last`` that overlap or are at most ``max_gap`` apart.

    ``aggregations`` maps each other column to ``F.sum``, ``F.min`` or ``F.max``. ``spacing`` is the
    typical distance between rows and only affects the block size.

    Ranges are merged within blocks first. The one or two near a block's boundaries are then merged
    per key; all others are already complete and stay distributed across the cluster.
    """
    block_width = spacing * block_rows(df)
    block_starts = F.sequence(
        floor_to("run_first", block_width),
        floor_to("run_last", block_width),
        F.lit(block_width),
    )
    clipped_df = df.withColumn("_block", F.explode(block_starts)).selectExpr(
        *keys,
        "_block",
        "greatest(run_first, _block) AS run_first",
        f"least(run_last, _block + {block_width}) AS run_last",
        *(f"if(run_first >= _block, {name}, NULL) AS {name}" for name in aggregations),
    )
    is_complete = (
        f"least(run_first - _block, _block + {block_width} - run_last) > {max_gap}"
    )
    partial_runs_df = _merge_per_block(clipped_df, keys, max_gap, aggregations)
    regrouped_df = partial_runs_df.withColumn(
        "_block", F.expr(f"if({is_complete}, _block, NULL)")
    )
    return _merge_per_block(regrouped_df, keys, max_gap, aggregations).drop("_block")


def merge_periods(
    df: DataFrame,
    max_gap: int,
    aggregations: Aggregations,
    spacing: int,
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Apply :func:`merge_runs` to ``start_time..end_time``, with distances in microseconds."""
    bounds = {"run_first": to_micros("start_time"), "run_last": to_micros("end_time")}
    return merge_runs(
        df.withColumns(bounds), keys, max_gap, aggregations, spacing
    ).select(
        *keys,
        from_micros("run_first").alias("start_time"),
        from_micros("run_last").alias("end_time"),
        *aggregations,
    )


def _merge_per_block(
    ranges_df: DataFrame, keys: Sequence[str], max_gap: int, aggregations: Aggregations
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block").orderBy("run_first")
    is_run_start = (
        F.col("run_first")
        > F.max("run_last").over(rows_before_current(block_window)) + max_gap
    )
    return (
        ranges_df.withColumn("_opens", is_run_start)
        .withColumn(
            "_run", F.count_if("_opens").over(rows_through_current(block_window))
        )
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
        .drop("_run")
    )
