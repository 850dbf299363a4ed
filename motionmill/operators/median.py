"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionmill.operators.ordering import Ordering, rows_through_current
from motionmill.workspace import materialise

_BLOCKS_PER_OCTAVE = 1024
# Every positive double is greater than 2 ** -_OCTAVE_OFFSET.
_OCTAVE_OFFSET = 1075


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_values`` and the ``median`` of a column of finite numbers, per non-null key.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    counts values in narrow buckets first, and sorts only the buckets that contain the middle ranks.
    """
    non_null_df = df.select(*keys, F.col(value_col).alias("_value")).where(
        "_value IS NOT NULL"
    )
    log_bucket = F.expr(
        f"coalesce(sign(_value) * floor((log2(abs(_value)) + {_OCTAVE_OFFSET})"
        f" * {_BLOCKS_PER_OCTAVE}), 0)"
    )
    ordering = Ordering(keys, "_value", log_bucket.cast("long"))
    counts_df = materialise(ordering.cut(non_null_df.groupBy(*keys, "_value").count()))

    series_window = ordering.across_blocks()
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_blocks_df = (
        counts_df.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("size"))
        .withColumn("n_values", F.sum("size").over(unbounded_window))
        .withColumn(
            "below",
            F.sum("size").over(rows_through_current(series_window)) - F.col("size"),
        )
        .where("n_values BETWEEN 2 * below AND 2 * (below + size)")
    )
    return (
        counts_df.join(median_blocks_df, [*keys, "_block"])
        .withColumn(
            "rank",
            F.col("below")
            + F.sum("count").over(rows_through_current(ordering.within_block())),
        )
        .where("n_values BETWEEN 2 * (rank - count) AND 2 * rank")
        .groupBy(*keys, "n_values")
        .agg(F.avg("_value").alias("median"))
    )


def median_of_sorted(array_col: str) -> Column:
    """Return the median of a sorted array column, for groups that are known to be small."""
    return F.expr(
        f"({array_col}[(size({array_col}) - 1) div 2] + {array_col}[size({array_col}) div 2]) / 2"
    )
