"""Gap filling: add a row for each empty bin of a series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.clock import int_div
from motionmill.operators.ordering import Ordering, split_lag_lead
from motionmill.session import block_rows, get_shuffle_partitions


def fill_gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, step: Column | int
) -> DataFrame:
    """Add a row of nulls wherever the integer ``position_col`` skips a ``step`` within a key.

    ``step`` is a number or an expression over the keys. Each row generates the gap that follows it,
    so empty bins are never shuffled. Only a gap that crosses a block boundary can be very long, for
    example after a clock reset to 1970; those gaps are generated across many tasks.
    """
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    ordering = Ordering(
        keys, position_col, int_div(int_div(position_col, step), block_rows(df))
    )
    interior_df, boundary_df = split_lag_lead(df, ordering, following=[position_col])
    num_bins = F.coalesce(
        int_div(F.col(f"next_{position_col}") - F.col(position_col), step), F.lit(1)
    )
    filled_df = interior_df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), num_bins - 1))
    )
    is_original = F.col("_offset") == 0
    return filled_df.unionByName(
        repeat_rows(boundary_df, [*keys, position_col], num_bins, "_offset")
    ).select(
        *keys,
        (F.col(position_col) + F.col("_offset") * step).alias(position_col),
        *(F.when(is_original, F.col(name)).alias(name) for name in value_cols),
    )


def repeat_rows(
    df: DataFrame, keys: Sequence[str], num_copies: Column, index_col: str
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 0 in ``index_col``.

    ``num_copies`` must be positive and may be very large, so the work is repartitioned by ``keys``
    and page. The keys must be deterministic values, not floating-point sums, so that a retried task
    sends every row to the same partition.
    """
    page_size = block_rows(df)
    pages_df = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(page_size)))
    )
    copy_indices = F.sequence(
        "_page", F.least(F.col("_page") + page_size, num_copies) - 1
    )
    repartitioned_df = pages_df.repartition(get_shuffle_partitions(df), *keys, "_page")
    return repartitioned_df.withColumn(index_col, F.explode(copy_indices)).drop("_page")
