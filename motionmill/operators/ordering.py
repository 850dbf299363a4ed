"""Window functions over series that are too long for one task.

``Window.partitionBy("recording_id")`` would sort a whole recording on one core. These operators
produce the same results from windows over bounded blocks of a series. Only one or two rows per
block are shuffled to a per-series partition, to resolve the values at block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.clock import int_div, to_micros
from motionmill.operators.index_blocks import IndexBlocks
from motionmill.schema import RECORDING_KEYS
from motionmill.session import block_rows


@dataclass(frozen=True)
class Ordering:
    """Defines one series per ``keys``, ordered by the unique, non-null column ``by``.

    ``block`` partitions a series into bounded blocks and must be non-decreasing in ``by``.
    """

    keys: Sequence[str]
    by: str
    block: Column | IndexBlocks

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the ``_block`` column used by :meth:`within_block` and :meth:`across_blocks`."""
        if isinstance(self.block, IndexBlocks):
            return self.block.cut(df)
        return df.withColumn("_block", self.block)

    def within_block(self) -> WindowSpec:
        """Return an ordered window over the rows of one block."""
        return Window.partitionBy(*self.keys, "_block").orderBy(self.by)

    def across_blocks(self) -> WindowSpec:
        """Return an ordered window over one series, for DataFrames with a summary row per block."""
        return Window.partitionBy(*self.keys).orderBy("_block")


def sample_order(
    samples_df: DataFrame, keys: Sequence[str] = RECORDING_KEYS
) -> Ordering:
    """Return an ordering by ``sample_idx``, the order in which the device wrote its samples."""
    blocks = IndexBlocks(samples_df, keys, {"_block": block_rows(samples_df)})
    return Ordering(keys, "sample_idx", blocks)


def time_order(
    df: DataFrame, time_col: str, spacing: int, keys: Sequence[str] = RECORDING_KEYS
) -> Ordering:
    """Return an ordering by ``time_col``, for rows about ``spacing`` microseconds apart or more."""
    return Ordering(
        keys, time_col, int_div(int_div(to_micros(time_col), spacing), block_rows(df))
    )


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_lag_lead(
    df: DataFrame,
    ordering: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_<name>`` and ``next_<name>``: ``lag`` and ``lead`` over the whole series."""
    interior_df, boundary_df = split_lag_lead(df, ordering, previous, following)
    return interior_df.unionByName(boundary_df)


def split_lag_lead(
    df: DataFrame,
    ordering: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`with_lag_lead` in two parts: each block's interior rows and its boundary rows.

    Both parts reuse the same shuffle, so ``df`` is computed once if they are used in one query.
    """
    shifts = [(f"prev_{name}", F.lag(name), "_is_first") for name in previous]
    shifts += [(f"next_{name}", F.lead(name), "_is_last") for name in following]
    block_window = ordering.within_block()
    windowed_df = ordering.cut(df).withColumns(
        {
            "_is_first": F.lag(ordering.by).over(block_window).isNull(),
            "_is_last": F.lead(ordering.by).over(block_window).isNull(),
            **{name: shifted.over(block_window) for name, shifted, _ in shifts},
        }
    )
    series_window = Window.partitionBy(*ordering.keys).orderBy(ordering.by)
    boundary_df = windowed_df.where("_is_first OR _is_last").withColumns(
        {
            name: F.when(F.col(boundary_flag), shifted.over(series_window)).otherwise(
                F.col(name)
            )
            for name, shifted, boundary_flag in shifts
        }
    )
    temp_cols = ("_block", "_is_first", "_is_last")
    return windowed_df.where("NOT (_is_first OR _is_last)").drop(
        *temp_cols
    ), boundary_df.drop(*temp_cols)


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Number each series' rows from 0. ``df`` is read twice, once only to count rows per block.

    The result keeps ``_block`` and its partitioning, so further block windows need no shuffle.
    """
    block_keys = [*ordering.keys, "_block"]
    blocked_df = ordering.cut(df)
    offset = F.coalesce(
        F.sum("count").over(rows_before_current(ordering.across_blocks())), F.lit(0)
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, offset.alias("_earlier"))
    )
    row_number = F.col("_earlier") + F.row_number().over(ordering.within_block()) - 1
    return (
        blocked_df.join(offsets_df, block_keys, "left")
        .withColumn(output_col, row_number)
        .drop("_earlier")
    )


def with_range_window(
    df: DataFrame,
    time_col: str,
    spacing: int,
    max_distance: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Add window columns that depend only on rows within ``max_distance`` microseconds of each row.

    ``build_columns`` receives a window ordered by microseconds, ready for ``rangeBetween``. Rows
    near a block boundary are replicated to the adjacent block, so only one shuffle is needed.
    """
    block_width = max(spacing * block_rows(df), max_distance)
    replicated_df = df.withColumn("_at", to_micros(time_col)).selectExpr(
        "*",
        f"explode(sequence((_at - {max_distance}) div {block_width}, (_at + {max_distance}) div {block_width})) _block",
    )
    windowed_df = replicated_df.withColumns(
        dict(build_columns(Window.partitionBy(*keys, "_block").orderBy("_at")))
    )
    return windowed_df.where(f"_block = _at div {block_width}").drop("_at", "_block")
