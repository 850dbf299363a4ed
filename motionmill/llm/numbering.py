"""Prefix sums and global row numbers that avoid sorting a whole table in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionmill.operators.ordering import Ordering, rows_before_current
from motionmill.session import get_shuffle_partitions
from motionmill.workspace import stage

_BLOCKS_PER_TASK = 4

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33


def block_id_by_hash(df: DataFrame, hash_col: str | Column) -> Column:
    """Map a 64-bit hash to an order-preserving block id, with a few blocks per task."""
    return F.shiftright(
        hash_col, 64 - (_BLOCKS_PER_TASK * get_shuffle_partitions(df) - 1).bit_length()
    )


def block_id_by_number(df: DataFrame, col_name: str, count: int) -> Column:
    """Map an integer below ``count`` to an order-preserving block id, with a few blocks per task."""
    return F.expr(
        f"{col_name} div {count // (_BLOCKS_PER_TASK * get_shuffle_partitions(df)) + 1}"
    )


def with_prefix_sum(
    df: DataFrame, ordering: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each key. ``df`` is read twice."""
    rows = ordering.cut(df)
    keys = [*ordering.keys, "_block"]
    block_totals = rows.groupBy(*keys).agg(F.sum(value_col).alias("_amount"))
    block_offset = F.zeroifnull(
        F.sum("_amount").over(rows_before_current(ordering.across_blocks()))
    )
    local_sum = F.zeroifnull(
        F.sum(value_col).over(rows_before_current(ordering.within_block()))
    )
    joined = rows.join(block_totals.select(*keys, block_offset.alias("_earlier")), keys)
    return joined.withColumn(output_col, F.col("_earlier") + local_sum).drop(
        "_block", "_earlier"
    )


def with_row_numbers(
    df: DataFrame, order_by: list[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 0 in the given order, and return them with the total row count.

    Tied rows get consecutive numbers. To avoid skew, they are spread over tasks by input partition
    id, which, unlike row order, is stable when a failed task is retried.
    """
    order_by = [*order_by, F.col("_tie")]
    partitioned = df.withColumn("_tie", F.spark_partition_id()).repartitionByRange(
        *order_by
    )
    indexed = partitioned.sortWithinPartitions(*order_by).withColumn(
        "_at", F.monotonically_increasing_id()
    )
    rows = stage(indexed.drop("_tie"), "sorted").withColumn(
        "_part", F.shiftright("_at", _ROW_BITS)
    )
    offset = F.zeroifnull(
        F.sum("count").over(rows_before_current(Window.orderBy("_part")))
    )
    # One row per shuffle partition.
    partition_offsets = (
        rows.groupBy("_part").count().select("_part", offset.alias("_earlier"))
    )
    row_number = F.col("_earlier") + F.col("_at") % (1 << _ROW_BITS)
    result = rows.join(F.broadcast(partition_offsets), "_part").withColumn(
        output_col, row_number
    )
    return result.drop("_at", "_part", "_earlier"), rows.count()
