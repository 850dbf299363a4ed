"""Split recordings into segments of continuous sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.clock import SECOND, micros_between
from motionmill.operators.ordering import (
    rows_before_current,
    sample_order,
    rows_through_current,
)
from motionmill.schema import RECORDING_KEYS, require_columns


def with_segments(
    samples: DataFrame, max_gap: int = SECOND, keys: Sequence[str] = RECORDING_KEYS
) -> DataFrame:
    """Add a 1-based ``segment_no`` and each sample's 0-based ``segment_pos`` within its segment.

    A segment ends where time goes backwards or jumps ahead by more than ``max_gap`` microseconds.
    Samples without a timestamp are dropped. Breaks are detected within each block; per-block
    summaries then give the number of breaks before each block and the position of the last one.
    """
    require_columns(samples, [*keys, "sample_idx", "sample_time"])
    ordering = sample_order(samples, keys)
    block_window = ordering.within_block()
    series_window = ordering.across_blocks()
    block_keys = [*keys, "_block"]

    def is_break(prev_time: Column, time_col: str) -> Column:
        return ~micros_between(prev_time, time_col).between(0, max_gap)

    flagged_df = ordering.cut(samples.where("sample_time IS NOT NULL")).withColumns(
        {
            "_row": F.row_number().over(block_window) - 1,
            "_breaks": is_break(F.lag("sample_time").over(block_window), "sample_time"),
        }
    )
    summaries_df = flagged_df.groupBy(*block_keys).agg(
        F.count("*").alias("rows"),
        F.count_if("_breaks").alias("inner_breaks"),
        F.max(F.when(F.col("_breaks"), F.col("_row"))).alias("last_inner_break"),
        F.min_by("sample_time", "sample_idx").alias("opening_time"),
        F.max_by("sample_time", "sample_idx").alias("closing_time"),
    )
    is_boundary_break = is_break(
        F.lag("closing_time").over(series_window), "opening_time"
    )
    offsets_df = summaries_df.withColumns(
        {
            "opens": F.coalesce(is_boundary_break, F.lit(True)),
            "offset": F.sum("rows").over(rows_through_current(series_window))
            - F.col("rows"),
        }
    )
    cumulative_breaks = F.sum(F.expr("int(opens) + inner_breaks")).over(
        rows_through_current(series_window)
    )
    last_break = F.expr("offset + coalesce(last_inner_break, if(opens, 0, NULL))")
    rows_since_break = F.col("offset") - F.max(last_break).over(
        rows_before_current(series_window)
    )
    block_starts_df = offsets_df.select(
        *block_keys,
        (cumulative_breaks - F.col("inner_breaks")).alias("_segment"),
        F.when(F.col("opens"), 0).otherwise(rows_since_break).alias("_position"),
    )
    last_local_break = F.max(F.when(F.col("_breaks"), F.col("_row"))).over(
        rows_through_current(block_window)
    )
    local_breaks_df = flagged_df.withColumns(
        {
            "_own_breaks": F.count_if("_breaks").over(
                rows_through_current(block_window)
            ),
            "_own_break": last_local_break,
        }
    )
    return local_breaks_df.join(
        block_starts_df.hint("shuffle_hash"), block_keys
    ).select(
        *samples.columns,
        F.expr("_segment + _own_breaks AS segment_no"),
        F.expr("coalesce(_row - _own_break, _row + _position) AS segment_pos"),
    )
