"""Range joins between timestamped rows and the intervals of the same recording."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionmill.functions.clock import (
    bin_start,
    floor_to,
    from_micros,
    int_div,
    to_micros,
)
from motionmill.operators.gaps import repeat_rows
from motionmill.operators.lookup import Lookup
from motionmill.schema import RECORDING_KEYS
from motionmill.workspace import materialise


def clip_to_recordings(
    intervals_df: DataFrame, df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Clip ``start_time..end_time`` to the time range of the recording's rows in ``df``.

    Empty, reversed, open-ended and out-of-range intervals are dropped. This bounds the cost of a
    mistyped end time, even one that is years too late, by the length of the recording.
    """
    time_ranges_df = df.groupBy(*RECORDING_KEYS).agg(
        F.min(start_col).alias("_from"),
        F.expr(f"max({end_col}) + INTERVAL 1 MICROSECOND AS _until"),
    )
    clipped_bounds = {
        "start_time": F.greatest("start_time", "_from"),
        "end_time": F.least("end_time", "_until"),
    }
    return (
        Lookup(materialise(time_ranges_df), RECORDING_KEYS)
        .join(intervals_df.where("start_time < end_time"))
        .withColumns(clipped_bounds)
        .where("start_time < end_time")
        .drop("_from", "_until")
    )


def join_covering_intervals(
    df: DataFrame, intervals_df: DataFrame, start_col: str, end_col: str, bin_width: int
) -> DataFrame:
    """Left-join each row to intervals with ``start_time <= start_col`` and ``end_col < end_time``.

    Each interval is replicated to every time bin that it overlaps. This turns the range join into
    an equi-join that compares a row only with nearby intervals. Set ``bin_width`` to about a
    typical interval's length, in microseconds, and clip the intervals first.
    """
    first_bin = floor_to(to_micros("start_time"), bin_width)
    num_bins = int_div(to_micros("end_time") - 1 - first_bin, bin_width) + 1
    interval_bins_df = repeat_rows(
        intervals_df, [*RECORDING_KEYS, "start_time"], num_bins, "_nth"
    ).select(
        *intervals_df.columns,
        from_micros(first_bin + F.col("_nth") * bin_width).alias("_cell"),
    )
    binned_df = df.withColumn("_cell", bin_start(start_col, bin_width))
    is_covered = F.expr(f"start_time <= {start_col} AND {end_col} < end_time")
    lookup = Lookup(materialise(interval_bins_df), [*RECORDING_KEYS, "_cell"])
    return lookup.join(binned_df, "left", is_covered).drop("_cell")
