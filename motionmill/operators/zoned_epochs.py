"""Time-zone-aware epoch aggregation that handles daylight saving time (DST) transitions.

Bins in hours or smaller units measure elapsed time from the local midnight before a recording's
first sample, so a repeated hour produces two bins and a skipped hour none. Days and longer periods
follow the local calendar, so a day may last 23 or 25 hours. Both match ``pandas.resample``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.bins import Bins, FixedBins, parse_binsize
from motionmill.functions.clock import (
    DAY,
    SECOND,
    micros_to_interval,
    floor_to,
    from_micros,
    to_micros,
)
from motionmill.functions.sums import merge_sums, means_from_sums, sums
from motionmill.functions.zones import utc_to_instant, to_local, to_utc, instant_to_utc
from motionmill.operators.epochs import epochs_from_sums
from motionmill.operators.gaps import fill_gaps
from motionmill.operators.lookup import with_group_aggregates
from motionmill.schema import RECORDING_KEYS

# Since 1970, every time zone's UTC offset has been a multiple of this.
_OFFSET_UNIT = 30 * SECOND


def zoned_cell_width(bins: Bins) -> int:
    """Return a width for UTC pre-aggregation cells that cross no bin boundary in any time zone."""
    return math.gcd(bins.cell, _OFFSET_UNIT)


def zoned_epochs_from_sums(
    cells: DataFrame,
    bins: Bins,
    zone: str,
    values: Sequence[str],
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Compute the means per bin from partial sums, including rows for empty bins.

    ``cells`` holds the sums per key and UTC cell of width :func:`zoned_cell_width`.
    ``epoch_start`` is a zoned timestamp with the bin size and time zone in its column metadata.
    """
    return _aggregate_zoned_epochs(
        cells, "cell_start", merge_sums(values), bins, zone, values, keys
    )


def zoned_epoch_means(
    samples: DataFrame,
    sample_times: DataFrame,
    bins: Bins,
    zone: str,
    values: Sequence[str],
    keys: Sequence[str] = RECORDING_KEYS,
    daily_sums: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`zoned_epochs_from_sums`, but aggregate UTC samples directly into their bins.

    A low-rate logger has at most one sample per cell, so pre-aggregating by cell would shuffle
    every row. Instead, each key's first day is looked up in ``sample_times``, which holds the same
    samples before any expensive transformation.

    ``daily_sums`` is the output of :func:`sum_local_days` for this zone. If given, it replaces
    ``sample_times``, and whole-day bins are computed from it alone.
    """
    timestamped = samples.where("sample_time IS NOT NULL")
    sample_times = sample_times if daily_sums is None else daily_sums
    return _aggregate_zoned_epochs(
        timestamped,
        "sample_time",
        sums(values),
        bins,
        zone,
        values,
        keys,
        sample_times,
        daily_sums,
    )


def sum_local_days(
    samples: DataFrame,
    zones: Sequence[str],
    values: Sequence[str],
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Sum UTC samples by key, ``_zone`` and local day (returned as ``cell_start``).

    Each row also includes the earliest ``sample_time`` of that day.
    """
    timestamped = samples.where("sample_time IS NOT NULL")
    exploded = timestamped.withColumn(
        "_zone", F.explode(F.lit(list(dict.fromkeys(zones))))
    )
    agg_exprs = F.min("sample_time").alias("sample_time"), *sums(values)
    return _aggregate_local_cells(
        exploded, "sample_time", agg_exprs, DAY, F.col("_zone"), [*keys, "_zone"]
    )


def zoned_epoch_end(start: Column | str, binsize: str, zone: str) -> Column:
    """Return the end instant of the fixed-size bin (e.g. hours or days) beginning at ``start``."""
    bins = parse_binsize(binsize)
    if not isinstance(bins, FixedBins):
        raise ValueError(f"Bin size {binsize!r} is a calendar period")
    if _is_elapsed_time_bin(bins):
        return utc_to_instant(instant_to_utc(start) + micros_to_interval(bins.step))
    midnight = _local_midnight(instant_to_utc(start), zone)
    return utc_to_instant(to_utc(midnight + micros_to_interval(bins.step), zone))


def _is_elapsed_time_bin(bins: Bins) -> bool:
    return isinstance(bins, FixedBins) and not bins.in_days


def _local_midnight(utc_time: Column | str, zone: str) -> Column:
    return F.to_date(to_local(utc_time, zone)).cast("timestamp_ntz")


def _aggregate_local_cells(
    df: DataFrame,
    time_col: str,
    agg_exprs: Sequence[Column],
    width: int,
    zone: Column | str,
    keys: Sequence[str],
) -> DataFrame:
    localised = df.withColumn("_local", to_micros(to_local(time_col, zone)))
    cells = localised.groupBy(*keys, floor_to("_local", width).alias("cell_start")).agg(
        *agg_exprs
    )
    return cells.withColumn("cell_start", from_micros("cell_start"))


def _aggregate_zoned_epochs(
    df: DataFrame,
    time_col: str,
    agg_exprs: Sequence[Column],
    bins: Bins,
    zone: str,
    values: Sequence[str],
    keys: Sequence[str],
    sample_times: DataFrame | None = None,
    daily_sums: DataFrame | None = None,
) -> DataFrame:
    if _is_elapsed_time_bin(bins):
        origin = to_micros(to_utc(_local_midnight(F.min(time_col), zone), zone))
        with_origin = with_group_aggregates(df, keys, {"_origin": origin}, sample_times)
        micros = to_micros(time_col)
        position = (micros - F.pmod(micros - F.col("_origin"), F.lit(bins.step))).alias(
            "_position"
        )
        bin_sums = with_origin.groupBy(*keys, position).agg(*agg_exprs)
        bin_means = bin_sums.select(*keys, "_position", *means_from_sums(values))
        epochs = fill_gaps(bin_means, keys, "_position", bins.step)
        start = from_micros("_position")
    else:
        use_daily_sums = daily_sums is not None and bins.cell == DAY
        cells = (
            daily_sums
            if use_daily_sums
            else _aggregate_local_cells(df, time_col, agg_exprs, bins.cell, zone, keys)
        )
        epochs = epochs_from_sums(cells, bins, values, keys)
        start = to_utc("epoch_start", zone)
    epoch_start = utc_to_instant(start).alias(
        "epoch_start", metadata={"binsize": bins.name, "zone": zone}
    )
    return epochs.select(*keys, epoch_start, *values)
