"""Resample recordings by averaging samples per time bin ("epoch").

Samples are pre-aggregated map-side, so only one row per bin and task is shuffled, and a long
recording costs no more than many short ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from motionmill.functions.bins import Bins, FixedBins, clock_width, parse_binsize
from motionmill.functions.clock import MINUTE, bin_start, micros_to_interval, to_micros
from motionmill.functions.magnitude import svm
from motionmill.functions.sums import merge_sums, means_from_sums, sums
from motionmill.operators.gaps import fill_gaps
from motionmill.operators.lookup import with_group_aggregates
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.schema import (
    BLOCK_COLUMNS,
    RECORDING_KEYS,
    any_channel_names,
    require_columns,
    require_timestamp_ntz,
)


@any_channel_names
def epoch_means(
    samples: DataFrame, binsize: str, keys: Sequence[str] = RECORDING_KEYS
) -> DataFrame:
    """Average every value column per recording and bin of ``binsize``.

    Every bin between a recording's first and last timestamp gets a row, with nulls if it is empty.
    Missing values are skipped per column, and samples without a timestamp are dropped.
    ``epoch_start`` labels the bin and stores the bin size as metadata (see :func:`binsize_of`).
    Weeks and the period-end sizes (``ME``, ``QE``, ``YE``) are labelled by their last day.
    """
    bins = parse_binsize(binsize)
    value_cols = get_value_columns(samples, keys)
    return epochs_from_sums(
        sum_cells(samples, bins.cell, value_cols, keys), bins, value_cols, keys
    )


@any_channel_names
def epoch_means_at(
    samples: DataFrame, binsizes: Sequence[str], keys: Sequence[str] = RECORDING_KEYS
) -> DataFrame:
    """Compute :func:`epoch_means` for several bin sizes in one scan.

    Rows are identified by ``keys``, ``binsize`` and ``epoch_label``.
    """
    bin_specs = [parse_binsize(binsize) for binsize in dict.fromkeys(binsizes)]
    value_cols = get_value_columns(samples, keys)
    cells = sum_cells(
        samples, math.gcd(*(bins.cell for bins in bin_specs)), value_cols, keys
    )
    non_empty_bins = _roll_up_cells(cells, bin_specs, value_cols, keys).select(
        *keys, "_size", "_step", "_position", *means_from_sums(value_cols)
    )
    return fill_gaps(
        non_empty_bins, [*keys, "_size", "_step"], "_position", F.col("_step")
    ).select(
        *keys,
        _select_by_bin_size([F.lit(bins.name) for bins in bin_specs]).alias("binsize"),
        _select_by_bin_size([bins.label("_position") for bins in bin_specs]).alias(
            "epoch_label"
        ),
        *value_cols,
    )


def epochs_from_sums(
    cells: DataFrame,
    bins: Bins,
    value_cols: Sequence[str],
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Compute :func:`epoch_means` from partial sums, given one row per key and ``cell_start``."""
    if isinstance(bins, FixedBins) and not bins.anchored:
        bin_sums = cells.withColumn("_position", to_micros("cell_start"))
    else:
        bin_sums = _roll_up_cells(cells, [bins], value_cols, keys)
    non_empty_bins = bin_sums.select(*keys, "_position", *means_from_sums(value_cols))
    label = as_epoch_start(bins.label("_position"), bins.name)
    return fill_gaps(non_empty_bins, keys, "_position", bins.step).select(
        *keys, label, *value_cols
    )


def with_epoch_start(samples: DataFrame, binsize: str) -> DataFrame:
    """Add ``epoch_start``, the start of each timestamped sample's clock-aligned bin."""
    require_timestamp_ntz(samples, "sample_time")
    start = bin_start("sample_time", clock_width(binsize))
    return samples.select("*", as_epoch_start(start, binsize))


def group_by_epoch(
    samples: DataFrame, binsize: str, keys: Sequence[str] = RECORDING_KEYS
) -> GroupedData:
    """Group timestamped samples by key and clock-aligned ``epoch_start``."""
    return with_epoch_start(samples, binsize).groupBy(*keys, "epoch_start")


def group_by_day(epochs: DataFrame) -> GroupedData:
    """Group epochs by recording and calendar day (``activity_date``)."""
    return epochs.groupBy(*RECORDING_KEYS, F.expr("date(epoch_start) AS activity_date"))


def compute_svm_epochs(samples: DataFrame, binsize: str = "3min") -> DataFrame:
    """Compute the mean unfiltered ``svm`` of each clock-aligned bin that has a usable sample."""
    return group_by_epoch(filter_usable_samples(samples), binsize).agg(
        F.avg(svm()).alias("svm")
    )


def drop_empty_epochs(epochs: DataFrame) -> DataFrame:
    """Drop epochs whose ``svm`` is null."""
    require_columns(epochs, [*RECORDING_KEYS, "epoch_start", "svm"], "epochs")
    return epochs.where("svm IS NOT NULL")


def with_epoch_bounds(epochs: DataFrame) -> DataFrame:
    """Add each epoch's ``start_time`` and ``end_time``."""
    start = F.col("epoch_start")
    end = start + micros_to_interval(get_bin_width(epochs))
    return epochs.withColumns({"start_time": start, "end_time": end})


def as_epoch_start(label: Column, binsize: str) -> Column:
    """Alias ``label`` as ``epoch_start``, with the bin size as metadata that Parquet preserves."""
    return label.alias("epoch_start", metadata={"binsize": binsize})


def binsize_of(epochs: DataFrame) -> str:
    """Return the bin size stored in the ``epoch_start`` column metadata."""
    require_timestamp_ntz(epochs, "epoch_start", "epochs")
    binsize = epochs.schema["epoch_start"].metadata.get("binsize")
    if binsize is None:
        raise ValueError("The epochs carry no bin size; declare it with as_epoch_start")
    return binsize


def get_bin_width(epochs: DataFrame) -> int:
    """Return the bin width of clock-aligned ``epochs`` in microseconds."""
    return clock_width(binsize_of(epochs))


def get_value_columns(samples: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns to average.

    Raises ``ValueError`` if there are none, or if any is neither numeric nor boolean.
    """
    require_columns(samples, [*keys, "sample_time"])
    index_cols = (*keys, "sample_time", "sample_idx", *BLOCK_COLUMNS)
    fields = [field for field in samples.schema if field.name not in index_cols]
    non_numeric_cols = [
        f.name for f in fields if not isinstance(f.dataType, (NumericType, BooleanType))
    ]
    if non_numeric_cols:
        raise ValueError(
            f"Only numbers can be averaged, not these columns: {', '.join(non_numeric_cols)}"
        )
    if not fields:
        raise ValueError("The samples have no value column to average")
    return [field.name for field in fields]


def sum_cells(
    samples: DataFrame, width: int, value_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute partial sums of the timestamped samples per key and clock-aligned ``cell_start``."""
    require_timestamp_ntz(samples, "sample_time")
    cell_start = bin_start("sample_time", width).alias("cell_start")
    return samples.groupBy(*keys, cell_start).agg(*sums(value_cols))


def _roll_up_cells(
    cells: DataFrame,
    bin_specs: Sequence[Bins],
    value_cols: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Roll cell sums up into bins of each size, with ``_size`` as the index into ``bin_specs``."""
    if any(bins.anchored for bins in bin_specs):
        # A window per key is safe here: a year has only half a million minutes at any sample rate.
        if math.gcd(*(bins.cell for bins in bin_specs)) >= MINUTE:
            cells = cells.withColumn(
                "_first", F.min("cell_start").over(Window.partitionBy(*keys))
            )
        else:
            cells = with_group_aggregates(cells, keys, {"_first": F.min("cell_start")})
    bin_assignments = (
        F.struct(
            F.lit(size_idx).alias("_size"),
            F.lit(bins.step).cast("long").alias("_step"),
            bins.index("cell_start").alias("_index"),
            (bins.origin("_first") if bins.anchored else F.lit(0)).alias("_origin"),
        )
        for size_idx, bins in enumerate(bin_specs)
    )
    position = F.expr("_index - pmod(_index - _origin, _step) AS _position")
    exploded = cells.select("*", F.inline(F.array(*bin_assignments)))
    return exploded.groupBy(*keys, "_size", "_step", position).agg(
        *merge_sums(value_cols)
    )


def _select_by_bin_size(choices: Sequence[Column]) -> Column:
    return F.coalesce(
        *(F.when(F.expr(f"_size = {n}"), choice) for n, choice in enumerate(choices))
    )
