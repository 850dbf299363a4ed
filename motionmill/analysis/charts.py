"""Prepare data for line charts of ``svm`` over time, keeping gaps visible."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.bins import FixedBins, parse_binsize
from motionmill.functions.clock import (
    MINUTE,
    from_micros,
    micros_between,
    int_div,
    to_micros,
)
from motionmill.functions.magnitude import svm
from motionmill.operators.epochs import (
    group_by_epoch,
    drop_empty_epochs,
    compute_svm_epochs,
    get_bin_width,
)
from motionmill.operators.gaps import fill_gaps
from motionmill.operators.lookup import Lookup, with_group_aggregates
from motionmill.operators.median import median_of_sorted
from motionmill.operators.ordering import time_order, with_range_window, with_row_number
from motionmill.schema import RECORDING_KEYS, require_columns
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, stage

# Tick spacing for short and long series, and the minimum length of a long series, all in points.
_CLOSE_TICKS = 10
_WIDE_TICKS = 100
_LONG_SERIES = 1_000


class ChartLayers(NamedTuple):
    """The ``points`` of a chart's line and the ``ticks`` of its time axis.

    If points are a fixed ``step`` of microseconds apart, empty points may be omitted.
    """

    points: DataFrame
    ticks: DataFrame
    step: int | None


def chart_points_with_spans(
    epochs: DataFrame,
    keys: Sequence[str] = RECORDING_KEYS,
    spans: DataFrame | None = None,
    fill: bool = True,
) -> DataFrame:
    """Return :func:`chart_points` joined with ``first_start``, ``last_start`` and ``n_points``.

    Only these spans, one row per recording, are materialised. Computing them takes an extra scan of
    the epoch timestamps unless ``spans`` is given. If ``fill`` is false, missing bins are not filled.
    """
    spans = chart_spans(epochs, keys) if spans is None else spans
    join_keys = [*keys, "_all"]
    step = _fixed_step(epochs)
    points = epochs.select(*keys, "epoch_start", "svm", F.lit(0).alias("_all"))
    if step is None:
        points = with_row_number(
            points, time_order(points, "epoch_start", MINUTE, join_keys), "point_no"
        )
        return Lookup(spans, join_keys).join(points).drop("_all", "_block")
    points = points.withColumn("at", to_micros("epoch_start"))
    if fill:
        points = fill_gaps(points, join_keys, "at", step)
    joined = Lookup(spans, join_keys).join(
        points.withColumn("epoch_start", from_micros("at")), "left"
    )
    point_no = int_div(micros_between("first_start", "epoch_start"), step)
    return joined.withColumn("point_no", point_no).drop("_all", "at")


def chart_spans(epochs: DataFrame, keys: Sequence[str] = RECORDING_KEYS) -> DataFrame:
    """Compute and materialise each recording's ``first_start``, ``last_start`` and ``n_points``."""
    require_columns(epochs, [*keys, "epoch_start", "svm"], "epochs")
    first_start = F.min("epoch_start")
    last_start = F.max("epoch_start")
    step = _fixed_step(epochs)
    # Avoiding a count lets Spark take the min and max from the samples and skip the epoch grouping.
    n_points = (
        int_div(micros_between(first_start, last_start), step) + 1
        if step
        else F.count("*")
    )
    grouped = epochs.withColumn("_all", F.lit(0)).groupBy(*keys, "_all")
    spans = materialise(
        grouped.agg(
            first_start.alias("first_start"),
            last_start.alias("last_start"),
            n_points.alias("n_points"),
        )
    )
    if spans.isEmpty():
        raise ValueError("There are no epochs to chart")
    return spans


def chart_points(epochs: DataFrame, keys: Sequence[str] = RECORDING_KEYS) -> DataFrame:
    """Return each recording's ``epoch_start`` and ``svm``, numbered in time order by ``point_no``.

    Empty epochs have a null ``svm``, which breaks the chart's line. With fixed-width bins they may
    be omitted from ``epochs``. Raises an error if ``epochs`` has no rows or lacks a required column.
    """
    return chart_points_with_spans(epochs, keys).select(
        *keys, "epoch_start", "point_no", "svm"
    )


def with_ticks(points: DataFrame, max_ticks: int | None = None) -> DataFrame:
    """Add tick ``spacing`` and ``tick_label`` to the output of :func:`chart_points_with_spans`.

    The label is null for points between ticks. If ``max_ticks`` is set, the spacing is multiplied
    by the smallest integer that keeps a chart within that limit.
    """
    spacing = _tick_spacing(max_ticks)
    label = F.when(
        F.col("point_no") % spacing == 0, F.col("epoch_start").cast("string")
    )
    return points.withColumns({"spacing": spacing, "tick_label": label})


def build_chart_layers(epochs: DataFrame, max_ticks: int | None = None) -> ChartLayers:
    """Build a chart's points (:func:`chart_points_with_spans`) and ticks (:func:`with_ticks`).

    With fixed-width bins, ticks are derived from each recording's span without reading its epochs.
    """
    require_columns(
        epochs, columns := [*RECORDING_KEYS, "epoch_start", "svm"], "epochs"
    )
    if step := _fixed_step(epochs):
        spans = chart_spans(epochs)
        points = chart_points_with_spans(epochs, spans=spans, fill=False)
        axis_points = _axis_points(spans, step, _tick_spacing(max_ticks))
    else:
        points = axis_points = chart_points_with_spans(
            stage(epochs.select(*columns), "series")
        )
    return ChartLayers(
        points, with_ticks(axis_points, max_ticks).where("tick_label IS NOT NULL"), step
    )


def _fixed_step(epochs: DataFrame) -> int | None:
    binsize = epochs.schema["epoch_start"].metadata.get("binsize")
    return (
        bins.step
        if binsize and isinstance(bins := parse_binsize(binsize), FixedBins)
        else None
    )


def _tick_spacing(max_ticks: int | None) -> Column:
    spacing = F.when(F.col("n_points") < _LONG_SERIES, _CLOSE_TICKS).otherwise(
        _WIDE_TICKS
    )
    if max_ticks:
        spacing = (spacing * F.ceil(F.col("n_points") / (spacing * max_ticks))).cast(
            "int"
        )
    return spacing


def _axis_points(spans: DataFrame, step: int, spacing: Column) -> DataFrame:
    """Generate points at multiples of ``spacing`` for each span with non-null keys and times."""
    tick_bounds = F.array(F.lit(0), int_div(F.col("n_points") - 1, spacing) * spacing)
    endpoints = spans.dropna().withColumn(
        "point_no", F.explode(F.array_distinct(tick_bounds))
    )
    tick_time = from_micros(to_micros("first_start") + F.col("point_no") * step)
    return fill_gaps(endpoints, spans.columns, "point_no", spacing).withColumn(
        "epoch_start", tick_time
    )


def logger_epochs(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the unfiltered 3-minute logger epochs that contain a timestamped sample."""
    samples = read_table(spark, study_dir, "logger_samples")
    return group_by_epoch(samples, "3min").agg(F.avg(svm()).alias("svm"))


def downsample_m4(epochs: DataFrame, n_buckets: int = 500) -> DataFrame:
    """Downsample each recording to the first, last, min and max of ``n_buckets`` equal time ranges.

    Rendered at one bucket per pixel, the result looks like the full series (M4: Jugel et al., VLDB
    2014). Buckets with no observed epochs are omitted.
    """
    epoch_index = int_div(to_micros("epoch_start"), get_bin_width(epochs)).alias("n")
    series = drop_empty_epochs(epochs).select(
        *RECORDING_KEYS, "epoch_start", "svm", epoch_index
    )
    with_bounds = with_group_aggregates(
        series, RECORDING_KEYS, {"first": F.min("n"), "last": F.max("n")}
    )
    bucket = F.expr(f"int((n - first) * {n_buckets} div (last - first + 1)) AS slot")
    return with_bounds.groupBy(*RECORDING_KEYS, bucket).agg(
        F.count("*").alias("n_epochs"),
        F.min("epoch_start").alias("first_start"),
        F.max("epoch_start").alias("last_start"),
        F.min_by("svm", "n").alias("first_svm"),
        F.max_by("svm", "n").alias("last_svm"),
        F.min("svm").alias("min_svm"),
        F.max("svm").alias("max_svm"),
    )


def smooth_epochs(epochs: DataFrame, radius: int = 15 * MINUTE) -> DataFrame:
    """Compute the rolling mean and median of observed epochs within +/- ``radius`` microseconds."""

    def rolling_aggregates(window: WindowSpec) -> dict:
        rolling_window = window.rangeBetween(-radius, radius)
        return {
            "n_epochs": F.count("*").over(rolling_window),
            "rolling_mean": F.avg("svm").over(rolling_window),
            "ordered": F.sort_array(F.collect_list("svm").over(rolling_window)),
        }

    smoothed = with_range_window(
        drop_empty_epochs(epochs),
        "epoch_start",
        get_bin_width(epochs),
        radius,
        rolling_aggregates,
    )
    median = median_of_sorted("ordered").alias("rolling_median")
    return smoothed.select(
        *RECORDING_KEYS, "epoch_start", "svm", "n_epochs", "rolling_mean", median
    )


def svm_series(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the line chart points of each logger recording, one per 3 minutes."""
    return chart_points(logger_epochs(spark, study_dir))


def chart_envelope(spark: SparkSession, study_dir: str) -> DataFrame:
    """Downsample each logger recording to 500 buckets, preserving peaks, troughs and gaps."""
    return downsample_m4(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )


def svm_rolling(spark: SparkSession, study_dir: str) -> DataFrame:
    """Smooth the 3-minute logger epochs with a centred 30-minute rolling window."""
    return smooth_epochs(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )
