"""Render an SVG line chart of ``svm`` over time for each recording.

Each series is first downsampled to four values per pixel column, so the size of a line does not
depend on the recording's length, and thousands of charts can be rendered in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from motionmill.analysis.charts import ChartLayers, build_chart_layers, logger_epochs
from motionmill.functions.clock import micros_between
from motionmill.schema import RECORDING_KEYS
from motionmill.session import get_shuffle_partitions
from motionmill.sources.files import replacing_partitions
from motionmill.workspace import new_scratch_path

WIDTH, HEIGHT = 800, 300

# Placeholders: line path data, y-axis maximum, tick elements.
_SVG_TEMPLATE = (
    f"<svg xmlns='http://www.w3.org/2000/svg' viewBox='-70 -20 {WIDTH + 90} {HEIGHT + 140}'"
    " font-family='sans-serif' font-size='12' text-anchor='end'>"
    f"<path d='M0 0V{HEIGHT}H{WIDTH}' fill='none' stroke='gray'/>"
    "<path id='svm' d='%s' fill='none' stroke='blue' stroke-linecap='round'/>"
    f"<text x='-6' y='4'>%.3f g</text><text x='-6' y='{HEIGHT}'>0</text>"
    "<g id='ticks' font-size='8'>%s</g>"
    "</svg>"
)
# Placeholders: x position, label.
_TICK_TEMPLATE = (
    f"<g transform='translate(%s {HEIGHT})'><path d='M0 0V4' stroke='gray'/>"
    "<text transform='rotate(-90)' x='-6' y='3'>%s</text></g>"
)


def draw_charts(epochs: DataFrame, max_ticks: int | None = None) -> DataFrame:
    """Render one ``svg`` per recording from epochs of any bin size. Empty epochs break the line.

    Every 10th point has a tick, or every 100th for series of 1,000 points or more. Set
    ``max_ticks`` to keep a long axis legible; about 100 labels fit side by side.
    """
    return _render_svg(build_chart_layers(epochs, max_ticks))


def write_charts(charts: DataFrame, path: str) -> None:
    """Write or replace each recording's ``.svg`` file under ``path/recording_id=<id>/``."""
    svg_df = charts.select(*RECORDING_KEYS, "svg").repartition(
        get_shuffle_partitions(charts), *RECORDING_KEYS
    )
    # Only the CSV writer supports a custom extension. The SVG has no tabs or double quotes to escape.
    replacing_partitions(svg_df, *RECORDING_KEYS).option("extension", "svg").csv(
        path, sep="\t"
    )


def _render_svg(layers: ChartLayers) -> DataFrame:
    tick_svg = F.format_string(
        _TICK_TEMPLATE, F.round(_x_fraction() * WIDTH, 2), "tick_label"
    )
    ticks = layers.ticks.select(*RECORDING_KEYS, "point_no", tick_svg.alias("mark"))
    # Tick rows have a null ``x``, so they sort before the pixel columns and do not break the line.
    elements = _aggregate_pixel_columns(layers.points).unionByName(
        ticks, allowMissingColumns=True
    )

    # The y-axis maximum needs no ordering, but using the same one lets both windows share a sort.
    pixel_window = Window.partitionBy(*RECORDING_KEYS).orderBy("x")
    chart_window = pixel_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    path_command = F.when(_follows_gap(pixel_window, layers.step), "M").otherwise("L")
    m4_columns = "entry", "peak", "trough", "exit"
    y_coords = (
        HEIGHT - _to_pixel(F.try_divide(col_name, "top"), HEIGHT)
        for col_name in m4_columns
    )
    path_segment = F.concat(path_command, "x", F.lit(" "), F.concat_ws("V", *y_coords))
    svg = F.format_string(
        _SVG_TEMPLATE,
        _concat_ordered("stroke", "x"),
        F.max("top"),
        _concat_ordered("mark", "point_no"),
    )
    return (
        elements.withColumn("top", F.zeroifnull(F.max("peak").over(chart_window)))
        .withColumn("stroke", F.when(F.isnotnull("peak"), path_segment))
        .groupBy(*RECORDING_KEYS)
        .agg(svg.alias("svg"))
    )


def _aggregate_pixel_columns(points: DataFrame) -> DataFrame:
    """Compute the first, max, min and last ``svm`` of each pixel column.

    Adding a list aggregate here would make Spark use sort-based aggregation.
    """
    pixel_points = points.select(
        *RECORDING_KEYS,
        _to_pixel(_x_fraction(), WIDTH).alias("x"),
        "epoch_start",
        "svm",
    )
    # Repartition first: a pixel column's points are spread over many tasks, so with map-side
    # aggregation each task would hold most of the pixel columns.
    repartitioned = pixel_points.repartition(
        get_shuffle_partitions(points), *RECORDING_KEYS, "x"
    )
    observed_at = F.when(F.isnotnull("svm"), F.col("epoch_start"))
    return repartitioned.groupBy(*RECORDING_KEYS, "x").agg(
        F.min("epoch_start").alias("start"),
        F.min_by("svm", observed_at).alias("entry"),
        F.max("svm").alias("peak"),
        F.min("svm").alias("trough"),
        F.max_by("svm", observed_at).alias("exit"),
    )


def _follows_gap(pixel_window: WindowSpec, step: int | None) -> Column:
    """Check whether a pixel column is the first or follows one with only null or omitted points."""
    follows_empty = F.lag("peak").over(pixel_window).isNull()
    if step is None:
        return follows_empty
    # Evenly spaced points either cover every pixel column or each fall in a separate one.
    skips_column = F.col("x") - F.lag("x").over(pixel_window) > 1
    skips_point = micros_between(F.lag("start").over(pixel_window), "start") > step
    return follows_empty | (skips_column & skips_point)


def _concat_ordered(text_col: str, order_col: str) -> Column:
    fragments = F.collect_list(
        F.when(F.isnotnull(text_col), F.struct(order_col, text_col))
    )
    return F.array_join(F.sort_array(fragments)[text_col], "")


def _x_fraction() -> Column:
    elapsed = micros_between("first_start", "epoch_start")
    return F.zeroifnull(
        F.try_divide(elapsed, micros_between("first_start", "last_start"))
    )


def _to_pixel(fraction: Column, size: int) -> Column:
    return F.coalesce(F.floor(fraction * size + 0.5), F.lit(0))


def svm_charts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Render a line chart of each logger recording's 3-minute epochs."""
    return draw_charts(logger_epochs(spark, study_dir))


def chart_time_ticks(spark: SparkSession, study_dir: str) -> DataFrame:
    """Write each logger recording's chart with no tick limit, and return the time-axis ticks."""
    layers = build_chart_layers(logger_epochs(spark, study_dir))
    write_charts(_render_svg(layers), new_scratch_path(spark, "charts"))
    return layers.ticks.selectExpr(
        *RECORDING_KEYS,
        "point_no",
        "n_points",
        "spacing",
        "epoch_start AS tick_time",
        "tick_label",
    )
