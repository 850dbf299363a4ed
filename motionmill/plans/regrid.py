"""Resample epoch files from earlier runs onto a common grid, without their raw samples.

Files may differ in bin size, column set and column order. Each bin contributes its magnitude to
the grid cells it overlaps, weighted by the length of the overlap.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.bins import clock_width
from motionmill.functions.clock import floor_to, from_micros, int_div, to_micros
from motionmill.functions.magnitude import finite_or_null
from motionmill.functions.timetext import KNOWN_FORMATS, parse_plain_iso_time
from motionmill.operators.epochs import as_epoch_start
from motionmill.operators.gaps import repeat_rows
from motionmill.operators.lookup import Lookup
from motionmill.refusals import Screened, screened
from motionmill.schema import RECORDING_KEYS
from motionmill.sources import raw_csv
from motionmill.sources.epoch_csv import HEADER
from motionmill.sources.lines import number_lines
from motionmill.workspace import materialise, stage, write_table


def import_epoch_files(
    spark: SparkSession, source: str, output: str, binsize: str = "1h"
) -> Screened:
    """Import the epoch files under ``source`` into a new table, resampled to ``binsize``.

    Writes the result of :func:`regrid` to ``output/epochs`` and lists the rejected files in
    ``output/refused``.
    """
    clock_width(binsize)
    bins, rejected_files = read_external_epochs(spark, source)
    epochs = write_table(regrid(bins, binsize), f"{output}/epochs")
    return Screened(epochs, write_table(rejected_files, f"{output}/refused"))


def read_external_epochs(spark: SparkSession, source: str) -> Screened:
    """Read ``recording_id, epoch_start, bin_micros, svm`` from files whose headers may differ.

    A file's bin size is inferred from the interval between its timestamps. A rejected file has a
    ``reason``: an archive error, ``no_time`` or ``no_svm`` for a missing column, ``bad_line``,
    ``too_few_bins`` to infer the interval, or ``uneven_steps``.
    """
    raw = raw_csv.read_raw_files(spark, source)
    lines, _ = number_lines(raw.lines)
    lines = lines.withColumn("fields", raw_csv.split_outside_quotes())
    headers = lines.where("line_idx = 0").select(
        *RECORDING_KEYS,
        _header_position("epoch_start").alias("time_at"),
        _header_position("svm").alias("svm_at"),
    )
    headers = materialise(headers)
    bins = stage(
        _parse_lines(Lookup(headers, RECORDING_KEYS).join(lines.where("line_idx > 0"))),
        "bins",
    )

    # Timestamps are evenly spaced if and only if (start - first) / steps is the same for every bin.
    first_starts = bins.where("nth = 0").selectExpr(*RECORDING_KEYS, "start AS first")
    with_steps = (
        Lookup(first_starts, RECORDING_KEYS)
        .join(bins)
        .withColumn("steps", F.nullif("nth", F.lit(0)))
    )
    file_stats = with_steps.groupBy(*RECORDING_KEYS).agg(
        F.expr("min((start - first) div steps) AS bin_micros"),
        F.expr("max((start - first + steps - 1) div steps) AS longest"),
        F.expr("bool_or(is_bad) AS has_bad_line"),
    )
    reason_expr = """
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN time_at IS NULL THEN 'no_time'
             WHEN svm_at IS NULL THEN 'no_svm'
             WHEN has_bad_line THEN 'bad_line'
             WHEN bin_micros IS NULL THEN 'too_few_bins'
             WHEN bin_micros != longest OR bin_micros <= 0 THEN 'uneven_steps' END AS reason
    """
    files = raw.files.join(headers, [*RECORDING_KEYS], "left").join(
        file_stats, [*RECORDING_KEYS], "left"
    )
    files = materialise(
        files.selectExpr(*RECORDING_KEYS, "path", "bin_micros", reason_expr)
    )
    bin_widths = Lookup(
        files.where("reason IS NULL").select(*RECORDING_KEYS, "bin_micros"),
        RECORDING_KEYS,
    )
    epoch_start = from_micros("start").alias("epoch_start")
    accepted = bin_widths.join(bins).select(
        *RECORDING_KEYS, epoch_start, "bin_micros", "svm"
    )
    return screened(
        accepted, files.where("reason IS NOT NULL").drop("bin_micros"), "epoch files"
    )


def regrid(bins: DataFrame, binsize: str = "1h") -> DataFrame:
    """Resample ``bins`` to one row per recording and overlapped clock-aligned ``binsize`` cell.

    ``covered_micros`` is the total overlap with bins that have a non-null ``svm``, and ``svm`` is
    their overlap-weighted mean.
    """
    width = clock_width(binsize)
    start = to_micros("epoch_start")
    intervals = bins.withColumns({"start": start, "stop": start + F.col("bin_micros")})
    first_cell = floor_to("start", width)
    n_cells = int_div(F.col("stop") - 1 - first_cell, width) + 1
    # Most bins span only one or two cells and can be exploded without repartitioning.
    short_bins = intervals.where(n_cells <= 32).withColumn(
        "nth", F.explode(F.sequence(F.lit(0), n_cells - 1))
    )
    long_bins = repeat_rows(
        intervals.where(n_cells > 32), [*RECORDING_KEYS, "start"], n_cells, "nth"
    )
    cells = short_bins.unionByName(long_bins).withColumn(
        "cell", first_cell + F.col("nth") * width
    )
    overlap = F.expr(
        f"nvl2(svm, least(stop, cell + {width}) - greatest(start, cell), 0)"
    )
    aggregated = cells.groupBy(*RECORDING_KEYS, "cell", "bin_micros").agg(
        F.sum(overlap).alias("covered_micros"),
        F.try_divide(F.sum(overlap * F.col("svm")), F.sum(overlap)).alias("svm"),
    )
    epoch_start = as_epoch_start(from_micros("cell"), binsize)
    return aggregated.select(
        *RECORDING_KEYS, epoch_start, "bin_micros", "covered_micros", "svm"
    )


def _header_position(column_name: str) -> Column:
    header_names = F.transform("fields", lambda field: F.btrim(field, F.lit(' "')))
    return F.nullif(
        F.array_position(header_names, HEADER[column_name]).cast("int"), F.lit(0)
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    def get_field(position_col: str) -> Column:
        return F.btrim(F.try_element_at("fields", position_col), F.lit(' "'))

    extracted = lines.withColumns(
        {"time_text": get_field("time_at"), "svm_text": get_field("svm_at")}
    )
    time_text = F.col("time_text")
    svm_text = F.col("svm_text")
    start = to_micros(
        F.coalesce(parse_plain_iso_time(time_text), KNOWN_FORMATS["iso"](time_text))
    )
    # Skip empty fields: each failed cast throws internally, and most bins may be empty.
    svm_value = F.when(svm_text != "", svm_text.try_cast("double"))
    parsed = extracted.withColumns({"start": start, "svm": svm_value})
    is_missing = svm_text.isNull() | svm_text.isin(*raw_csv.MISSING_TOKENS)
    is_malformed = (F.isnull("start") | (F.isnull("svm") & ~is_missing)).alias("is_bad")
    bin_index = F.expr("line_idx - 1 AS nth")
    return parsed.select(
        *RECORDING_KEYS,
        bin_index,
        "start",
        finite_or_null("svm").alias("svm"),
        is_malformed,
    )
