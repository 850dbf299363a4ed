"""Process recordings from multiple sites with different date formats and time zones."""

from dataclasses import replace
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.clock import MINUTE, micros_between, int_div
from motionmill.functions.magnitude import svm
from motionmill.functions.zones import utc_to_instant, instant_to_utc
from motionmill.operators.epochs import group_by_epoch
from motionmill.operators.lookup import Lookup
from motionmill.operators.time_formats import AUTO_DETECT, get_candidate_formats
from motionmill.operators.zoned_epochs import zoned_epoch_end
from motionmill.plans.preprocess import Settings, precompute_daily_sums, preprocess
from motionmill.refusals import log_refusals
from motionmill.schema import AXES, EPOCH_VALUE_COLUMNS, RECORDING_KEYS, SAMPLE_HEADERS
from motionmill.sources import raw_csv
from motionmill.sources.epoch_csv import scan_epoch_csv, write_epoch_csv
from motionmill.sources.lines import recording_id_from_file_key
from motionmill.sources.raw_csv import MANY_SITES, Dialect
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, new_scratch_path, stage


class FormatDetectionResult(NamedTuple):
    """A directory's ``epochs``, and its ``files`` with the ``time_formats`` that match each."""

    epochs: DataFrame
    files: DataFrame


def epochs_in_detected_formats(
    spark: SparkSession, source: str, binsize: str = "1h", dialect: Dialect = MANY_SITES
) -> FormatDetectionResult:
    """Detect each raw file's timestamp format and preview its non-empty, unfiltered epochs.

    Each epoch has ``n_samples``, ``svm``, the ``format_no`` used to parse its file, and
    ``is_ambiguous``, which is true if a later candidate format also matches. A file's ``status`` is
    ``decided``, ``ambiguous`` or ``untimed``, or else ``no_format`` or ``malformed``, in which case
    it is rejected and produces no epochs.
    """
    if not get_candidate_formats(dialect.time_format):
        dialect = replace(dialect, time_format=AUTO_DETECT)
    raw = raw_csv.read_raw_files(spark, source, dialect)
    samples = raw_csv.parse_lines(raw.lines, dialect)
    # A malformed line rejects its file even if it has no timestamp. Drop lines without one only
    # after aggregating: Spark would push an earlier filter below the parsing and parse repeatedly.
    filled_time = F.expr("coalesce(sample_time, TIMESTAMP_NTZ '1970-01-01')")
    samples = samples.withColumns(
        {"is_timed": F.isnotnull("sample_time"), "sample_time": filled_time}
    )
    cells = group_by_epoch(samples, binsize, ["file_key", "format_no", "is_timed"]).agg(
        F.count("*").alias("n_samples"),
        F.avg(svm()).alias("svm"),
        F.count("reason").alias("bad"),
    )
    cells = stage(
        cells.select("*", recording_id_from_file_key()).drop("file_key"), "cells"
    )
    status_expr = """
        CASE WHEN size(time_formats) = 0 THEN 'no_format'
             WHEN problem IS NOT NULL OR n_bad_lines > 0 THEN 'malformed'
             WHEN time_formats IS NULL THEN 'untimed'
             WHEN size(time_formats) > 1 THEN 'ambiguous' ELSE 'decided' END AS status
    """
    bad_line_counts = cells.groupBy(*RECORDING_KEYS).agg(
        F.sum("bad").alias("n_bad_lines")
    )
    files = raw.files.join(bad_line_counts, [*RECORDING_KEYS], "left")
    files = materialise(
        files.selectExpr(*RECORDING_KEYS, "path", "time_formats", status_expr)
    )
    is_rejected = F.col("status").isin("no_format", "malformed")
    log_refusals(files.where(is_rejected), "files")
    accepted = files.where(~is_rejected).selectExpr(
        *RECORDING_KEYS, "status = 'ambiguous' is_ambiguous"
    )
    output_columns = "epoch_start", "format_no", "is_ambiguous", "n_samples", "svm"
    epochs = Lookup(accepted, RECORDING_KEYS).join(cells.where("is_timed"))
    return FormatDetectionResult(epochs.select(*RECORDING_KEYS, *output_columns), files)


def export_zoned_epochs(
    samples: DataFrame,
    path: str,
    settings: Settings,
    daily_sums: DataFrame | None = None,
) -> DataFrame:
    """Write epoch files in the local time of ``settings.zone``, and read them back.

    Each row has its ``time_text`` as written, the same instant as ``start_utc``, and its elapsed
    duration as ``bin_minutes``. ``daily_sums`` is passed to ``preprocess`` as ``days``.
    """
    if settings.zone is None:
        raise ValueError("The settings name no time zone")
    start = F.col("time_text").cast("timestamp")
    end = zoned_epoch_end(start, settings.binsize, settings.zone)
    bin_minutes = int_div(
        micros_between(instant_to_utc(start), instant_to_utc(end)), MINUTE
    ).cast("int")
    write_epoch_csv(
        stage(preprocess(samples, settings, days=daily_sums), "epochs"), path
    )
    return scan_epoch_csv(samples.sparkSession, path, EPOCH_VALUE_COLUMNS).select(
        *RECORDING_KEYS,
        F.lit(settings.zone).alias("zone"),
        F.lit(settings.binsize).alias("binsize"),
        instant_to_utc(start).alias("start_utc"),
        "time_text",
        bin_minutes.alias("bin_minutes"),
        *EPOCH_VALUE_COLUMNS,
    )


def zoned_epoch_files(spark: SparkSession, study_dir: str) -> DataFrame:
    """Export hourly and daily logger epochs for New York and Adelaide, treating input as UTC."""
    samples = read_table(spark, study_dir, "logger_samples")
    zoned = samples.select(
        *RECORDING_KEYS, utc_to_instant("sample_time").alias("sample_time"), *AXES
    )
    zoned, output_dir = zoned.withColumnsRenamed(SAMPLE_HEADERS), new_scratch_path(
        spark, "zoned-files"
    )
    daily_sums_by_zone = precompute_daily_sums(
        zoned, ("America/New_York", "Australia/Adelaide")
    )
    exports = (
        export_zoned_epochs(
            zoned,
            f"{output_dir}/{zone}/{binsize}",
            Settings(binsize, False, zone=zone),
            daily_sums,
        )
        for (zone, daily_sums), binsize in product(
            daily_sums_by_zone.items(), ("1H", "1D")
        )
    )
    combined = reduce(lambda acc, df: acc.union(df), exports)
    return combined.withColumn("recording_id", F.col("recording_id").cast("bigint"))
