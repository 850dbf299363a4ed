"""Reader for raw device CSV files: no header, and one ``time,ax,ay,az`` line per sample.

Lines are read as text and parsed here. Spark's CSV reader supports only one null token, silently
drops blank lines and accepts numbers such as ``1d``, so it cannot account for every line.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.timetext import (
    KNOWN_FORMATS,
    parse_plain_iso_time,
    parse_any_format,
    time_in_format,
)
from motionmill.operators.lookup import Lookup
from motionmill.operators.time_formats import (
    AUTO_DETECT,
    TimeFormat,
    get_candidate_formats,
    find_matching_formats,
    parse_time_by_format_no,
)
from motionmill.refusals import Screened, log_refusals, screened
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.session import get_files_per_scan, get_shuffle_partitions
from motionmill.sources import archives
from motionmill.sources.batches import append_batch, read_batches
from motionmill.sources.lines import (
    number_lines,
    recording_id_from_file_key,
    with_source_metadata,
    with_row_ids,
)
from motionmill.sources.listing import (
    FileBatch,
    iter_file_batches,
    list_recordings,
    working_on,
)
from motionmill.sources.many_files import (
    MAX_NATIVE_READER_FILES,
    needs_spark_codec,
    read_chunks,
)
from motionmill.workspace import materialise, new_scratch_path, stage

LINE_SCHEMA = "line_text string"
# Reasons for rejecting a line, in the order they are checked.
REJECT_REASONS = ("extra_fields", "bad_axis", "bad_time")
LINE_COUNT_COLUMNS = (
    "n_lines",
    "n_bad_lines",
    *(f"n_{reason}" for reason in REJECT_REASONS),
)
LINE_COUNT_SCHEMA = ", ".join(
    ["recording_id string", *(f"{name} bigint" for name in LINE_COUNT_COLUMNS)]
)
# Null tokens written by devices and export tools.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")
# Additional null tokens written by spreadsheets, DataFrame libraries and C libraries.
EXTRA_MISSING_TOKENS = (
    *("n/a", "#NA", "#N/A", "#N/A N/A", "<NA>"),
    *("-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
AUTO = "auto"
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_NO_QUOTED_COMMA = r'\A(?:[^"]*+"[^",]*+")*+[^"]*+\z'


def split_outside_quotes(limit: int = -1) -> Column:
    """Split ``line_text`` on unquoted commas, using the expensive regex only where needed."""
    line = F.col("line_text")
    is_simple = ~line.contains('"') | line.rlike(_NO_QUOTED_COMMA)
    return F.split(line, F.when(is_simple, ",").otherwise(COMMA_OUTSIDE_QUOTES), limit)


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options for the files of a device fleet.

    ``time_format`` is ``iso`` (which allows a time zone), ``month_first``, ``nanos`` or a Spark
    datetime pattern. With ``auto``, each file uses the known format of its first timestamp. With
    ``detect`` or a tuple of formats, it uses the first one that matches all its timestamps, which
    costs an extra pass. If no format is set, timestamps must be plain ISO strings.

    If ``quoted`` is set, an enclosing pair of double quotes is stripped, and with ``quoted_commas``
    a comma inside quotes is not treated as a delimiter. ``padding`` lists the characters that are
    then trimmed from each field.
    """

    time_format: TimeFormat = None
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    padding: str = " "
    quoted: bool = False
    quoted_commas: bool = False

    def split(self) -> Column:
        """Split ``line_text`` into fields. A fifth field holds the remainder of the line."""
        return (
            split_outside_quotes(5)
            if self.quoted_commas
            else F.split("line_text", ",", 5)
        )

    def field(self, fields: Column, index: int) -> Column:
        """Return the unquoted, trimmed field at ``index``, or null if absent or a null token."""
        text = F.get(fields, index)
        if self.quoted:
            unquoted = F.substring(text, 2, F.length(text) - 2)
            text = F.when(text.like('"%"'), unquoted).otherwise(text)
        # Spark has a much faster path for spaces, used only if no trim characters are passed.
        text = F.trim(text, None if self.padding == " " else F.lit(self.padding))
        return F.when(~text.isin(*self.missing_tokens), text)

    def with_time(self, lines: DataFrame) -> DataFrame:
        """Parse ``time_text`` into ``sample_time``, which is null if invalid for this dialect."""
        if self.time_format == AUTO:
            return parse_any_format(lines, "time_text", KNOWN_FORMATS)
        if candidates := get_candidate_formats(self.time_format):
            return lines.withColumn(
                "sample_time", parse_time_by_format_no("time_text", candidates)
            )
        text = F.col("time_text")
        timestamp = (
            time_in_format(text, self.time_format)
            if self.time_format
            else parse_plain_iso_time(text)
        )
        return lines.withColumn("sample_time", timestamp)


DEFAULT_DIALECT = Dialect()
MIXED_FLEET = Dialect(AUTO, MISSING_TOKENS + EXTRA_MISSING_TOKENS, quoted=True)
MANY_SITES = Dialect(
    AUTO_DETECT, MIXED_FLEET.missing_tokens, quoted=True, quoted_commas=True
)


class RawFiles(NamedTuple):
    """The ``lines`` read from a set of files, plus one metadata row per file in ``files``.

    In addition to the listing columns, ``files`` has ``problem``, the reason an archive could not
    be read, and ``time_formats``, the matching formats when format detection is enabled.
    """

    lines: DataFrame
    files: DataFrame


def read_raw_files(
    spark: SparkSession, source: str, dialect: Dialect = DEFAULT_DIALECT
) -> RawFiles:
    """Read the non-blank lines of a file, glob or directory tree, compressed or not.

    Tasks read any number of uncompressed files in place. A directory that contains compressed files
    and exceeds the per-scan file limit is staged batch by batch into one Parquet table, which
    preserves each line's position.
    """
    listing = list_recordings(spark, source)
    counts = F.count("*"), F.count("packing"), F.count_if(needs_spark_codec())
    n_files, n_archives, n_codec_files = listing.agg(*counts).first()
    read_by_tasks = n_files - n_archives > MAX_NATIVE_READER_FILES and not n_codec_files
    if n_files <= get_files_per_scan(listing) or (read_by_tasks and not n_archives):
        lines, files = open_batch(
            FileBatch(listing, [source], n_archives > 0, read_by_tasks), dialect
        )
        return RawFiles(lines.where(~is_blank()), files)
    lines_path = new_scratch_path(spark, "raw-lines")
    files_path = new_scratch_path(spark, "raw-files")
    for batch_id, batch in enumerate(
        iter_file_batches(listing, get_files_per_scan(listing))
    ):
        with working_on(batch):
            lines, files = open_batch(batch, dialect)
            append_batch(with_row_ids(lines.where(~is_blank())), lines_path, batch_id)
            append_batch(files, files_path, batch_id)
    return RawFiles(read_batches(spark, lines_path), read_batches(spark, files_path))


def open_batch(batch: FileBatch, dialect: Dialect = DEFAULT_DIALECT) -> RawFiles:
    """Read a batch of files. Archives are decompressed eagerly; plain files are scanned lazily."""
    lines = _read_uncompressed_lines(batch)
    files = batch.listing
    if batch.has_archives:
        num_partitions = get_shuffle_partitions(files)
        chunks = archives.decompress_archives(
            files.where("packing IS NOT NULL").repartition(num_partitions, "path")
        )
        chunks = stage(chunks, "chunks")
        errors = chunks.where("problem IS NOT NULL").select("path", "problem")
        archive_lines = archives.explode_lines(
            Lookup(errors.select("path"), ["path"]).join(chunks, "anti")
        )
        lines = lines.unionByName(archive_lines)
        files = files.join(errors, "path", "left")
    else:
        files = files.selectExpr("*", "string(NULL) AS problem")
    if not get_candidate_formats(dialect.time_format):
        return RawFiles(
            lines, files.selectExpr("*", "cast(NULL AS array<string>) AS time_formats")
        )
    lines, formats = _with_time_formats(lines, dialect)
    return RawFiles(lines, files.join(formats, [*RECORDING_KEYS], "left"))


def is_blank() -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim("line_text") == ""


def parse_lines(lines: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Parse lines into ``time_text``, ``sample_time``, the axis columns and ``reason``.

    ``reason`` is the first of ``REJECT_REASONS`` that applies. Fields that are absent or hold a
    null token are null. When formats are inferred rather than specified, each timestamp's
    ``_format`` is also added, for :func:`mark_format_changes`.
    """
    if get_candidate_formats(dialect.time_format) and "format_no" not in lines.columns:
        lines, _ = _with_time_formats(lines, dialect)
    get_field = partial(dialect.field, F.col("_fields"))
    time_pattern = '(?:"[^"]*+"|[^,])*+' if dialect.quoted_commas else "[^,]*+"
    value_pattern = "|".join([_NUMBER_PATTERN, *map(re.escape, dialect.missing_tokens)])
    pad_pattern = f"[{re.escape(dialect.padding)}]*+"
    value_pattern = f"{pad_pattern}(?:{value_pattern}){pad_pattern}"
    if dialect.quoted:
        value_pattern = f'(?:{value_pattern}|"{value_pattern}")'
    reject_conditions = (
        F.size("_fields") > 4,
        ~F.col("line_text").rlike(rf"\A{time_pattern}(?:,{value_pattern}){{0,3}}\z"),
        F.expr("time_text IS NOT NULL AND sample_time IS NULL"),
    )
    axes = {
        axis: get_field(index).try_cast("double")
        for index, axis in enumerate(AXES, start=1)
    }
    split_df = lines.withColumn("_fields", dialect.split())
    parsed_df = dialect.with_time(
        split_df.withColumns({"time_text": get_field(0), **axes})
    )
    return parsed_df.withColumn(
        "reason", F.coalesce(*map(F.when, reject_conditions, REJECT_REASONS))
    ).drop("_fields")


def mark_format_changes(df: DataFrame, order: str) -> DataFrame:
    """Flag rows as ``bad_time`` where ``_format`` differs from the recording's first format."""
    first_format = F.expr(
        f"min_by(_format, nvl2(_format, {order}, NULL)) AS _first_format"
    )
    format_lookup = Lookup(
        materialise(df.groupBy(*RECORDING_KEYS).agg(first_format)), RECORDING_KEYS
    )
    reason = F.expr("coalesce(reason, if(_format != _first_format, 'bad_time', NULL))")
    return (
        format_lookup.join(df)
        .withColumn("reason", reason)
        .drop("_format", "_first_format")
    )


def number_parsed_lines(
    parsed_df: DataFrame, counts: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`number_lines` to parsed lines, counting time format changes as bad lines."""
    numbered_df, line_counts = number_lines(parsed_df, counts)
    if "_format" not in parsed_df.columns:
        return numbered_df, line_counts
    flagged_df, counts = mark_format_changes(numbered_df, "line_idx"), {
        "n_lines": F.count("*"),
        **counts,
    }
    return flagged_df, flagged_df.groupBy(*RECORDING_KEYS).agg(
        *(counts[name].alias(name) for name in counts)
    )


def bad_line_counts(lines: Column | int = 1) -> dict[str, Column]:
    """Build the ``n_bad_lines`` and ``n_<reason>`` aggregates, weighting each row by ``lines``."""
    conditions = {f"n_{reason}": F.col("reason") == reason for reason in REJECT_REASONS}
    conditions = {"n_bad_lines": F.isnotnull("reason"), **conditions}
    return {
        name: F.sum(F.when(condition, lines).otherwise(0))
        for name, condition in conditions.items()
    }


def drop_rejected(df: DataFrame, line_counts: DataFrame) -> Screened:
    """Reject files with any malformed line, since a missing line would corrupt the filter output."""
    rejected_df = line_counts.where("n_bad_lines > 0")
    valid_df = Lookup(rejected_df.select(*RECORDING_KEYS), RECORDING_KEYS).join(
        df, "anti"
    )
    return screened(valid_df, rejected_df, "files with malformed lines")


def read_samples(
    spark: SparkSession, source: str, dialect: Dialect = DEFAULT_DIALECT
) -> Screened:
    """Read the samples of all well-formed files, indexed from 0 over their non-blank lines."""
    raw = read_raw_files(spark, source)
    return _validate_and_number_samples(
        parse_lines(raw.lines, dialect), raw.files, "sample_time"
    )


def read_untimed_samples(
    spark: SparkSession, source: str, dialect: Dialect = DEFAULT_DIALECT
) -> Screened:
    """Like :func:`read_samples`, but return the timestamp unvalidated as ``time_text``."""
    raw = read_raw_files(spark, source)
    parsed_df = parse_lines(raw.lines, dialect)
    lenient_df = parsed_df.withColumn("reason", F.nullif("reason", F.lit("bad_time")))
    return _validate_and_number_samples(
        lenient_df.drop("_format"), raw.files, "time_text"
    )


def _read_uncompressed_lines(batch: FileBatch) -> DataFrame:
    if batch.read_by_tasks:
        return archives.explode_lines(
            read_chunks(batch.listing.where("packing IS NULL"))
        )
    reader = batch.listing.sparkSession.read.schema(LINE_SCHEMA)
    scan = reader.text(batch.plain_paths, recursiveFileLookup=True)
    is_uncompressed = archives.detect_compression("_metadata.file_name").isNull()
    return with_source_metadata(
        scan.where(is_uncompressed) if batch.has_archives else scan
    )


def _with_time_formats(
    lines: DataFrame, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their file's ``format_no``, and each recording's ``time_formats``."""
    split_df = lines.withColumn("_fields", dialect.split())
    times = split_df.select(
        "file_key", dialect.field(F.col("_fields"), 0).alias("time_text")
    )
    candidates = get_candidate_formats(dialect.time_format)
    file_formats = materialise(
        find_matching_formats(times, "time_text", ["file_key"], candidates)
    )
    recording_formats = file_formats.select(
        recording_id_from_file_key(), "time_formats"
    )
    ambiguous_df = recording_formats.where("size(time_formats) > 1")
    log_refusals(
        ambiguous_df, "files in the first of several formats that fit", verb="Read"
    )
    format_lookup = Lookup(file_formats.drop("time_formats"), ["file_key"])
    return format_lookup.join(with_row_ids(lines), "left"), recording_formats


def _validate_and_number_samples(
    parsed_df: DataFrame, files: DataFrame, time_col: str
) -> Screened:
    projected_df = parsed_df.drop(
        "line_text", *({"time_text", "sample_time"} - {time_col})
    )
    numbered_df, line_counts = number_parsed_lines(projected_df, bad_line_counts())
    samples = numbered_df.selectExpr(
        *RECORDING_KEYS, "line_idx AS sample_idx", time_col, *AXES
    )
    unreadable_df = files.where("problem IS NOT NULL").select(
        *RECORDING_KEYS, "problem"
    )
    log_refusals(unreadable_df, "archives")
    valid_df, malformed_df = drop_rejected(samples, line_counts)
    return Screened(
        valid_df, malformed_df.unionByName(unreadable_df, allowMissingColumns=True)
    )
