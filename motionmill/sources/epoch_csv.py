"""Epoch files: one CSV per recording, in time order, with the header ``Time,Ax,Ay,Az,SVM``."""

import csv
import io
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.clock import DAY, MILLISECOND, SECOND, to_micros
from motionmill.functions.zones import format_local_time
from motionmill.operators.lookup import Lookup
from motionmill.schema import (
    EPOCH_VALUE_COLUMNS,
    RECORDING_KEYS,
    quoted,
    require_columns,
    require_timestamp_ntz,
)
from motionmill.session import block_rows, get_shuffle_partitions, get_sort_partitions
from motionmill.sources import archives
from motionmill.sources.files import (
    ensure_directory,
    qualify_path,
    replacing_partitions,
)
from motionmill.sources.joined_files import write_joined
from motionmill.sources.lines import (
    number_lines,
    recording_id_from_file_key,
    with_file_key,
    with_source_metadata,
)
from motionmill.sources.listing import list_files
from motionmill.sources.many_files import (
    MAX_NATIVE_READER_FILES,
    needs_spark_codec,
    read_chunks,
    write_whole,
)
from motionmill.sources.task_files import list_entries, is_reachable
from motionmill.workspace import materialise

# Maps column names to CSV header names. Additional channels keep their column names.
HEADER = {"epoch_start": "Time", "ax": "Ax", "ay": "Ay", "az": "Az", "svm": "SVM"}

_FULL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Each file uses the coarsest format that is lossless for all of its timestamps.
_SHORT_TIME_FORMATS = {
    DAY: "yyyy-MM-dd",
    SECOND: "yyyy-MM-dd HH:mm:ss",
    MILLISECOND: "yyyy-MM-dd HH:mm:ss.SSS",
}
# Characters Spark escapes in partition directory names, and its placeholder for null values.
_UNSAFE_PARTITION_CHARS = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+(?:E-?\d++)?+"
# Types whose string cast matches the CSV writer's output.
_PLAIN_TYPES = {"double", "float", "bigint", "int", "smallint", "tinyint", "boolean"}


def write_epoch_csv(
    epochs: DataFrame,
    path: str,
    keys: Sequence[str] = RECORDING_KEYS,
    packing: str | None = None,
) -> None:
    """Write each recording's epochs as one file under ``path/recording_id=<id>/``.

    A recording's new file replaces its earlier one; nothing else under ``path`` is touched. Nulls
    are empty fields, numbers keep all their digits, and zoned times their offset. ``packing`` is
    zip, xz, gz or bz2; a column of that name chooses it per recording.

    A long or packed file is formatted in parts by many tasks, so none sorts more than a block of
    one recording. ``epochs`` is read more than once; store it first if it is costly to compute.
    """
    require_columns(epochs, [*keys, "epoch_start", "svm"], "epochs")
    if not keys:
        raise ValueError(
            "Epoch files are named by a key; add a recording_id to the epochs"
        )
    require_supported_compression(packing)
    # Aggregating a string, even a constant, would make Spark sort all epochs.
    compression = (
        F.max("packing")
        if "packing" in epochs.columns
        else F.lit(packing).cast("string")
    )
    value_columns = [
        name for name in epochs.columns if name not in (*keys, "epoch_start", "packing")
    ]
    header_names = [HEADER.get(name, name) for name in ("epoch_start", *value_columns)]
    time_text, time_length = _format_epoch_time(epochs)
    layouts = epochs.groupBy(*keys).agg(
        F.max(time_length).alias("_length"),
        compression.alias("_packing"),
        F.count("*").alias("_n_lines"),
        ((F.count("*") > block_rows(epochs)) | compression.isNotNull()).alias(
            "_in_parts"
        ),
    )
    layouts = materialise(layouts)
    total_exprs = (
        "sum(if(_in_parts, 0, _n_lines)) whole",
        "sum(if(_in_parts, _n_lines, 0)) in_parts",
    )
    n_single_part_lines, n_multipart_lines = (
        layouts.selectExpr(*total_exprs).fillna(0).first()
    )
    rows = Lookup(layouts.drop("_n_lines"), keys).join(epochs)
    columns = time_text, *(F.col(quoted(name)) for name in value_columns)
    fields = [
        column.alias(header_name)
        for column, header_name in zip(columns, header_names, strict=True)
    ]
    if all(
        dtype in _PLAIN_TYPES for name, dtype in epochs.dtypes if name in value_columns
    ):
        line = F.concat_ws(
            ",", *(F.nvl(column.cast("string"), F.lit("")) for column in columns)
        )
    else:
        line = F.to_csv(F.struct(*fields))

    def write_matching(
        writer: Callable, condition: str, file_name: Column, n_lines: int
    ) -> None:
        if n_lines:
            targets = _resolve_target_paths(
                layouts.where(condition).select(*keys, file_name.alias("_name")),
                path,
                keys,
            )
            header = _format_header_line(header_names)
            tasks = get_sort_partitions(epochs, n_lines)
            writer(
                rows.where(condition), targets, keys, "epoch_start", header, line, tasks
            )

    if is_reachable(ensure_directory(epochs.sparkSession, path)):
        write_matching(
            write_whole, "NOT _in_parts", F.lit("part-00000.csv"), n_single_part_lines
        )
    else:
        single_part = rows.where("NOT _in_parts").repartition(
            get_sort_partitions(epochs, n_single_part_lines), *keys
        )
        single_part = single_part.sortWithinPartitions(*keys, "epoch_start").select(
            *keys, *fields
        )
        replacing_partitions(single_part, *keys).csv(path, header=True)
    write_matching(
        write_joined,
        "_in_parts",
        F.concat_ws(".", F.lit("epochs.csv"), "_packing"),
        n_multipart_lines,
    )


def require_supported_compression(packing: str | None) -> None:
    """Raise ``ValueError`` unless ``packing`` is ``None`` or a supported compression format."""
    if packing not in (None, *archives.COMPRESSION_FORMATS):
        raise ValueError(
            f"Packing {packing!r} is none of {', '.join(archives.COMPRESSION_FORMATS)}"
        )


def truncate_epoch_csv(recording_keys: DataFrame, path: str) -> None:
    """Overwrite the file for each key in ``recording_keys`` with a header-only file."""
    header_rows = recording_keys.select(
        "*", *(F.lit(name).alias(name) for name in HEADER.values())
    )
    replacing_partitions(header_rows, *recording_keys.columns).csv(path)


def filter_with_epoch_file(recording_keys: DataFrame, path: str) -> DataFrame:
    """Return the rows of ``recording_keys`` that have a file under ``path``."""
    partition_dirs = _with_partition_dirs(recording_keys, path, recording_keys.columns)
    return materialise(
        partition_dirs.where("size(held) > 0").select(*recording_keys.columns)
    )


def read_epoch_csv(
    spark: SparkSession, path: str, value_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a directory of epoch files. ``recording_id`` is a string derived from the file paths.

    All files must have the same ``value_columns``, which by default are inferred from a header.
    Zoned timestamps are read as local wall-clock time; :func:`scan_epoch_csv` keeps their offset.
    """
    rows = scan_epoch_csv(spark, path, value_columns).withColumnRenamed(
        "time_text", "epoch_start"
    )
    return rows.withColumn("epoch_start", F.col("epoch_start").cast("timestamp_ntz"))


def scan_epoch_csv(
    spark: SparkSession, path: str, value_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read epoch files like :func:`read_epoch_csv`, leaving timestamps unparsed in ``time_text``."""
    return _scan(spark, path, value_columns).drop(
        "source_file", "split_start", "file_key"
    )


def read_epoch_lines(
    spark: SparkSession, path: str, value_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read data rows with their ``file_line`` (the header is line 1) and unparsed ``time_text``."""
    numbered, _ = number_lines(_scan(spark, path, value_columns).drop(*RECORDING_KEYS))
    fields = map(quoted, numbered.drop(*RECORDING_KEYS, "line_idx").columns)
    return numbered.select(
        *RECORDING_KEYS, F.expr("line_idx + 2 AS file_line"), *fields
    )


def _scan(
    spark: SparkSession, path: str, value_columns: Sequence[str] | None
) -> DataFrame:
    if (listing := _list_for_distributed_scan(spark, path)) is None:
        rows = _scan_natively(spark, path, value_columns)
    else:
        rows = _scan_distributed(listing, value_columns)
    other_columns = map(quoted, rows.drop(*RECORDING_KEYS, "time").columns)
    return rows.select(
        *RECORDING_KEYS, F.col("time").alias("time_text"), *other_columns
    )


def _list_for_distributed_scan(spark: SparkSession, path: str) -> DataFrame | None:
    """List the files under ``path``, or return ``None`` if Spark's native reader should be used.

    A distributed scan requires more than ``MAX_NATIVE_READER_FILES`` files, all of them partitioned
    by ``recording_id`` and directly readable by tasks.
    """
    if not is_reachable(root := qualify_path(spark, path)):
        return None
    listing = list_files(spark, path).withColumn(
        "packing", archives.detect_compression("path")
    )
    is_partitioned = F.substr("path", F.lit(len(root) + 1)).rlike(
        r"\A/recording_id=[^/]+/[^/]+\z"
    )
    is_eligible = (
        is_partitioned
        & ~needs_spark_codec()
        & ~F.col("path").contains(_HIVE_DEFAULT_PARTITION)
    )
    n_files, n_eligible = listing.agg(F.count("*"), F.count_if(is_eligible)).first()
    return listing if n_files == n_eligible > MAX_NATIVE_READER_FILES else None


def _scan_distributed(
    listing: DataFrame, value_columns: Sequence[str] | None
) -> DataFrame:
    chunks = read_chunks(listing.where("packing IS NULL"))
    if not (compressed := listing.where("packing IS NOT NULL")).isEmpty():
        chunks = chunks.union(
            archives.decompress_archives(
                compressed.repartition(get_shuffle_partitions(compressed), "path")
            )
        )
    line = F.col("line_text")
    lines = _explode_recording_lines(chunks).where(F.trim(line) != "")
    is_header = line.rlike(r'(?i)\A"?time')
    value_columns = value_columns or _parse_value_columns(
        lines.where(is_header).select(line).first()
    )
    expected_header = ",".join(["time", *value_columns]).replace('"', "").lower()
    is_expected_header = F.lower(F.replace(line, F.lit('"'))) == expected_header
    mismatch_error = F.raise_error(
        F.concat(F.lit(f"The header is not {expected_header} in "), "source_file")
    )
    is_data = (
        F.when(~is_header, True)
        .when(is_expected_header, False)
        .otherwise(mismatch_error)
    )
    return _parse_lines(lines.where(is_data), value_columns)


def _scan_natively(
    spark: SparkSession, path: str, value_columns: Sequence[str] | None
) -> DataFrame:
    """Read plain, gz and bz2 files with Spark's CSV reader; decompress zip and xz separately."""
    is_native = ~F.col("_metadata.file_name").rlike(r"\.(zip|xz)\z")
    archive_reader = spark.read.options(
        pathGlobFilter="*.{zip,xz}", recursiveFileLookup=True
    )
    archive_files = archive_reader.load(path, "binaryFile")
    archive_lines = _explode_recording_lines(
        archives.decompress_archives(
            archive_files.withColumn("packing", archives.detect_compression("path"))
        )
    )

    is_header = F.col("line_text").startswith(HEADER["epoch_start"])
    if not value_columns:
        native_lines = (
            spark.read.text(path, recursiveFileLookup=True)
            .where(is_native)
            .toDF("line_text")
        )
        value_columns = _parse_value_columns(
            native_lines.union(archive_lines.select("line_text"))
            .where(is_header)
            .first()
        )
    options = {"header": True, "mode": "FAILFAST", "enforceSchema": False}
    scan = spark.read.csv(
        path, f"{_build_csv_schema(value_columns)}, recording_id string", **options
    )
    archive_rows = _parse_lines(archive_lines.where(~is_header), value_columns)
    return with_source_metadata(scan.where(is_native)).unionByName(archive_rows)


def _explode_recording_lines(chunks: DataFrame) -> DataFrame:
    validated_chunk = F.expr(
        "nvl2(problem, raise_error(concat('Cannot read ', path)), chunk)"
    )
    keyed_chunks = with_file_key(chunks.withColumn("chunk", validated_chunk)).select(
        "*", recording_id_from_file_key()
    )
    return archives.explode_lines(keyed_chunks, *RECORDING_KEYS)


def _parse_lines(lines: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Parse CSV lines, using split and cast as a fast path for unquoted numeric values.

    Other lines fall back to the slower CSV parser, which fails on malformed input.
    """
    is_plain_numeric = F.col("line_text").rlike(
        rf'\A[^",]++(?:,(?:{_NUMBER_PATTERN})?+){{{len(value_columns)}}}\z'
    )
    tokens = [F.get("_texts", index) for index in range(len(value_columns) + 1)]
    numbers = (F.when(token != "", token.cast("double")) for token in tokens[1:])
    fast_path = F.struct(
        tokens[0].alias("time"),
        *(n.alias(name) for n, name in zip(numbers, value_columns)),
    )
    fallback = F.from_csv(
        "line_text", _build_csv_schema(value_columns), {"mode": "FAILFAST"}
    )
    fields = F.inline(F.array(F.when(is_plain_numeric, fast_path).otherwise(fallback)))
    tokenised = lines.withColumn("_texts", F.split("line_text", ","))
    return tokenised.select(fields, *lines.drop("line_text").columns)


def _build_csv_schema(value_columns: Sequence[str]) -> str:
    return ", ".join(
        ["time string", *(f"{quoted(name)} double" for name in value_columns)]
    )


def _parse_value_columns(header_row: tuple[str] | None) -> Sequence[str]:
    if header_row is None:
        return EPOCH_VALUE_COLUMNS
    header_to_column = {header_name: name for name, header_name in HEADER.items()}
    return [
        header_to_column.get(header_name, header_name)
        for header_name in next(csv.reader(header_row))[1:]
    ]


def _format_header_line(header_names: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(header_names)
    return buffer.getvalue()


def _format_epoch_time(epochs: DataFrame) -> tuple[Column, Column]:
    """Return expressions for the formatted timestamp and its shortest lossless length.

    Timestamps without a zone are truncated to ``_length``, the maximum of that length in the file.
    """
    if zone := epochs.schema["epoch_start"].metadata.get("zone"):
        return format_local_time("epoch_start", zone), F.lit(0)
    require_timestamp_ntz(epochs, "epoch_start", "epochs")
    micros = to_micros("epoch_start")
    lossless_lengths = (
        F.when(micros % unit == 0, len(fmt))
        for unit, fmt in _SHORT_TIME_FORMATS.items()
    )
    zero_padding = F.when(micros % SECOND == 0, ".000000").otherwise("00000")
    full_time = F.concat(F.col("epoch_start").cast("string"), zero_padding)
    return F.left(full_time, F.col("_length")), F.coalesce(
        *lossless_lengths, F.lit(len(_FULL_TIME_FORMAT))
    )


def _resolve_target_paths(
    recordings: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Return each key's output ``path`` for ``_name``, and any placeholder ``stand_in`` to replace."""
    other_files = F.array_remove("held", F.col("_name"))
    partition_dirs = materialise(_with_partition_dirs(recordings, path, keys))
    if not (stale_dirs := partition_dirs.where(F.size(other_files) > 0)).isEmpty():
        # Overwrite these partitions with a header-only placeholder, which the new file replaces.
        truncate_epoch_csv(stale_dirs.select(*keys), path)
        partition_dirs = materialise(_with_partition_dirs(recordings, path, keys))
    file_names = {"path": F.col("_name"), "stand_in": F.get(other_files, 0)}
    paths = (
        F.concat("folder", F.lit("/"), name).alias(alias)
        for alias, name in file_names.items()
    )
    return partition_dirs.select(*keys, *paths)


def _with_partition_dirs(
    recordings: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Add each key's partition directory under ``path`` (``folder``) and its entries (``held``)."""
    root = qualify_path(recordings.sparkSession, path)

    def build_partition_dir(values: list[str | None]) -> str:
        return "/".join(
            [root, *map("{}={}".format, keys, map(_escape_partition_value, values))]
        )

    def list_entry_names(directory: str) -> list[str]:
        return [entry.base_name for entry in list_entries(directory)]

    @F.arrow_udf("folder string, held array<string>")
    def list_partition_dirs(key_values: pa.Array) -> pa.Array:
        directories = list(map(build_partition_dir, key_values.to_pylist()))
        entry_names = pa.array(
            map(list_entry_names, directories), pa.list_(pa.string())
        )
        return pa.StructArray.from_arrays(
            [directories, entry_names], ["folder", "held"]
        )

    partition_info = list_partition_dirs(
        F.array(*(F.col(name).cast("string") for name in keys))
    )
    return (
        recordings.withColumn("_place", partition_info)
        .select("*", "_place.*")
        .drop("_place")
    )


def _escape_partition_value(value: str | None) -> str:
    return re.sub(
        _UNSAFE_PARTITION_CHARS,
        lambda match: f"%{ord(match[0]):02X}",
        value or _HIVE_DEFAULT_PARTITION,
    )
