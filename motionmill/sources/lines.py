"""Derive recording IDs and line numbers for lines read from a directory of text files.

Each file holds one recording. It is either named after the recording, as in ``P017.csv``, or is the
only file in a partition directory such as ``recording_id=P017``, as written by Spark.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionmill.operators.lookup import Lookup
from motionmill.operators.ordering import rows_through_current
from motionmill.workspace import materialise, stage

_SPLIT_KEYS = ("file_key", "split_start")
_FOLDER_PREFIX = "recording_id="
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1
# Leaves room for any task's row indices between two consecutive splits, in files of up to 8 TB.
_POSITIONS_PER_BYTE = 1 << 20


def with_source_metadata(scan: DataFrame) -> DataFrame:
    """Add each scanned row's ``source_file``, a short ``file_key`` for it, and ``split_start``."""
    with_metadata = scan.selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
    )
    return with_metadata.withColumn("file_key", _file_key())


def with_file_key(listing: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``file_key``, derived from each row's unescaped ``path``."""
    escaped = listing.withColumn("source_file", F.expr("replace(path, '%', '%25')"))
    return escaped.withColumn("file_key", _file_key())


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Add a row ID, ``_id``, if missing, so that line order can be recovered after a shuffle."""
    if "_id" in lines.columns:
        return lines
    return lines.withColumn("_id", F.monotonically_increasing_id())


def recording_id_from_file_key() -> Column:
    """Extract ``recording_id`` from ``file_key`` as a string. Too slow to evaluate per line."""
    name = _percent_decode(F.col("file_key"))
    partition_value = _percent_decode(F.substr(name, F.lit(len(_FOLDER_PREFIX) + 1)))
    stem = F.regexp_replace(name, r"\.[^.]+(\.(?i:zip|xz|gz|bz2|zst))?$", "")
    is_partition_dir = name.startswith(_FOLDER_PREFIX)
    return (
        F.when(is_partition_dir, partition_value).otherwise(stem).alias("recording_id")
    )


def line_order() -> Column:
    """Return a sort key that increases with each line of a file, with gaps at split boundaries.

    It is derived from :func:`with_row_ids` at no extra cost, and is valid only within a single
    query execution.
    """
    return F.col("split_start") * _POSITIONS_PER_BYTE + F.col("_id").bitwiseAND(
        ROW_INDEX_MASK
    )


def number_lines(
    lines: DataFrame, extra_counts: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Number each recording's lines from 0, regardless of how Spark splits the files.

    ``lines`` must come from :func:`with_source_metadata` and may be filtered or parsed, but not
    shuffled. Row IDs are consecutive within a split, so one offset per split gives every line
    number without a sort. The IDs are materialised first, because a second scan might use
    different split boundaries.

    Returns the lines with ``recording_id`` and ``line_idx``, and one row per recording with
    ``n_lines`` and the aggregates defined in ``extra_counts``.
    """
    counts = {"n_lines": F.count("*"), **(extra_counts or {})}
    staged = stage(with_row_ids(lines.drop("source_file")), "lines")
    file_window = Window.partitionBy("file_key").orderBy("split_start")
    splits = materialise(
        staged.groupBy(*_SPLIT_KEYS)
        .agg(
            F.max("_id").alias("_last_id"),
            *(count.alias(name) for name, count in counts.items())
        )
        .select("*", recording_id_from_file_key())
        .withColumn(
            "_shift",
            F.sum("n_lines").over(rows_through_current(file_window))
            - 1
            - F.col("_last_id"),
        )
    )
    with_offsets = Lookup(
        splits.select(*_SPLIT_KEYS, "recording_id", "_shift"), _SPLIT_KEYS
    ).join(staged)
    numbered = with_offsets.withColumn("line_idx", F.expr("_id + _shift")).drop(
        *_SPLIT_KEYS, "_id", "_shift"
    )
    return numbered, splits.groupBy("recording_id").agg(
        *(F.sum(name).alias(name) for name in counts)
    )


def _file_key() -> Column:
    """Return the partition directory or file name in ``source_file`` that identifies the recording."""
    dir_name = F.substring_index(F.substring_index("source_file", "/", -2), "/", 1)
    file_name = F.substring_index("source_file", "/", -1)
    return F.when(dir_name.startswith(_FOLDER_PREFIX), dir_name).otherwise(file_name)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
