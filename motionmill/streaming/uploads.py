"""Streaming conversion of uploaded raw device files to epochs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionmill.operators.lookup import Lookup
from motionmill.plans.convert import aggregate_lines_to_epochs
from motionmill.plans.preprocess import DEFAULT_SETTINGS, Settings
from motionmill.refusals import Screened
from motionmill.schema import EPOCH_SCHEMA, RECORDING_KEYS
from motionmill.session import get_shuffle_partitions
from motionmill.sources.batches import append_batch, read_batch, read_batches
from motionmill.sources.files import read_parquet_or_empty
from motionmill.sources.lines import recording_id_from_file_key, with_source_metadata
from motionmill.sources.raw_csv import (
    LINE_SCHEMA,
    DEFAULT_DIALECT,
    LINE_COUNT_SCHEMA,
    Dialect,
)
from motionmill.streaming.common import start_batch_query, watch_folder


def start_upload_watch(
    spark: SparkSession,
    upload_dir: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    dialect: Dialect = DEFAULT_DIALECT,
    every: str | None = None,
) -> StreamingQuery:
    """Append the epochs of each new file under ``upload_dir`` to ``output/epochs``, exactly once.

    Each file holds a complete recording. It is rejected if it has a malformed line, or if its name
    duplicates a previously accepted file or another file in the same batch. Rejected files are
    listed in ``output/rejected`` and do not stop the stream.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        # Spark plans a task for every few files, however small, and each adds driver overhead.
        lines = lines.coalesce(get_shuffle_partitions(lines))
        incoming_ids = (
            lines.select("file_key", "source_file")
            .distinct()
            .select(recording_id_from_file_key())
        )
        all_ids = incoming_ids.union(
            read_batches(spark, f"{output}/names", like=incoming_ids)
        )
        duplicate_flags = all_ids.groupBy(*RECORDING_KEYS).agg(
            (F.count("*") > 1).alias("is_name_taken")
        )
        epochs, line_counts = aggregate_lines_to_epochs(lines, settings, dialect)
        invalid_df = line_counts.join(duplicate_flags, [*RECORDING_KEYS]).where(
            "n_bad_lines > 0 OR is_name_taken"
        )
        rejected_df = append_batch(invalid_df, f"{output}/rejected", batch_id)
        rejected_lookup = Lookup(rejected_df.select(*RECORDING_KEYS), RECORDING_KEYS)
        append_batch(rejected_lookup.join(epochs, "anti"), f"{output}/epochs", batch_id)
        append_batch(
            rejected_lookup.join(line_counts.select(*RECORDING_KEYS), "anti"),
            f"{output}/names",
            batch_id,
        )

    stream = with_source_metadata(watch_folder(spark, upload_dir, LINE_SCHEMA, "text"))
    return start_batch_query(stream, process_batch, output, every)


def read_uploaded(spark: SparkSession, output: str) -> Screened:
    """Read the epochs written so far by :func:`start_upload_watch`, and the files it rejected."""
    rejected_schema = f"{LINE_COUNT_SCHEMA}, is_name_taken boolean"
    rejected_df = read_parquet_or_empty(
        spark, f"{output}/rejected", rejected_schema
    ).drop("batch")
    if read_batch(spark, f"{output}/epochs", 0) is None:
        return Screened(spark.createDataFrame([], EPOCH_SCHEMA), rejected_df)
    return Screened(read_batches(spark, f"{output}/epochs"), rejected_df)
