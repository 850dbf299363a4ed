"""Shared helpers for streaming jobs: the file source and query startup."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motionmill.functions.clock import MINUTE, micros_between
from motionmill.streaming.repeats import with_first_delivery_flag
from motionmill.workspace import short_lived, stage

LATENESS_THRESHOLD = 10 * MINUTE

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

BatchHandler = Callable[[DataFrame, int], None]


def watch_folder(
    spark: SparkSession, directory: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the files that land anywhere under ``directory``. Files must appear atomically.

    Spark lists the directory on every trigger, by default with one task per subdirectory and new
    file, so task reporting overhead outweighs the listing itself. Listing parallelism is therefore
    capped at one task per core, unless the session already configures it.
    """
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    return spark.readStream.load(
        directory, file_format, schema, recursiveFileLookup=True
    )


def is_late(threshold: int = LATENESS_THRESHOLD) -> Column:
    """Return whether a sample arrived over ``threshold`` microseconds late; null without a timestamp."""
    return micros_between("sample_time", "received_at") > threshold


def start_batch_query(
    stream: DataFrame, handler: BatchHandler, output: str, every: str | None
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID, checkpointing to ``output/progress``.

    Intermediate results are deleted after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(batch_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output}/progress").start()


def start_delivery_query(
    deliveries: DataFrame, handler: BatchHandler, output: str, every: str | None
) -> StreamingQuery:
    """Like :func:`start_batch_query`, with an ``is_new`` column flagging each sample's first delivery.

    Each batch is staged first, so the deduplication state is updated exactly once per batch.
    """

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        handler(stage(batch_df, "batch"), batch_id)

    return start_batch_query(
        with_first_delivery_flag(deliveries), stage_and_process, output, every
    )
