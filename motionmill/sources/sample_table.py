"""Bucketed sample table that lets the band-pass filter run without shuffling samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from motionmill.operators.bandpass import with_block_columns
from motionmill.schema import RECORDING_KEYS
from motionmill.session import get_shuffle_partitions


def store_samples(
    samples: DataFrame,
    table: str,
    path: str | None = None,
    num_buckets: int | None = None,
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Save ``samples`` as a new catalog ``table``, bucketed by filter block, and return it.

    Each block is stored in a single file, so the band-pass filter shuffles only one state per
    block, regardless of its settings. A long recording is spread across all buckets.
    ``num_buckets`` defaults to the session's shuffle partition count. The table has two extra
    columns that identify each sample's block.
    """
    num_buckets = num_buckets or get_shuffle_partitions(samples)
    bucket_cols = [*keys, "sample_block"]
    df = with_block_columns(samples, keys).repartition(num_buckets, *bucket_cols)
    writer = (
        df.write.format("parquet")
        .bucketBy(num_buckets, bucket_cols)
        .sortBy(*bucket_cols, "sample_idx")
    )
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return samples.sparkSession.table(table)
