"""Append-only Parquet tables, written one batch at a time.

Each batch writes only its own rows to its own directory, and nothing is ever rewritten. Readers
merge rows across batches by aggregating, for example by summing or taking the latest record.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from motionmill.sources import files


def append_batch(df: DataFrame, path: str, batch_id: int | str) -> DataFrame:
    """Write ``df`` as ``batch_id`` unless that batch already exists, and return the stored batch.

    The write is atomic, so an interrupted job can safely be rerun.
    """
    spark = df.sparkSession
    batch_dir = _batch_path(path, batch_id)
    if not files.exists(spark, batch_dir):
        staging_dir = f"{path}/.draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        files.publish(spark, staging_dir, batch_dir)
    return spark.read.schema(df.schema).parquet(batch_dir)


def init_table(like: DataFrame, path: str) -> DataFrame:
    """Initialise a table with the schema of a DataFrame or stream; return its empty first batch."""
    append_batch(like.sparkSession.read.schema(like.schema).parquet(), path, "declared")
    return read_batch(like.sparkSession, path, "declared")


def get_last_batch_id(spark: SparkSession, path: str) -> int:
    """Return the highest numeric batch ID, or -1 if there is none."""
    batch_dirs = files.list_glob_matches(
        spark, f"{files.escape_glob(path)}/batch=[0-9]*"
    )
    return max(
        (int(batch_dir.rpartition("=")[2]) for batch_dir, _ in batch_dirs), default=-1
    )


def read_batch(spark: SparkSession, path: str, batch_id: int | str) -> DataFrame | None:
    """Read one batch, or return ``None`` if it does not exist."""
    batch_dir = _batch_path(path, batch_id)
    return spark.read.parquet(batch_dir) if files.exists(spark, batch_dir) else None


def read_batches(
    spark: SparkSession, path: str, like: DataFrame | None = None
) -> DataFrame:
    """Read all batches. If none exist yet, return an empty DataFrame with the schema of ``like``."""
    reader = spark.read.option("recursiveFileLookup", True)
    if like is not None:
        reader = reader.schema(like.schema)
    if files.exists(spark, path):
        return reader.parquet(path)
    if like is None:
        raise FileNotFoundError(f"No batch has been stored in {path}")
    return reader.parquet()


def _batch_path(path: str, batch_id: int | str) -> str:
    if not re.fullmatch(r"[\w-]+", str(batch_id)):
        raise ValueError(
            f"A batch is named by letters, digits and dashes, not {batch_id!r}"
        )
    return f"{path}/batch={batch_id}"
