"""Storage for intermediate results that survives executor loss.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``. Returned
DataFrames read from there, so only results created inside :func:`short_lived` are deleted. Set a
retention policy on the checkpoint directory to clean up the rest.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

_TEMP_FOLDER: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="motionmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_TEMP_FOLDER.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_path(spark, "short-lived")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    token = _TEMP_FOLDER.set(temp_dir)
    try:
        yield
    finally:
        _TEMP_FOLDER.reset(token)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialise(df: DataFrame) -> DataFrame:
    """Compute a summary DataFrame once for reuse across steps, and truncate its lineage."""
    if _TEMP_FOLDER.get():
        return stage(df, "summary")
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise a large DataFrame as Parquet, which is compact and supports column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return it. Fails rather than overwriting an existing path."""
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.select(*df.columns) if partition_by else table


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, instead of on garbage collection.

    They are not read again once the result is written. A multi-step job then needs only enough
    local disk for its largest step, rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
