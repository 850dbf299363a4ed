"""File utilities shared by the jobs, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    reader = spark.read.schema(schema)
    return reader.parquet(path) if exists(spark, path) else reader.parquet()


def replacing_partitions(frame: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``frame``.

    Uses dynamic partition overwrite, since a static overwrite would clear the whole directory.
    """
    writer = frame.write.partitionBy(*columns).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def append_idempotent(df: DataFrame, path: str, **partition: int | str) -> None:
    """Append ``df`` to a Parquet table as one partition, so a retry overwrites its own rows."""
    with_partition_columns = df.withColumns(
        {name: F.lit(value) for name, value in partition.items()}
    )
    replacing_partitions(with_partition_columns, *partition).parquet(path)


def list_glob_matches(
    spark: SparkSession, pattern: str
) -> list[tuple[str, int | None]]:
    """Return the qualified path and size of each glob match. Size is ``None`` for directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        (status.getPath().toString(), None if status.isDirectory() else status.getLen())
        for status in fs.globStatus(hadoop_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so that readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a completed file or directory to its final ``path``, which must not exist yet."""
    fs, target = _resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"Cannot publish {path}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
