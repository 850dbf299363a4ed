"""Spark session construction and library-specific configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

BLOCK_ROWS_KEY = "spark.motionmill.blockRows"
BROADCAST_BYTES_KEY = "spark.motionmill.broadcastBytes"
INDEX_STEP_KEY = "spark.motionmill.indexStep"
FILES_PER_SCAN_KEY = "spark.motionmill.filesPerScan"

# Sorting this many narrow rows takes about 15 MB.
_ROWS_PER_SORT = 1 << 17
_MAX_SHUFFLE_PARTITIONS: ContextVar[int | None] = ContextVar("most_tasks", default=None)


def block_rows(df: DataFrame) -> int:
    """Return how many consecutive rows of a recording an ordered operator processes per block."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_KEY, "65536"))


def get_index_step(df: DataFrame) -> int | None:
    """Return the typical ``sample_idx`` increment, if configured to avoid measuring it."""
    step = df.sparkSession.conf.get(INDEX_STEP_KEY, None)
    if step is not None and not 1 <= int(step) <= 10**8:
        raise ValueError(f"{INDEX_STEP_KEY} must be between 1 and 100,000,000")
    return step and int(step)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def get_files_per_scan(df: DataFrame) -> int:
    """Return the maximum number of files a directory reader lists on the driver at once."""
    return int(df.sparkSession.conf.get(FILES_PER_SCAN_KEY, "10000"))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, capped by any active :func:`at_most_tasks`.

    Passing it explicitly to ``repartition`` stops Spark from coalescing partitions that are small
    in bytes but expensive to process.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(n_partitions, _MAX_SHUFFLE_PARTITIONS.get() or n_partitions)


def get_sort_partitions(df: DataFrame, n_rows: int) -> int:
    """Return :func:`get_shuffle_partitions`, increased if needed to sort ``n_rows`` rows.

    Above Spark's bypass merge threshold, shuffle write tasks buffer rows in memory. A count within
    the threshold is never raised past it, since that would only move the spill to the write side.
    """
    n_partitions = get_shuffle_partitions(df)
    n_required = math.ceil(n_rows / _ROWS_PER_SORT)
    threshold = int(
        df.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        n_partitions,
        n_required if n_partitions > threshold else min(n_required, threshold),
    )


@contextmanager
def at_most_tasks(max_partitions: int) -> Iterator[None]:
    """Cap :func:`get_shuffle_partitions` in this thread, for work on a small part of the input."""
    token = _MAX_SHUFFLE_PARTITIONS.set(max_partitions)
    try:
        yield
    finally:
        _MAX_SHUFFLE_PARTITIONS.reset(token)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results are the same on any other session."""
    builder = SparkSession.builder.appName("motionmill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site for every column expression dominates planning time.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A sample takes about four bytes in Parquet, so even a small file is worth splitting.
            "spark.sql.files.openCostInBytes": str(512 << 10),
            # The filter sends one block per row; small batches let Python workers start sooner.
            "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
            # Loops and micro-batches repeat the same plans. These two settings let generated code
            # be compiled once, rather than on every iteration or stream restart.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Avoid launching a separate listing task for each recording's directory.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
