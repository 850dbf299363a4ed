"""List a directory tree of any size as a DataFrame, and process its files in batches.

Spark's readers keep the entire listing on the driver. Here the listing is distributed across tasks,
and the driver collects only one batch of paths at a time.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.session import at_most_tasks, get_shuffle_partitions
from motionmill.sources import files
from motionmill.sources.archives import detect_compression
from motionmill.sources.lines import (
    ROW_INDEX_MASK,
    recording_id_from_file_key,
    with_file_key,
)
from motionmill.sources.many_files import MAX_NATIVE_READER_FILES, SPARK_CODEC_PATTERN
from motionmill.sources.task_files import list_entries
from motionmill.workspace import (
    releasing_shuffles,
    new_scratch_path,
    short_lived,
    stage,
)

_ENTRY_SCHEMA = "path string, size bigint"
_ARROW_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_BYTES_PER_TASK = 16 << 20
_MAX_CONCURRENT_BATCHES = 4


class FileBatch(NamedTuple):
    """A subset of a file ``listing``, with the paths that Spark's native reader can open.

    ``read_by_tasks`` is set when there are enough of those paths that tasks should read them
    directly, which requires only the listing. ``size`` is the total size of all files, in bytes.
    """

    listing: DataFrame
    plain_paths: list[str]
    has_archives: bool
    read_by_tasks: bool = False
    size: int = 0


def list_files(
    spark: SparkSession, source: str, max_dirs_per_task: int = 256
) -> DataFrame:
    """Recursively list ``path`` and ``size`` for a file, directory or glob, including empty files.

    Each task lists its assigned directories and up to ``max_dirs_per_task`` subdirectories. The
    rest are redistributed in the next round, so a small tree takes one job and a large one uses
    all tasks.
    """
    roots = files.list_glob_matches(spark, source)
    if not roots:
        raise FileNotFoundError(f"The source does not exist: {source}")
    all_entries = new_entries = spark.createDataFrame(
        pa.table(list(zip(*roots)), _ARROW_ENTRY_SCHEMA)
    )
    n_pending_dirs = sum(size is None for _, size in roots)
    while n_pending_dirs:
        tasks = min(n_pending_dirs, get_shuffle_partitions(new_entries))
        pending_dirs = new_entries.where("size IS NULL").repartition(tasks, "path")
        new_entries = stage(
            pending_dirs.mapInArrow(
                partial(_list_folders, max_dirs_per_task), _ENTRY_SCHEMA
            ),
            "listing",
        )
        all_entries = all_entries.union(new_entries)
        n_pending_dirs = new_entries.where("size IS NULL").count()
    return all_entries.where("size IS NOT NULL")


def list_recordings(spark: SparkSession, source: str) -> DataFrame:
    """List files like :func:`list_files`, adding ``recording_id`` and compression (``packing``).

    Raises ``ValueError`` if two files, even in different directories, have the same recording ID.
    """
    listing = with_file_key(list_files(spark, source)).select(
        recording_id_from_file_key(),
        "path",
        "size",
        detect_compression("path").alias("packing"),
    )
    path_bounds = listing.groupBy("recording_id").agg(
        F.expr("min(path) one"), F.expr("max(path) two")
    )
    if duplicate := path_bounds.where("one != two").first():
        raise ValueError(
            f"{duplicate.one} and {duplicate.two} both hold recording {duplicate.recording_id}"
        )
    return listing


def iter_file_batches(listing: DataFrame, batch_size: int) -> Iterator[FileBatch]:
    """Yield batches of at most ``batch_size`` files, ordered by ``recording_id``.

    Each task splits its own range of IDs into batches. These are written to scratch storage once,
    so the cost of reading a batch does not grow with the size of the listing.
    """
    if batch_size < 1:
        raise ValueError("A batch has at least one file")
    spark = listing.sparkSession
    head = listing.limit(batch_size + 1).collect()
    if len(head) <= batch_size:
        yield from [_build_batch(listing, head)] if head else []
        return
    scratch_dir = new_scratch_path(spark, "batches")
    row_id = F.monotonically_increasing_id()
    sorted_listing = listing.repartitionByRange("recording_id").sortWithinPartitions(
        "recording_id"
    )
    batch_start_id = F.col("row") - F.col("row").bitwiseAND(ROW_INDEX_MASK) % batch_size
    batched = (
        sorted_listing.withColumn("row", row_id)
        .withColumn("batch", batch_start_id)
        .drop("row")
    )
    batched.write.parquet(scratch_dir, partitionBy="batch")
    paths = (
        path for path, _ in files.list_glob_matches(spark, f"{scratch_dir}/batch=*")
    )
    for path in sorted(paths, key=lambda path: int(path.rpartition("=")[2])):
        batch = spark.read.schema(listing.schema).parquet(path)
        yield _build_batch(batch, batch.collect())


@contextmanager
def working_on(batch: FileBatch) -> Iterator[None]:
    """Give a batch a temporary scratch directory and cap its task count according to its size.

    The session's partition count is sized for the entire input. Using it for every batch would
    make the total number of tasks grow quadratically with the input size.
    """
    spark = batch.listing.sparkSession
    max_tasks = max(
        spark.sparkContext.defaultParallelism, batch.size // _BYTES_PER_TASK
    )
    with short_lived(spark), at_most_tasks(max_tasks):
        yield


def process_batches_concurrently(
    spark: SparkSession,
    batches: Iterable[FileBatch],
    process_batch: Callable[[FileBatch], None],
) -> None:
    """Process several batches concurrently, since a single batch mostly leaves the cluster idle.

    If a batch fails, its exception is raised after the in-flight batches have finished.
    """
    # Hold this setting for the whole run; otherwise threads would restore each other's values.
    with releasing_shuffles(spark), ThreadPoolExecutor(_MAX_CONCURRENT_BATCHES) as pool:
        running = set()
        for batch in batches:
            if len(running) == _MAX_CONCURRENT_BATCHES:
                running.remove(completed := next(as_completed(running)))
                completed.result()
            # Wrap per batch, because each needs its own copy of the caller's job properties.
            running.add(
                pool.submit(inheritable_thread_target(spark)(process_batch), batch)
            )
        for completed in as_completed(running):
            completed.result()


def _build_batch(listing: DataFrame, rows: list) -> FileBatch:
    paths = [files.escape_glob(row.path) for row in rows if row.packing is None]
    read_by_tasks = len(paths) > MAX_NATIVE_READER_FILES and not any(
        re.search(SPARK_CODEC_PATTERN, path) for path in paths
    )
    return FileBatch(
        listing,
        paths,
        len(paths) < len(rows),
        read_by_tasks,
        sum(row.size for row in rows),
    )


def _list_folders(
    subdir_budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield files with their sizes, and directories deferred to other tasks with a null size."""
    for batch in batches:
        pending_dirs = deque(batch["path"].to_pylist())
        entries = []
        while pending_dirs:
            directory = pending_dirs.popleft()
            for entry in list_entries(directory):
                path = f"{directory}/{entry.base_name}"
                if entry.is_file or not subdir_budget:
                    entries.append(
                        {"path": path, "size": entry.size if entry.is_file else None}
                    )
                else:
                    pending_dirs.append(path)
                    subdir_budget -= 1
            if not pending_dirs or len(entries) > 10_000:
                yield pa.RecordBatch.from_pylist(entries, _ARROW_ENTRY_SCHEMA)
                entries = []
