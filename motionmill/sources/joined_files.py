"""Write sorted text files that are too large for a single task to sort and format.

Tasks write ranges of lines as part files to a scratch directory. The parts of each output file are
then concatenated in order and compressed according to its extension. Small files are written
directly to their destination to avoid the overhead of part files.
"""

import re
import shutil
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.operators.lookup import Lookup
from motionmill.session import block_rows, get_shuffle_partitions
from motionmill.sources.many_files import new_file, write_whole
from motionmill.sources.task_files import list_entries, resolve_path
from motionmill.workspace import materialise, new_scratch_path, short_lived


def write_joined(
    lines: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    order: str,
    header: str = "",
    line: Column | str = "line_text",
    tasks: int | None = None,
) -> None:
    """Write each key's ``lines``, sorted by ``order``, to its qualified ``path`` in ``targets``.

    Each file starts with ``header`` and is moved to its final path only once it is complete. If
    ``targets`` has a ``stand_in``, the output replaces that placeholder file. See
    :func:`write_whole` for ``line`` and ``tasks``.
    """
    tasks = tasks or get_shuffle_partitions(lines)
    with short_lived(lines.sparkSession):
        is_large = F.col("count") > block_rows(lines)
        large_keys = materialise(
            lines.groupBy(*keys).count().where(is_large).select(*keys)
        )
        if not large_keys.isEmpty():
            large_lookup = Lookup(
                large_keys.withColumn("_file", _hash_keys(keys)), keys
            )
            large_targets = large_lookup.join(targets).drop(*keys)
            _write_in_parts(
                large_lookup.join(lines), large_targets, order, header, line, tasks
            )
            lines, targets = large_lookup.join(lines, "anti"), large_lookup.join(
                targets, "anti"
            )
        write_whole(lines, targets, keys, order, header, line, tasks)


def _write_in_parts(
    lines: DataFrame,
    targets: DataFrame,
    order: str,
    header: str,
    line: Column | str,
    tasks: int,
) -> None:
    folder = new_scratch_path(lines.sparkSession, "parts")
    range_partitioned = lines.repartitionByRange(tasks, "_file", order)
    sorted_lines = range_partitioned.sortWithinPartitions("_file", order).select(
        "_file", line
    )
    sorted_lines.write.partitionBy("_file").text(folder, compression="none")
    partitioned_targets = targets.repartition(get_shuffle_partitions(lines), "_file")
    partitioned_targets.mapInArrow(
        partial(_concat_part_files_in_batches, folder, header), "path string"
    ).count()


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.md5(F.to_json(F.struct(*keys)))


def _concat_part_files_in_batches(
    folder: str, header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for target in batch.to_pylist():
            _concat_part_files(
                f"{folder}/_file={target['_file']}",
                header,
                target["path"],
                target.get("stand_in"),
            )
        yield batch.select(["path"])


def _concat_part_files(
    folder: str, header: str, path: str, placeholder_path: str | None
) -> None:
    # Spark names part files ``part-<task>-<job>.c<count>``.
    parts = sorted(
        (
            *map(int, re.match(r"part-(\d+)-.*c(\d+)\.", part.base_name).groups()),
            part.path,
        )
        for part in list_entries(folder)
    )
    scratch_fs, _ = resolve_path(folder)
    with new_file(path, placeholder_path) as output_stream:
        output_stream.write(header.encode())
        for *_, part_path in parts:
            with scratch_fs.open_input_stream(part_path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream, 1 << 20)
