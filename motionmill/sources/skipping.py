"""Data skipping: scan only the parts of a stored table that a change can affect.

A join with the changed rows filters after the scan, so its cost grows with the table size. Parquet
can skip row groups and pages using min/max statistics, but only for literal bounds. The change is
therefore summarised as a few *bounding boxes*, each a range of recordings by a range of one
column, which are pushed down to the scan as a simple predicate.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionmill.schema import RECORDING_KEYS

# The ``high`` value of a range that extends to the end of its recording.
MAX_BOUND = (1 << 63) - 1


def get_recording_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the minimum (``low``) and maximum (``high``) of ``column`` for each recording."""
    return df.groupBy(*RECORDING_KEYS).agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )


def prune_to_ranges(
    table: DataFrame, column: str, ranges: DataFrame, max_boxes: int = 32
) -> DataFrame:
    """Prune a scan to the ``ranges`` (``recording_id, low, high``) of an integer ``column``.

    Bounds are inclusive, and every row within a range is kept. The filter is exact for up to
    ``max_boxes`` ranges. Beyond that, adjacent ranges share a bounding box and extra rows may pass,
    so the caller must still apply its own join.
    """
    if max_boxes < 1:
        raise ValueError("Spans need at least one box")
    key = F.col("recording_id")
    boxes = ranges.select(key, key, "low", "high").limit(max_boxes + 1).collect()
    if len(boxes) > max_boxes:
        grouped = ranges.repartitionByRange(max_boxes, key, "low").groupBy(
            F.spark_partition_id()
        )
        bounds = F.min(key), F.max(key), F.min("low"), F.max("high")
        boxes = [
            row.box for row in grouped.agg(F.struct(*bounds).alias("box")).collect()
        ]
    predicates = (
        key.between(*box[:2]) & F.col(column).between(*box[2:]) for box in boxes
    )
    return table.where(reduce(operator.or_, predicates, F.lit(False)))
