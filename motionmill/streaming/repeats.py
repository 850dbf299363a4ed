"""Stateful duplicate detection for sample deliveries, however late or out of order they arrive.

Without a watermark, ``dropDuplicates`` would keep one state row per sample indefinitely. Here the
state store holds one compressed bitmap per recording and index range, which takes a few dozen bytes
once the range is complete. The ranges also spread a high-volume recording across tasks.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from motionmill.schema import RECORDING_KEYS, require_columns

_RANGE_BITS = 15


def with_first_delivery_flag(deliveries: DataFrame) -> DataFrame:
    """Flag each sample's first delivery as ``is_new``, ordering by ``received_at`` within a batch."""
    require_columns(
        deliveries, [*RECORDING_KEYS, "sample_idx", "received_at"], "deliveries"
    )
    output_schema = StructType(list(deliveries.schema)).add("is_new", "boolean")
    keyed_df = deliveries.withColumn("_range", F.shiftright("sample_idx", _RANGE_BITS))
    return keyed_df.groupBy(*RECORDING_KEYS, "_range").applyInPandasWithState(
        _mark_first_deliveries,
        output_schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _mark_first_deliveries(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = (
        zlib.decompress(state.get[0]) if state.exists else bytes(1 << _RANGE_BITS - 3)
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
    first_deliveries = None
    for part in parts:
        pdf = pd.concat([first_deliveries, part.drop(columns="_range")])
        pdf = pdf.sort_values("received_at", kind="stable")
        offsets = pdf["sample_idx"].to_numpy() % len(seen)
        is_new = ~seen[offsets] & ~pd.Index(offsets).duplicated()
        first_deliveries = pdf[is_new]
        if not is_new.all():
            yield pdf[~is_new].assign(is_new=False)
    if len(first_deliveries):
        seen[offsets] = True
        state.update((zlib.compress(np.packbits(seen)),))
        yield first_deliveries.assign(is_new=True)
