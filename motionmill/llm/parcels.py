"""Shuffle large numbers of small records by batching them into a few binary values.

Shuffling a Spark row costs about a microsecond and roughly 40 bytes, which is too expensive to do
for every word of a corpus. Instead, each task serializes its records into one compressed blob per
bucket, called a *parcel*.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from motionmill.session import get_shuffle_partitions

PARCEL_SCHEMA = "bucket long, parcel binary"

_BUCKETS_PER_TASK = 4


def make_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column or scalar per field. The first sets the length."""
    result = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        result[name] = column
    return result


def concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of one dtype as raw bytes, avoiding NumPy's slow field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def serialize_buckets(
    records: np.ndarray, buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize records into one parcel per bucket, split into byte planes to compress better."""
    if len(records):
        min_bucket = buckets.min()
        sort_keys = (buckets - min_bucket).astype(
            np.min_scalar_type(buckets.max() - min_bucket)
        )
        order = np.argsort(sort_keys, kind="stable")
        index_groups = np.split(order, np.flatnonzero(np.diff(sort_keys[order])) + 1)
        byte_planes = (
            records.take(idx).view(np.uint8).reshape(len(idx), -1).T.copy()
            for idx in index_groups
        )
        compressed = list(map(zstandard.ZstdCompressor(level=1).compress, byte_planes))
        bucket_ids = [int(buckets[idx[0]]) for idx in index_groups]
        yield pa.record_batch({"bucket": bucket_ids, "parcel": compressed})


def deserialize_records(parcel: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress a parcel into a structured array of the given dtype."""
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.copy().view(dtype).ravel()


def shuffle_by_bucket(parcels: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition and sort ``parcels`` so each bucket is contiguous, for :func:`group_by_bucket`."""
    n_partitions = max(get_shuffle_partitions(parcels), n_buckets // _BUCKETS_PER_TASK)
    return parcels.repartition(
        min(n_partitions, 2 * n_buckets), "bucket"
    ).sortWithinPartitions("bucket")


def group_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Yield each bucket id in a partition, with an iterator over its parcels."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return (
        (bucket, map(itemgetter(1), group))
        for bucket, group in groupby(rows, itemgetter(0))
    )
