"""Deterministically shuffle rows into equally sized shards.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers (Black and
Rogaway, CT-RSA 2002). Position ``p`` is slot ``p div n_shards`` of shard ``p mod n_shards``. The
mapping can be computed in both directions from the row count and the seed, without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.corpus import (
    pack_document,
    read_table,
    text_or_empty,
    unpack_document,
)
from motionmill.llm.numbering import with_row_numbers
from motionmill.llm.words import mix64
from motionmill.schema import require_columns

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed_hash = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed_hash + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network with cycle walking.

        The domain size is a power of four, so results at or above ``size`` are permuted again.
        """
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(documents: DataFrame, n_shards: int = 40, seed: int = 0) -> DataFrame:
    """Add ``shard`` and a zero-based ``slot``. Shard sizes differ by at most one row.

    Every row gets a unique position, including duplicates. Null ids are numbered first, and rows
    that share an id are ordered by content hash, so the result does not depend on the input's
    physical layout. Only ``doc_id`` is required; existing shards and slots are overwritten.
    """
    require_columns(documents, ["doc_id"], "documents")
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    df = pack_document(documents, "doc_id").withColumn(
        "content", F.xxhash64(F.to_json("document"))
    )
    df, n_rows = with_row_numbers(df, [F.col("doc_id"), F.col("content")], "row_number")
    permutation = Permutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    shard_columns = {
        "shard": F.expr(f"int(position % {n_shards})"),
        "slot": F.expr(f"position div {n_shards}"),
    }
    return unpack_document(
        df.withColumn("position", permute("row_number")), shard_columns
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return a 40-shard manifest with each document's stored size and CRC (0 for null text)."""
    text_bytes = text_or_empty().cast("binary")
    manifest = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest, 40).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )
