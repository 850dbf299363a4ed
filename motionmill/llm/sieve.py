"""Join texts to a sparse lookup table, using a Bloom filter to avoid shuffling unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.operators.lookup import Lookup
from motionmill.workspace import stage

# The filter has at most this many rows of two longs, which caps its broadcast size at 24 MiB.
_CELLS = 1 << 20
# Above this load factor the false positive rate would reach 50%, so the filter isn't worth a scan.
_KEYS_PER_BLOCK = 32


class BloomFilteredLookup(Lookup):
    """A lookup on a single join ``key``, for wide rows that often have no match.

    A table too large to broadcast is summarized in a blocked Bloom filter (Putze, Sanders and
    Singler, WEA 2007): each key sets three bits of a 64-bit block. Only rows that pass the filter
    are shuffled for the exact join, and the result is the same as a plain join. Rows with null keys
    are never shuffled.
    """

    def __init__(self, table: DataFrame, key: str):
        super().__init__(table, [key])
        self._key = F.col(key).cast(table.schema[key].dataType)
        self._cells = None
        if not self._is_small and table.count() <= _CELLS * _KEYS_PER_BLOCK:
            by_block = table.groupBy(self._cell().alias("_cell"))
            self._cells = stage(
                by_block.agg(F.bit_or(self._bits()).alias("_bits")), "sieve"
            )

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Same as :meth:`Lookup.join`, but a left or anti join may scan ``df`` one extra time."""
        if self._is_small:
            return super().join(df, how, where)
        candidates, unmatched = self._sift(df)
        joined = super().join(candidates, how, where)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may have a match and rows that definitely have none."""
        if self._cells is None:
            return df.where(self._key.isNotNull()), df.where(self._key.isNull())
        all_bits_set = F.col("_bits").bitwiseAND(self._bits()) == self._bits()
        might_contain = (
            self._key.isNotNull() & (F.col("_cell") == self._cell()) & all_bits_set
        )
        bloom_filter = F.broadcast(self._cells)
        return df.join(bloom_filter, might_contain, "semi"), df.join(
            bloom_filter, might_contain, "anti"
        )

    def _cell(self) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(self._key), 18), F.lit(_CELLS))

    def _bits(self) -> Column:
        bit_positions = (
            F.shiftright(F.xxhash64(self._key), shift).bitwiseAND(63)
            for shift in (0, 6, 12)
        )
        one = F.lit(1).cast("long")
        first, second, third = (
            F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)
