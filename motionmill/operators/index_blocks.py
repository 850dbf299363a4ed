"""Partition recordings into evenly sized blocks, whether their sample index is dense or sparse.

Fixed-width ranges of ``sample_idx`` only work well for a dense index. With a tick counter, each
sample would get its own block and all the work would move to the block boundaries. One cheap pass
therefore finds the recordings that occupy far too many ranges. Each of those gets a histogram with
a cell width based on its mean density, and any oversized cell is split again based on its own
density. Only the split cells are stored, and samples are assigned to cells without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.clock import int_div
from motionmill.operators.lookup import Lookup
from motionmill.session import get_index_step
from motionmill.workspace import materialise

# A recording is sparse if it occupies over this multiple of the blocks it needs, plus a margin.
_WASTE, _SPARE_BLOCKS = 4, 64
# The filter requires a block's indices to span less than 2**39.
_WIDEST_BLOCK, _WIDEST_CELL = 38, 62


class IndexBlocks:
    """Nested range partitioning of each key's indices, with one level per entry in ``block_sizes``.

    The sizes are target row counts in descending order, and no block exceeds twice its target. Only
    the keys and ``sample_idx`` of ``samples`` are read. Nothing is read if ``is_dense`` is set or
    the session configures an index step.
    """

    def __init__(
        self,
        samples: DataFrame,
        keys: Sequence[str],
        block_sizes: Mapping[str, int],
        is_dense: bool = False,
    ) -> None:
        self._sizes = block_sizes
        self._step = 1 if is_dense else get_index_step(samples)
        self._sparse = None
        self._splits = {name: [] for name in block_sizes}
        if self._step:
            return
        min_size = min(block_sizes.values())
        cell_keys = [*keys, "_cell"]
        indices_df = samples.select(
            *keys, "sample_idx", F.lit(0).cast("long").alias("_cell")
        )
        occupied_blocks = F.approx_count_distinct(
            int_div("sample_idx", min_size), 0.3
        ).alias("_occupied")
        cells_df = _build_histogram(indices_df, cell_keys, occupied_blocks)
        cells_df = cells_df.where(
            F.col("_occupied") > _WASTE * F.col("_rows") / min_size + _SPARE_BLOCKS
        )
        if cells_df.isEmpty():
            return
        cells_df = materialise(cells_df)
        self._sparse = Lookup(
            cells_df.selectExpr(*cell_keys, "true AS _sparse"), cell_keys
        )
        indices_df = self._sparse.join(indices_df, "semi")
        for name, size in block_sizes.items():
            max_shift = _WIDEST_BLOCK if size == min_size else _WIDEST_CELL
            is_oversized = (
                f"_span > 1 AND (_rows > {2 * size} OR _span > {1 << max_shift})"
            )
            shift_expr = f"int(greatest(least(round(log2(_span * {size} / _rows)), {max_shift}), 0)) _shift"
            while not (oversized_df := cells_df.where(is_oversized)).isEmpty():
                split_lookup = Lookup(
                    oversized_df.selectExpr(*cell_keys, shift_expr), cell_keys
                )
                self._splits[name].append(split_lookup)
                indices_df = _refine_cells(indices_df, split_lookup)
                cells_df = materialise(_build_histogram(indices_df, cell_keys))

    def cut(self, df: DataFrame) -> DataFrame:
        """Add one block ID column per size, non-decreasing in ``sample_idx`` within a key.

        ``df`` must hold the samples passed to the constructor, or a subset of them.
        """
        fixed_width_ids = {
            name: int_div("sample_idx", size * (self._step or 1))
            for name, size in self._sizes.items()
        }
        if self._sparse is None:
            return df.withColumns(fixed_width_ids)
        result_df = self._sparse.join(
            df.withColumn("_cell", F.lit(0).cast("long")), "left"
        )
        for name, split_lookups in self._splits.items():
            for split_lookup in split_lookups:
                result_df = _refine_cells(result_df, split_lookup)
            block_id = F.when(F.col("_sparse"), F.col("_cell")).otherwise(
                fixed_width_ids[name]
            )
            result_df = result_df.withColumn(name, block_id)
        return result_df.drop("_cell", "_sparse")


def _build_histogram(
    indices_df: DataFrame, cell_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row count (``_rows``) and index range width (``_span``) of each cell."""
    span = F.expr(
        "double(cast(max(sample_idx) AS decimal(20)) - min(sample_idx) + 1) AS _span"
    )
    return indices_df.groupBy(*cell_keys).agg(
        F.count("*").alias("_rows"), span, *extra_aggs
    )


def _refine_cells(df: DataFrame, split_lookup: Lookup) -> DataFrame:
    """Reassign the rows of split cells to subcells, each identified by its lowest index."""
    subcell_id = F.expr(
        "coalesce(shiftleft(shiftright(bigint(sample_idx), _shift), _shift), _cell)"
    )
    return split_lookup.join(df, "left").withColumn("_cell", subcell_id).drop("_shift")
