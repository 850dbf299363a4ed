"""Executor-side band-pass filter functions, for Arrow batches with one row per block.

All list columns of a block hold its samples in the same arbitrary order. Signal columns use NaN for
missing values. Other columns omit nulls, and a second list holds the indices of the null samples.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motionmill.functions.arrays import to_list_array, to_matrix
from motionmill.functions.butterworth import BlockFilter, Passband
from motionmill.schema import BLOCK_COLUMNS

Batches = Iterator[pa.RecordBatch]

_TUNABLE_PARAMS = ("low_cutoff", "high_cutoff", "sample_rate")
_DESIGN_CACHE_SIZE = 256
_SAMPLES_PER_BATCH = 1 << 15


def null_index_column(column: str) -> str:
    """Return the name of the list column holding the ``sample_idx`` of each null in ``column``."""
    return f"_nulls_{column}"


@dataclass
class FilterTasks:
    """Arrow batch functions for the band-pass filter, configured with column names.

    The ``run`` columns identify one pass of one filter over one recording. ``signals`` are filtered,
    ``carried`` columns pass through unchanged, and ``result`` lists the output columns in order.
    """

    band: Passband
    run: list[str]
    signals: list[str]
    carried: list[str]
    result: list[str]
    _designs: dict[tuple, BlockFilter] = field(default_factory=dict)

    def summarise(self, batches: Batches) -> Batches:
        """Reduce each block to its row count and final filter state, given a zero initial state."""
        for block_filter, blocks in self._by_design(batches):
            samples = _UnpackedBlocks(blocks)
            end_states = block_filter.end_states(
                samples.matrix(self.signals), samples.lengths
            )
            summary = blocks.select([*self.run, "_group", "_block"])
            summary = summary.append_column("_rows", pa.array(samples.lengths))
            yield summary.append_column("_end", to_list_array(end_states))

    def hand_on(self, batches: Batches) -> Batches:
        """Propagate filter state through summaries sorted by run, group and block, batch by batch."""
        current_run = block_filter = state = None
        for batch in batches:
            end_states = self._states(batch["_end"]).copy()
            start_states = np.zeros_like(end_states)
            lengths = batch["_rows"].to_pylist()
            for row_idx, run in enumerate(
                batch.select([*self.run, "_group"]).to_pylist()
            ):
                if run == current_run:
                    start_states[row_idx] = state
                    end_states[row_idx] += block_filter.coast(state, lengths[row_idx])
                else:
                    current_run = run
                    block_filter = self._design(_get_run_settings(run))
                state = end_states[row_idx]
            columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(
                columns
                | {
                    "_start": to_list_array(start_states),
                    "_end": to_list_array(end_states),
                }
            )

    def apply(self, batches: Batches) -> Batches:
        """Filter each block from its start state, if it has one, and yield one row per sample."""
        for block_filter, blocks in self._by_design(batches, having="_start"):
            samples, start_states = _UnpackedBlocks(blocks), self._states(
                blocks["_start"]
            )
            output = block_filter.respond(
                samples.matrix(self.signals), samples.lengths, start_states
            )
            columns = {name: blocks[name].take(samples.block) for name in self.run}
            columns |= {name: samples.with_nulls(name) for name in self.carried}
            columns["sample_idx"] = samples.matrix(["sample_idx"])[0]
            for name, values in zip(self.signals, output):
                columns[name] = pa.array(values, from_pandas=True)
            for name, source in zip(BLOCK_COLUMNS, ("_group", "_block")):
                if name in self.result:
                    columns[name] = blocks[source].take(samples.block)
            if "at_seam" in self.result:
                columns |= self._neighbours(output, samples.block.to_numpy())
            yield pa.record_batch(columns).select(self.result)

    def _neighbours(
        self, output: np.ndarray, block_ids: np.ndarray
    ) -> dict[str, pa.Array]:
        is_first = np.diff(block_ids, prepend=-1) != 0
        is_last = np.diff(block_ids, append=-1) != 0
        columns = {"at_seam": pa.array(is_first | is_last)}
        for name, values in zip(self.signals, output):
            for prefix, shift, at_boundary in (
                ("prev", 1, is_first),
                ("next", -1, is_last),
            ):
                shifted = np.where(at_boundary, np.nan, np.roll(values, shift))
                columns[f"{prefix}_{name}"] = pa.array(shifted, from_pandas=True)
        return columns

    def _by_design(
        self, batches: Batches, having: str = "sample_idx"
    ) -> Iterator[tuple[BlockFilter, pa.RecordBatch]]:
        """Group blocks into chunks that share a filter design and fit in the CPU cache.

        Blocks with a null in ``having`` are skipped. Only a chunk is copied, never a whole batch.
        """
        for batch in batches:
            runs = batch.select(self.run).to_pylist()
            rows_by_settings = defaultdict(list)
            for row_idx in np.flatnonzero(batch[having].is_valid()):
                rows_by_settings[_get_run_settings(runs[row_idx])].append(row_idx)
            lengths = batch["sample_idx"].value_lengths().to_numpy()
            for settings, row_indices in rows_by_settings.items():
                chunk_ids = lengths[row_indices].cumsum() // _SAMPLES_PER_BATCH
                for chunk in np.split(
                    row_indices, np.flatnonzero(np.diff(chunk_ids)) + 1
                ):
                    is_contiguous = chunk[-1] - chunk[0] < len(chunk)
                    blocks = (
                        batch.slice(chunk[0], len(chunk))
                        if is_contiguous
                        else batch.take(chunk)
                    )
                    yield self._design(settings), blocks

    def _design(self, settings: tuple) -> BlockFilter:
        if settings not in self._designs:
            if len(self._designs) >= _DESIGN_CACHE_SIZE:
                self._designs.clear()
            self._designs[settings] = BlockFilter(replace(self.band, **dict(settings)))
        return self._designs[settings]

    def _states(self, list_array: pa.Array) -> np.ndarray:
        return to_matrix(list_array).reshape(len(list_array), len(self.signals), -1)


class _UnpackedBlocks:
    """Flattens the list columns of a batch of blocks, sorted by block and then ``sample_idx``."""

    def __init__(self, blocks: pa.RecordBatch) -> None:
        self._blocks = blocks
        self._keys = self._sort_keys("sample_idx")
        self._order = self._keys.argsort(kind="stable")
        self.lengths = blocks["sample_idx"].value_lengths().to_numpy().astype(np.int64)
        self.block = blocks["sample_idx"].value_parent_indices()

    def matrix(self, names: list[str]) -> np.ndarray:
        return np.array(
            [self._blocks[name].flatten().to_numpy()[self._order] for name in names]
        )

    def with_nulls(self, name: str) -> pa.Array:
        values = self._blocks[name].flatten()
        null_keys = self._sort_keys(null_index_column(name))
        if len(null_keys) == 0:
            return values.take(self._order)
        is_null = np.isin(self._keys, null_keys)
        return values.take(
            pa.array(np.cumsum(~is_null) - 1, mask=is_null).take(self._order)
        )

    def _sort_keys(self, name: str) -> np.ndarray:
        """Pack block and index into one sort key. A block's indices span far less than 2**40."""
        list_array = self._blocks[name]
        base_indices = pc.list_element(self._blocks["sample_idx"], 0).to_numpy()
        offsets = (np.arange(len(list_array)) << 40) - base_indices
        return list_array.flatten().to_numpy() + offsets.repeat(
            list_array.value_lengths()
        )


def _get_run_settings(run: dict) -> tuple:
    return tuple((name, run[name]) for name in _TUNABLE_PARAMS if name in run)
