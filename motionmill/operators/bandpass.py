"""Distributed causal Butterworth band-pass filter for recordings of any length.

Each output depends on every earlier sample of its recording. Because the filter is linear, it can
still be parallelised exactly, with no overlap or warm-up:

1. Pack the samples into bounded blocks by ``sample_idx``. This is the only shuffle of the samples,
   and it is skipped for a table that is already stored by block.
2. Compute each block's final filter state, assuming a zero initial state.
3. Run a prefix scan over those states, one row per block, to get each block's actual start state.
   On a large cluster the scan itself is parallelised in the same way.
4. Filter each block from its start state, reusing the shuffle output of step 1.

Timestamps are ignored: a gap does not reset the filter and is not filled. A missing value makes its
column null for the rest of the recording, because the filter state is unknown from that point.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from motionmill.functions.butterworth import Passband
from motionmill.functions.magnitude import has_axes
from motionmill.operators.filter_tasks import FilterTasks, null_index_column
from motionmill.operators.index_blocks import IndexBlocks
from motionmill.schema import (
    AXES,
    BLOCK_COLUMNS,
    RECORDING_KEYS,
    any_channel_names,
    require_columns,
)
from motionmill.session import block_rows, get_shuffle_partitions
from motionmill.sources.study import read_table
from motionmill.workspace import materialise

DEFAULT_BAND = Passband()

TuningFn = Callable[[DataFrame], DataFrame]

# A task buffers up to 128 blocks at a time in memory that Spark cannot spill: 40 MB at this size.
_MAX_BLOCK_ROWS = 2048
# Scanning a block's state is about 1/500 of the total work per block, so above this many tasks a
# single scan per recording would become a bottleneck.
_TASKS_PER_SCAN = 64
_INITIAL_BLOCK_ID = -(2**63)
_STATE_TYPE = ArrayType(DoubleType())
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_block_columns(
    samples: DataFrame, keys: Sequence[str] = RECORDING_KEYS, is_dense: bool = False
) -> DataFrame:
    """Add the ``BLOCK_COLUMNS``, which the filter then uses instead of profiling the index.

    Set ``is_dense`` if the index is known to be dense, to skip the profiling here as well.
    """
    require_columns(samples, [*keys, "sample_idx"])
    block_size = min(block_rows(samples), _MAX_BLOCK_ROWS)
    base_df = samples.drop(*BLOCK_COLUMNS)
    blocks = IndexBlocks(
        base_df,
        keys,
        dict(zip(BLOCK_COLUMNS, (block_size * block_size, block_size))),
        is_dense,
    )
    return blocks.cut(base_df)


@any_channel_names
def bandpass(
    samples: DataFrame,
    band: Passband = DEFAULT_BAND,
    columns: Sequence[str] = AXES,
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Filter ``columns`` in one forward pass from a zero state, per key in ``sample_idx`` order."""
    job = _FilterJob(samples, band, columns, keys)
    return job.filtered(job.start_states(job.block_states()))


def filter_axes(
    samples: DataFrame,
    band: Passband = DEFAULT_BAND,
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Apply :func:`bandpass` to the three axes of a table with the full sample schema."""
    require_columns(samples, [*keys, "sample_idx", "sample_time", *AXES])
    return bandpass(samples, band, AXES, keys)


def bandpass_tuned(
    samples: DataFrame,
    tuning_fn: TuningFn,
    band: Passband = DEFAULT_BAND,
    columns: Sequence[str] = AXES,
    keys: Sequence[str] = RECORDING_KEYS,
    neighbours: bool = False,
) -> DataFrame:
    """Apply :func:`bandpass` with one or more sets of filter parameters per key.

    ``tuning_fn`` receives a DataFrame containing the key columns. Any ``low_cutoff``,
    ``high_cutoff`` or ``sample_rate`` column it adds overrides the value in ``band``. It may drop a
    key, or repeat it with distinct values to run several filters on one shuffle of the samples.
    All columns that it adds appear in the result.

    ``neighbours`` adds ``prev_<column>`` and ``next_<column>`` without another shuffle. It also adds
    ``at_seam``, which flags the first and last sample of each block, where one of the two is null.
    """
    job = _FilterJob(samples, band, columns, keys, tuning_fn, neighbours)
    return job.filtered(job.start_states(job.block_states()))


def bandpass_incremental(
    samples: DataFrame,
    states: DataFrame | None,
    band: Passband = DEFAULT_BAND,
    columns: Sequence[str] = AXES,
    keys: Sequence[str] = RECORDING_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Filter newly appended samples, resuming from the saved filter states.

    ``states`` holds the ``filter_state`` per key returned by earlier calls; other keys start from a
    zero state. Returns the filtered samples and the updated states of the keys in ``samples``.
    """
    filtered, block_states = bandpass_with_states(samples, states, band, columns, keys)
    latest_states = block_states.groupBy(*keys).agg(
        F.max_by("end_state", "sample_block").alias("filter_state")
    )
    return filtered, latest_states


def bandpass_with_states(
    samples: DataFrame,
    states: DataFrame | None,
    band: Passband = DEFAULT_BAND,
    columns: Sequence[str] = AXES,
    keys: Sequence[str] = RECORDING_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`bandpass_incremental`, but return the filter states of every block.

    The states have a ``start_state`` and an ``end_state`` per key and ``sample_block``.
    """
    job = _FilterJob(samples, band, columns, keys)
    summaries = job.block_states()
    if states is not None:
        initial_summaries = _initial_state_summaries(states, keys, "filter_state")
        summaries = summaries.unionByName(
            initial_summaries.withColumn("_group", F.col("_block"))
        )
    start_states = materialise(job.start_states(summaries).where("_rows > 0"))
    state_exprs = "_block AS sample_block", "_start AS start_state", "_end AS end_state"
    return job.filtered(start_states), start_states.selectExpr(*keys, *state_exprs)


def filter_both_ways(
    samples: DataFrame,
    band: Passband = DEFAULT_BAND,
    columns: Sequence[str] = AXES,
    keys: Sequence[str] = RECORDING_KEYS,
) -> DataFrame:
    """Apply a zero-phase filter: a forward pass, then a backward pass, each from a zero state."""
    df = with_block_columns(samples, keys)
    for _ in ("forward", "backward"):
        df = bandpass(df, band, columns, keys)
        reversed_indices = {
            name: F.bitwise_not(name) for name in ("sample_idx", *BLOCK_COLUMNS)
        }
        df = df.withColumns(reversed_indices)
    return df.drop(*BLOCK_COLUMNS)


class _FilterJob:
    """Implements the four steps in the module docstring over one shared set of packed blocks."""

    def __init__(
        self,
        samples: DataFrame,
        band: Passband,
        columns: Sequence[str],
        keys: Sequence[str],
        tuning_fn: TuningFn | None = None,
        neighbours: bool = False,
    ) -> None:
        require_columns(samples, [*keys, "sample_idx", *columns])
        _limit_arrow_batch_size(samples.sparkSession)
        samples = samples.withColumns(
            {name: F.col(name).cast("double") for name in columns}
        )
        index_cols = (*keys, "sample_idx", *BLOCK_COLUMNS)
        passthrough_cols = [
            name for name in samples.columns if name not in (*index_cols, *columns)
        ]
        self._keys = list(keys)
        has_block_columns = set(BLOCK_COLUMNS) <= set(samples.columns)
        blocked_samples = (
            samples if has_block_columns else with_block_columns(samples, keys)
        )
        self._blocks = _pack_blocks(blocked_samples, keys, columns, passthrough_cols)
        self._tuned = tuning_fn(self._blocks) if tuning_fn else self._blocks
        added_fields = [
            field
            for field in self._tuned.schema
            if field.name not in self._blocks.columns
        ]
        self._run = [*keys, *(field.name for field in added_fields)]
        self._result = StructType([*samples.schema, *added_fields]).toNullable()
        if neighbours:
            self._result.add("at_seam", "boolean")
            for name in columns:
                self._result.add(f"prev_{name}", "double").add(f"next_{name}", "double")
        self._tasks = FilterTasks(
            band, self._run, list(columns), passthrough_cols, self._result.names
        )

    def block_states(self) -> DataFrame:
        """Return ``_rows`` and the ``_end`` state per run and block, assuming a zero start state."""
        fields = [self._tuned.schema[name] for name in (*self._run, "_group", "_block")]
        schema = StructType(fields).add("_rows", "long").add("_end", _STATE_TYPE)
        return self._tuned.mapInArrow(self._tasks.summarise, schema)

    def start_states(self, summaries: DataFrame) -> DataFrame:
        """Return the actual ``_start`` and ``_end`` states per run and block."""
        if get_shuffle_partitions(summaries) <= _TASKS_PER_SCAN:
            return self._scan(summaries.withColumn("_group", F.lit(0)))
        group_keys = [*self._run, "_group"]
        # Repartition here so both group scans reuse this shuffle instead of rereading the samples.
        grouped = summaries.repartition(*group_keys)
        group_summaries = (
            self._scan(grouped)
            .groupBy(*group_keys)
            .agg(
                F.sum("_rows").alias("_rows"), F.max_by("_end", "_block").alias("_end")
            )
            .withColumns({"_block": F.col("_group"), "_group": F.lit(0)})
        )
        group_starts = self._scan(group_summaries).withColumn("_group", F.col("_block"))
        return self._scan(
            grouped.unionByName(
                _initial_state_summaries(group_starts, group_keys, "_start")
            )
        )

    def filtered(self, start_states: DataFrame) -> DataFrame:
        """Filter each block from its start state and unpack it into one row per sample."""
        start_states = start_states.drop("_group", "_rows", "_end").hint("shuffle_hash")
        # Use a left join: with an inner join, Spark would infer a filter on the samples. Their plan
        # would then differ from that in step 2, and the shuffle would run twice.
        blocks = self._blocks.join(start_states, [*self._keys, "_block"], "left")
        return blocks.mapInArrow(self._tasks.apply, self._result)

    def _scan(self, summaries: DataFrame) -> DataFrame:
        """Propagate the filter state across blocks, starting from zero in each run's ``_group``."""
        group_keys = [*self._run, "_group"]
        sorted_summaries = summaries.repartition(*group_keys).sortWithinPartitions(
            *group_keys, "_block"
        )
        scan_input = sorted_summaries.withColumn(
            "_start", F.lit(None).cast(_STATE_TYPE)
        )
        return scan_input.mapInArrow(self._tasks.hand_on, scan_input.schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a size.

    Each row here is a whole block, so a default-sized batch is a large share of a task's samples,
    and a Python worker holds several copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 << 20)


def _initial_state_summaries(
    states: DataFrame, keys: Sequence[str], state_col: str
) -> DataFrame:
    """Build an empty block summary per key that sorts first and seeds the scan with ``state_col``."""
    summary_cols = {
        "_block": F.lit(_INITIAL_BLOCK_ID),
        "_rows": F.lit(0),
        "_end": F.col(state_col),
    }
    return states.withColumns(summary_cols).select(*keys, *summary_cols)


def _pack_blocks(
    df: DataFrame,
    keys: Sequence[str],
    signal_cols: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Pack each block into one row of arrays, which is several times faster to send to Python."""
    index = F.col("sample_idx")
    list_exprs = {"sample_idx": index} | {
        name: F.coalesce(name, F.lit(math.nan)) for name in signal_cols
    }
    for name in passthrough_cols:
        list_exprs |= {
            name: F.col(name),
            null_index_column(name): F.when(F.isnull(name), index),
        }
    df = df.withColumnRenamed("sample_block", "_block")
    block_keys = [*keys, "_block"]
    has_valid_keys = F.least(*map(F.isnotnull, (*block_keys, "sample_idx")))
    null_key_error = F.raise_error("Cannot filter samples with a null key or index")
    df = df.withColumn(
        "sample_idx", F.when(has_valid_keys, index).otherwise(null_key_error)
    )
    list_aggs = (
        F.collect_list(value).alias(name) for name, value in list_exprs.items()
    )
    return df.groupBy(*block_keys).agg(
        F.max("sample_group").alias("_group"), *list_aggs
    )


def bandpass_axes(spark: SparkSession, study_dir: str) -> DataFrame:
    """Filter all three axes of ``accel_samples`` with the default passband."""
    return filter_axes(read_table(spark, study_dir, "accel_samples"))


def bandpass_column(spark: SparkSession, study_dir: str) -> DataFrame:
    """Filter the z axis of ``accel_samples`` with a third-order 1-10 Hz band-pass."""
    samples = read_table(spark, study_dir, "accel_samples")
    signal = samples.selectExpr("recording_id", "sample_idx", "az AS az_filtered")
    return bandpass(signal, Passband(1.0, 10.0, order=3), ["az_filtered"])


def bandpass_zero_phase(spark: SparkSession, study_dir: str) -> DataFrame:
    """Apply the zero-phase filter to the rows of ``accel_samples`` that have all three axes."""
    return filter_both_ways(
        read_table(spark, study_dir, "accel_samples").where(has_axes())
    )
