"""An epoch table that is refreshed incrementally when samples are revised.

Through the filter, a revision affects every later sample but no earlier one. The table therefore
has one row per block of samples, holding the filter's initial state and the block's partial epoch
sums. A refresh recomputes each recording from its first changed block. It appends the new blocks
and a *tombstone*, which invalidates the previously stored blocks from that index onward.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.clock import floor_to, from_micros, to_micros
from motionmill.functions.sums import merge_sums, sum_names, sums
from motionmill.operators.bandpass import bandpass_with_states, with_block_columns
from motionmill.operators.epochs import get_value_columns
from motionmill.operators.lookup import Lookup
from motionmill.operators.magnitude import with_svm
from motionmill.plans.preprocess import DEFAULT_SETTINGS, Settings
from motionmill.plans.revisions import apply_revisions
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.batches import append_batch, read_batch, read_batches
from motionmill.sources.skipping import MAX_BOUND, prune_to_ranges
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, new_scratch_path, short_lived

_BLOCK_KEYS = [*RECORDING_KEYS, "sample_block"]


class RevisableEpochs:
    """An epoch table at ``path``. Every version must be built with the same ``settings``."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._spark = spark
        self._path = path
        self._settings = settings

    def store(self, samples: DataFrame) -> None:
        """Run the initial load from unrevised samples, as version 0."""
        with short_lived(self._spark):
            self._add(self._blocks(samples, None), 0)

    def refresh(self, samples: DataFrame, revisions: DataFrame, version: int) -> None:
        """Apply ``revisions`` as a new ``version``. Do nothing if that version already exists.

        ``version`` must be greater than all earlier ones. ``samples`` must include the revisions of
        earlier versions and may include these. Only the revised recordings are used, from their
        first changed block onward. Data skipping works best if the samples are stored sorted by
        recording and index.
        """
        if read_batch(self._spark, self._path, version) is not None:
            return
        with short_lived(self._spark):
            restart_points = materialise(self._restarts(revisions))
            tombstones = restart_points.select(*RECORDING_KEYS, "first_idx")
            ranges = tombstones.selectExpr(
                *RECORDING_KEYS, "first_idx AS low", f"{MAX_BOUND} AS high"
            )
            pruned = prune_to_ranges(samples, "sample_idx", ranges)
            affected = Lookup(tombstones, RECORDING_KEYS).join(
                pruned, "semi", F.expr("sample_idx >= first_idx")
            )
            initial_states = restart_points.where("filter_state IS NOT NULL")
            blocks = self._blocks(apply_revisions(affected, revisions), initial_states)
            self._add(blocks.unionByName(tombstones, allowMissingColumns=True), version)

    def read(self) -> DataFrame:
        """Return the current epochs, with a ``was_revised`` flag for revised recordings."""
        blocks, tombstones = self._current()
        cells = blocks.select(*RECORDING_KEYS, F.inline("cells"))
        value_columns = [
            name.removesuffix("_sum") for name in cells.columns if name.endswith("_sum")
        ]
        cell_sums = cells.groupBy(*RECORDING_KEYS, "cell_start").agg(
            *merge_sums(value_columns)
        )
        revised = Lookup(
            tombstones.selectExpr(*RECORDING_KEYS, "true AS was_revised").distinct(),
            RECORDING_KEYS,
        )
        epochs = revised.join(
            self._settings.epochs_from(cell_sums, value_columns), "left"
        )
        return epochs.fillna({"was_revised": False})

    def _current(self) -> tuple[DataFrame, DataFrame]:
        """Return the blocks not superseded by a later version, and the tombstones."""
        stored = read_batches(self._spark, self._path)
        if stored.schema["version"].metadata["settings"] != str(self._settings):
            raise ValueError(
                f"The epochs in {self._path} were made with other settings"
            )
        blocks = stored.where("cells IS NOT NULL")
        tombstones = stored.where("cells IS NULL")
        tombstones = tombstones.selectExpr(
            *RECORDING_KEYS, "version AS cut_version", "first_idx AS cut_idx"
        )
        is_superseded = F.expr("cut_version > version AND cut_idx <= first_idx")
        return (
            Lookup(tombstones, RECORDING_KEYS).join(blocks, "anti", is_superseded),
            tombstones,
        )

    def _restarts(self, revisions: DataFrame) -> DataFrame:
        """Return each revised recording's restart index and filter state (null if at rest)."""
        first_changes = revisions.groupBy(*RECORDING_KEYS).agg(
            F.min("sample_idx").alias("changed")
        )
        candidates = (
            Lookup(first_changes, RECORDING_KEYS)
            .join(self._current()[0])
            .where("first_idx <= changed")
        )
        restart_blocks = candidates.groupBy(*RECORDING_KEYS).agg(
            F.max("first_idx").alias("restart"),
            F.max_by("start_state", "first_idx").alias("filter_state"),
        )
        joined = first_changes.join(restart_blocks, [*RECORDING_KEYS], "left")
        return joined.selectExpr(
            *RECORDING_KEYS, "coalesce(restart, changed) first_idx", "filter_state"
        )

    def _blocks(
        self, samples: DataFrame, initial_states: DataFrame | None
    ) -> DataFrame:
        df = with_block_columns(self._settings.with_clock(samples))
        block_states = None
        if self._settings.apply_filter:
            df, block_states = bandpass_with_states(
                df, initial_states, self._settings.band()
            )
        df = with_svm(df)
        value_columns = get_value_columns(df, RECORDING_KEYS)
        # Keep samples without a timestamp, in a null cell, because a block may start with one.
        cell_start = from_micros(
            floor_to(to_micros("sample_time"), self._settings.cell_width())
        )
        cells = df.groupBy(*_BLOCK_KEYS, cell_start.alias("cell_start")).agg(
            F.min("sample_idx").alias("first_idx"), *sums(value_columns)
        )
        cell_struct = F.when(
            F.isnotnull("cell_start"), F.struct("cell_start", *sum_names(value_columns))
        )
        blocks = cells.groupBy(*_BLOCK_KEYS).agg(
            F.min("first_idx").alias("first_idx"),
            F.collect_list(cell_struct).alias("cells"),
        )
        if block_states is None:
            return blocks.selectExpr("*", "cast(NULL AS array<double>) AS start_state")
        return blocks.join(block_states.drop("end_state"), _BLOCK_KEYS)

    def _add(self, df: DataFrame, version: int) -> None:
        metadata = {"settings": str(self._settings)}
        version_col = F.lit(version).cast("long").alias("version", metadata=metadata)
        append_batch(
            df.drop("sample_block").select("*", version_col), self._path, version
        )


def epoch_refresh_after_revisions(spark: SparkSession, study_dir: str) -> DataFrame:
    """Store the high-rate recordings' filtered epochs, apply revisions and return the table."""
    samples = read_table(spark, study_dir, "accel_samples")
    epoch_table = RevisableEpochs(spark, new_scratch_path(spark, "refreshed-epochs"))
    epoch_table.store(samples)
    epoch_table.refresh(
        samples, read_table(spark, study_dir, "sample_revisions"), version=1
    )
    return epoch_table.read()
