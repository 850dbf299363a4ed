"""Update an epoch table incrementally as late and duplicate samples arrive.

Each load stores only the partial sums and counts of its own samples. These are merged per epoch on
read, which gives the same result as a single run over all samples.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.bins import clock_width
from motionmill.functions.clock import (
    HOUR,
    MINUTE,
    from_micros,
    micros_between,
    to_micros,
)
from motionmill.functions.sums import merge_sums, means_from_sums, sums
from motionmill.operators.epochs import (
    as_epoch_start,
    binsize_of,
    group_by_epoch,
    get_bin_width,
)
from motionmill.operators.gaps import fill_gaps
from motionmill.operators.magnitude import with_svm
from motionmill.schema import EPOCH_VALUE_COLUMNS, RECORDING_KEYS
from motionmill.sources.batches import append_batch, init_table, read_batches
from motionmill.sources.study import read_table
from motionmill.workspace import new_scratch_path

_EPOCH_KEYS = [*RECORDING_KEYS, "epoch_start"]
_WORD_KEYS = [*RECORDING_KEYS, "word"]


class IncrementalEpochTable:
    """An append-only table of clock-aligned epochs for samples with the schema of ``like``."""

    def __init__(self, like: DataFrame, path: str, binsize: str) -> None:
        self._path, self._binsize = path, binsize
        if get_bin_width(init_table(self._sum(like, 0), path)) != clock_width(binsize):
            raise ValueError(f"The epochs in {path} do not have the bin size {binsize}")

    def add(self, samples: DataFrame, load_id: int) -> None:
        """Append the partial aggregates of ``samples``. Idempotent per ``load_id``."""
        append_batch(self._sum(samples, load_id), self._path, load_id)

    def _sum(self, samples: DataFrame, load_id: int) -> DataFrame:
        partial_sums = group_by_epoch(with_svm(samples), self._binsize).agg(
            F.count("*").alias("n_samples"),
            F.lit(load_id).alias("last_load"),
            *sums(EPOCH_VALUE_COLUMNS),
        )
        # Scans can skip old loads using min/max statistics on an integer, but not on timestamp_ntz.
        return partial_sums.withColumn("start_micros", to_micros("epoch_start"))


def merge_epoch_loads(partial_sums: DataFrame) -> DataFrame:
    """Merge any subset of an :class:`IncrementalEpochTable`'s rows into one row per epoch."""
    totals = partial_sums.groupBy(*_EPOCH_KEYS).agg(
        F.sum("n_samples").alias("n_samples"),
        F.max("last_load").alias("last_load"),
        *merge_sums(EPOCH_VALUE_COLUMNS),
    )
    return totals.select(
        *_EPOCH_KEYS, "n_samples", *means_from_sums(EPOCH_VALUE_COLUMNS), "last_load"
    )


def read_incremental_epochs(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty epochs of an :class:`IncrementalEpochTable`."""
    return merge_epoch_loads(read_batches(spark, path))


def read_gap_filled_epochs(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_incremental_epochs`, but fill each recording's gaps with empty epochs."""
    epochs = read_incremental_epochs(spark, path)
    epochs_in_micros = epochs.withColumn("epoch_start", to_micros("epoch_start"))
    filled = fill_gaps(
        epochs_in_micros, RECORDING_KEYS, "epoch_start", get_bin_width(epochs)
    )
    epoch_start = as_epoch_start(from_micros("epoch_start"), binsize_of(epochs))
    value_columns = epochs.drop(*_EPOCH_KEYS).columns
    return filled.fillna({"n_samples": 0}).select(
        *RECORDING_KEYS, epoch_start, *value_columns
    )


def upsert_epochs(
    samples: DataFrame, load_id: int, output: str, binsize: str = "3min"
) -> None:
    """Upsert one load of samples into the epoch table at ``output/epochs``.

    Samples are deduplicated within and across loads. Each load first records its new samples in a
    bitmap at ``output/seen``, one bit per sample, so a retry selects the same samples.
    """
    epoch_table = IncrementalEpochTable(samples, f"{output}/epochs", binsize)
    seen_path = f"{output}/seen"
    with_bits = samples.selectExpr(
        "*",
        "shiftright(sample_idx, 6) AS word",
        "shiftleft(1L, int(sample_idx & 63)) AS bit",
    )
    bitmap = with_bits.groupBy(*_WORD_KEYS).agg(F.bit_or("bit").alias("claimed"))
    seen_bits = read_batches(samples.sparkSession, seen_path, like=bitmap).join(
        bitmap, _WORD_KEYS, "semi"
    )
    seen_bits = seen_bits.groupBy(*_WORD_KEYS).agg(F.bit_or("claimed").alias("taken"))
    new_bits = bitmap.join(seen_bits, _WORD_KEYS, "left").selectExpr(
        *_WORD_KEYS, "claimed & ~nvl(taken, 0) claimed"
    )
    committed_bits = append_batch(new_bits.where("claimed != 0"), seen_path, load_id)
    new_samples = with_bits.join(committed_bits, _WORD_KEYS).where("claimed & bit != 0")
    epoch_table.add(new_samples.dropDuplicates([*_WORD_KEYS, "bit"]), load_id)


def assign_load_by_delay() -> Column:
    """Return a load ID based on arrival delay: 1 up to a minute, 2 up to an hour, otherwise 3."""
    delay = micros_between("sample_time", "received_at")
    return F.when(delay <= MINUTE, 1).when(delay <= HOUR, 2).otherwise(3)


def epoch_table_upsert(spark: SparkSession, study_dir: str) -> DataFrame:
    """Build the feed's 3-minute epochs by upserting its on-time, hourly and late loads in order."""
    deliveries = read_table(spark, study_dir, "feed_samples")
    output = new_scratch_path(spark, "feed-epochs")
    for load_id in (1, 2, 3):
        upsert_epochs(
            deliveries.where(assign_load_by_delay() == load_id), load_id, output
        )
    return read_gap_filled_epochs(spark, f"{output}/epochs")
