"""Convert a folder of raw device files to epoch files, tracking each file's status in a ledger.

The output folder contains ``epochs/``, with one CSV per recording, and the Parquet table
``ledger/``. A recording is added to the ledger only after its file is fully written, so the ledger
determines which recordings a restarted job can skip.
"""

from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.butterworth import Passband
from motionmill.functions.clock import bin_start, from_micros
from motionmill.functions.magnitude import svm
from motionmill.functions.sums import merge_sums, sums
from motionmill.functions.zones import parsed_time_to_utc
from motionmill.operators.bandpass import filter_axes, with_block_columns
from motionmill.operators.lookup import Lookup
from motionmill.plans.preprocess import DEFAULT_SETTINGS, Settings, preprocess
from motionmill.refusals import log_refusals
from motionmill.schema import AXES, EPOCH_SCHEMA, EPOCH_VALUE_COLUMNS, RECORDING_KEYS
from motionmill.sources import files, raw_csv
from motionmill.sources.epoch_csv import (
    truncate_epoch_csv,
    read_epoch_csv,
    read_epoch_lines,
    require_supported_compression,
    filter_with_epoch_file,
    write_epoch_csv,
)
from motionmill.sources.lines import (
    line_order,
    recording_id_from_file_key,
    with_row_ids,
)
from motionmill.sources.listing import (
    FileBatch,
    iter_file_batches,
    list_recordings,
    process_batches_concurrently,
    working_on,
)
from motionmill.sources.raw_csv import DEFAULT_DIALECT, Dialect
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, new_scratch_path

_COUNT_COLUMNS = (*raw_csv.LINE_COUNT_COLUMNS, "n_epochs")
LEDGER_SCHEMA = (
    f"{raw_csv.LINE_COUNT_SCHEMA}, n_epochs bigint, mean_svm double, "
    "status string, settings string, converted_at timestamp, "
    "path string, size bigint, packing string, problem string, time_formats array<string>"
)
# Pass as ``packing`` to give each epoch file the same compression as its raw file.
SAME_AS_SOURCE = "source"


def convert_folder(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    dialect: Dialect = DEFAULT_DIALECT,
    batch_size: int = 20_000,
    packing: str | None = None,
) -> DataFrame:
    """Convert all files under ``source``, overwriting earlier output, and return their ledger rows.

    A file with a malformed line, or an archive with a ``problem``, is marked ``rejected`` and
    produces no epochs; all others are marked ``done``. If a recording no longer produces epochs,
    its existing file is replaced with a header-only file. ``packing`` sets the output compression:
    zip, xz, gz, bz2 or ``SAME_AS_SOURCE``.
    """
    config = _ConversionConfig(settings, dialect, packing)
    listing = list_recordings(spark, source)
    process_batches_concurrently(
        spark,
        iter_file_batches(listing, batch_size),
        partial(config.run, output=output),
    )
    return read_ledger(spark, output).join(listing, [*RECORDING_KEYS], "semi")


def resume_folder(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    dialect: Dialect = DEFAULT_DIALECT,
    batch_size: int = 2_000,
    max_batches: int | None = None,
    packing: str | None = None,
) -> DataFrame:
    """Convert the recordings with no ledger entry for these settings, and return the ledger.

    Progress is saved after each batch of at most ``batch_size`` recordings, and up to four batches
    run concurrently. ``max_batches`` stops the run early, for example to fit a maintenance window;
    the next call resumes from there.
    """
    config = _ConversionConfig(settings, dialect, packing)
    listing = list_recordings(spark, source)
    completed = read_ledger(spark, output).where(F.col("settings") == config.describe())
    pending = listing.join(completed, [*RECORDING_KEYS], "anti")
    batches = islice(iter_file_batches(pending, batch_size), max_batches)
    process_batches_concurrently(spark, batches, partial(config.run, output=output))
    return read_ledger(spark, output)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest ledger entry for each recording ever converted into ``output``."""
    entries = files.read_parquet_or_empty(spark, f"{output}/ledger", LEDGER_SCHEMA)
    latest = F.max_by(F.struct("*"), "converted_at").alias("entry")
    return entries.groupBy("recording_id").agg(latest).select("entry.*")


def read_converted_epochs(spark: SparkSession, output: str) -> DataFrame:
    """Read the epoch files committed to the ledger, which excludes partially written files."""
    if not files.exists(spark, f"{output}/epochs"):
        return spark.createDataFrame([], EPOCH_SCHEMA)
    committed = read_ledger(spark, output).where("n_epochs > 0").select(*RECORDING_KEYS)
    epochs = read_epoch_csv(spark, f"{output}/epochs", EPOCH_VALUE_COLUMNS)
    return Lookup(committed, RECORDING_KEYS).join(epochs, "semi")


def aggregate_lines_to_epochs(
    lines: DataFrame, settings: Settings, dialect: Dialect = DEFAULT_DIALECT
) -> tuple[DataFrame, DataFrame]:
    """Return the epochs of the well-formed files in ``lines``, and the line counts of every file.

    The files are scanned once. Malformed lines are counted in the same aggregation as the sums,
    and the epochs of any file that contains one are dropped afterwards.
    """
    parsed = with_row_ids(
        raw_csv.parse_lines(lines.where(~raw_csv.is_blank()), dialect)
    )
    if settings.zone:
        utc_time = parsed_time_to_utc("sample_time", "time_text", settings.zone)
        parsed = parsed.withColumn("sample_time", utc_time)
    format_cols = ["_format"] if "_format" in parsed.columns else []
    sample_idx = line_order().alias("sample_idx")
    samples = parsed.select(
        "file_key", "reason", *format_cols, sample_idx, "sample_time", *AXES
    )
    if settings.apply_filter:
        samples = _bandpass_lines(samples, settings.band())
    group_cols = ["reason", *format_cols, "is_timed"]
    first_line = F.min("sample_idx").alias("sample_idx")
    # Lines with a null timestamp must be counted too, so use a placeholder or binning drops them.
    cell_start = bin_start(
        F.coalesce("sample_time", from_micros(F.lit(0))), settings.cell_width()
    )
    cells = materialise(
        samples.withColumns({"svm": svm(), "is_timed": F.isnotnull("sample_time")})
        .groupBy("file_key", *group_cols, cell_start.alias("cell_start"))
        .agg(*sums(EPOCH_VALUE_COLUMNS), F.count("*").alias("lines"), first_line)
        .groupBy(recording_id_from_file_key(), *group_cols, "cell_start")
        .agg(
            *merge_sums(EPOCH_VALUE_COLUMNS), F.sum("lines").alias("lines"), first_line
        )
    )
    flagged = raw_csv.mark_format_changes(cells, "sample_idx") if format_cols else cells
    count_exprs = {"n_lines": F.sum("lines"), **raw_csv.bad_line_counts(F.col("lines"))}
    line_counts = flagged.groupBy(*RECORDING_KEYS).agg(
        *(count_exprs[name].alias(name) for name in count_exprs)
    )
    accepted, _ = raw_csv.drop_rejected(cells.where("is_timed"), line_counts)
    return settings.epochs_from(accepted, EPOCH_VALUE_COLUMNS), line_counts


def _bandpass_lines(samples: DataFrame, band: Passband) -> DataFrame:
    """Band-pass filter the axes, grouped by file and ``reason``.

    Grouping malformed lines separately is cheaper than carrying a reason with every sample.
    """
    keys = ["file_key", "reason"]
    with_blocks = with_block_columns(
        samples.fillna({"reason": ""}), keys, is_dense=True
    )
    filtered = filter_axes(with_blocks, band, keys)
    return filtered.withColumn("reason", F.expr("nullif(reason, '')"))


@dataclass(frozen=True)
class _ConversionConfig:
    """All options that determine how a raw file is converted."""

    settings: Settings
    dialect: Dialect
    packing: str | None
    # Concurrent appends to one table would share, and delete, Spark's temporary output directory.
    _appending: Lock = field(default_factory=Lock)

    def __post_init__(self) -> None:
        if self.packing != SAME_AS_SOURCE:
            require_supported_compression(self.packing)

    def describe(self) -> str:
        return f"{self.settings}, {self.dialect}, packing={self.packing}"

    def run(self, batch: FileBatch, output: str) -> None:
        """Write the epoch files for a batch, then append its ledger rows."""
        spark = batch.listing.sparkSession
        epochs_dir = f"{output}/epochs"
        is_first_write = not files.exists(spark, epochs_dir)
        with working_on(batch):
            lines, listing = raw_csv.open_batch(batch, self.dialect)
            log_refusals(
                listing.where("problem IS NOT NULL").select("path", "problem"),
                "archives",
            )
            epochs, line_counts = aggregate_lines_to_epochs(
                lines, self.settings, self.dialect
            )
            epochs = materialise(epochs)
            if self.packing == SAME_AS_SOURCE:
                compression_lookup = Lookup(
                    listing.select(*RECORDING_KEYS, "packing"), RECORDING_KEYS
                )
                write_epoch_csv(compression_lookup.join(epochs), epochs_dir)
            else:
                write_epoch_csv(epochs, epochs_dir, packing=self.packing)
            entries = materialise(self._entries(listing, line_counts, epochs))
            if not is_first_write:
                empty_recordings = entries.where("n_epochs = 0").select(*RECORDING_KEYS)
                truncate_epoch_csv(
                    filter_with_epoch_file(empty_recordings, epochs_dir), epochs_dir
                )
            with self._appending:
                entries.write.parquet(f"{output}/ledger", mode="append")

    def _entries(
        self, listing: DataFrame, line_counts: DataFrame, epochs: DataFrame
    ) -> DataFrame:
        epoch_stats = epochs.groupBy(*RECORDING_KEYS).agg(
            F.count("*").alias("n_epochs"), F.avg("svm").alias("mean_svm")
        )
        joined = listing.join(line_counts, [*RECORDING_KEYS], "left").join(
            epoch_stats, [*RECORDING_KEYS], "left"
        )
        return joined.fillna(0, _COUNT_COLUMNS).select(
            *RECORDING_KEYS,
            *_COUNT_COLUMNS,
            "mean_svm",
            F.expr(
                "if(n_bad_lines > 0 OR problem IS NOT NULL, 'rejected', 'done') AS status"
            ),
            F.lit(self.describe()).alias("settings"),
            F.current_timestamp().alias("converted_at"),
            *listing.drop(*RECORDING_KEYS).columns,
        )


def epoch_csv_export(spark: SparkSession, study_dir: str) -> DataFrame:
    """Write hourly logger epochs to one CSV per recording and return the written lines."""
    samples = read_table(spark, study_dir, "logger_samples").drop("temperature", "lux")
    path = new_scratch_path(spark, "epoch-files")
    write_epoch_csv(
        materialise(preprocess(samples, Settings("1h", apply_filter=False))), path
    )
    lines = read_epoch_lines(spark, path, EPOCH_VALUE_COLUMNS)
    return lines.withColumn("recording_id", F.col("recording_id").cast("bigint"))
