"""Main pipeline: optionally band-pass filter the axes, compute magnitudes, average per epoch."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from motionmill.functions.bins import parse_binsize
from motionmill.functions.butterworth import Passband
from motionmill.functions.clock import SECOND
from motionmill.functions.magnitude import finite_or_null
from motionmill.functions.zones import validate_zone
from motionmill.operators.bandpass import (
    DEFAULT_BAND,
    bandpass_tuned,
    filter_axes,
    with_block_columns,
)
from motionmill.operators.epochs import (
    group_by_epoch,
    epoch_means,
    epochs_from_sums,
    sum_cells,
    get_value_columns,
)
from motionmill.operators.lookup import Lookup
from motionmill.operators.magnitude import filter_usable_samples, with_svm
from motionmill.operators.segments import with_segments
from motionmill.operators.time_formats import TimeFormat
from motionmill.operators.times import with_utc_clock, with_wall_clock
from motionmill.operators.zoned_epochs import (
    sum_local_days,
    zoned_cell_width,
    zoned_epoch_means,
    zoned_epochs_from_sums,
)
from motionmill.refusals import Screened, screened
from motionmill.schema import (
    AXES,
    BLOCK_COLUMNS,
    EPOCH_VALUE_COLUMNS,
    RECORDING_KEYS,
    SAMPLE_HEADERS,
    any_channel_names,
    require_columns,
)
from motionmill.sources.sample_table import store_samples
from motionmill.sources.study import read_table
from motionmill.workspace import new_scratch_path, stage


@dataclass(frozen=True)
class Settings:
    """Epoch aggregation settings. Invalid values raise ``ValueError`` before any job runs.

    ``binsize`` is a pandas frequency string. The sample rate and cutoffs are in Hz and must be
    positive, with ``low_cutoff < high_cutoff``. When filtering, the cutoffs must also be below the
    Nyquist frequency (half the sample rate). If ``zone`` is set, times are treated as instants and
    bins follow that time zone's DST transitions; see :mod:`.zoned_epochs`.
    """

    binsize: str = "3T"
    apply_filter: bool = True
    sample_rate: float = DEFAULT_BAND.sample_rate
    low_cutoff: float = DEFAULT_BAND.low_cutoff
    high_cutoff: float = DEFAULT_BAND.high_cutoff
    zone: str | None = None

    def __post_init__(self) -> None:
        parse_binsize(self.binsize)
        if self.zone is not None:
            validate_zone(self.zone)
        if not (
            0 < self.low_cutoff < self.high_cutoff and 0 < self.sample_rate < math.inf
        ):
            raise ValueError(
                f"Need a positive rate and 0 < low cutoff < high cutoff: {self}"
            )
        if self.apply_filter:
            self.band()

    def band(self) -> Passband:
        """Return the filter passband for these settings."""
        return Passband(self.low_cutoff, self.high_cutoff, self.sample_rate)

    def with_clock(
        self,
        samples: DataFrame,
        keys: Sequence[str] = RECORDING_KEYS,
        time_format: TimeFormat = None,
    ) -> DataFrame:
        """Convert ``sample_time`` for aggregation: to UTC with a zone, else to wall-clock time."""
        if self.zone:
            return with_utc_clock(samples, self.zone, time_format, keys)
        return with_wall_clock(samples, time_format, keys)

    def cell_width(self) -> int:
        """Return the time span over which samples can be pre-aggregated before bins are known."""
        bins = parse_binsize(self.binsize)
        return zoned_cell_width(bins) if self.zone else bins.cell

    def epochs_from(
        self,
        cells: DataFrame,
        values: Sequence[str],
        keys: Sequence[str] = RECORDING_KEYS,
    ) -> DataFrame:
        """Compute epochs from partial sums with one row per key and ``cell_start``."""
        bins = parse_binsize(self.binsize)
        if self.zone:
            return zoned_epochs_from_sums(cells, bins, self.zone, values, keys)
        return epochs_from_sums(cells, bins, values, keys)


DEFAULT_SETTINGS = Settings()


@any_channel_names
def preprocess(
    samples: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = RECORDING_KEYS,
    time_format: TimeFormat = None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Aggregate samples into epoch means of the axes, any other numeric columns, and ``svm``.

    Each distinct value of ``keys`` is a separate recording; with no keys, the whole DataFrame is
    one recording. ``sample_idx`` is required only for filtering. See ``with_wall_clock`` for
    ``time_format``. Unfiltered calls with a time zone can avoid a scan by passing that zone's
    result from :func:`precompute_daily_sums` as ``days``.

    The columns may also be named ``Time, Ax, Ay, Az``, in which case no others are required:
    without ``recording_id`` the input is one recording, and without ``sample_idx`` row order is
    used.

    The filter removes gravity but ``svm`` still subtracts 1 g, so with filtering enabled only
    movement above 1 g contributes. This is intentional, to stay comparable with existing results.
    """
    if days is not None and (settings.apply_filter or not settings.zone):
        raise ValueError("Local days serve only unfiltered epochs in a time zone")
    samples, keys = _validate_and_normalise(samples, settings, keys)
    timestamped = settings.with_clock(samples, keys, time_format)
    filtered = (
        filter_axes(timestamped, settings.band(), keys)
        if settings.apply_filter
        else timestamped
    )
    svm_samples = with_svm(filtered)
    values = get_value_columns(svm_samples, keys)
    if settings.zone:
        bins = parse_binsize(settings.binsize)
        return zoned_epoch_means(
            svm_samples, timestamped, bins, settings.zone, values, keys, days
        )
    cells = sum_cells(svm_samples, settings.cell_width(), values, keys)
    return settings.epochs_from(cells, values, keys)


def precompute_daily_sums(
    samples: DataFrame, zones: Sequence[str], keys: Sequence[str] = RECORDING_KEYS
) -> dict[str, DataFrame]:
    """Compute each zone's unfiltered sums per local day in one scan, for :func:`preprocess`.

    The times must be zoned timestamps; naive times would be a different instant in each zone.
    """
    for zone in zones:
        validate_zone(zone)
    daily_sums = stage(_compute_daily_sums(samples, zones, keys), "days")
    return {
        zone: daily_sums.where(F.col("_zone") == zone).drop("_zone") for zone in zones
    }


@any_channel_names
def _compute_daily_sums(
    samples: DataFrame, zones: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    settings = Settings(apply_filter=False, zone="UTC")
    samples, keys = _validate_and_normalise(samples, settings, keys)
    if not isinstance(samples.schema["sample_time"].dataType, TimestampType):
        raise ValueError(
            "Only samples with zoned timestamps can be summed for several zones"
        )
    svm_samples = with_svm(settings.with_clock(samples, keys))
    return sum_local_days(
        svm_samples, zones, get_value_columns(svm_samples, keys), keys
    )


def _validate_and_normalise(
    samples: DataFrame, settings: Settings, keys: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Check required columns; return the samples with canonical names and the applicable keys."""
    if (
        SAMPLE_HEADERS["sample_time"] in samples.columns
        and "sample_time" not in samples.columns
    ):
        samples = _normalise_titled_columns(samples, settings)
        keys = [
            name
            for name in keys
            if name in samples.columns or name not in RECORDING_KEYS
        ]
    order_cols = ["sample_idx"] if settings.apply_filter else []
    require_columns(samples, [*keys, *order_cols, "sample_time", *AXES])
    return samples, keys


def _normalise_titled_columns(samples: DataFrame, settings: Settings) -> DataFrame:
    require_columns(samples, SAMPLE_HEADERS.values())
    renamed = samples.withColumnsRenamed(
        {header: name for name, header in SAMPLE_HEADERS.items()}
    )
    if "sample_idx" in renamed.columns or not settings.apply_filter:
        return renamed
    return stage(
        renamed.withColumn("sample_idx", F.monotonically_increasing_id()), "numbered"
    )


def preprocess_at_declared_rates(
    samples: DataFrame,
    recordings: DataFrame,
    binsize: str = "3T",
    band: Passband = DEFAULT_BAND,
) -> Screened:
    """Filter each recording at its ``sample_rate`` from ``recordings`` and aggregate into epochs.

    Recordings with no declared rate default to the rate of ``band``. Recordings whose rate is
    non-finite or too low for the high cutoff are rejected.
    """
    rate_lookup = Lookup(
        recordings.select(*RECORDING_KEYS, "sample_rate"), RECORDING_KEYS
    )
    is_valid_rate = F.coalesce(
        finite_or_null("sample_rate") > 2 * band.high_cutoff, F.lit(False)
    )

    def with_sample_rate(df: DataFrame) -> DataFrame:
        rate = F.coalesce("sample_rate", F.lit(float(band.sample_rate)))
        return rate_lookup.join(df, "left").withColumn("sample_rate", rate)

    filtered = bandpass_tuned(
        samples, lambda keys_df: with_sample_rate(keys_df).where(is_valid_rate), band
    )
    epochs = epoch_means(with_svm(filtered), binsize, [*RECORDING_KEYS, "sample_rate"])
    rejected = with_sample_rate(samples.select(*RECORDING_KEYS).distinct()).where(
        ~is_valid_rate
    )
    return screened(epochs, rejected, "recordings whose rate does not suit the filter")


def preprocess_segments(
    samples: DataFrame,
    binsize: str,
    band: Passband = DEFAULT_BAND,
    max_gap: int = SECOND,
) -> DataFrame:
    """Filter each contiguous segment from a zero initial state and average its non-empty epochs.

    Incomplete samples are dropped, so neither they nor a gap corrupt subsequent filter output.
    """
    keys = [*RECORDING_KEYS, "segment_no"]
    segments = with_segments(
        with_block_columns(filter_usable_samples(samples)), max_gap
    )
    segments = segments.select(
        *keys, *BLOCK_COLUMNS, "sample_idx", "sample_time", *AXES
    )
    filtered = filter_axes(segments, band, keys)
    return group_by_epoch(with_svm(filtered), binsize, keys).agg(
        F.count("*").alias("n_samples"),
        *(F.avg(name).alias(name) for name in EPOCH_VALUE_COLUMNS),
    )


def preprocess_filtered(spark: SparkSession, study_dir: str) -> DataFrame:
    """Preprocess high-rate recordings with the default settings: filtered, 3-minute epochs."""
    return preprocess(read_table(spark, study_dir, "accel_samples"))


def preprocess_bucketed(spark: SparkSession, study_dir: str) -> DataFrame:
    """Store high-rate samples bucketed by block; compute default epochs with no extra shuffle."""
    samples = read_table(spark, study_dir, "accel_samples")
    table_name = f"samples_{uuid.uuid4().hex}"
    return preprocess(
        store_samples(samples, table_name, new_scratch_path(spark, "samples"))
    )


def preprocess_unfiltered(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate high-rate recordings into 30-second epochs without filtering."""
    samples = read_table(spark, study_dir, "accel_samples")
    return preprocess(samples, Settings("30S", apply_filter=False))


def preprocess_native_rate(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate high-rate recordings into 3-minute epochs, filtering each at its declared rate."""
    epochs, _ = preprocess_at_declared_rates(
        read_table(spark, study_dir, "accel_samples"),
        read_table(spark, study_dir, "recordings"),
    )
    return epochs.select(
        "recording_id", "epoch_start", "sample_rate", *EPOCH_VALUE_COLUMNS
    )


def preprocess_by_segment(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate high-rate recordings into 30-second epochs, resetting the filter after each gap."""
    return preprocess_segments(read_table(spark, study_dir, "accel_samples"), "30S")
