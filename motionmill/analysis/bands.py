"""Metrics on band-pass filtered signals: energy per band, step counts and filter comparisons."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionmill.functions.magnitude import norm, svm
from motionmill.operators.bandpass import bandpass_tuned
from motionmill.operators.epochs import group_by_epoch, compute_svm_epochs
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.register import with_sample_rate
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table

Bands = Mapping[str, tuple[float, float]]

# Lower and upper cutoffs in Hz.
MOVEMENT_BANDS = {"motion": (0.5, 3.0), "tremor": (3.0, 8.0), "vibration": (8.0, 20.0)}
COMMON_FILTERS = {"0.5-20": (0.5, 20.0), "0.2-15": (0.2, 15.0), "1-10": (1.0, 10.0)}
GAIT_BAND = (0.5, 3.0)


def compute_band_rms(
    samples: DataFrame,
    recordings: DataFrame,
    bands: Bands = MOVEMENT_BANDS,
    binsize: str = "30s",
) -> DataFrame:
    """Compute the RMS of the filtered vector magnitude per ``band`` and non-empty epoch."""
    filtered = _bandpass_magnitude(samples, recordings, bands)
    return group_by_epoch(filtered, binsize, [*RECORDING_KEYS, "band"]).agg(
        F.count("*").alias("n_samples"), F.expr("sqrt(avg(signal * signal)) AS rms")
    )


def count_steps(
    samples: DataFrame,
    recordings: DataFrame,
    min_peak: float = 0.1,
    binsize: str = "1min",
) -> DataFrame:
    """Count steps as peaks above ``min_peak`` g in the vector magnitude filtered to the gait band.

    Peaks are detected within the filter's sorted blocks. Only samples at block boundaries are
    shuffled again; all others are pre-aggregated to counts per epoch.
    """
    gait_signal = _bandpass_magnitude(
        samples, recordings, {"gait": GAIT_BAND}, neighbours=True
    )
    is_peak = F.expr(
        f"signal > prev_signal AND signal >= next_signal AND signal > {min_peak}d"
    )
    boundary_sample = F.expr(
        "if(at_seam, struct(sample_idx, signal, prev_signal, next_signal), NULL)"
    )
    partial_counts = group_by_epoch(
        gait_signal.withColumn("seam", boundary_sample),
        binsize,
        [*RECORDING_KEYS, "seam"],
    ).agg(F.count("*").alias("samples"), F.count_if(is_peak).alias("steps"))
    interior_key = F.expr("if(sample_idx IS NULL, epoch_start, NULL)")
    boundary_window = Window.partitionBy(*RECORDING_KEYS, interior_key).orderBy(
        "sample_idx"
    )
    neighbour_columns = {
        "prev_signal": F.coalesce("prev_signal", F.lag("signal").over(boundary_window)),
        "next_signal": F.coalesce(
            "next_signal", F.lead("signal").over(boundary_window)
        ),
    }
    with_neighbours = partial_counts.select("*", "seam.*").withColumns(
        neighbour_columns
    )
    return with_neighbours.groupBy(*RECORDING_KEYS, "epoch_start").agg(
        F.sum("samples").alias("n_samples"),
        (F.sum("steps") + F.count_if(is_peak)).alias("n_steps"),
    )


def compare_filters(
    samples: DataFrame, filters: Bands = COMMON_FILTERS, binsize: str = "30s"
) -> DataFrame:
    """Compare each recording's mean epoch ``svm`` per filter with the unfiltered run (``off``)."""
    filtered = bandpass_tuned(samples, lambda keys_df: _explode_bands(keys_df, filters))
    unfiltered = compute_svm_epochs(samples, binsize).withColumn("band", F.lit("off"))
    epochs = (
        group_by_epoch(
            filter_usable_samples(filtered), binsize, [*RECORDING_KEYS, "band"]
        )
        .agg(F.avg(svm()).alias("svm"))
        .unionByName(unfiltered)
    )
    epoch_window = Window.partitionBy(*RECORDING_KEYS, "epoch_start")
    baseline = F.max(F.expr("if(band = 'off', svm, NULL)")).over(epoch_window)
    return (
        epochs.withColumn("change", F.col("svm") - baseline)
        .groupBy(*RECORDING_KEYS, F.col("band").alias("setting"))
        .agg(
            F.count("*").alias("n_epochs"),
            F.avg("svm").alias("mean_svm"),
            F.avg("change").alias("mean_change"),
            F.max(F.abs("change")).alias("max_abs_change"),
        )
    )


def _bandpass_magnitude(
    samples: DataFrame, recordings: DataFrame, bands: Bands, neighbours: bool = False
) -> DataFrame:
    """Filter the magnitude minus gravity into ``signal``, once per band below the Nyquist limit."""

    def build_filter_params(keys_df: DataFrame) -> DataFrame:
        filter_params = _explode_bands(with_sample_rate(keys_df, recordings), bands)
        return filter_params.where("high_cutoff < sample_rate / 2")

    signal = filter_usable_samples(samples).select(
        *RECORDING_KEYS, "sample_idx", "sample_time", (norm() - 1).alias("signal")
    )
    return bandpass_tuned(
        signal, build_filter_params, columns=["signal"], neighbours=neighbours
    )


def _explode_bands(df: DataFrame, bands: Bands) -> DataFrame:
    band_structs = (
        F.struct(
            F.lit(name).alias("band"),
            F.lit(float(low)).alias("low_cutoff"),
            F.lit(float(high)).alias("high_cutoff"),
        )
        for name, (low, high) in bands.items()
    )
    return df.select("*", F.inline(F.array(*band_structs)))


def filter_bank_energy(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute motion, tremor and vibration RMS per 30 seconds of the high-rate recordings."""
    samples = read_table(spark, study_dir, "accel_samples")
    return compute_band_rms(samples, read_table(spark, study_dir, "recordings"))


def step_counts(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count steps per minute in the high-rate recordings."""
    samples = read_table(spark, study_dir, "accel_samples")
    return count_steps(samples, read_table(spark, study_dir, "recordings"))


def filter_setting_sweep(spark: SparkSession, study_dir: str) -> DataFrame:
    """Measure how the choice of filter affects each high-rate recording's activity level."""
    return compare_filters(read_table(spark, study_dir, "accel_samples"))
