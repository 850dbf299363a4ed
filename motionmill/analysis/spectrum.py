"""Spectral analysis of recordings using short-time Fourier transforms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.arrays import to_list_array, to_matrix
from motionmill.functions.butterworth import Passband
from motionmill.functions.magnitude import norm
from motionmill.operators.bandpass import DEFAULT_BAND
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.register import with_sample_rate
from motionmill.operators.segments import with_segments
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table

_MIN_PEAK_TO_PEAK = 1e-9


def compute_block_spectra(
    samples: DataFrame, recordings: DataFrame, block_size: int = 256
) -> DataFrame:
    """Compute the ``power`` spectrum of the vector magnitude per block, at ``step_hz`` resolution.

    Each contiguous segment is split from its start into blocks of ``block_size`` samples, and the
    trailing partial block is dropped. ``first_idx`` and ``start_time`` locate each block. Blocks
    with a constant signal have zero power.
    """
    signal = filter_usable_samples(samples).select(
        *RECORDING_KEYS, "sample_idx", "sample_time", norm().alias("length")
    )
    blocks = (
        with_segments(signal)
        .groupBy(*RECORDING_KEYS, "segment_no", F.expr(f"segment_pos div {block_size}"))
        .agg(
            F.min("sample_idx").alias("first_idx"),
            F.min("sample_time").alias("start_time"),
            F.collect_list("sample_idx").alias("order"),
            F.collect_list("length").alias("lengths"),
        )
        .where(F.size("lengths") == block_size)
    )
    return with_sample_rate(blocks, recordings).select(
        *RECORDING_KEYS,
        "first_idx",
        "start_time",
        (F.col("sample_rate") / block_size).alias("step_hz"),
        F.arrow_udf(_power_spectrum, "array<double>")("order", "lengths").alias(
            "power"
        ),
    )


def find_dominant_frequencies(spectra: DataFrame) -> DataFrame:
    """Return each block's peak frequency (the lowest if tied) and its share of the total power."""
    is_peak = f"p -> p > 0 AND p >= (1 - {_MIN_PEAK_TO_PEAK}) * most"
    return (
        spectra.withColumn("most", F.array_max("power"))
        .withColumn(
            "peak",
            F.expr(f"nullif(array_position(transform(power, {is_peak}), true), 0)"),
        )
        .selectExpr(
            *RECORDING_KEYS,
            "first_idx",
            "start_time",
            "peak * step_hz AS peak_hz",
            "try_divide(power[peak - 1], aggregate(power, 0d, (a, b) -> a + b)) AS peak_share",
        )
    )


def compute_band_power_shares(
    spectra: DataFrame, band: Passband = DEFAULT_BAND
) -> DataFrame:
    """Compute each recording's share of power below, within (inclusive) and above ``band``."""
    hz = F.expr("(n + 1) * step_hz")
    band_conditions = {
        "share_below": hz < band.low_cutoff,
        "share_within": hz.between(band.low_cutoff, band.high_cutoff),
        "share_above": hz > band.high_cutoff,
    }
    shares = (
        F.try_divide(F.sum(condition.cast("int") * F.col("p")), F.sum("p")).alias(name)
        for name, condition in band_conditions.items()
    )
    freq_bins = spectra.select(
        *RECORDING_KEYS, "step_hz", F.posexplode_outer("power").alias("n", "p")
    )
    return freq_bins.groupBy(*RECORDING_KEYS).agg(
        F.expr("count_if(n = 0) AS n_blocks"), *shares
    )


def _power_spectrum(order: pa.Array, lengths: pa.Array) -> pa.Array:
    blocks = np.take_along_axis(
        to_matrix(lengths), to_matrix(order).argsort(axis=1), axis=1
    )
    power = np.abs(np.fft.rfft(blocks - blocks.mean(axis=1, keepdims=True))[:, 1:]) ** 2
    return to_list_array(
        power * (np.ptp(blocks, axis=1, keepdims=True) >= _MIN_PEAK_TO_PEAK)
    )


def dominant_frequency(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report the cadence or tremor frequency per 256-sample block of the high-rate recordings."""
    return find_dominant_frequencies(_load_fast_sample_spectra(spark, study_dir))


def passband_coverage(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report the share of each high-rate recording's power within the default passband."""
    return compute_band_power_shares(_load_fast_sample_spectra(spark, study_dir))


def _load_fast_sample_spectra(spark: SparkSession, study_dir: str) -> DataFrame:
    samples = read_table(spark, study_dir, "accel_samples")
    return compute_block_spectra(samples, read_table(spark, study_dir, "recordings"))
