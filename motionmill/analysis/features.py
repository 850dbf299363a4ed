"""Extract intensity, dispersion and posture features from short epochs for activity analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.magnitude import norm, svm, tilt_degrees
from motionmill.operators.epochs import with_epoch_start
from motionmill.operators.lookup import Lookup
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.median import exact_median, median_of_sorted
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.session import block_rows
from motionmill.sources.study import read_table
from motionmill.workspace import materialise

_EPOCH_KEYS = [*RECORDING_KEYS, "epoch_start"]
_MAX_COLLECTED_SAMPLES = 10_000


def extract_epoch_features(samples: DataFrame, binsize: str = "5s") -> DataFrame:
    """Compute ``svm``, magnitude and per-axis dispersion, and tilt for each non-empty epoch.

    ``mad`` is the mean absolute deviation of the vector magnitude (Vähä-Ypyä et al., 2015) and
    ``median_m`` is its exact median. Both need all of an epoch's values. A stuck clock can put any
    number of samples into one epoch, so skewed epochs use a separate path that avoids
    ``collect_list``.
    """
    binned_samples = with_epoch_start(
        filter_usable_samples(samples), binsize
    ).withColumn("m", norm())
    moments = materialise(
        binned_samples.groupBy(*_EPOCH_KEYS).agg(
            F.count("*").alias("n_samples"),
            F.avg(svm()).alias("svm"),
            F.avg("m").alias("mean_m"),
            *(F.avg(axis).alias(axis) for axis in AXES),
            *(F.stddev_pop(axis).alias(f"sd_{axis[-1]}") for axis in AXES),
        )
    )
    skew_threshold = min(block_rows(samples), _MAX_COLLECTED_SAMPLES)
    skewed_epochs = moments.where(F.col("n_samples") > skew_threshold).select(
        *_EPOCH_KEYS, "mean_m"
    )
    if skewed_epochs.isEmpty():
        magnitude_stats = _small_epoch_stats(binned_samples)
    else:
        lookup = Lookup(skewed_epochs, _EPOCH_KEYS)
        regular_samples = lookup.join(binned_samples, "anti")
        skewed_samples = lookup.join(binned_samples)
        magnitude_stats = _small_epoch_stats(regular_samples).unionByName(
            _large_epoch_stats(skewed_samples)
        )
    return moments.join(magnitude_stats, _EPOCH_KEYS).select(
        *_EPOCH_KEYS,
        *("n_samples", "svm", "mad", "median_m", "sd_x", "sd_y", "sd_z"),
        tilt_degrees().alias("tilt_degrees"),
    )


def _small_epoch_stats(samples: DataFrame) -> DataFrame:
    collected = samples.groupBy(*_EPOCH_KEYS).agg(
        F.sort_array(F.collect_list("m")).alias("ms"), F.avg("m").alias("mean_m")
    )
    mad = F.expr(
        "aggregate(ms, 0d, (total, m) -> total + abs(m - mean_m)) / size(ms) AS mad"
    )
    return collected.select(*_EPOCH_KEYS, mad, median_of_sorted("ms").alias("median_m"))


def _large_epoch_stats(samples: DataFrame) -> DataFrame:
    deviations = samples.groupBy(*_EPOCH_KEYS).agg(
        F.expr("avg(abs(m - mean_m)) AS mad")
    )
    medians = exact_median(samples, _EPOCH_KEYS, "m").selectExpr(
        *_EPOCH_KEYS, "median AS median_m"
    )
    return deviations.join(medians, _EPOCH_KEYS)


def epoch_features(spark: SparkSession, study_dir: str) -> DataFrame:
    """Extract intensity, dispersion and posture features per 5 seconds of high-rate recordings."""
    return extract_epoch_features(read_table(spark, study_dir, "accel_samples"))
