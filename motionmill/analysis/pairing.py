"""Clock offset and agreement between two devices worn simultaneously by the same subject."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionmill.functions.clock import MINUTE, epochs_to_minutes, int_div, to_micros
from motionmill.operators.epochs import (
    drop_empty_epochs,
    compute_svm_epochs,
    get_bin_width,
)
from motionmill.operators.lookup import Lookup
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import materialise

_PAIR_KEYS = ["recording_a", "recording_b"]
_TIE_TOLERANCE = 1e-9


def estimate_lags(
    epochs: DataFrame,
    recordings: DataFrame,
    max_lag: int = 30 * MINUTE,
    min_matches: int = 100,
) -> DataFrame:
    """Estimate the clock offset of device b relative to a, up to ``max_lag`` microseconds.

    Selects the lag with the highest correlation over at least ``min_matches`` epochs, breaking ties
    by the lowest lag. Epochs are joined on subject and time bucket, so non-overlapping recordings
    are never paired, regardless of how many recordings a subject has.
    """
    width = get_bin_width(epochs)
    max_shift = max_lag // width
    bucket_size = 2 * max_shift + 1
    paired_subjects = recordings.groupBy("subject_id").count().where("count > 1")
    candidates = recordings.join(paired_subjects, "subject_id", "semi").select(
        *RECORDING_KEYS, "subject_id"
    )
    indexed = drop_empty_epochs(epochs).withColumn(
        "n", int_div(to_micros("epoch_start"), width)
    )
    series = materialise(
        Lookup(candidates, RECORDING_KEYS).join(indexed).drop("epoch_start")
    )

    def select_join_side(suffix: str, bucket_expr: str) -> DataFrame:
        return series.selectExpr(
            "subject_id",
            f"{bucket_expr} AS stretch",
            f"recording_id AS recording_{suffix}",
            f"n AS n_{suffix}",
            f"svm AS {suffix}",
        )

    nearby_buckets = f"sequence((n - {max_shift}) div {bucket_size}, (n + {max_shift}) div {bucket_size})"
    lag_stats = (
        select_join_side("a", f"n div {bucket_size}")
        .join(
            select_join_side("b", f"explode({nearby_buckets})"),
            ["subject_id", "stretch"],
        )
        .where(f"recording_a < recording_b AND abs(n_b - n_a) <= {max_shift}")
        .groupBy(*_PAIR_KEYS, F.expr("int(n_b - n_a) AS lag"))
        .agg(
            F.expr("count(*) AS n_epochs"),
            F.expr("max(a) > min(a) AND max(b) > min(b) AS varies"),
            F.expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS correlation"
            ),
            F.expr("avg(b - a) AS mean_difference"),
        )
        .where(f"varies AND n_epochs >= {min_matches}")
    )
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    return (
        lag_stats.withColumn("best", F.max("correlation").over(pair_window))
        .where(f"correlation >= best - {_TIE_TOLERANCE}")
        .withColumn("lowest", F.min("lag").over(pair_window))
        .where("lag = lowest")
        .withColumn("lag_minutes", epochs_to_minutes(F.col("lag"), width))
        .select(
            *_PAIR_KEYS, "lag_minutes", "n_epochs", "correlation", "mean_difference"
        )
    )


def paired_device_lag(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report the clock offset and agreement for each pair of loggers a subject wore together."""
    epochs = compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    return estimate_lags(epochs, read_table(spark, study_dir, "recordings"))
