"""Live device monitoring: sampling sessions and feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionmill.functions.clock import SECOND, bin_start
from motionmill.functions.sums import means_from_sums, sums
from motionmill.operators.magnitude import with_svm
from motionmill.operators.runs import merge_periods
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.batches import append_batch, init_table, read_batches
from motionmill.streaming.common import (
    LATENESS_THRESHOLD,
    is_late,
    start_delivery_query,
)

_COUNT_COLUMNS = ("n_deliveries", "n_samples", "n_late", "n_unusable")


def start_sessions(
    deliveries: DataFrame, output: str, pause: int = SECOND, every: str | None = None
) -> StreamingQuery:
    """Sessionise each device's samples into ``output/sessions``, using ``pause`` as the session gap.

    Samples count however late they arrive, and may merge two sessions. Spark's session window would
    require a watermark on device time and drop such samples. Instead, each batch writes its own
    partial sessions, and :func:`read_sessions` merges them.
    """

    def build_partial_sessions(samples: DataFrame) -> DataFrame:
        # Samples in one bucket are less than ``pause`` apart, so pre-aggregate before the shuffle.
        buckets = with_svm(samples).groupBy(
            *RECORDING_KEYS, bin_start("sample_time", pause).alias("cell")
        )
        periods = buckets.agg(
            F.min("sample_time").alias("start_time"),
            F.max("sample_time").alias("end_time"),
            F.count("*").alias("n_samples"),
            *sums(["svm"]),
        )
        return _merge_partial_periods(periods.drop("cell"), pause).withMetadata(
            "start_time", {"pause": pause}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            build_partial_sessions(batch_df.where("is_new")),
            f"{output}/sessions",
            batch_id,
        )

    init_table(build_partial_sessions(deliveries), f"{output}/sessions")
    return start_delivery_query(deliveries, process_batch, output, every)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return ``start_time, end_time, n_samples, svm`` for each session, including open ones."""
    partials = read_batches(spark, f"{output}/sessions")
    sessions = _merge_partial_periods(
        partials, partials.schema["start_time"].metadata["pause"]
    )
    return sessions.select("*", *means_from_sums(["svm"])).drop("svm_sum", "svm_count")


def start_feed_health(
    deliveries: DataFrame,
    output: str,
    lateness_threshold: int = LATENESS_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each device's delivery counts and latest reading in ``output/status``."""
    conditions = (
        F.lit(True),
        F.col("is_new"),
        F.col("is_new") & is_late(lateness_threshold),
        F.expr("is_new AND (sample_time IS NULL OR svm IS NULL)"),
    )

    def compute_stats(batch_df: DataFrame) -> DataFrame:
        metrics_df = with_svm(batch_df).select(
            *RECORDING_KEYS,
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            ),
            F.col("received_at").alias("last_received"),
            F.col("sample_idx").alias("last_idx"),
            F.col("svm").alias("last_svm"),
        )
        return _merge_partial_stats(metrics_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(compute_stats(batch_df), f"{output}/status", batch_id)

    init_table(
        compute_stats(deliveries.withColumn("is_new", F.lit(True))), f"{output}/status"
    )
    return start_delivery_query(deliveries, process_batch, output, every)


def read_feed_health(spark: SparkSession, output: str) -> DataFrame:
    """Return the current status row for each device."""
    return _merge_partial_stats(read_batches(spark, f"{output}/status"))


def _merge_partial_periods(partials: DataFrame, pause: int) -> DataFrame:
    aggregations = dict.fromkeys(["n_samples", "svm_sum", "svm_count"], F.sum)
    return merge_periods(partials, pause - 1, aggregations, pause)


def _merge_partial_stats(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*RECORDING_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        *(F.max(name).alias(name) for name in ("last_received", "last_idx")),
        F.max_by("last_svm", "last_idx").alias("last_svm"),
    )
