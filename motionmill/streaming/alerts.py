"""Alerts for prolonged spells of inactivity.

Device clocks drift, jump and get reset, so devices cannot share a watermark. Instead, the partial
sums of all epochs are stored, each micro-batch recomputes the spells around the epochs it updates,
and each alert is triggered by the event time of its own recording.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionmill.functions.bins import clock_width
from motionmill.functions.clock import MINUTE, micros_to_interval, floor_to, to_micros
from motionmill.operators.epochs import compute_svm_epochs
from motionmill.operators.ordering import with_range_window
from motionmill.plans.upsert import IncrementalEpochTable, merge_epoch_loads
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.batches import (
    append_batch,
    init_table,
    get_last_batch_id,
    read_batch,
    read_batches,
)
from motionmill.sources.skipping import prune_to_ranges
from motionmill.streaming.common import start_batch_query
from motionmill.workspace import materialise

_SPELL_KEYS = [*RECORDING_KEYS, "start_time"]
_TIME_BUCKET_KEYS = [*RECORDING_KEYS, "cell"]


@dataclass(frozen=True)
class InactivityRule:
    """Defines a spell as ``min_epochs`` or more consecutive epochs with mean svm below ``threshold``."""

    threshold: float = 0.04
    min_epochs: int = 20
    binsize: str = "3min"

    def spells(self, epochs: DataFrame) -> DataFrame:
        """Return one row for each run of at least ``min_epochs`` consecutive inactive epochs."""
        epoch_width = clock_width(self.binsize)
        min_duration = self.min_epochs * epoch_width

        def build_window_columns(window: WindowSpec) -> dict:
            lookahead = window.rangeBetween(0, min_duration - epoch_width)
            return {
                "is_first": F.count("*").over(window.rangeBetween(-epoch_width, 0))
                == 1,
                "is_long": F.count("*").over(lookahead) == self.min_epochs,
                "mean_svm": F.avg("svm").over(lookahead),
            }

        inactive_df = epochs.where(F.col("svm") < self.threshold)
        flagged_df = with_range_window(
            inactive_df, "epoch_start", epoch_width, min_duration, build_window_columns
        )
        return flagged_df.where("is_first AND is_long").select(
            *RECORDING_KEYS,
            F.col("epoch_start").alias("start_time"),
            (F.col("epoch_start") + micros_to_interval(min_duration)).alias(
                "alert_time"
            ),
            "mean_svm",
        )


def inactivity_alerts(
    samples: DataFrame, rule: InactivityRule = InactivityRule()
) -> DataFrame:
    """Return one alert per spell in ``samples``, timestamped when it reached the minimum duration."""
    return rule.spells(compute_svm_epochs(samples, rule.binsize))


def start_alerts(
    samples: DataFrame,
    output: str,
    rule: InactivityRule = InactivityRule(),
    grace_period: int = 10 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream's :func:`inactivity_alerts` to the table ``output/alerts``, exactly once.

    An alert stays pending in ``output/waiting`` until its device's last written sample is
    ``grace_period`` microseconds past it, or until :func:`flush_pending_alerts` is called. Late
    samples still count and can complete a spell, but an emitted alert is never retracted.
    """
    spark = samples.sparkSession
    pending_path = f"{output}/waiting"
    epochs = IncrementalEpochTable(samples, f"{output}/epochs", rule.binsize)
    empty_alerts = init_table(inactivity_alerts(samples, rule), f"{output}/alerts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = batch_df.where("sample_time IS NOT NULL")
        epochs.add(timestamped_df, batch_id)
        watermark = F.max_by("sample_time", "sample_idx") - micros_to_interval(
            grace_period
        )
        watermarks = _prevent_broadcast(
            timestamped_df.groupBy(*RECORDING_KEYS).agg(
                watermark.alias("settled_until")
            )
        )
        pending_df = (
            read_batch(spark, pending_path, batch_id - 1) if batch_id else empty_alerts
        )
        spells = _update_pending_spells(
            pending_df, timestamped_df, read_batches(spark, f"{output}/epochs"), rule
        )
        is_due = F.expr("coalesce(alert_time <= settled_until, false)")
        spells = materialise(
            spells.join(watermarks, [*RECORDING_KEYS], "left").withColumn(
                "is_due", is_due
            )
        )
        _emit_alerts(spells.where("is_due"), output, batch_id)
        append_batch(
            spells.where("NOT is_due").select(*empty_alerts.columns),
            pending_path,
            batch_id,
        )

    return start_batch_query(samples, process_batch, output, every)


def flush_pending_alerts(spark: SparkSession, output: str) -> None:
    """Emit all pending alerts. Call this after the feed has ended and its query has stopped."""
    if (last_batch_id := get_last_batch_id(spark, f"{output}/waiting")) >= 0:
        _emit_alerts(
            read_batch(spark, f"{output}/waiting", last_batch_id),
            output,
            f"after-{last_batch_id}",
        )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts emitted so far."""
    return read_batches(spark, f"{output}/alerts")


def _update_pending_spells(
    pending_df: DataFrame,
    samples: DataFrame,
    epoch_sums: DataFrame,
    rule: InactivityRule,
) -> DataFrame:
    """Return the pending spells, recomputing any that the new ``samples`` could affect.

    Time is split into buckets of the minimum spell duration. A sample only affects spells that
    start in its own or an adjacent bucket, and those depend on one more bucket on each side.
    """
    bucket_width = rule.min_epochs * clock_width(rule.binsize)

    def with_time_bucket(df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn("cell", floor_to(to_micros(time_col), bucket_width))

    def expand_buckets(radius: int) -> DataFrame:
        sequence_sql = f"sequence(cell - {radius * bucket_width}, cell + {radius * bucket_width}, {bucket_width})"
        return _prevent_broadcast(
            changed_buckets.withColumn("cell", F.explode(F.expr(sequence_sql)))
        )

    changed_buckets = materialise(
        with_time_bucket(samples, "sample_time").select(*_TIME_BUCKET_KEYS).distinct()
    )
    bounds = (
        f"cell - {2 * bucket_width} AS low",
        f"cell + {3 * bucket_width - 1} AS high",
    )
    epoch_sums = prune_to_ranges(
        epoch_sums, "start_micros", changed_buckets.selectExpr(*RECORDING_KEYS, *bounds)
    )
    nearby_sums = with_time_bucket(epoch_sums, "epoch_start").join(
        expand_buckets(2), _TIME_BUCKET_KEYS, "semi"
    )
    recomputed = rule.spells(merge_epoch_loads(nearby_sums))
    unaffected = with_time_bucket(pending_df, "start_time").join(
        expand_buckets(1), _TIME_BUCKET_KEYS, "anti"
    )
    return unaffected.unionByName(
        with_time_bucket(recomputed, "start_time").join(
            expand_buckets(1), _TIME_BUCKET_KEYS, "semi"
        )
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so ``df``, which grows with the feed, is not broadcast via the driver.

    Spark would decide by on-disk size, and millions of evenly spaced timestamps compress to almost
    nothing.
    """
    return df.hint("merge")


def _emit_alerts(spells: DataFrame, output: str, batch_id: int | str) -> None:
    existing_alerts = read_alerts(spells.sparkSession, output)
    new_alerts = spells.join(
        _prevent_broadcast(existing_alerts), _SPELL_KEYS, "anti"
    ).select(*existing_alerts.columns)
    append_batch(new_alerts, f"{output}/alerts", batch_id)
