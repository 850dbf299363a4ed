"""Streaming epoch aggregation for recordings that are still in progress."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motionmill.functions.butterworth import Passband
from motionmill.operators.bandpass import DEFAULT_BAND, bandpass_incremental
from motionmill.plans.upsert import IncrementalEpochTable
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.batches import append_batch, read_batch
from motionmill.streaming.common import (
    LATENESS_THRESHOLD,
    is_late,
    start_batch_query,
    start_delivery_query,
)


def start_live_epochs(
    deliveries: DataFrame,
    output: str,
    binsize: str = "30s",
    lateness_threshold: int = LATENESS_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a feed's unfiltered epochs in ``output/epochs``, including the latest one.

    Deliveries are deduplicated. Samples more than ``lateness_threshold`` microseconds late would
    change epochs that users have already acted on, so they go to the Parquet table ``output/late``.
    """
    epochs = IncrementalEpochTable(deliveries, f"{output}/epochs", binsize)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        samples = batch_df.where("is_new").drop("is_new")
        epochs.add(samples.where(~is_late(lateness_threshold)), batch_id)
        append_batch(
            samples.where(is_late(lateness_threshold)), f"{output}/late", batch_id
        )

    return start_delivery_query(deliveries, process_batch, output, every)


def start_filtered_epochs(
    samples: DataFrame,
    output: str,
    binsize: str = "30s",
    band: Passband = DEFAULT_BAND,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain filtered epochs in ``output/epochs``, matching a single pass over each recording.

    A recording's samples must arrive in ``sample_idx`` order across batches. Filter state is
    carried between batches in ``output/states``, one row per recording. Spark's state store is not
    used because it would route all of a recording's rows in a batch through a single task.
    """
    epochs = IncrementalEpochTable(samples, f"{output}/epochs", binsize)
    state_path = f"{output}/states"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_states = read_batch(batch_df.sparkSession, state_path, batch_id - 1)
        filtered_df, new_states = bandpass_incremental(batch_df, previous_states, band)
        epochs.add(filtered_df, batch_id)
        if previous_states is not None:
            new_states = new_states.unionByName(
                previous_states.join(new_states, [*RECORDING_KEYS], "anti")
            )
        append_batch(new_states, state_path, batch_id)

    return start_batch_query(samples, process_batch, output, every)
