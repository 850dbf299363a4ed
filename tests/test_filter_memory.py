"""Tests for the filter's memory usage in Python workers."""

import numpy as np
import pyarrow as pa
import pytest

from motionmill.functions.arrays import to_list_array
from motionmill.operators.bandpass import DEFAULT_BAND, _FilterJob
from motionmill.operators.filter_tasks import FilterTasks
from motionmill.plans.preprocess import preprocess_at_declared_rates
from tests.helpers import time_at, frame, collect_sorted_rows

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def default_batches(spark, configure):
    """Unset the Arrow batch size to simulate a session created outside the library."""
    configure(BATCH_BYTES_CONF, 1)
    spark.conf.unset(BATCH_BYTES_CONF)


def test_arrow_batches_stay_small_with_many_filter_settings(spark, default_batches):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    def add_sample_rates(blocks):
        return blocks.selectExpr("*", "explode(sequence(50, 149)) AS sample_rate")

    columns = "0 AS recording_id", "id AS sample_idx", "sin(id) AS ax"
    samples = spark.range(10_000).selectExpr(*columns)
    job = _FilterJob(samples, DEFAULT_BAND, ["ax"], ["recording_id"], add_sample_rates)
    batch_sizes = [
        size
        for (size,) in job._tuned.coalesce(1)
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    ]
    assert max(batch_sizes) < 5 << 20 and sum(batch_sizes) > 15 << 20


def test_preserves_configured_batch_size(spark, configure):
    configure(BATCH_BYTES_CONF, 12345)
    _FilterJob(frame(spark, []), DEFAULT_BAND, ["ax"], ["recording_id"])
    assert spark.conf.get(BATCH_BYTES_CONF) == "12345"


def test_preprocess_at_declared_rates_limits_batch_size(spark, default_batches):
    samples = frame(spark, [(1, n, time_at(n), 0.0, 0.0, 1.0) for n in range(3)])
    rates = frame(spark, [(1, 400.0)], "recording_id bigint, sample_rate double")
    epochs, _ = preprocess_at_declared_rates(samples, rates)
    assert spark.conf.get(BATCH_BYTES_CONF) == str(4 << 20)
    assert collect_sorted_rows(epochs, "epoch_start", "sample_rate") == [
        (time_at(0), 400.0)
    ]


def test_skips_rejected_blocks_without_copying_batch():
    rejected_ids = (0, 7, 399)
    indices = np.tile(np.arange(2048), (400, 1))
    batch = pa.record_batch(
        {
            "recording_id": np.arange(400),
            "sample_rate": [
                None if n in rejected_ids else 50.0 * (1 + n // 150) for n in range(400)
            ],
            "sample_idx": indices.tolist(),
            "ax": to_list_array(np.random.default_rng(0).normal(size=indices.shape)),
            "_start": [
                None if n in rejected_ids else [n / 400] * 8 for n in range(400)
            ],
        }
    )
    key_columns = ["recording_id", "sample_rate"]
    tasks = FilterTasks(
        DEFAULT_BAND, key_columns, ["ax"], [], [*key_columns, "sample_idx", "ax"]
    )

    baseline_bytes = pa.total_allocated_bytes()
    peak_extra_bytes = max(
        pa.total_allocated_bytes() - baseline_bytes for _ in tasks.apply([batch])
    )
    assert peak_extra_bytes < batch.nbytes / 4

    filtered = pa.Table.from_batches(tasks.apply([batch, batch.slice(0, 1)]))
    assert len(filtered) == 397 * 2048
    assert filtered == pa.Table.from_batches(tasks.apply([batch.drop_null()]))
