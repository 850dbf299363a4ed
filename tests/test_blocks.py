"""Tests for blocks that adapt to index density and for tables stored by block."""

import re

import numpy as np
import pyarrow as pa
import pytest

from motionmill import Passband, bandpass, filter_axes, preprocess, store_samples
from motionmill.operators.index_blocks import IndexBlocks
from motionmill.session import BLOCK_ROWS_KEY
from motionmill.sources.study import read_table
from tests.helpers import assert_same_table, to_pandas
from tests.plain_versions import filter_by_loop

COUNT = np.arange(6000)
INDICES = {
    "dense": COUNT,
    "ticks": 10_000 * COUNT - 10**7,
    "burst": np.r_[10**5 * COUNT[:3000], 2**60 + COUNT[:3000]],
}


@pytest.fixture(scope="module")
def mixed(spark):
    columns = {
        "recording_id": np.repeat(list(INDICES), len(COUNT)),
        "sample_idx": np.concatenate(list(INDICES.values())),
        "x": np.tile(np.sin(COUNT), len(INDICES)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def test_blocks_are_balanced_for_any_index_spacing(mixed):
    target_sizes = {"group": 1000, "block": 100}
    rows = to_pandas(
        IndexBlocks(mixed, ["recording_id"], target_sizes).cut(mixed), "sample_idx"
    )
    for _, recording_rows in rows.groupby("recording_id"):
        assert recording_rows.groupby("block")["group"].nunique().max() == 1
        for name, size in target_sizes.items():
            counts = recording_rows[name].value_counts()
            assert recording_rows[name].is_monotonic_increasing
            assert counts.max() <= 2 * size and counts.mean() >= size / 2


def test_filter_matches_reference_on_adaptive_blocks(mixed, configure):
    configure(BLOCK_ROWS_KEY, 30)
    configure("spark.sql.shuffle.partitions", 65)
    result = to_pandas(bandpass(mixed, columns=["x"]), "recording_id", "sample_idx")
    expected = np.tile(filter_by_loop(np.sin(COUNT), Passband()), len(INDICES))
    np.testing.assert_allclose(result["x"], expected, atol=1e-8)


def test_filtering_stored_table_does_not_shuffle_samples(spark, study, tmp_path):
    samples = read_table(spark, study, "accel_samples")
    stored = store_samples(samples, "stored_by_blocks", str(tmp_path / "samples"))
    plan = (
        filter_axes(stored)._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    exchange_inputs = [
        child for line, child in zip(plan, plan[1:]) if "Exchange" in line
    ]
    assert [re.findall(r"(\w+)#", line) for line in exchange_inputs] == [
        ["recording_id", "_block", "_start"],
        ["recording_id", "_block", "_rows", "_end"],
    ]
    assert_same_table(preprocess(stored).toArrow(), preprocess(samples).toArrow())
