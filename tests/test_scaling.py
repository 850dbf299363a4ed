"""Tests for physical query plans: scans, shuffles and handling of skewed recordings."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from motionmill import filter_axes
from motionmill.analysis.activity import daily_activity
from motionmill.analysis.quality import sensor_fault_runs
from motionmill.analysis.wear import impute_gaps, classify_wear_bins, worn_epochs
from motionmill.functions.clock import MINUTE, bin_start
from motionmill.operators.bandpass import DEFAULT_BAND, _FilterJob, bandpass_zero_phase
from motionmill.operators.epochs import as_epoch_start, compute_svm_epochs
from motionmill.operators.lookup import Lookup
from motionmill.operators.ordering import sample_order, with_lag_lead, with_row_number
from motionmill.operators.segments import with_segments
from motionmill.plans.preprocess import (
    preprocess_by_segment,
    preprocess_filtered,
    preprocess_unfiltered,
)
from motionmill.session import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY, INDEX_STEP_KEY
from motionmill.sources.files import exists
from motionmill.sources.study import read_table
from motionmill.workspace import (
    new_scratch_path,
    get_checkpoint_folder,
    short_lived,
    stage,
)
from tests.helpers import assert_same_table, time_at, frame, collect_sorted_rows


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def test_unfiltered_plan_has_one_scan_and_no_python_udfs(spark, study):
    plan = get_final_plan(preprocess_unfiltered(spark, study))
    assert plan.count("FileScan") == 1
    for forbidden in ("Arrow", "Python", "SinglePartition", "sample_idx"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    ("report", "passes"), [(preprocess_filtered, 1), (bandpass_zero_phase, 2)]
)
@pytest.mark.parametrize(("tasks", "scans"), [(8, 1), (100, 3)])
def test_filter_scans_input_once(spark, study, configure, report, passes, tasks, scans):
    configure("spark.sql.shuffle.partitions", tasks)
    plan = get_final_plan(report(spark, study))
    assert plan.count("FileScan") == 1
    assert plan.count("MapInArrow") == (2 + scans) * passes
    assert "SinglePartition" not in plan


def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, study, small_blocks
):
    epochs = preprocess_by_segment(spark, study)
    expected = epochs.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_table(epochs.toArrow(), expected)


def test_fault_runs_scan_samples_once_and_are_independent_of_block_size(
    spark, study, configure
):
    faults = sensor_fault_runs(spark, study)
    plan = get_final_plan(faults)
    expected = faults.toArrow()
    # The second scan reads the recordings table.
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 2
    configure(BLOCK_ROWS_KEY, 7)
    assert_same_table(sensor_fault_runs(spark, study).toArrow(), expected)


def test_worn_epochs_use_one_scan_and_match_wear_bins(spark, study):
    samples = read_table(spark, study, "logger_samples")
    worn = (
        classify_wear_bins(samples)
        .where("is_worn")
        .selectExpr("recording_id", "epoch_start AS bin")
    )
    epochs = compute_svm_epochs(samples).withColumn(
        "bin", bin_start("epoch_start", 30 * MINUTE)
    )
    expected = epochs.join(worn, worn.columns, "semi").drop("bin").toArrow()
    result = worn_epochs(samples)
    assert get_final_plan(result).count("FileScan") == 1
    assert 0 < len(expected) < epochs.count()
    assert_same_table(result.toArrow(), expected)


def test_unused_columns_are_pruned(spark, study):
    assert "lux" not in get_final_plan(daily_activity(spark, study))


def large_lookup(samples):
    lookup_df = samples.sparkSession.range(3).toDF("recording_id")
    return Lookup(lookup_df, ["recording_id"]).join(samples)


@pytest.mark.parametrize(
    "operator",
    [
        filter_axes,
        with_segments,
        large_lookup,
        lambda samples: with_row_number(samples, sample_order(samples), "n"),
        lambda samples: with_lag_lead(samples, sample_order(samples), ["ax"]),
    ],
)
def test_skewed_recording_is_spread_across_partitions(spark, configure, operator):
    configure(BLOCK_ROWS_KEY, 500)
    configure(BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples = spark.range(50_000, numPartitions=2).selectExpr(
        "id div 49990 AS recording_id",
        "id AS sample_idx",
        "timestampadd(MILLISECOND, 10 * id, TIMESTAMP_NTZ '2024-01-01') AS sample_time",
        *(f"sin(id) AS {axis}" for axis in ("ax", "ay", "az")),
    )
    partition_ids = (
        operator(samples).withColumn("task", F.spark_partition_id()).toArrow()["task"]
    )
    partition_sizes = partition_ids.value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 15_000


@pytest.mark.parametrize(("step", "tasks", "most"), [(10_000, 8, 10), (1, 100, 420)])
def test_state_scan_group_size_is_bounded_on_sparse_index(
    spark, configure, step, tasks, most
):
    configure(INDEX_STEP_KEY, step)
    configure("spark.sql.shuffle.partitions", tasks)
    columns = "0 AS recording_id", "10000 * id AS sample_idx", "sin(id) AS ax"
    samples = spark.range(20_000).selectExpr(*columns)
    job = _FilterJob(samples, DEFAULT_BAND, ["ax"], ["recording_id"])
    group_sizes = (
        job.start_states(job.block_states())
        .where("_rows > 0")
        .groupBy("_group")
        .count()
    )
    assert group_sizes.agg(F.max("count")).first()[0] <= most


def test_short_lived_deletes_only_results_staged_in_its_scope(spark):
    retained = stage(spark.range(3), "lasting")
    with short_lived(spark):
        temp_file, *_ = stage(spark.range(3), "passing").inputFiles()
        assert exists(spark, temp_file)
    assert not exists(spark, temp_file)
    assert retained.count() == 3


def test_staging_cleans_up_its_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(str(folder)).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    unstaged = spark.range(100).repartition(3)
    unstaged.collect()
    live_files = list_shuffle_files() - initial_files
    staged = stage(spark.range(100).repartition(4), "shuffled")
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files() - initial_files != live_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert live_files and list_shuffle_files() - initial_files == live_files
    assert collect_sorted_rows(staged, "id") == collect_sorted_rows(unstaged, "id")


def test_lookup_broadcast_depends_on_size_in_bytes(spark, configure):
    configure(BROADCAST_BYTES_KEY, 1_000)
    df = spark.range(10)
    for length, is_shuffled in ((1, False), (1_000, True)):
        lookup_df = spark.range(2).withColumn("note", F.lit("x" * length))
        joined = Lookup(lookup_df, ["id"]).join(df)
        assert ("SortMergeJoin" in get_final_plan(joined)) == is_shuffled
        assert collect_sorted_rows(joined, "id") == [(0,), (1,)]


def test_scratch_paths_are_under_checkpoint_dir(spark):
    path = new_scratch_path(spark, "trial")
    assert path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_missing_slots_within_a_day_are_imputed_without_extra_join(spark):
    # The second epoch is duplicated, and the third day has no epochs.
    slots = [70, 71, 71, 300, 480 + 5, 480 + 300, 3 * 480 + 130]
    rows = [(1, time_at(180 * slot), float(n)) for n, slot in enumerate(slots)]
    epochs = frame(spark, rows, "recording_id bigint, start timestamp_ntz, svm double")
    epochs = epochs.select(
        "recording_id", as_epoch_start(F.col("start"), "3min"), "svm"
    )
    filled = impute_gaps(epochs, empty_days=False)
    # The only join adds the per-recording mean.
    assert get_final_plan(filled).count("Join") == 1
    slot_means = {5: 4.0, 70: 0.0, 71: 1.5, 130: 6.0, 300: 4.0}
    fill_values = {slot: (mean, "time_of_day") for slot, mean in slot_means.items()}
    missing_slots = [
        n for n in range(slots[0], slots[-1]) if n // 480 != 2 and n not in slots
    ]
    imputed = [
        (1, time_at(180 * n), *fill_values.get(n % 480, (3.0, "recording_mean")))
        for n in missing_slots
    ]
    assert collect_sorted_rows(filled) == sorted(
        [*((*row, "observed") for row in rows), *imputed]
    )
