"""Change point detection that splits each epoch series into segments of constant activity level.

The cost is the squared deviation of each epoch from its segment mean, plus a penalty per segment.
Optimal partitioning with functional pruning (Maidstone et al., 2017) finds the exact minimum.

A task processes at most one page of a recording at a time. After each page, only a few candidate
change points can still be optimal. The epochs between them are aggregated into partial segments,
which are prepended to the next page.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.operators.epochs import (
    with_epoch_bounds,
    drop_empty_epochs,
    compute_svm_epochs,
    get_bin_width,
)
from motionmill.operators.ordering import time_order, with_row_number
from motionmill.schema import RECORDING_KEYS
from motionmill.session import block_rows, get_shuffle_partitions
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, new_scratch_path, write_table

_EPOCHS_PER_BATCH = 64


def segment_by_change_points(epochs: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Return one row per segment. A higher ``penalty`` (g squared) gives fewer, longer segments."""
    if not penalty > 0:
        raise ValueError("The penalty per stretch must be positive")
    page_rows = block_rows(epochs)
    order = time_order(epochs, "epoch_start", get_bin_width(epochs))
    paged = with_epoch_bounds(
        with_row_number(drop_empty_epochs(epochs), order, "n")
    ).selectExpr(
        *RECORDING_KEYS,
        "start_time",
        "end_time",
        "1L AS n_epochs",
        "svm AS total",
        f"n div {page_rows} AS page",
    )
    segments = write_table(
        paged, new_scratch_path(epochs.sparkSession, "pages"), "page"
    )
    max_epochs = (
        segments.groupBy(*RECORDING_KEYS).count().agg(F.max("count")).first()[0] or 0
    )

    def segment_group(table: pa.Table) -> pa.Table:
        return _segment_page(table.sort_by("start_time"), page_rows, penalty)

    schema = segments.drop("page").schema.toNullable().add("is_settled", "boolean")
    pending, finalised = segments.limit(0), []
    for page in range(max_epochs // page_rows + 1):
        page_df = segments.where(F.col("page") == page).unionByName(
            pending, allowMissingColumns=True
        )
        by_recording = page_df.repartition(
            get_shuffle_partitions(page_df), *RECORDING_KEYS
        ).groupBy(*RECORDING_KEYS)
        segmented = materialise(by_recording.applyInArrow(segment_group, schema))
        finalised.append(segmented.where("is_settled"))
        pending = segmented.where("NOT is_settled").drop("is_settled")
    return reduce(DataFrame.union, finalised).selectExpr(
        *RECORDING_KEYS,
        "start_time",
        "end_time",
        "n_epochs",
        "total / n_epochs AS mean_svm",
    )


def _segment_page(segments: pa.Table, page_rows: int, penalty: float) -> pa.Table:
    """Merge segments between candidate change points. A partial page is treated as the last one."""
    counts = segments["n_epochs"].to_numpy()
    totals = segments["total"].to_numpy()
    previous_cut, candidates = _find_optimal_cuts(counts, totals, penalty)
    if len(segments) - segments["page"].null_count < page_rows:
        candidates = {len(segments)}

    def backtrack(cut: int) -> set[int]:
        path = {cut}
        while cut:
            cut = previous_cut[cut]
            path.add(cut)
        return path

    paths = [backtrack(cut) for cut in candidates]
    cuts = np.array(sorted(set.union(*paths)))
    starts, ends = cuts[:-1], cuts[1:]
    merged = {
        name: segments[name].take(starts) for name in (*RECORDING_KEYS, "start_time")
    } | {
        "end_time": segments["end_time"].take(ends - 1),
        "n_epochs": np.add.reduceat(counts, starts),
        "total": np.add.reduceat(totals, starts),
        "is_settled": ends <= max(set.intersection(*paths)),
    }
    return pa.table(merged)


def _find_optimal_cuts(
    counts: np.ndarray, totals: np.ndarray, penalty: float
) -> tuple[list[int], set]:
    """Return the optimal previous cut for each position, and the cuts that may yet be optimal.

    Positions are processed in batches, using a cost matrix of candidate cuts by batch positions.
    Costs are relaxed until they converge, which takes one iteration per cut inside the batch.

    A cut outperforms a later cut only if its segment mean lies in an interval around the mean of
    the epochs between the two. It is pruned once the intersection of these intervals is empty, or
    once its previous cut dominates it over the whole intersection.
    """
    cum_count = np.r_[0, counts.cumsum()]
    cum_total = np.r_[0, totals.cumsum()]
    prefix_cost = np.r_[0, np.full(len(counts), np.inf)]
    previous_cut = np.zeros(len(cum_count), int)
    min_mean = np.full(len(cum_count), -np.inf)
    max_mean = np.full(len(cum_count), np.inf)
    dominated_low = max_mean.copy()
    dominated_high = min_mean.copy()
    cuts = np.array([0])
    for batch_start in range(1, len(cum_count), _EPOCHS_PER_BATCH):
        ends = np.arange(
            batch_start, min(batch_start + _EPOCHS_PER_BATCH, len(cum_count))
        )
        cuts = np.concatenate([cuts, ends])
        is_before = cuts[:, None] < ends
        count = np.maximum(cum_count[ends] - cum_count[cuts, None], 1)
        mean = (cum_total[ends] - cum_total[cuts, None]) / count
        segment_cost = np.where(is_before, -count * mean**2, np.inf)
        while True:
            costs = prefix_cost[cuts, None] + segment_cost
            penalised_cost = costs.min(axis=0) + penalty
            if not (penalised_cost < prefix_cost[ends]).any():
                break
            prefix_cost[ends] = penalised_cost

        best_idx = costs.argmin(axis=0), ends - batch_start
        radius = np.where(
            is_before, np.sqrt(np.maximum(penalised_cost - costs, 0) / count), np.inf
        )
        lower, upper = mean - radius, mean + radius
        previous_cut[ends] = cuts[best_idx[0]]
        dominated_low[ends], dominated_high[ends] = lower[best_idx], upper[best_idx]
        low = min_mean[cuts] = np.maximum(min_mean[cuts], lower.max(axis=1))
        high = max_mean[cuts] = np.minimum(max_mean[cuts], upper.min(axis=1))
        cuts = cuts[
            (low < high) & ((low < dominated_low[cuts]) | (high > dominated_high[cuts]))
        ]
    return previous_cut.tolist(), set(cuts.tolist())


def activity_change_points(spark: SparkSession, study_dir: str) -> DataFrame:
    """Split each logger's 3-minute epochs into segments of constant activity level."""
    return segment_by_change_points(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )
