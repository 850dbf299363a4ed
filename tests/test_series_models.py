"""Tests for change point detection and HMM states against brute force and ground truth."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionmill.models.change_points import (
    activity_change_points,
    segment_by_change_points,
)
from motionmill.models.hidden_states import (
    PackedEpochSeries,
    StateModel,
    hidden_activity_states,
)
from motionmill.operators.epochs import as_epoch_start, compute_svm_epochs
from motionmill.session import BLOCK_ROWS_KEY
from motionmill.sources.study import read_table
from tests.helpers import time_at, frame, to_pandas


def make_epochs(spark, *series):
    """Build 3-minute epochs with one recording per series. NaN marks an empty bin."""
    rows = [
        (key, time_at(180 * n), None if np.isnan(svm) else svm)
        for key, values in enumerate(series)
        for n, svm in enumerate(values)
    ]
    epochs = frame(
        spark, rows, "recording_id bigint, epoch_start timestamp_ntz, svm double"
    )
    return epochs.select(
        "recording_id", as_epoch_start(F.col("epoch_start"), "3min"), "svm"
    )


def brute_force_min_cost(values):
    """Return the minimum segmentation cost by trying every last change point at each position."""
    sums = np.r_[0, np.cumsum(values)]
    sq_sums = np.r_[0, np.cumsum(values**2)]
    min_cost = np.zeros(len(sums))
    for end in range(1, len(sums)):
        sse = (
            sq_sums[end]
            - sq_sums[:end]
            - (sums[end] - sums[:end]) ** 2 / range(end, 0, -1)
        )
        min_cost[end] = (min_cost[:end] + sse).min() + 0.05
    return min_cost[-1]


def assert_optimal(epochs, segments_df):
    result = to_pandas(segments_df, "start_time")
    for key, series in (
        to_pandas(epochs, "epoch_start").dropna().groupby("recording_id")
    ):
        segments = result[result["recording_id"] == key]
        values = series["svm"].to_numpy()
        ends = segments["n_epochs"].cumsum().to_numpy()
        starts = series["epoch_start"].to_numpy()
        assert ends[-1] == len(values)
        assert list(segments["start_time"]) == list(starts[ends - segments["n_epochs"]])
        assert list(segments["end_time"]) == list(
            starts[ends - 1] + np.timedelta64(3, "m")
        )
        sse = (
            (values - np.repeat(segments["mean_svm"], segments["n_epochs"])) ** 2
        ).sum()
        assert sse + 0.05 * len(segments) == pytest.approx(
            brute_force_min_cost(values), abs=1e-9
        )


def test_study_change_points_minimize_cost(spark, study):
    epochs = compute_svm_epochs(read_table(spark, study, "logger_samples"))
    assert_optimal(epochs, activity_change_points(spark, study))


@pytest.mark.parametrize("page_rows", [37, 100])
def test_change_points_stay_optimal_across_pages(spark, configure, page_rows):
    configure(BLOCK_ROWS_KEY, page_rows)
    rng = np.random.default_rng(0)
    step_series = [
        np.repeat(rng.random(10), 20) / 5 + rng.random(200) / 5 for _ in range(20)
    ]
    edge_cases = [
        np.zeros(200),
        np.linspace(0, 0.2, 199),
        [0.5],
        [0, np.nan, np.nan, 0, 1],
        [0, 1] * 40,
    ]
    epochs = make_epochs(spark, *step_series, *edge_cases)
    assert_optimal(epochs, segment_by_change_points(epochs))


@pytest.fixture(scope="module")
def simulation(spark):
    """Simulate two weeks of a known Markov chain with empty bins, then fit and decode an HMM."""
    rng = np.random.default_rng(0)
    transitions = np.array([[0.95, 0.04, 0.01], [0.08, 0.88, 0.04], [0.05, 0.15, 0.8]])
    states = [0]
    for _ in range(14 * 480 - 1):
        states.append(rng.choice(3, p=transitions[states[-1]]))
    svm = np.array([0.01, 0.06, 0.3])[states] * rng.lognormal(0, 0.5, len(states))
    svm[rng.random(len(svm)) < 0.1] = np.nan
    packed = PackedEpochSeries(make_epochs(spark, svm))
    model_table = packed.learn()
    return (
        transitions,
        np.array(states),
        svm,
        model_table,
        to_pandas(packed.decode(model_table), "epoch_start"),
    )


def test_recovers_hidden_states_and_transitions(simulation):
    transitions, states, svm, model_table, decoded = simulation
    np.testing.assert_allclose(
        StateModel.from_table(model_table).transitions, transitions, atol=0.04
    )
    assert (decoded["state_no"] - 1 == states[~np.isnan(svm)]).mean() > 0.95


def assert_matches_forward_backward(model_table, decoded):
    """Compare one recording's decoded epochs with forward-backward over all of its bins."""
    model = StateModel.from_table(model_table)
    bin_indices = (
        decoded["epoch_start"] - decoded["epoch_start"].min()
    ) // np.timedelta64(3, "m")
    levels = np.searchsorted(
        0.02 * 2 ** (np.arange(15) / 2), decoded["svm"], side="right"
    )
    likelihoods = np.ones((bin_indices.max() + 1, 3))
    likelihoods[bin_indices] = model.emissions.T[levels]
    forward = [model.long_run_shares() * likelihoods[0]]
    backward = [np.ones(3)]
    for fwd_likelihood, bwd_likelihood in zip(likelihoods[1:], likelihoods[:0:-1]):
        forward.append(
            forward[-1] / forward[-1].sum() @ model.transitions * fwd_likelihood
        )
        backward.append(
            model.transitions @ (bwd_likelihood * backward[-1] / backward[-1].sum())
        )
    joint = (np.array(forward) * backward[::-1])[bin_indices]
    np.testing.assert_allclose(
        decoded["probability"], joint.max(1) / joint.sum(1), 0, atol=1e-9
    )


def test_partitioning_by_day_preserves_posteriors(simulation):
    assert_matches_forward_backward(*simulation[3:])


def test_sparse_series_match_forward_backward_and_non_convergence_is_logged(
    spark, study, caplog
):
    packed = PackedEpochSeries(
        compute_svm_epochs(read_table(spark, study, "logger_samples"))
    )
    model_table = packed.learn(max_steps=3)
    assert "still improving after 3 steps" in caplog.text
    for _, decoded in to_pandas(packed.decode(model_table), "epoch_start").groupby(
        "recording_id"
    ):
        assert_matches_forward_backward(model_table, decoded)


def test_assigns_state_to_every_epoch_of_edge_case_recordings(spark, awkward_study):
    keys = ["recording_id", "epoch_start"]
    result = to_pandas(hidden_activity_states(spark, awkward_study), *keys)
    epochs = to_pandas(
        compute_svm_epochs(read_table(spark, awkward_study, "logger_samples")), *keys
    )
    assert result[keys].equals(epochs[keys])
    assert result["probability"].between(1 / 3, 1).all()
    assert result.groupby("state_no")["svm"].mean().is_monotonic_increasing
