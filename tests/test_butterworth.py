"""Tests for Butterworth filter design and block-wise filtering, without Spark."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motionmill.functions.butterworth import BlockFilter, Passband
from tests.plain_versions import filter_by_loop


def filter_from_zero_state(signal, band):
    zero_state = np.zeros((1, 1, 2 * band.order))
    return BlockFilter(band).respond(
        np.array([signal], float), np.array([len(signal)]), zero_state
    )[0]


def test_impulse_response_with_default_passband():
    expected = [
        0.042999115,
        0.204282470,
        0.379362477,
        0.310470604,
        0.016630556,
        -0.191380686,
    ]
    assert filter_from_zero_state([1, 0, 0, 0, 0, 0], Passband()) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4, 5, 12])
@pytest.mark.parametrize("cutoffs", [(0.5, 20, 100), (0.5, 49.5, 100), (0.5, 3, 1600)])
def test_gain_matches_butterworth_magnitude_response(order, cutoffs):
    band, length = Passband(*cutoffs, order), 1 << 19
    gain = np.abs(np.fft.rfft(filter_from_zero_state(np.eye(1, length)[0], band)))[1:-1]
    warped = np.tan(np.pi * np.arange(1, length // 2) / length)
    low, high = np.tan(np.pi * np.array(cutoffs[:2]) / band.sample_rate)
    prototype_freq = (warped**2 - low * high) / (warped * (high - low))
    np.testing.assert_allclose(
        gain, (1 + prototype_freq ** (2 * order)) ** -0.5, atol=1e-10
    )


@pytest.mark.parametrize(
    "band", [Passband(), Passband(1, 10, 100, 3), Passband(2, 3, 12.5, 1)]
)
def test_output_matches_difference_equation(band):
    signal = np.random.default_rng(0).normal(1, 1, 3000)
    np.testing.assert_allclose(
        filter_from_zero_state(signal, band), filter_by_loop(signal, band), atol=1e-8
    )


def test_removes_constant_gravity_component():
    assert abs(filter_from_zero_state(np.ones(3000), Passband())[-1]) < 1e-12


def test_nan_state_persists_after_finite_state_decays():
    state = BlockFilter(Passband()).coast(np.array([[1.0] * 8, [np.nan] * 8]), 1 << 20)
    assert not state[0].any() and np.isnan(state[1]).all()


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=8), st.integers(0, 2400))
def test_any_block_split_matches_single_pass(lengths, missing_idx):
    signals = np.random.default_rng(0).normal(size=(2, sum(lengths)))
    signals[1, missing_idx : missing_idx + 1] = np.inf
    block_filter = BlockFilter(Passband())
    start_states = [np.zeros((2, 8))]
    for length, end_state in zip(
        lengths[:-1], block_filter.end_states(signals, np.array(lengths))
    ):
        start_states.append(block_filter.coast(start_states[-1], length) + end_state)
    output = block_filter.respond(signals, np.array(lengths), np.array(start_states))
    expected = [filter_by_loop(signal, Passband()) for signal in signals]
    np.testing.assert_allclose(output, expected, atol=1e-8)


@pytest.mark.parametrize(
    "changes",
    [
        {"sample_rate": 0},
        {"sample_rate": math.inf},
        {"sample_rate": math.nan},
        {"low_cutoff": 0},
        {"high_cutoff": -1},
        {"low_cutoff": 20},
        {"high_cutoff": 50},
        {"order": 0},
        {"order": 2.5},
    ],
)
def test_rejects_invalid_passband_settings(changes):
    with pytest.raises(ValueError):
        Passband(**changes)
