"""Digital Butterworth band-pass filter, applied to blocks of samples within a Spark task.

The filter uses the state-space form ``y = c s + d x``, then ``s = A s + b x``. A block depends on
earlier samples only through the state, and ``A ** n`` propagates a state across ``n`` samples
without reading them. This lets Spark filter the blocks of a recording in parallel.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np

# Samples per row in the matrix products that replace a per-sample loop.
_STRIDE = 64


@dataclass(frozen=True)
class Passband:
    """Filter settings, in Hz. The filter has ``2 * order`` poles and half power at each cutoff."""

    low_cutoff: float = 0.5
    high_cutoff: float = 20.0
    sample_rate: float = 100.0
    order: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.low_cutoff < self.high_cutoff < self.sample_rate / 2 < math.inf:
            raise ValueError(
                f"Need 0 < low cutoff < high cutoff < half the sample rate: {self}"
            )
        if not isinstance(self.order, int) or self.order < 1:
            raise ValueError(
                f"The filter order must be a positive whole number: {self}"
            )


class BlockFilter:
    """Vectorized filter over many blocks, which keeps the per-sample cost of short blocks low.

    ``signals`` has one row per channel, holding concatenated blocks of the given ``lengths``. A
    block's state has shape (channels, 2 * order). A non-finite sample makes its channel's output
    and state NaN from that sample onward.
    """

    def __init__(self, band: Passband) -> None:
        a, b, c, d = _design(band)
        self._jump = lru_cache(
            lambda num_samples: np.linalg.matrix_power(a.T, num_samples)
        )
        powers = np.array(
            [*accumulate([a] * (_STRIDE - 1), np.matmul, initial=np.eye(len(a)))]
        )
        self._state_to_output = (c @ powers).T
        self._input_to_state = powers[::-1] @ b
        impulse_response = np.r_[d, b @ self._state_to_output]
        indices = np.arange(_STRIDE)
        self._input_to_output = np.triu(
            impulse_response[np.abs(indices - indices[:, None])]
        )

    def end_states(self, signals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the final state of each block, assuming a zero initial state."""
        strides = _Strides(signals, lengths, pad_front=True)
        states = self._accumulate(strides.values @ self._input_to_state, strides.depth)
        final_states = states[:, strides.last]
        final_states[strides.usable < lengths] = np.nan
        return final_states.swapaxes(0, 1)

    def coast(self, state: np.ndarray, num_samples: int) -> np.ndarray:
        """Propagate a single ``state`` through ``num_samples`` samples of zero input."""
        return state @ self._jump(num_samples)

    def respond(
        self, signals: np.ndarray, lengths: np.ndarray, initial_states: np.ndarray
    ) -> np.ndarray:
        """Filter each block from its own initial state. The output is laid out like ``signals``."""
        strides = _Strides(signals, lengths, pad_front=False)
        initial_states = initial_states.swapaxes(0, 1)
        incoming_states = np.roll(strides.values @ self._input_to_state, 1, axis=1)
        incoming_states[:, strides.depth == 0] = np.nan_to_num(initial_states)
        padded = strides.values @ self._input_to_output
        padded += (
            self._accumulate(incoming_states, strides.depth) @ self._state_to_output
        )
        output = padded.reshape(len(signals), -1).take(strides.places, axis=1)
        valid_lengths = np.where(
            np.isnan(initial_states).any(axis=2), 0, strides.usable
        )
        output[
            _positions_within_runs(lengths) >= valid_lengths.repeat(lengths, axis=1)
        ] = np.nan
        return output

    def _accumulate(self, states: np.ndarray, stride_indices: np.ndarray) -> np.ndarray:
        """Add the propagated states of a block's earlier strides to each stride (prefix scan)."""
        for lag in (1 << bit for bit in range(int(stride_indices.max()).bit_length())):
            propagated = states[:, :-lag] @ self._jump(lag * _STRIDE)
            propagated[:, stride_indices[lag:] < lag] = 0
            states[:, lag:] += propagated
        return states


class _Strides:
    """Blocks zero-padded to whole strides, stored in ``values`` as (channel, stride, sample).

    ``places`` is each sample's flat index in the padded channel. ``depth`` is each stride's index
    within its block, and ``last`` is the index of each block's last stride. ``usable`` is the
    number of samples before the first non-finite one, per (channel, block).
    """

    def __init__(
        self, signals: np.ndarray, lengths: np.ndarray, pad_front: bool
    ) -> None:
        stride_counts = -(-lengths // _STRIDE)
        positions = _positions_within_runs(lengths)
        self.depth = _positions_within_runs(stride_counts)
        self.last = stride_counts.cumsum() - 1
        block_starts = (self.last + 1) * _STRIDE - (
            lengths if pad_front else stride_counts * _STRIDE
        )
        self.places = positions + block_starts.repeat(lengths)
        self.values = np.zeros((len(signals), len(self.depth), _STRIDE))
        self.usable = np.tile(lengths, (len(signals), 1))
        for signal, values, valid_lengths in zip(signals, self.values, self.usable):
            (missing,) = np.nonzero(~np.isfinite(signal))
            values.put(self.places, signal)
            values.put(self.places[missing], 0.0)
            block_indices = lengths.cumsum().searchsorted(missing, "right")
            np.minimum.at(valid_lengths, block_indices, positions[missing])


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for concatenated runs."""
    return np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)


def _design(band: Passband) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Compute ``A, b, c, d`` by the bilinear transform of the classic LC ladder (Bennett, 1932).

    The ladder is passive, so no power of ``A`` amplifies an error. The filter stays accurate at
    high sample rates, where the single-polynomial (transfer function) form would diverge.
    """
    order = band.order
    low = math.tan(math.pi * band.low_cutoff / band.sample_rate)
    high = math.tan(math.pi * band.high_cutoff / band.sample_rate)

    elements = 2 * np.sin((2 * np.arange(order) + 1) * np.pi / (2 * order))
    scale = elements**-0.5
    ladder = np.eye(order, k=-1) - np.eye(order, k=1)
    ladder[0, 0] -= 1
    ladder[-1, -1] -= 1

    resonance = math.sqrt(low * high) * np.eye(order)
    lowpass = (high - low) * ladder * np.outer(scale, scale)
    analog = np.block([[lowpass, resonance], [-resonance, np.zeros((order, order))]])
    identity = np.eye(2 * order)
    source = (high - low) * scale[0] * identity[0]
    load = 2 * scale[-1] * identity[order - 1]

    inverse = np.linalg.inv(identity - analog)
    return (
        2 * inverse - identity,
        2 * inverse @ source,
        load @ inverse,
        load @ inverse @ source,
    )
