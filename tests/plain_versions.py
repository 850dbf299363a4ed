"""Reference implementations of the filter and the main job for one small in-memory recording."""

import warnings

import numpy as np
import pandas as pd

from motionmill import Passband, Settings


def reference_filter_coefficients(band: Passband) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerator and denominator of the textbook pole-zero Butterworth design."""
    low, high = np.tan(
        np.pi * np.array([band.low_cutoff, band.high_cutoff]) / band.sample_rate
    )
    angles = np.pi * (2 * np.arange(band.order) + band.order + 1) / (2 * band.order)
    centres = np.exp(1j * angles) * (high - low) / 2
    offsets = np.sqrt(centres**2 - low * high)
    poles = np.r_[centres + offsets, centres - offsets]
    gain = ((high - low) ** band.order / np.prod(1 - poles)).real
    return gain * np.poly([1, -1] * band.order), np.poly((1 + poles) / (1 - poles)).real


def filter_by_loop(signal: np.ndarray, band: Passband) -> np.ndarray:
    """Filter sample by sample from a zero initial state. NaN propagates to all later outputs."""
    feedforward, feedback = reference_filter_coefficients(band)
    inputs = np.zeros(len(feedforward))
    outputs = np.zeros(len(feedforward) - 1)
    result = []
    for value in signal:
        inputs = np.r_[value if np.isfinite(value) else np.nan, inputs[:-1]]
        outputs = np.r_[feedforward @ inputs - feedback[1:] @ outputs, outputs[:-1]]
        result.append(outputs[0])
    return np.array(result)


def resample(samples: pd.DataFrame, binsize: str) -> pd.DataFrame:
    """Return the mean of each pandas resampling bin, indexed by bin label."""
    with warnings.catch_warnings(action="ignore", category=FutureWarning):
        return samples.set_index("sample_time").resample(binsize).mean()


def reference_epochs(samples: pd.DataFrame, settings: Settings) -> pd.DataFrame:
    """Compute epochs from a DataFrame of ``sample_time, ax, ay, az`` rows in recorded order."""
    axes = samples[["ax", "ay", "az"]].to_numpy(float)
    if settings.apply_filter:
        axes = np.apply_along_axis(filter_by_loop, 0, axes, settings.band())
    values = pd.DataFrame(axes, columns=["ax", "ay", "az"]).assign(
        svm=(np.linalg.norm(axes, axis=1) - 1).clip(0),
        sample_time=pd.to_datetime(samples["sample_time"].to_numpy()),
    )
    return resample(values, settings.binsize)
