"""Models fitted to study data: calibration, daily patterns, states and classifiers."""
