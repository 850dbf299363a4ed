"""Turn raw three-axis accelerometer recordings into activity epochs and summaries on Spark.

The top-level API covers the pipeline from raw files to epoch files and charts. Audits, activity
metrics, models and streaming jobs are in the subpackages.
"""

import sys

from pyspark import cloudpickle

from motionmill.analysis.charts import chart_points
from motionmill.analysis.drawing import draw_charts, write_charts
from motionmill.functions.butterworth import Passband
from motionmill.operators.bandpass import bandpass, filter_axes
from motionmill.operators.epochs import binsize_of, epoch_means
from motionmill.operators.magnitude import with_svm
from motionmill.operators.times import with_wall_clock
from motionmill.plans.convert import convert_folder, resume_folder
from motionmill.plans.preprocess import Settings, preprocess
from motionmill.plans.regrid import import_epoch_files
from motionmill.session import build_session
from motionmill.sources.epoch_csv import read_epoch_csv, write_epoch_csv
from motionmill.sources.raw_csv import MANY_SITES, MIXED_FLEET, Dialect, read_samples
from motionmill.sources.sample_table import store_samples

__all__ = [
    "MANY_SITES",
    "MIXED_FLEET",
    "Dialect",
    "Passband",
    "Settings",
    "bandpass",
    "binsize_of",
    "build_session",
    "chart_points",
    "convert_folder",
    "draw_charts",
    "epoch_means",
    "filter_axes",
    "import_epoch_files",
    "preprocess",
    "read_epoch_csv",
    "read_samples",
    "resume_folder",
    "store_samples",
    "with_svm",
    "with_wall_clock",
    "write_charts",
    "write_epoch_csv",
]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
