"""Compute each sample's vector magnitude, and filter to the samples that have one."""

from pyspark.sql import DataFrame, SparkSession

from motionmill.functions.magnitude import finite_or_null, has_axes, svm
from motionmill.schema import AXES, any_channel_names, require_columns
from motionmill.sources.study import read_table


@any_channel_names
def with_svm(samples: DataFrame) -> DataFrame:
    """Add ``svm`` to every sample. Other columns are kept, with NaN and infinities set to null."""
    require_columns(samples, ["sample_time", *AXES])
    cleaned_cols = {
        name: finite_or_null(name)
        for name, dtype in samples.dtypes
        if dtype in ("double", "float")
    }
    return samples.withColumns({**cleaned_cols, "svm": svm()})


def filter_usable_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a timestamp and three finite axes."""
    require_columns(samples, ["sample_time", *AXES])
    return samples.where("sample_time IS NOT NULL").where(has_axes())


def sample_magnitude(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return every logger sample with its gravity-subtracted magnitude."""
    return with_svm(read_table(spark, study_dir, "logger_samples"))
