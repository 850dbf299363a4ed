"""Enrich rows with metadata from the recordings register, with defaults for unlisted recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionmill.functions.butterworth import Passband
from motionmill.functions.magnitude import is_positive
from motionmill.operators.lookup import Lookup
from motionmill.schema import RECORDING_KEYS, require_columns


def with_register_columns(
    df: DataFrame, recordings_df: DataFrame, *columns: str
) -> DataFrame:
    """Left-join ``columns`` from the register; they are null for unlisted recordings."""
    require_columns(recordings_df, [*RECORDING_KEYS, *columns], "recordings")
    return Lookup(recordings_df.select(*RECORDING_KEYS, *columns), RECORDING_KEYS).join(
        df, "left"
    )


def with_sample_rate(df: DataFrame, recordings_df: DataFrame) -> DataFrame:
    """Add the declared ``sample_rate``, or the filter's default if it is missing or invalid."""
    declared_rate = F.when(is_positive("sample_rate"), F.col("sample_rate"))
    joined_df = with_register_columns(df, recordings_df, "sample_rate")
    return joined_df.withColumn(
        "sample_rate", declared_rate.otherwise(Passband.sample_rate)
    )


def with_cohort(df: DataFrame, recordings_df: DataFrame) -> DataFrame:
    """Add the study group as ``cohort``, defaulting to ``unknown`` if the register has none."""
    return with_register_columns(df, recordings_df, "cohort").fillna(
        {"cohort": "unknown"}
    )
