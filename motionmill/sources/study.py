"""Study directory layout: one Parquet table per dataset, stored as ``<name>.parquet``.

Every function in this library that takes ``(spark, study_dir)`` is a built-in report over such a
directory. The README lists the tables and their columns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motionmill.schema import DELIVERY_SCHEMA, SAMPLE_SCHEMA

# Data from this date onward is held out of training and used to evaluate model accuracy.
HOLDOUT_START_DATE = date(2024, 3, 1)

TABLE_SCHEMAS = {
    "recordings": (
        "recording_id bigint, subject_id bigint, source_kind string, cohort string, "
        "wear_site string, sample_rate double, range_g double"
    ),
    "accel_samples": SAMPLE_SCHEMA,
    "logger_samples": f"{SAMPLE_SCHEMA}, temperature double, lux double",
    "feed_samples": DELIVERY_SCHEMA,
    "export_samples": (
        "recording_id bigint, sample_idx bigint, time_text string, ax double, ay double, az double"
    ),
    "csv_lines": "recording_id bigint, line_no bigint, line_text string",
    "dialect_lines": "recording_id bigint, line_no bigint, line_text string",
    "sample_revisions": (
        f"revision_id bigint, revised_at timestamp_ntz, is_deleted boolean, {SAMPLE_SCHEMA}"
    ),
    "run_requests": (
        "request_id bigint, recording_id bigint, binsize string, apply_filter boolean, "
        "sample_rate double, low_cutoff double, high_cutoff double"
    ),
    "activity_labels": (
        "label_id bigint, recording_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
        "activity string"
    ),
    "sleep_diaries": "recording_id bigint, bed_time timestamp_ntz, wake_time timestamp_ntz",
}


def read_table(spark: SparkSession, study_dir: str, name: str) -> DataFrame:
    """Read a study table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{study_dir}/{name}.parquet")
