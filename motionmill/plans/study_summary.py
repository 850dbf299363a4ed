"""Aggregate a study's raw samples into day, wearer and cohort summaries for publication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.analysis.activity import INTENSITIES, minutes_by_intensity
from motionmill.analysis.wear import impute_gaps, worn_epochs
from motionmill.functions.clock import epochs_to_minutes
from motionmill.models.calibration import apply_calibration, fit_calibration
from motionmill.operators.epochs import group_by_day, get_bin_width
from motionmill.operators.register import with_cohort, with_register_columns
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, new_scratch_path, write_table

MEASURES = (
    "worn_minutes",
    "imputed_minutes",
    "mean_svm",
    *(f"{i}_minutes" for i in INTENSITIES),
)

_WEARER_KEYS = ("cohort", "subject_id", *RECORDING_KEYS)
_COUNT_COLUMNS = ("n_wearers", "n_days", "n_valid_days")


def build_imputed_epochs(samples: DataFrame) -> DataFrame:
    """Build calibrated 3-minute epochs, imputing non-wear and missing time from other days."""
    calibrated = apply_calibration(samples, materialise(fit_calibration(samples)))
    return impute_gaps(worn_epochs(calibrated), empty_days=False)


def summarise_study(
    samples: DataFrame, recordings: DataFrame, min_wear_hours: int = 16
) -> DataFrame:
    """Compute ``MEASURES`` at each ``level``: ``day`` (per recording), ``wearer`` and ``cohort``.

    A day is included if it has any wear time, and valid if it has at least ``min_wear_hours``.
    Wearer measures are averaged over valid days, with two devices worn at once counting as one day.
    Cohort measures are averaged over wearers. A recording with no known wearer is treated as a
    separate wearer.
    """
    days = materialise(_days(build_imputed_epochs(samples), recordings, min_wear_hours))
    fallback_key = F.expr("if(subject_id IS NULL, recording_id, NULL) AS recording_id")
    wearer_days = days.groupBy(
        "cohort", "subject_id", fallback_key, "activity_date"
    ).agg(
        F.max("n_valid_days").alias("n_valid_days"),
        *(
            F.expr(f"avg(if(n_valid_days > 0, {name}, NULL)) AS {name}")
            for name in MEASURES
        ),
    )
    mean_exprs = [F.avg(name).alias(name) for name in MEASURES]
    wearers = wearer_days.groupBy(*_WEARER_KEYS).agg(
        F.expr("1L AS n_wearers"),
        F.count("*").alias("n_days"),
        F.sum("n_valid_days").alias("n_valid_days"),
        *mean_exprs,
    )
    cohorts = wearers.groupBy("cohort").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), *mean_exprs
    )
    return (
        days.withColumn("level", F.lit("day"))
        .unionByName(
            wearers.withColumn("level", F.lit("wearer")), allowMissingColumns=True
        )
        .unionByName(
            cohorts.withColumn("level", F.lit("cohort")), allowMissingColumns=True
        )
        .select("level", *_WEARER_KEYS, "activity_date", *_COUNT_COLUMNS, *MEASURES)
    )


def _days(epochs: DataFrame, recordings: DataFrame, min_wear_hours: int) -> DataFrame:
    width = get_bin_width(epochs)
    days = group_by_day(epochs).agg(
        epochs_to_minutes(F.expr("count_if(basis = 'observed')"), width).alias(
            "worn_minutes"
        ),
        epochs_to_minutes(F.expr("count_if(basis != 'observed')"), width).alias(
            "imputed_minutes"
        ),
        F.avg("svm").alias("mean_svm"),
        *minutes_by_intensity(width),
    )
    worn_days = days.where("worn_minutes > 0").selectExpr(
        "*",
        "1L AS n_wearers",
        "1L AS n_days",
        f"bigint(worn_minutes >= {60 * min_wear_hours}) AS n_valid_days",
    )
    return with_cohort(
        with_register_columns(worn_days, recordings, "subject_id"), recordings
    )


def calibrated_study_summary(spark: SparkSession, study_dir: str) -> DataFrame:
    """Write the logger study's summaries, partitioned by level, and return the table."""
    samples = read_table(spark, study_dir, "logger_samples")
    summaries = summarise_study(samples, read_table(spark, study_dir, "recordings"))
    return write_table(summaries, new_scratch_path(spark, "study-summary"), "level")
