"""Tests for calibration, percentiles and the study summary."""

import numpy as np
import pytest

from motionmill.analysis.cohorts import svm_percentiles
from motionmill.models.calibration import (
    IDENTITY_CALIBRATION,
    auto_calibration,
    fit_calibration,
)
from motionmill.plans.study_summary import calibrated_study_summary, summarise_study
from motionmill.sources.study import TABLE_SCHEMAS
from tests.helpers import time_at, frame, collect_sorted_rows, run_sql, to_pandas

GAIN = np.array([1.03, 0.98, 1.02])
OFFSET = np.array([0.02, -0.03, 0.01])
IDENTITY = np.array(list(IDENTITY_CALIBRATION.values()))


def random_orientations(count, seed=0):
    directions = np.random.default_rng(seed).normal(size=(count, 3))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def make_uncalibrated_samples(recording_id, readings, step_seconds):
    """Return raw samples that yield ``readings`` when calibrated with ``GAIN`` and ``OFFSET``."""
    raw_readings = (np.asarray(readings) - OFFSET) / GAIN
    return [
        (recording_id, n, time_at(step_seconds * n), *reading)
        for n, reading in enumerate(raw_readings)
    ]


def test_calibration_recovers_gain_and_offset_given_enough_orientations(spark):
    orientations = {
        1: random_orientations(60),
        2: random_orientations(19),
        3: np.abs(random_orientations(60)),
        4: 2 * random_orientations(60),
    }
    rows = [
        row
        for key, points in orientations.items()
        for row in make_uncalibrated_samples(key, np.repeat(points, 3, axis=0), 200)
    ]
    result = to_pandas(fit_calibration(frame(spark, rows)), "recording_id")
    assert list(result["n_points"]) == [60, 19, 60]
    assert list(result["is_fitted"]) == [True, False, False]
    corrections = result[list(IDENTITY_CALIBRATION)].to_numpy()
    np.testing.assert_allclose(
        corrections, [np.r_[GAIN, OFFSET], IDENTITY, IDENTITY], atol=1e-6
    )
    assert result["error_after"][0] < 1e-6 < result["error_before"][0]
    assert result["error_after"][1:].equals(result["error_before"][1:])


def test_calibration_error_matches_reference_fit_on_all_points(spark, large_study):
    points = run_sql(
        """
        SELECT recording_id, avg(ax) AS x, avg(ay) AS y, avg(az) AS z FROM logger_samples
        WHERE sample_time IS NOT NULL AND isfinite(ax + ay + az)
        GROUP BY recording_id, time_bucket(INTERVAL 10 MINUTE, sample_time)
        HAVING count(*) >= 3 AND greatest(stddev_pop(ax), stddev_pop(ay), stddev_pop(az)) < 0.013
           AND sqrt(x * x + y * y + z * z) BETWEEN 0.9 AND 1.1
        """,
        large_study,
    ).to_pandas()
    result = (
        auto_calibration(spark, large_study)
        .toArrow()
        .to_pandas()
        .set_index("recording_id")
    )
    assert (
        result["n_points"].to_dict() == points.groupby("recording_id").size().to_dict()
    )
    for recording_id, row in result[result["is_fitted"]].iterrows():
        raw = points[points["recording_id"] == recording_id][["x", "y", "z"]].to_numpy()
        errors = []
        params = row[list(IDENTITY_CALIBRATION)].to_numpy(float)
        assert (params >= [0.8] * 3 + [-0.2] * 3).all() and (
            params <= [1.2] * 3 + [0.2] * 3
        ).all()
        for _ in range(20):
            corrected = raw * params[:3] + params[3:]
            magnitude = np.linalg.norm(corrected, axis=1, keepdims=True)
            errors.append(np.sqrt(np.mean((magnitude - 1) ** 2)))
            step = np.linalg.lstsq(
                np.c_[corrected * raw, corrected] / magnitude, magnitude - 1
            )[0]
            params = np.clip(params - step[:, 0], IDENTITY - 0.2, IDENTITY + 0.2)
        assert row["error_after"] == pytest.approx(errors[0], abs=1e-12)
        assert row["error_after"] <= min(1.001 * min(errors), row["error_before"])


@pytest.mark.parametrize("folder", ["large_study", "awkward_study"])
def test_percentiles_are_within_rank_error(spark, request, folder):
    study_dir = request.getfixturevalue(folder)
    values = run_sql(
        """
        SELECT coalesce(cohort, 'unknown') AS cohort,
               greatest(sqrt(ax * ax + ay * ay + az * az) - 1, 0) AS svm
        FROM accel_samples LEFT JOIN recordings USING (recording_id) WHERE isfinite(ax + ay + az)
        """,
        study_dir,
    ).to_pandas()
    result = collect_sorted_rows(svm_percentiles(spark, study_dir))
    assert len(result) == 6 * values["cohort"].nunique()
    by_cohort = values.groupby("cohort")["svm"]
    for cohort, percent, count, svm in result:
        cohort_values = by_cohort.get_group(cohort)
        assert count == len(cohort_values)
        assert (cohort_values < svm - 1e-12).sum() <= (
            percent / 100 + 0.001
        ) * count + 1
        assert (cohort_values <= svm + 1e-12).sum() >= (
            percent / 100 - 0.001
        ) * count - 1


def test_summary_corrects_for_calibration_and_nonwear(spark):
    def make_three_days(recording_id, mean_svm, nonwear_hours=()):
        """Build samples that are stationary for 20 minutes and active for 10 of each half hour."""
        readings = np.repeat(random_orientations(3 * 144, recording_id), 10, axis=0)
        minute = np.arange(len(readings))
        readings[minute % 30 >= 20] *= 1 + 3 * mean_svm
        readings[np.isin(minute // 60, nonwear_hours)] = (0, 0, 1)
        return make_uncalibrated_samples(recording_id, readings, 60)

    rows = (
        make_three_days(1, 0.1, range(26, 30))
        + make_three_days(2, 0.3)
        + make_three_days(3, 0.5, range(10))
    )
    recordings = [
        (1, 7, "logger", "a"),
        (2, 7, "logger", "a"),
        (3, None, "logger", "a"),
    ]
    summary = summarise_study(
        frame(spark, rows), frame(spark, recordings, TABLE_SCHEMAS["recordings"])
    )
    result = to_pandas(summary, "level", "recording_id", "activity_date").set_index(
        "level"
    )

    days = result.loc["day"]
    assert list(days["worn_minutes"]) == [
        1440,
        1200,
        1440,
        1440,
        1440,
        1440,
        840,
        1440,
        1440,
    ]
    assert list(days["imputed_minutes"]) == [0, 240, 0, 0, 0, 0, 0, 0, 0]
    np.testing.assert_allclose(
        days["mean_svm"], np.repeat([0.1, 0.3, 0.5], 3), atol=1e-6
    )
    metric_cols = ["n_wearers", "n_days", "n_valid_days", "mean_svm"]
    wearers = result.loc["wearer", metric_cols]
    np.testing.assert_allclose(wearers, [(1, 3, 2, 0.5), (1, 3, 3, 0.2)], atol=1e-6)
    np.testing.assert_allclose(
        result.loc[["cohort"], metric_cols], [(2, 6, 5, 0.35)], atol=1e-6
    )


def test_summary_levels_reconcile_on_edge_case_study(spark, awkward_study):
    result = calibrated_study_summary(spark, awkward_study).toArrow().to_pandas()
    totals = result.groupby("level")[["n_wearers", "n_days", "n_valid_days"]].sum()
    assert totals.loc["cohort"].equals(totals.loc["wearer"])
    days = result[result["level"] == "day"]
    total_minutes = days.filter(regex="(inactive|light|moderate|vigorous)_minutes").sum(
        axis=1
    )
    assert total_minutes.equals(days["worn_minutes"] + days["imputed_minutes"])
    assert total_minutes.between(3, 1440).all()
