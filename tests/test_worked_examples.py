"""Boundary tests for reports, using small synthetic studies with hand-computed results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from motionmill.analysis import (
    activity,
    bands,
    charts,
    cohorts,
    cutpoints,
    features,
    labels,
    pairing,
    quality,
    sleep,
    spectrum,
    wear,
)
from motionmill.operators import timeline
from motionmill.plans.epoch_tables import epoch_business_hours
from motionmill.sources.study import TABLE_SCHEMAS
from tests.helpers import to_arrow_table, time_at, collect_sorted_rows

HOUR, DAY = 3600, 86400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report with ``samples`` as both the accel and logger tables."""

    def run_report(report, samples, **tables):
        tables |= {"accel_samples": samples, "logger_samples": samples}
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                to_arrow_table(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return report(spark, str(tmp_path))

    return run_report


def make_svm_samples(values, step=180, start=0, recording=1):
    """Build upright samples with the given SVM values, ``step`` seconds apart. None is a gap."""
    return [
        (recording, n, time_at(start + step * n), 0.0, 0.0, 1.0 + svm)
        for n, svm in enumerate(values)
        if svm is not None
    ]


def sine_wave(frequency_hz, count, amplitude=0.5):
    return [
        amplitude * math.sin(2 * math.pi * frequency_hz * n / 100) for n in range(count)
    ]


def make_recording_rows(*cohort_names):
    indexed_cohorts = enumerate(cohort_names, start=1)
    return [(n, 7, "accel", cohort, "hip", 100.0, 8.0) for n, cohort in indexed_cohorts]


def test_valid_day_requires_320_epochs(run):
    boundary_values = [0.039, 0.041, 0.099, 0.101, 0.399, 0.401, 0, 0]
    samples = make_svm_samples(boundary_values * 40 + [None] * 160 + [0] * 319)
    assert collect_sorted_rows(run(activity.daily_activity, samples)) == [
        (1, date(2024, 1, 1), 320, approx(0.135), 360, 240, 240, 120, True),
        (1, date(2024, 1, 2), 319, 0, 957, 0, 0, 0, False),
    ]


def test_bout_merges_epochs_six_minutes_apart_but_not_nine(run):
    samples = make_svm_samples(
        [0.25, None, 0.25, 0, 0.25, 0.75, 0, None, 0.5, 0.5, 0.5], start=-360
    )
    bouts = run(activity.activity_bouts, samples)
    assert collect_sorted_rows(bouts) == [
        (1, time_at(-360), time_at(720), 4, 0.375, 0.75)
    ]


def test_time_inversely_proportional_to_intensity_has_gradient_minus_one(run):
    samples = make_svm_samples(
        [0.0125] * 15 + [0.0375] * 5 + [0.0625] * 3
    ) + make_svm_samples([0, 1], recording=2)
    expected = (1, 23, 3, approx(-1), approx(math.log(45 * 0.0125)))
    assert collect_sorted_rows(run(activity.intensity_gradient, samples)) == [expected]


def test_fragmentation_ignores_transitions_across_gaps(run):
    result = run(
        activity.activity_fragmentation,
        make_svm_samples([1, 1, 0, 0, 0, 0, 1, None, 0]),
    )
    assert collect_sorted_rows(result) == [(1, 6, 0.5, 0.25)]


def test_most_active_minutes_are_null_with_too_few_epochs(run):
    result = run(activity.most_active_minutes, make_svm_samples(range(1, 20)))
    assert collect_sorted_rows(result) == [
        (1, date(2024, 1, 1), 19, 15, 10, None, None)
    ]


def test_five_hertz_sine_falls_in_tremor_band(run):
    energies = run(bands.filter_bank_energy, make_svm_samples(sine_wave(5, 6000), 0.01))
    steady_state_df = energies.where("second(epoch_start) = 30")
    rms = dict(collect_sorted_rows(steady_state_df, "band", "rms"))
    assert rms.pop("tremor") == approx(0.5 / math.sqrt(2), abs=1e-6)
    assert len(rms) == 2 and max(rms.values()) < 0.03


def test_counts_one_step_per_cycle_above_amplitude_threshold(run):
    samples = make_svm_samples(sine_wave(1.5, 12_100), 0.01) + make_svm_samples(
        sine_wave(1.5, 12_100, 0.09), 0.01, recording=2
    )
    steady_state_df = run(bands.step_counts, samples).where("minute(epoch_start) = 1")
    assert collect_sorted_rows(steady_state_df) == [
        (1, time_at(60), 6000, 90),
        (2, time_at(60), 6000, 0),
    ]


def test_every_filter_removes_dc_offset(run):
    ramp = [min(n / 1000, 1.5) - 1 for n in range(6000)]
    sweep = run(bands.filter_setting_sweep, make_svm_samples(ramp, 0.01))
    assert collect_sorted_rows(sweep, "setting", "max_abs_change") == [
        *((setting, 0.5) for setting in ("0.2-15", "0.5-20", "1-10")),
        ("off", 0),
    ]


def test_computes_features_for_single_epoch(run):
    samples = [
        (1, n, time_at(n), 0.6 * m, 0.0, 0.8 * m)
        for n, m in enumerate([0.5, 1, 2, 4.5])
    ]
    stddev = math.sqrt(2.375)
    tilt = math.degrees(math.asin(0.8))
    (row,) = collect_sorted_rows(run(features.epoch_features, samples))
    assert row[2:] == approx((4, 1.125, 1.25, 1.5, 0.6 * stddev, 0, 0.8 * stddev, tilt))


def test_label_intervals_are_start_inclusive_and_deduplicate_samples(run):
    intervals = [(0, 2, "Walking "), (1, 3, "walking"), (2, 3, "stairs"), (3, 9, " ")]
    label_rows = [
        (n, 1, time_at(start), time_at(end), name)
        for n, (start, end, name) in enumerate(intervals)
    ]
    result = run(
        labels.labelled_activity_summary,
        make_svm_samples(range(4), 1),
        activity_labels=label_rows,
    )
    expected = [
        (1, "stairs", 1, 2, 2),
        (1, "unlabelled", 1, 3, 3),
        (1, "walking", 3, 1, 2),
    ]
    assert collect_sorted_rows(result) == expected


def test_cutpoint_tie_resolves_to_lowest_threshold(run):
    names = ["lying", "sitting", "walking", "cycling", "juggling", "standing"]
    label_rows = [
        (n, 1, time_at(n), time_at(n + 1), name) for n, name in enumerate(names)
    ]
    label_rows.append((9, 1, time_at(5), time_at(6), "running"))
    samples = make_svm_samples([0, 0.25, 0.25, 0.5, 1, 1], 1)
    result = run(cutpoints.intensity_cutpoints, samples, activity_labels=label_rows)
    assert collect_sorted_rows(result) == [("unknown", 1, 2, 2, 250, 1, 0.5, 0.875)]


def test_detects_nine_minute_clock_offset_between_paired_devices(run):
    values = [n * n % 101 / 128 for n in range(100)]
    samples = make_svm_samples(values) + make_svm_samples(
        [svm + 0.25 for svm in values], start=540, recording=2
    )
    samples += make_svm_samples(values[:99], recording=3)
    result = run(
        pairing.paired_device_lag,
        samples,
        recordings=make_recording_rows("a", "a", "a"),
    )
    assert collect_sorted_rows(result) == [(1, 2, 9, 100, approx(1), approx(0.25))]


def test_interval_of_exactly_one_second_is_not_a_gap(run):
    times = [
        time_at(179),
        time_at(180),
        None,
        time_at(181.000001),
        time_at(180),
        time_at(180),
    ]
    samples = [
        (3, n, time, 0.0, None if n == 3 else 0.0, 1.0) for n, time in enumerate(times)
    ]
    assert collect_sorted_rows(
        run(quality.recording_quality, samples, recordings=make_recording_rows("a"))
    ) == [
        (1, True, 0, 0, 0, 0, 0, 0, 0, None, None, 0),
        (3, False, 6, 1, 1, 3, 2, 1, 1, time_at(179), time_at(181.000001), 2),
    ]


def test_sample_rate_tolerance_is_two_percent(run):
    samples = make_svm_samples([0, 0, 0, None, 0], 0.0102) + make_svm_samples(
        [0] * 3, 0.0103, recording=2
    )
    result = run(
        quality.sample_rate_check, samples + make_svm_samples([0], recording=3)
    )
    assert collect_sorted_rows(
        result, "recording_id", "n_intervals", "median_micros", "mismatch"
    ) == [
        (1, 3, 10_200, False),
        (2, 2, 10_300, True),
        (3, 0, None, None),
    ]


def test_sensor_is_stuck_after_50_samples_and_clipped_after_3(run):
    values = [0] * 49 + [1] * 50 + [7, 8, math.nan, 7, -9, 8]
    result = run(
        quality.sensor_fault_runs,
        make_svm_samples(values, 1),
        recordings=make_recording_rows("a"),
    )
    assert collect_sorted_rows(result) == [
        (1, "clipped", 102, 104, 3, time_at(102), time_at(104)),
        (1, "missing", 101, 101, 1, time_at(101), time_at(101)),
        (1, "stuck", 49, 98, 50, time_at(49), time_at(98)),
    ]


def test_sleep_window_merges_wake_gaps_up_to_one_hour(run):
    # A bin counts as inactive if its posture matches the previous bin's.
    postures = [0] * 6 + [1, 0] * 10 + [0] * 5 + [1, 0] * 10 + [1] * 6
    samples = [
        (1, n, time_at(180 * n), 1.0 - upright, 0.0, float(upright))
        for n, upright in enumerate(postures)
    ]
    night = date(2023, 12, 31)
    assert collect_sorted_rows(run(sleep.sleep_windows, samples)) == [
        (1, night, time_at(180), time_at(5580), 2, 30)
    ]
    agreement = run(
        sleep.sleep_diary_agreement,
        samples,
        sleep_diaries=[(1, time_at(0), time_at(7200))],
    )
    assert collect_sorted_rows(agreement) == [
        (1, night, time_at(0), time_at(7200), 3, -27, 0.75)
    ]


def test_dominant_frequency_and_band_power_of_two_sines(run):
    samples = make_svm_samples(
        map(sum, zip(sine_wave(6.25, 511), sine_wave(25, 511, 0.25))), 0.01
    )
    assert collect_sorted_rows(run(spectrum.dominant_frequency, samples)) == [
        (1, 0, time_at(0), 6.25, approx(0.8))
    ]
    assert collect_sorted_rows(run(spectrum.passband_coverage, samples)) == [
        approx((1, 1, 0, 0.8, 0.2))
    ]


def test_nonwear_requires_two_stationary_half_hours_of_five_samples(run):
    stationary = [0] * 5
    sparse = [0] * 4 + [None]
    moving = [0, 1, 2, 3, 4]
    samples = make_svm_samples(
        stationary + stationary + sparse + stationary + moving, 360
    )
    assert collect_sorted_rows(run(wear.nonwear_periods, samples)) == [
        (1, time_at(0), time_at(HOUR), 10, 0, None)
    ]
    assert collect_sorted_rows(run(wear.wear_adjusted_activity, samples)) == [
        (1, 90, 60, 2, 1, 0.4)
    ]


def test_gap_imputation_prefers_same_time_of_day(run):
    rows = collect_sorted_rows(
        run(wear.epoch_gap_imputation, make_svm_samples([1, 2, *[None] * 47, 6], 1800))
    )
    assert [row[2:] for row in rows] == [
        *[(1, "observed"), (2, "observed")],
        *[(3, "recording_mean")] * 46,
        *[(1, "time_of_day"), (6, "observed")],
    ]


def test_chart_envelope_keeps_min_and_max_per_bucket(run):
    assert collect_sorted_rows(
        run(charts.chart_envelope, make_svm_samples([2, 9, 1, 3, 4, *[None] * 1994, 5]))
    ) == [
        (1, 0, 4, time_at(0), time_at(540), 2, 3, 1, 9),
        (1, 1, 1, time_at(720), time_at(720), 4, 4, 4, 4),
        (1, 499, 1, time_at(1999 * 180), time_at(1999 * 180), 5, 5, 5, 5),
    ]


def test_rolling_window_extends_exactly_15_minutes_each_side(run):
    rows = collect_sorted_rows(
        run(charts.svm_rolling, make_svm_samples([1, *[None] * 4, 2, 9]))
    )
    assert [row[2:] for row in rows] == [
        (1, 2, 1.5, 1.5),
        (2, 3, 4, 2),
        (9, 2, 5.5, 5.5),
    ]


def test_cohort_profile_weights_recordings_equally(run):
    samples = (
        make_svm_samples([1] * 20)
        + make_svm_samples([3], recording=2)
        + make_svm_samples([5], start=-1, recording=3)
    )
    assert collect_sorted_rows(
        run(
            cohorts.cohort_day_profile,
            samples,
            recordings=make_recording_rows("a", "a"),
        )
    ) == [
        ("a", "weekday", 0, 2, 2, 2, approx(math.sqrt(2))),
        ("unknown", "weekend", 23, 1, 5, 5, None),
    ]


def test_required_wear_days_derive_from_within_and_between_variance(run):
    def make_days(recording, *daily_svm):
        values = [svm for level in daily_svm for svm in [level] * 320 + [None] * 160]
        return make_svm_samples([*values, 99], recording=recording)

    samples = (
        make_days(1, 1, 3)
        + make_days(2, 5, 7)
        + make_days(3, 1, 3)
        + make_days(4, 3, 1)
        + make_days(5, 1, 2)
    )
    result = run(
        cohorts.wear_days_reliability,
        samples,
        recordings=make_recording_rows("a", "a", "b", "b"),
    )
    assert collect_sorted_rows(result) == [
        ("a", 2, 4, 2, 7, approx(7 / 9), approx(8 / 7)),
        ("b", 2, 4, 2, 0, None, None),
    ]


def test_weekend_samples_fall_in_last_business_hour_of_friday(run):
    friday, monday = 4 * DAY, 7 * DAY
    times = [
        friday + 16 * HOUR,
        friday + 34 * HOUR,
        monday + 9 * HOUR - 1,
        monday + 10 * HOUR,
    ]
    samples = [(1, n, time_at(time), 0.0, 0.0, 1.0 + n) for n, time in enumerate(times)]
    assert collect_sorted_rows(
        run(epoch_business_hours, samples), "epoch_start", "svm"
    ) == [
        (time_at(friday + 16 * HOUR), 1),
        (time_at(monday + 9 * HOUR), None),
        (time_at(monday + 10 * HOUR), 3),
    ]


def test_resampling_interpolates_gaps_up_to_one_second(run):
    points = [(0.005, 0.0), (1.005, 50.0), (1.005, 150.0), (2.01, 7.0)]
    samples = [
        (1, n, time_at(time), 0.0, 0.0, az) for n, (time, az) in enumerate(points)
    ]
    assert collect_sorted_rows(
        run(timeline.resample_uniform, samples), "grid_time", "az", "interpolated"
    ) == [
        *((time_at(n / 100), approx(n - 0.5), True) for n in range(1, 101)),
        (time_at(2.01), 7, False),
    ]


def test_timestamp_deduplication_keeps_first_most_complete_reading(run):
    readings = [(5, 1.0, None), (5, 2.0, 2.0), (5, 3.0, 3.0), (1, 4.0, math.inf)]
    samples = [
        (1, n, time_at(time), 0.0, ay, az) for n, (time, ay, az) in enumerate(readings)
    ]
    assert collect_sorted_rows(
        run(timeline.sample_time_cleanup, [*samples, (1, 9, None, 1.0, 1.0, 1.0)])
    ) == [
        (1, time_at(1), 0, 3, 0, 4, None, 1),
        (1, time_at(5), 1, 1, 0, 2, 2, 3),
    ]
