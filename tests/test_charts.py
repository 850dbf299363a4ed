"""Tests for chart data and SVG rendering."""

import re
from xml.etree import ElementTree

import numpy as np
import pytest

from motionmill import chart_points, draw_charts, write_charts
from motionmill.analysis.drawing import WIDTH, chart_time_ticks, svm_charts
from motionmill.operators.epochs import as_epoch_start
from tests.helpers import time_at, frame, collect_sorted_rows, run_sql

SCHEMA = "recording_id bigint, epoch_start timestamp_ntz, svm double"


def get_svm_svg_path(svg):
    return ElementTree.fromstring(svg).find("*[@id='svm']").get("d")


def with_one_second_bins(epochs):
    return epochs.select(
        "recording_id", as_epoch_start(epochs["epoch_start"], "1s"), "svm"
    )


@pytest.mark.parametrize("chart", [chart_points, draw_charts])
@pytest.mark.parametrize("dropped", ["svm", "epoch_start"])
def test_chart_requires_epoch_start_and_svm_columns(spark, chart, dropped):
    with pytest.raises(ValueError, match=dropped):
        chart(frame(spark, [(1, time_at(0), 1.0)], SCHEMA).drop(dropped))


@pytest.mark.parametrize("chart", [chart_points, draw_charts])
def test_chart_rejects_empty_input(spark, chart):
    with pytest.raises(ValueError, match="no epochs"):
        chart(frame(spark, [], SCHEMA))


def test_empty_epochs_leave_gaps_in_line(spark, tmp_path):
    series = {1: [0.0, 2.0, None, 1.0, 1.0], 2: [0.0], 3: [None, None]}
    rows = [
        (key, time_at(n), svm)
        for key, values in series.items()
        for n, svm in enumerate(values)
    ]
    write_charts(draw_charts(frame(spark, rows, SCHEMA)), str(tmp_path))

    def format_point(command, x, y):
        return f"{command}{x} {y}V{y}V{y}V{y}"

    assert [
        get_svm_svg_path(file.read_text()) for file in sorted(tmp_path.glob("*/*.svg"))
    ] == [
        format_point("M", 0, 300)
        + format_point("L", 200, 0)
        + format_point("M", 600, 150)
        + format_point("L", 800, 150),
        format_point("M", 0, 300),
        "",
    ]


def test_downsampling_preserves_peak_and_bounds_chart_size(spark, study):
    charts = collect_sorted_rows(svm_charts(spark, study), "recording_id", "svg")
    timed_recordings_sql = (
        "SELECT DISTINCT recording_id FROM logger_samples WHERE sample_time IS NOT NULL"
    )
    assert len(charts) == len(run_sql(timed_recordings_sql, study))
    for _, svg in charts:
        assert "V0V" in get_svm_svg_path(svg)
        assert get_svm_svg_path(svg).count(" ") <= WIDTH + 1


@pytest.mark.parametrize(
    ("length", "max_ticks", "spacing"),
    [(999, 100, 10), (1000, None, 100), (1000, 4, 300)],
)
def test_tick_spacing_depends_on_series_length(spark, length, max_ticks, spacing):
    epochs = frame(spark, [(1, time_at(n), None) for n in range(length)], SCHEMA)
    svg_root = ElementTree.fromstring(draw_charts(epochs, max_ticks).first().svg)
    labels = svg_root.findall("*[@id='ticks']/*/*[@transform='rotate(-90)']")
    assert [label.text for label in labels] == [
        str(time_at(n)) for n in range(0, length, spacing)
    ]


@pytest.mark.parametrize("max_ticks", [None, 4])
def test_sparse_and_dense_epochs_produce_same_chart(spark, small_blocks, max_ticks):
    rng = np.random.default_rng(0)
    sparse_rows = []
    gap_rows = []
    for length in (1, 2, 11, 500, WIDTH, WIDTH + 1, WIDTH + 2, 1000, 1301, 3000):
        for n in range(length):
            if n in (0, length - 1) or rng.random() < 0.5:
                sparse_rows.append(
                    (length, time_at(n), rng.random() if n % 9 else None)
                )
            else:
                gap_rows.append((length, time_at(n), None))
    sparse_df = with_one_second_bins(frame(spark, sparse_rows, SCHEMA))
    dense_df = frame(spark, sparse_rows + gap_rows, SCHEMA)
    assert collect_sorted_rows(
        draw_charts(sparse_df, max_ticks)
    ) == collect_sorted_rows(draw_charts(dense_df, max_ticks))


def test_pixel_columns_use_hash_aggregation(spark):
    charts = draw_charts(
        with_one_second_bins(
            frame(spark, [(1, time_at(0), 1.0), (1, time_at(99), 2.0)], SCHEMA)
        )
    )
    plan = charts._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"(\w+)\(keys?=\[recording_id#\w+, x#", plan)) == {
        "HashAggregate"
    }


def test_ticks_skip_null_keys_and_times_without_rescanning_input(spark, tmp_path):
    times_by_key = {
        1: [time_at(0), time_at(0), None, time_at(1800)],
        2: [None],
        3: [time_at(200)],
        None: [time_at(0), time_at(1800)],
    }
    rows = [
        (key, 0, time, None, 0.0, 2.0)
        for key, times in times_by_key.items()
        for time in times
    ]
    frame(spark, rows).write.parquet(str(tmp_path / "logger_samples.parquet"))
    ticks = chart_time_ticks(spark, str(tmp_path))
    assert collect_sorted_rows(ticks) == [
        (key, epoch_idx, length, 10, time_at(second), str(time_at(second)))
        for key, epoch_idx, length, second in [
            (1, 0, 11, 0),
            (1, 10, 11, 1800),
            (3, 0, 1, 180),
        ]
    ]
    assert collect_sorted_rows(svm_charts(spark, str(tmp_path)), "recording_id") == [
        (None,),
        (1,),
        (3,),
    ]
    assert not ticks.inputFiles()


def test_pixel_columns_are_sorted_once(spark):
    charts = draw_charts(
        with_one_second_bins(
            frame(spark, [(1, time_at(0), 1.0), (1, time_at(99), 2.0)], SCHEMA)
        )
    )
    last_stage = (
        charts._jdf.queryExecution().executedPlan().toString().partition("Exchange")[0]
    )
    assert last_stage.count("Sort [") == 1
