"""Tests for the activity and sleep/wake classifiers: labels and accuracy on held-out months."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from motionmill.models.activities import (
    activity_classifier,
    train_and_predict_activities,
)
from motionmill.models.forest import (
    most_probable_class,
    train_forest,
    with_class_probabilities,
)
from motionmill.models.sleep_wake import train_and_score_sleep, sleep_wake_classifier
from motionmill.sources.study import read_table
from tests.helpers import assert_same_table, collect_sorted_rows, run_sql

VALID_SAMPLE_PREDICATE = (
    "sample_time IS NOT NULL AND isfinite(ax) AND isfinite(ay) AND isfinite(az)"
)


def test_activity_accuracy_on_held_out_months(spark, large_study):
    result = activity_classifier(spark, large_study).toArrow().to_pandas()
    held_out = result[result["is_test"]].dropna()
    assert len(held_out) > 200
    assert (held_out["predicted"] == held_out["observed"]).mean() >= 0.85
    assert set(result["predicted"]) <= set(
        result[~result["is_test"]]["observed"].dropna()
    )


def test_sleep_balanced_accuracy_on_held_out_months(spark, large_study):
    result = sleep_wake_classifier(spark, large_study).toArrow().to_pandas()
    held_out = result[result["is_test"]].dropna()
    is_correct = held_out["predicted_asleep"] == held_out["diary_asleep"]
    assert is_correct.groupby(held_out["diary_asleep"]).mean().mean() >= 0.85
    assert result["sleep_score"].between(0, 1).all()
    assert (result["predicted_asleep"] == (result["sleep_score"] >= 0.5)).all()


@pytest.mark.parametrize("folder", ["study", "awkward_study"])
def test_windows_are_labelled_when_covering_labels_agree(spark, request, folder):
    study_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT w.recording_id, window_start, n_samples, window_start >= '2024-03-01' AS is_test,
               if(count(DISTINCT name) = 1, min(name), NULL) AS observed
        FROM (
            SELECT recording_id, time_bucket(INTERVAL 2 SECOND, sample_time) AS window_start,
                   count(*) AS n_samples, min(sample_time) AS t0, max(sample_time) AS t1
            FROM accel_samples WHERE {VALID_SAMPLE_PREDICATE} GROUP BY ALL HAVING count(*) >= 20
        ) w
        LEFT JOIN (SELECT *, nullif(lower(trim(activity)), '') AS name FROM activity_labels) l
          ON w.recording_id = l.recording_id AND start_time <= t0 AND t1 < end_time
        GROUP BY ALL
    """
    result = activity_classifier(spark, study_dir).drop("predicted")
    assert_same_table(result.toArrow(), run_sql(expected_sql, study_dir))


@pytest.mark.parametrize("folder", ["study", "awkward_study"])
def test_epochs_are_labelled_from_valid_diary_entries(spark, request, folder):
    study_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT recording_id, epoch_start, epoch_start >= '2024-03-01' AS is_test,
               bool_or(bed_time <= epoch_start AND epoch_start < wake_time) AS diary_asleep
        FROM (
            SELECT DISTINCT recording_id, time_bucket(INTERVAL 3 MINUTE, sample_time) AS epoch_start
            FROM logger_samples WHERE {VALID_SAMPLE_PREDICATE}
        )
        LEFT JOIN (FROM sleep_diaries WHERE bed_time < wake_time) USING (recording_id)
        GROUP BY ALL
    """
    result = sleep_wake_classifier(spark, study_dir).drop(
        "sleep_score", "predicted_asleep"
    )
    assert_same_table(result.toArrow(), run_sql(expected_sql, study_dir))


def test_predictions_are_independent_of_ids_and_held_out_labels(spark, study, tmp_path):
    samples, labels = (
        read_table(spark, study, n) for n in ("accel_samples", "activity_labels")
    )
    original = train_and_predict_activities(samples, labels, str(tmp_path / "original"))
    remapped_ids = {"recording_id": 7 - F.col("recording_id")}
    masked_labels = {
        "activity": F.expr("if(start_time >= '2024-03-01', 'secret', activity)")
    }
    samples = samples.withColumns(remapped_ids)
    labels = labels.withColumns(remapped_ids | masked_labels)
    changed = train_and_predict_activities(samples, labels, str(tmp_path / "changed"))
    columns = ("window_start", "n_samples", "predicted")
    assert collect_sorted_rows(changed, *columns) == collect_sorted_rows(
        original, *columns
    )


def test_empty_training_set_returns_default_predictions(spark, awkward_study, tmp_path):
    def load_table(name):
        return read_table(spark, awkward_study, name)

    early_split_date = date(1900, 1, 1)
    windows = train_and_predict_activities(
        load_table("accel_samples"),
        load_table("activity_labels"),
        str(tmp_path / "a"),
        early_split_date,
    )
    epochs = train_and_score_sleep(
        load_table("logger_samples"),
        load_table("sleep_diaries"),
        str(tmp_path),
        early_split_date,
    )
    assert set(collect_sorted_rows(windows, "predicted")) == {(None,)}
    assert set(collect_sorted_rows(epochs, "sleep_score", "predicted_asleep")) == {
        (0.0, False)
    }


def test_forest_learns_all_classes_or_raises_above_max_classes(spark, tmp_path):
    bit_features = {
        f"bit_{n}": F.expr(f"shiftright(id % 101, {n}) & 1") for n in range(7)
    }
    train_df = spark.range(2020).withColumns(
        {**bit_features, "name": F.expr("string(id % 101)")}
    )
    train_forest(train_df, list(bit_features), "name", str(tmp_path), trees=1, depth=8)
    scored_df = with_class_probabilities(train_df, str(tmp_path))
    assert scored_df.where(most_probable_class() == F.col("name")).count() == 2020
    with pytest.raises(ValueError, match="more than 100"):
        train_forest(
            train_df,
            list(bit_features),
            "name",
            str(tmp_path),
            trees=1,
            depth=8,
            max_classes=100,
        )
