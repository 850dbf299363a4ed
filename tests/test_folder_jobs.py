"""Tests for converting and ingesting folders of raw files. Malformed files are synthetic."""

import io
from threading import Barrier

import numpy as np
import pandas as pd
import pytest

from motionmill import (
    MIXED_FLEET,
    Settings,
    convert_folder,
    read_epoch_csv,
    resume_folder,
)
from motionmill.cli import main
from motionmill.plans import convert
from motionmill.plans.convert import read_converted_epochs
from motionmill.plans.ingest import ingest_folder
from motionmill.sources import files
from tests.helpers import time_at, make_raw_csv, collect_sorted_rows, write_files
from tests.plain_versions import reference_epochs

UNFILTERED = Settings("1s", apply_filter=False)


def snapshot_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    "settings",
    [
        Settings("2S"),
        Settings("7S", True, 50.0, 1.0, 10.0),
        UNFILTERED,
        Settings("2W", False),
    ],
)
def test_epoch_files_match_in_memory_reference(spark, tmp_path, configure, settings):
    configure("spark.sql.files.maxPartitionBytes", 9_000)
    text = (
        make_raw_csv(500, start=30)
        + "\n,1,2,3\n"
        + make_raw_csv(300, 1)
        + f"{time_at(3)},1,NA\n"
    )
    source = write_files(
        tmp_path / "raw", a=text, b=make_raw_csv(9), broken=f"{text}x,1", empty=""
    )
    ledger = convert_folder(spark, source, str(tmp_path), settings)

    samples = pd.read_csv(io.StringIO(text), names=["sample_time", "ax", "ay", "az"])
    samples["sample_time"] = pd.to_datetime(samples["sample_time"], format="ISO8601")
    expected = reference_epochs(samples, settings)
    (file,) = tmp_path.glob("epochs/recording_id=a/*.csv")
    written = pd.read_csv(file, index_col="Time", parse_dates=True)
    assert list(written.index) == list(expected.index)
    np.testing.assert_allclose(written, expected, atol=1e-8)

    assert not (tmp_path / "epochs/recording_id=broken").exists()
    assert collect_sorted_rows(
        ledger, "recording_id", "status", "n_lines", "n_epochs"
    ) == [
        ("a", "done", 802, len(expected)),
        ("b", "done", 9, 1),
        ("broken", "rejected", 803, 0),
        ("empty", "done", 0, 0),
    ]


def test_reconversion_overwrites_previous_output(spark, tmp_path):
    initial_texts = {
        "a": make_raw_csv(300),
        "b": make_raw_csv(9),
        "c 1": make_raw_csv(9),
    }
    for texts in (
        initial_texts,
        {"a": make_raw_csv(9), "b": "broken", "c 1": ",1,2,3"},
    ):
        convert_folder(
            spark, write_files(tmp_path / "raw", **texts), str(tmp_path), UNFILTERED
        )
    csv_epochs = read_epoch_csv(spark, f"{tmp_path}/epochs")
    for epochs in (read_converted_epochs(spark, str(tmp_path)), csv_epochs):
        assert collect_sorted_rows(epochs, "recording_id", "epoch_start") == [
            ("a", time_at(0))
        ]
    (header_only_file,) = tmp_path.glob("epochs/recording_id=b/*.csv")
    assert header_only_file.read_text() == "Time,Ax,Ay,Az,SVM\n"


def test_batches_handle_special_characters_in_file_names(spark, tmp_path):
    names = ["a [1]", "b*", "c%20+{x,y}", "größe"]
    source = write_files(tmp_path / "raw", **dict.fromkeys(names, make_raw_csv(5)))
    ledger = resume_folder(spark, source, str(tmp_path), UNFILTERED)
    assert collect_sorted_rows(ledger, "recording_id", "n_lines") == [
        (name, 5) for name in names
    ]


def test_quarantines_lines_with_inconsistent_time_format(spark, tmp_path):
    text = ",0\n1/5/2024,1\n2024-01-05,2\n2024-01-05,3\n1/6/2024,4"
    source = write_files(tmp_path / "raw", a=text)
    tables = ingest_folder(spark, source, str(tmp_path), MIXED_FLEET)
    assert collect_sorted_rows(tables.quarantine, "file_line", "reason") == [
        (3, "bad_time"),
        (4, "bad_time"),
    ]
    assert collect_sorted_rows(tables.accounts) == [("a", 5, 0, 3, 2, 1)]


def test_resume_processes_only_pending_files(spark, tmp_path):
    texts = {
        "a": make_raw_csv(150),
        "b": "broken",
        "c 1": make_raw_csv(250),
        "d": make_raw_csv(5),
        "e": "\n",
    }
    source = write_files(tmp_path / "raw", **texts)
    output = tmp_path / "out"

    def resume(**batch_options):
        ledger = resume_folder(spark, source, str(output), UNFILTERED, **batch_options)
        return collect_sorted_rows(ledger, "recording_id", "status", "n_epochs")

    partial_ledger = resume(batch_size=2, max_batches=1)
    assert partial_ledger == [("a", "done", 2), ("b", "rejected", 0)]
    completed_mtimes = snapshot_mtimes(output / "epochs/recording_id=a")
    write_files(
        output / "epochs/recording_id=d", half_written="Time,Ax,Ay,Az,SVM\n2024-"
    )

    full_ledger = resume(batch_size=2)
    assert full_ledger == [
        *partial_ledger,
        ("c 1", "done", 3),
        ("d", "done", 1),
        ("e", "done", 0),
    ]
    assert snapshot_mtimes(output / "epochs/recording_id=a") == completed_mtimes
    (rewritten_file,) = output.glob("epochs/recording_id=d/*.csv")
    assert rewritten_file.name != "half_written.csv"

    all_mtimes = snapshot_mtimes(output)
    assert resume() == full_ledger
    assert snapshot_mtimes(output) == all_mtimes


def test_batch_reads_only_its_own_files(spark, tmp_path):
    source = write_files(tmp_path / "raw", a=make_raw_csv(5))
    (tmp_path / "raw/b.csv.gz").write_text("reading this would fail")
    ledger = resume_folder(spark, source, str(tmp_path), batch_size=1, max_batches=1)
    assert collect_sorted_rows(ledger, "recording_id", "status") == [("a", "done")]


def test_resume_reprocesses_files_when_settings_change(spark, tmp_path):
    source = write_files(tmp_path / "raw", a=make_raw_csv(400))
    resume_folder(spark, source, str(tmp_path), UNFILTERED)
    ledger = resume_folder(
        spark, source, str(tmp_path), Settings("2s", apply_filter=False)
    )
    assert collect_sorted_rows(ledger, "recording_id", "n_epochs") == [("a", 2)]


def test_ingest_counts_each_line_exactly_once(spark, tmp_path, monkeypatch):
    source = write_files(
        tmp_path / "raw", a=f"Time,Ax\n\n{time_at(1)},1,2,3\n \nnoon\n1,2,3,4,5\n\n"
    )
    output = str(tmp_path / "tables")
    original_write = files.replacing_partitions

    def fail_on_accounts_write(df, *columns):
        if "n_lines" in df.columns:
            raise ConnectionError("stopped")
        return original_write(df, *columns)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "replacing_partitions", fail_on_accounts_write)
        ingest_folder(spark, source, output)
    ingest_folder(spark, source, output)
    write_files(tmp_path / "raw", b=",4,5,6")
    ingest_folder(spark, source, output)
    tables = ingest_folder(spark, source, output)

    assert collect_sorted_rows(tables.samples) == [
        ("a", 3, time_at(1), 1, 2, 3, 1),
        ("b", 1, None, 4, 5, 6, 2),
    ]
    assert collect_sorted_rows(
        tables.quarantine, "file_line", "reason", "line_text"
    ) == [
        (1, "bad_axis", "Time,Ax"),
        (5, "bad_time", "noon"),
        (6, "extra_fields", "1,2,3,4,5"),
    ]
    assert collect_sorted_rows(tables.accounts) == [
        ("a", 7, 3, 1, 3, 1),
        ("b", 1, 0, 1, 0, 2),
    ]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_convert_and_chart(self, tmp_path):
        source = write_files(tmp_path / "raw", a=make_raw_csv(300))
        assert (
            main(
                [
                    "convert",
                    source,
                    str(tmp_path),
                    "--binsize",
                    "1s",
                    "--low-cutoff",
                    "1",
                ]
            )
            == 0
        )
        assert main(["chart", str(tmp_path / "epochs"), str(tmp_path / "charts")]) == 0
        assert len(list(tmp_path.glob("charts/recording_id=a/*.svg"))) == 1

    @pytest.mark.parametrize(
        "flags", ["--mixed-fleet", "--time-format auto --quoted --missing #NA"]
    )
    def test_filtered_convert_handles_per_file_dialects(self, tmp_path, flags):
        line_templates = {
            "iso": "{:%Y-%m-%d %H:%M:%S.%f},{},0,#NA",
            "zoned": "{:%Y-%m-%dT%H:%M:%S.%f}+09:00, {},0",
            "slashed": '{:%Y/%m/%d %H:%M:%S.%f},{},0,""',
            "quoted": '"{:%m/%d/%Y %H:%M:%S.%f}","{}","0","#NA"',
        }
        texts = {
            name: "\n".join(
                template.format(time_at(n / 100), n % 7) for n in range(250)
            )
            for name, template in line_templates.items()
        }
        source = write_files(tmp_path / "raw", **texts, mixed="\n".join(texts.values()))
        assert (
            main(["convert", source, str(tmp_path), "--binsize", "1s", *flags.split()])
            == 1
        )
        written = [pd.read_csv(file)["Ax"] for file in tmp_path.glob("epochs/*/*.csv")]
        samples = pd.DataFrame(
            {"sample_time": time_at(n / 100), "ax": n % 7} for n in range(250)
        )
        expected = reference_epochs(samples.assign(ay=0.0, az=0.0), Settings("1s"))[
            "ax"
        ]
        np.testing.assert_allclose(written, [expected] * len(line_templates), atol=1e-8)

    def test_convert_detected_time_format_to_zip_then_gather(self, tmp_path):
        text = '"Jan 5, 2024 09:00:00",0,0,2\n"Jan 5, 2024 09:40:00",0,0,4'
        flags = "--time-format detect --quoted-commas --zone +01:00 --packing zip --binsize 30min"
        source = write_files(tmp_path / "raw", a=text)
        assert (
            main(["convert", source, str(tmp_path), "--no-filter", *flags.split()]) == 0
        )
        written = pd.read_csv(tmp_path / "epochs/recording_id=a/epochs.csv.zip")
        assert list(written["Time"]) == [
            "2024-01-05 09:00:00+01:00",
            "2024-01-05 09:30:00+01:00",
        ]
        assert main(["gather", f"{tmp_path}/epochs", f"{tmp_path}/hours"]) == 0
        assert list(pd.read_parquet(tmp_path / "hours/epochs")["svm"]) == [2.0]

    def test_rejected_files_exit_with_status_1(self, tmp_path):
        source = write_files(tmp_path / "raw", a="broken")
        assert main(["convert", source, str(tmp_path), "--no-filter", "--resume"]) == 1

    @pytest.mark.parametrize(
        ("job", "table"), [("ingest", "samples"), ("watch", "epochs")]
    )
    def test_ingest_and_watch_write_parquet_tables(self, tmp_path, job, table):
        source = write_files(tmp_path / "raw", a="01/05/2024 09:30:00,1,2,3")
        assert main([job, source, str(tmp_path), "--time-format", "month_first"]) == 0
        assert list(pd.read_parquet(tmp_path / table)["recording_id"]) == ["a"]

    def test_report(self, tmp_path, study):
        assert (
            main(
                [
                    "report",
                    "analysis.activity.daily_activity",
                    study,
                    f"{tmp_path}/days",
                ]
            )
            == 0
        )
        assert "is_valid_day" in pd.read_parquet(tmp_path / "days")

    def test_invalid_arguments_exit_with_status_2(self, tmp_path):
        source = write_files(tmp_path / "raw", a=make_raw_csv(1))
        output = str(tmp_path / "out")
        assert main(["convert", f"{source}/nothing", output]) == 2
        assert main(["convert", source, output, "--high-cutoff", "50"]) == 2
        assert main(["chart", f"{source}/nothing", output]) == 2
        assert main(["report", "no.such.report", source, output]) == 2
        assert not (tmp_path / "out").exists()


def test_large_batch_is_converted_without_spark_text_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("pyspark.sql.DataFrameReader.text")
    names = [f"p {i:02}%" for i in range(40)]
    source = write_files(
        tmp_path / "raw", **dict.fromkeys(names, make_raw_csv(150)), z=make_raw_csv(5)
    )
    write_files(tmp_path / "epochs/recording_id=z", half_written="Time,Ax,")
    ledger = resume_folder(spark, source, str(tmp_path), UNFILTERED)
    expected = [*((name, 150, 2) for name in names), ("z", 5, 1)]
    assert (
        collect_sorted_rows(ledger, "recording_id", "n_lines", "n_epochs") == expected
    )
    (rewritten_file,) = tmp_path.glob("epochs/recording_id=z/*.csv")
    assert len(pd.read_csv(rewritten_file)) == 1


@pytest.mark.parametrize("job", [resume_folder, ingest_folder])
def test_task_count_follows_batch_size_not_shuffle_partitions(
    spark, tmp_path, configure, job
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    shuffle_partitions = 20 * sc.defaultParallelism
    configure("spark.sql.shuffle.partitions", shuffle_partitions)
    source = write_files(
        tmp_path / "raw", **{f"p{i}": make_raw_csv(5) for i in range(40)}
    )
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        job(spark, source, str(tmp_path / "out"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job.__name__)
    ]
    stages = [
        tracker.getStageInfo(stage_id) for info in jobs for stage_id in info.stageIds
    ]
    assert len(jobs) > 15
    assert (
        max(stage.numCompletedTasks for stage in stages if stage)
        < shuffle_partitions / 2
    )


def test_batches_run_concurrently_and_only_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "raw", **dict.fromkeys("abc", make_raw_csv(150)))
    output = tmp_path / "out"
    original_conf = spark.conf.getAll
    barrier = Barrier(3, timeout=60)
    original_write = convert.write_epoch_csv

    def fail_after_writing_b(epochs, *args, **kwargs):
        barrier.wait()
        original_write(epochs, *args, **kwargs)
        if epochs.first().recording_id == "b":
            raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(convert, "write_epoch_csv", fail_after_writing_b)
        resume_folder(spark, source, str(output), UNFILTERED, batch_size=1)
    assert collect_sorted_rows(
        convert.read_ledger(spark, str(output)), "recording_id"
    ) == [("a",), ("c",)]
    assert spark.conf.getAll == original_conf

    completed_mtimes = [
        snapshot_mtimes(output / f"epochs/recording_id={name}") for name in "ac"
    ]
    resume_folder(spark, source, str(output), UNFILTERED, batch_size=1)
    ledger = spark.read.parquet(f"{output}/ledger")
    assert collect_sorted_rows(ledger, "recording_id", "n_epochs") == [
        (name, 2) for name in "abc"
    ]
    assert [
        snapshot_mtimes(output / f"epochs/recording_id={name}") for name in "ac"
    ] == completed_mtimes
