"""Tests for reading large numbers of external epoch files."""

from pyspark.sql import DataFrameReader

from motionmill.functions.clock import HOUR
from motionmill.plans.regrid import read_external_epochs
from tests.helpers import time_at, collect_sorted_rows, write_files


def test_reads_many_epoch_files_without_spark_text_reader(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameReader, "text")
    template = 'Time,Note,SVM\n2024-01-01,"a,b",{}\n2024-01-01 01:00:00,,\n"2024-01-01 2:00",,NA\n'
    texts = {f"p{n:02}": template.format(n) for n in range(40)}
    bins, _ = read_external_epochs(spark, write_files(tmp_path, **texts))
    assert collect_sorted_rows(bins) == [
        (name, time_at(3600 * hour), HOUR, None if hour else n)
        for n, name in enumerate(texts)
        for hour in range(3)
    ]
