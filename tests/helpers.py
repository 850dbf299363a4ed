"""Helpers for building small DataFrames and comparing results with pandas or DuckDB."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from motionmill.schema import SAMPLE_SCHEMA
from motionmill.sources.study import TABLE_SCHEMAS

START = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from row tuples and a Spark DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SAMPLE_SCHEMA
) -> DataFrame:
    """Create a DataFrame with its rows in random order, since no operator may rely on row order."""
    table = to_arrow_table(rows, schema)
    shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
    return spark.createDataFrame(shuffled, schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def run_sql(sql: str, study_dir: str) -> pa.Table:
    """Run DuckDB SQL over a study's tables, including ``documents`` if it exists."""
    corpus_tables = (
        ["documents"] if Path(study_dir, "documents.parquet").exists() else []
    )
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, *corpus_tables):
            connection.read_parquet(f"{study_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the schemas and rows match. Rows are aligned by sorting on non-float columns."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in non_float_columns:
            assert actual_col.equals(expected_col), name
        else:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, err_msg=name
            )


def write_files(output_dir: Path, **contents: str) -> str:
    """Write each keyword argument to ``<name>.csv`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (output_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(output_dir)


def make_raw_csv(count: int, seed: int = 0, start: float = 0) -> str:
    """Return well-formed raw CSV text of random, high-variance 100 Hz samples."""
    axes = np.random.default_rng(seed).normal(0, 1.5, (count, 3))
    return "".join(
        f"{time_at(start + n / 100):%Y-%m-%d %H:%M:%S.%f},{x:.4f},{y:.4f},{z:.4f}\n"
        for n, (x, y, z) in enumerate(axes)
    )
