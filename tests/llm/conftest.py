from collections.abc import Callable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motionmill.llm.corpus import TABLES
from motionmill.session import BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def given_texts(study: str) -> dict[int, str]:
    """Map each ``doc_id`` in the study corpus to its text."""
    table = pq.read_table(f"{study}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def corpus_sql(study: str) -> Callable[[str], pa.Table]:
    """Return a function that runs DuckDB SQL over the study corpus."""

    def run_query(sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.read_parquet(f"{study}/{name}.parquet").create_view(name)
            return pa.table(connection.sql(sql))

    return run_query


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable broadcast joins, as if every table were too large to broadcast."""
    configure(BROADCAST_BYTES_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
