"""Helpers for generating synthetic text and small test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document id group key size count cuts lines words features probability position _part a.b"
).split()

BLANKS = [None, "", " \t\n"]


def random_words(count: int, seed: object) -> list[str]:
    """Generate random words. Different seeds produce no shared word sequences."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bcdfgklmnprsvz", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Return the text with the words at ``positions`` replaced."""
    words = text.split()
    for pos in positions:
        words[pos] = f"edit{pos}x{suffix}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows in shuffled order, with ``CONFLICTING_COLUMNS`` added."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def bag(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert set(bag(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }
