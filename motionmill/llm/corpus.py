"""Corpus table schemas and the edge-case handling shared by all operators.

- Null text is treated as empty. Texts are never truncated, regardless of length.
- An empty input table produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. Returned documents keep their
  columns, and a column added by the operator replaces an existing column of the same name.
- Operators that compare documents identify them by the integer ``doc_id`` and break ties in favour
  of the smaller id. Rows with the same id and text count as one document and get the same result.
  A row whose id is null, or is also used for a different text, is ambiguous: it is excluded from
  comparisons and returned unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm.sieve import BloomFilteredLookup
from motionmill.schema import require_columns
from motionmill.workspace import stage

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(column_name, F.lit(""))


def null_safe_key(*columns: str | Column) -> Column:
    """Build a single join key from several columns, treating nulls as equal."""
    return F.to_json(F.array(*(F.concat(column).cast("string") for column in columns)))


def unambiguous_texts(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id, text`` row for each id that maps to exactly one distinct text."""
    require_columns(documents, ["doc_id", "text"], "documents")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    unique, duplicates = _split_by_id_uniqueness(texts.where("doc_id IS NOT NULL"))
    if duplicates is None:
        return unique
    min_max = duplicates.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("text").alias("z")
    )
    return unique.unionByName(min_max.where("text = z").drop("z"))


def drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate rows by ``doc_id`` and ``text``."""
    unique, duplicates = _split_by_id_uniqueness(pack_document(documents, "doc_id"))
    if duplicates is None:
        return documents
    representative = F.min_by("document", F.to_json("document")).alias("document")
    deduplicated = duplicates.groupBy("doc_id", text_or_empty("document.text")).agg(
        representative
    )
    return unique.select("document.*").union(deduplicated.select("document.*"))


def pack_document(documents: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Nest all columns in a ``document`` struct to avoid column name collisions."""
    return documents.select(F.struct("*").alias("document"), *extra_columns)


def unpack_document(
    df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the struct created by :func:`pack_document` and add ``new_columns``."""
    new_columns = new_columns or {}
    field_names = {name.lower(): name for name in df.schema["document"].dataType.names}
    columns = {
        key: F.col("document")[name].alias(name) for key, name in field_names.items()
    }
    return df.select(
        *(
            columns | {name: new_columns[name].alias(name) for name in new_columns}
        ).values()
    )


def join_by_doc_id(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply :func:`pack_document` and join to a table with at most one row per ``doc_id``."""
    lookup = BloomFilteredLookup(stage(results, "findings"), "doc_id")
    return lookup.join(pack_document(documents, "doc_id"), how)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    first, *rest = dfs
    return first.unionByName(union_all(rest)) if rest else first


def _split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with unique ids and those with duplicate ids (``None`` if absent).

    Only the ids are shuffled.
    """
    counts = df.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = counts.where("count > 1").select("doc_id")
    if duplicate_ids.count() == 0:
        return df, None
    lookup = BloomFilteredLookup(stage(duplicate_ids, "shared-ids"), "doc_id")
    return lookup.join(df, "anti"), lookup.join(df, "semi")
