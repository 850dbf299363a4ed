"""Cutting ranges of lines or words out of texts, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionmill.operators.ordering import rows_before_current, rows_through_current


def merge_spans(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Join each ``key``'s ranges ``start`` up to ``stop`` where they overlap or touch."""
    in_order = Window.partitionBy(key).orderBy("start", "stop")
    opens = F.coalesce(
        F.col("start") > F.max("stop").over(rows_before_current(in_order)), F.lit(True)
    )
    marked = spans.select(key, "start", "stop").distinct().withColumn("opens", opens)
    runs = marked.withColumn(
        "run", F.count_if("opens").over(rows_through_current(in_order))
    )
    merged = runs.groupBy(key, "run").agg(F.min("start"), F.max("stop"))
    return merged.drop("run").toDF(key, "start", "stop")


def collect_cut_spans() -> Column:
    """The aggregate ``cuts``: one document's merged spans in order."""
    return F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts")


def remove_cut_spans(pieces: str) -> Column:
    """The array ``pieces`` without the ranges in the column ``cuts``."""
    return F.expr(f"""
        flatten(zip_with(
            array_prepend(cuts.stop, 0),
            array_append(cuts.start, size({pieces})),
            (first, last) -> slice({pieces}, first + 1, last - first)))
    """)
