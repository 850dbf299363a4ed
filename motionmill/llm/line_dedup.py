"""Remove later occurrences of repeated line runs, using only built-in Spark functions.

A line that is unique in the corpus cannot be part of a repeat, so documents are first reduced to
their sequences of duplicate lines, and identical sequences are deduplicated to the earliest one.
In the suffix array of these sequences, the occurrences of a repeated run are adjacent and form a
longest common prefix (LCP) interval. The deepest interval in which a suffix is not the earliest
gives its longest previous factor: the longest run that starts there and also occurs earlier. The
maximal such runs, those not contained in another, are removed.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionmill.llm.corpus import (
    join_by_doc_id,
    unambiguous_texts,
    read_table,
    unpack_document,
)
from motionmill.llm.intervals import longest_previous_factors
from motionmill.llm.spans import remove_cut_spans
from motionmill.llm.suffix_array import build_suffix_array
from motionmill.operators.lookup import Lookup
from motionmill.operators.ordering import rows_before_current
from motionmill.workspace import new_scratch_path, short_lived, stage, write_table

_WHITE_SPACE = " \t\v\f\r"


def find_repeated_line_runs(documents: DataFrame, min_lines: int = 1) -> DataFrame:
    """Find the maximal runs of at least ``min_lines`` lines that also start earlier in the corpus.

    Returns ``doc_id, start, stop, n_lines``, and the ``source_doc_id, source_start`` of one earlier
    occurrence, either in the same document or in one with a smaller id. No run contains another,
    but runs from different sources may overlap. Lines are split on ``\\n``, numbered from 0, and
    compared by a 64-bit hash after trimming whitespace. Blank lines neither count towards
    ``n_lines`` nor interrupt a run; ``ordinal`` is the run's start index excluding blank lines.
    The first occurrence of a line is never part of a run.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    path = new_scratch_path(documents.sparkSession, "line-runs")
    with short_lived(documents.sparkSession):
        sequences = stage(
            _duplicate_line_sequences(unambiguous_texts(documents), min_lines),
            "stretches",
        )
        earliest = F.min(
            F.struct("doc_id", F.col("lines")[0].alias("line"), "sequence")
        )
        first_seen = sequences.groupBy("digest").agg(earliest.alias("source"))
        first_seen = first_seen.select("digest", "source.*").toDF(
            "digest", "in_doc", "at_line", "original"
        )
        source = F.expr("struct(in_doc AS doc_id, at_line AS line)")
        joined = Lookup(stage(first_seen, "firsts"), ["digest"]).join(sequences)
        sequences = stage(joined.withColumn("source", source), "marked-stretches")
        originals = sequences.where("sequence = original").drop("source")
        duplicates = sequences.where("sequence != original")

        runs = _maximal_runs(originals).where(F.col("shared") >= min_lines)
        duplicate_runs = duplicates.withColumns(
            {"offset": F.lit(0), "shared": F.size("lines")}
        )
        columns = [
            "doc_id",
            "lines[offset] AS start",
            "lines[offset + shared - 1] + 1 AS stop",
            "shared AS n_lines",
            "source.doc_id AS source_doc_id",
            "source.line AS source_start",
            "ordinal + offset AS ordinal",
        ]
        partial_runs = originals.join(runs, "sequence").selectExpr(*columns)
        return write_table(
            partial_runs.union(duplicate_runs.selectExpr(*columns)), path
        )


def remove_repeated_lines(documents: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_line_runs` from ``text``.

    Adds ``n_runs, n_lines_removed, runs``. Blank lines are removed if the lines on both sides are.
    Every row is returned, even if its text becomes empty. Null and empty texts are unchanged. Null
    ids, duplicate ids and extra columns are handled as described in :mod:`motionmill.llm.corpus`.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    touches_next = F.lead("ordinal").over(doc_window) <= F.col("ordinal") + F.col(
        "n_lines"
    )
    cut_stop = F.when(touches_next, F.lead("start").over(doc_window)).otherwise(
        F.col("stop")
    )
    run = F.struct(
        "start", "stop", "n_lines", "source_doc_id", "source_start", "cut_stop"
    )
    repeated_runs = find_repeated_line_runs(documents, min_lines).withColumn(
        "cut_stop", cut_stop
    )
    runs_by_doc = repeated_runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(run)).alias("found")
    )
    rows = join_by_doc_id(documents, runs_by_doc).withColumns(
        {
            "cuts": F.expr(
                "transform(found, run -> struct(run.start start, run.cut_stop stop))"
            ),
            "lines": F.when(F.isnotnull("found"), F.split("document.text", "\n")),
        }
    )
    text = F.coalesce(F.array_join(remove_cut_spans("lines"), "\n"), "document.text")
    runs = F.coalesce(
        F.transform("found", lambda run: run.dropFields("cut_stop")), F.array()
    )
    n_removed = F.expr(
        "aggregate(cuts, 0L, (total, cut) -> total + cut.stop - cut.start)"
    )
    counts = {
        "n_runs": F.size(runs).cast("long"),
        "n_lines_removed": F.zeroifnull(n_removed),
    }
    return unpack_document(rows, {"text": text, **counts, "runs": runs})


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every document with later occurrences of repeated lines and line runs removed."""
    documents = read_table(spark, corpus_dir, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def _duplicate_line_sequences(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return maximal sequences of duplicate lines, as hashes (``symbols``) and numbers (``lines``)."""
    trimmed = F.transform(F.split("text", "\n"), _trim_line)
    hashed = F.transform(
        trimmed, lambda line, n: F.when(line != "", F.struct(n, F.xxhash64(line)))
    )
    hashed = F.array_compact(hashed).cast("array<struct<number: int, symbol: long>>")
    lines = texts.select("doc_id", F.posexplode_outer(hashed).alias("ordinal", "line"))
    lines = stage(lines.select("doc_id", "ordinal", "line.*"), "lines")
    repeated = stage(
        lines.groupBy("symbol").count().where("count > 1").drop("count"), "repeated"
    )

    doc_window = Window.partitionBy("doc_id").orderBy("ordinal")
    island_id = F.col("ordinal") - F.row_number().over(doc_window)
    return (
        lines.join(repeated, "symbol", "semi")
        .withColumn("skipped", island_id)
        .groupBy("doc_id", "skipped")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "symbol", "ordinal"))).alias(
                "run"
            )
        )
        .where(F.size("run") >= min_lines)
        .selectExpr(
            "monotonically_increasing_id() AS sequence",
            "doc_id",
            "run[0].ordinal AS ordinal",
            "run.number AS lines",
            "run.symbol AS symbols",
            "unhex(md5(to_json(run.symbol))) AS digest",
        )
    )


def _trim_line(line: Column) -> Column:
    """Trim whitespace. ``btrim`` indexes every character, so it is only applied to padded lines."""
    padding_checks = (
        line.startswith(char) | line.endswith(char) for char in _WHITE_SPACE
    )
    is_padded = reduce(operator.or_, padding_checks)
    return F.when(is_padded, F.btrim(line, F.lit(_WHITE_SPACE))).otherwise(line)


def _maximal_runs(sequences: DataFrame) -> DataFrame:
    """Return ``sequence, offset, shared, source`` for repeats not contained in an earlier one."""
    suffixes = build_suffix_array(sequences.select("sequence", "symbols"))
    lines = sequences.selectExpr(
        "sequence", "doc_id", "posexplode(lines) AS (offset, line)"
    )
    position = F.struct("doc_id", "line", "sequence", "offset")
    suffixes = suffixes.join(lines, ["sequence", "offset"]).withColumn(
        "place", position
    )
    repeats = longest_previous_factors(
        stage(suffixes.drop(*lines.columns), "suffix-array")
    )
    repeats = repeats.select("place.sequence", "place.offset", "shared", "source")
    end = F.col("offset") + F.col("shared")
    preceding_rows = rows_before_current(
        Window.partitionBy("sequence").orderBy("offset")
    )
    flagged = repeats.withColumn(
        "is_maximal", end > F.zeroifnull(F.max(end).over(preceding_rows))
    )
    return flagged.where("is_maximal").drop("is_maximal")
