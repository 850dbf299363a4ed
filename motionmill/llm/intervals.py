"""Compute the longest previous factor of every suffix from the nested intervals of a suffix array.

The longest common prefix (LCP) of two suffixes is the minimum LCP value between their positions.
The position range is bisected recursively, and each pair is handled at the one midpoint
(``middle``) that first separates it. The pair's LCP is the smaller of their ``reach`` values: the
minimum LCP from each suffix to that midpoint. The best earlier match across a midpoint is therefore
a running maximum, regardless of how deeply the intervals are nested.

A suffix is only expanded to the midpoints inside the interval of its first symbol. This takes
O(n log n) rows and a fixed number of shuffles, uses only built-in functions, and never requires a
single task to process a whole interval.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.llm.numbering import block_id_by_number, with_row_numbers
from motionmill.operators.ordering import Ordering, rows_before_current
from motionmill.workspace import stage


def longest_previous_factors(suffixes: DataFrame) -> DataFrame:
    """Return ``place, shared, source`` for each suffix that shares a prefix with an earlier one.

    ``suffixes`` is a staged suffix array with each suffix's first ``symbol`` and its unique,
    sortable ``place``. ``shared`` is the length of the longest prefix shared with any earlier
    suffix, and ``source`` is the ``place`` of a suffix that attains it.
    """
    suffixes = suffixes.select("position", "symbol", "lcp", "place")
    rows, row_count = with_row_numbers(suffixes, [F.col("place")], "turn")
    intervals = suffixes.groupBy("symbol").agg(
        F.expr("min(position) low"), F.expr("max(position) high")
    )
    rows = stage(
        rows.join(stage(intervals.where("low < high"), "intervals"), "symbol"),
        "members",
    )
    level_expr = "explode(sequence(0, int(log2(low ^ high)) + 1)) AS level"
    midpoint_expr = "shiftleft(shiftright(position, level) | 1, level) AS middle"
    expanded = (
        rows.selectExpr("*", level_expr)
        .selectExpr("*", midpoint_expr)
        .where("low < middle AND middle <= high")
        .selectExpr("*", "position >= middle AS side", "abs(position - middle) AS away")
    )

    by_distance = Ordering(
        ["middle", "side"], "away", block_id_by_number(expanded, "away", row_count)
    )
    expanded = _with_running_extreme(
        expanded, by_distance, F.min, F.least, nearer=F.col("lcp")
    )
    # A suffix's own LCP is relative to its left neighbour, so it only applies on the right side.
    min_lcp = F.expr(
        "if(side, least(nearer, lcp), coalesce(nearer, 2147483647)) AS reach"
    )
    expanded = stage(expanded.select("turn", "middle", "side", min_lcp), "reaches")

    candidate = F.struct("reach", F.expr("-turn AS seniority"))
    by_text_order = Ordering(
        ["middle"], "turn", block_id_by_number(expanded, "turn", row_count)
    )
    side_candidates = {
        "left": F.when(~F.col("side"), candidate),
        "right": F.when(F.col("side"), candidate),
    }
    expanded = _with_running_extreme(
        expanded, by_text_order, F.max, F.greatest, **side_candidates
    )
    paired = expanded.withColumn("other", F.expr("if(side, `left`, `right`)")).where(
        "other IS NOT NULL"
    )
    best_match = F.expr(
        "max(struct(least(reach, other.reach) AS shared, other.seniority)) AS best"
    )
    matches = stage(
        paired.groupBy("turn").agg(best_match).select("turn", "best.*"), "copies"
    )
    sources = rows.selectExpr("-turn AS seniority", "place AS source")
    resolved = matches.join(sources, "seniority").join(
        rows.select("turn", "place"), "turn"
    )
    return resolved.select("place", "shared", "source")


def _with_running_extreme(
    frame: DataFrame,
    ordering: Ordering,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
    **columns: Column,
) -> DataFrame:
    """Add the running ``agg_fn`` of each of ``columns`` over the preceding rows of each series."""
    rows = ordering.cut(frame)
    keys = [*ordering.keys, "_block"]
    within_block = rows_before_current(ordering.within_block())
    across_blocks = rows_before_current(ordering.across_blocks())
    block_aggs = rows.groupBy(*keys).agg(
        *(agg_fn(columns[name]).alias(name) for name in columns)
    )
    preceding_aggs = block_aggs.withColumns(
        {name: agg_fn(F.col(name)).over(across_blocks) for name in columns}
    )
    combined = {
        name: combine_fn(F.col(name), agg_fn(columns[name]).over(within_block))
        for name in columns
    }
    return rows.join(preceding_aggs, keys).withColumns(combined).drop("_block")
