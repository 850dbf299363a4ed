"""Build a generalized suffix array with longest common prefixes (LCP) using only Spark built-ins.

Suffixes are sorted by prefix doubling with discarding (Dementiev et al., JEA 2008). The rank of a
suffix is the number of suffixes known to be smaller. Each iteration breaks ties by the rank of the
suffix that follows the prefix compared so far, doubling the prefix length. Ranks are computed from
counts of distinct pairs, so a very frequent symbol costs only one row, and a sequence is dropped
from later iterations once it has no ties.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionmill.llm.corpus import union_all
from motionmill.llm.numbering import (
    block_id_by_hash,
    block_id_by_number,
    with_prefix_sum,
)
from motionmill.operators.ordering import Ordering, rows_through_current
from motionmill.workspace import stage


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of rows with ``sequence`` (a unique id) and ``symbols`` (a hash array).

    Returns ``position, sequence, offset, symbol, lcp``. Positions are zero-based, ``symbol`` is the
    suffix's first symbol, and ``lcp`` is the length of its common prefix with the previous suffix.
    A suffix ends at the end of its sequence and sorts before any longer suffix it is a prefix of.
    """
    suffixes = sequences.selectExpr(
        "*", "posexplode(symbols) AS (offset, symbol)"
    ).selectExpr(
        "sequence",
        "offset",
        "symbol",
        "size(symbols) - offset AS length",
        "get(symbols, offset - 1) AS preceding",
    )
    suffixes = stage(suffixes, "suffixes")
    ranked = _rank_suffixes(suffixes).selectExpr(
        "*", "struct(xxhash64(sequence) AS draw, sequence) AS tie"
    )
    tiebreak_order = Ordering(["rank"], "tie", block_id_by_hash(ranked, "tie.draw"))
    positions = with_prefix_sum(
        ranked.withColumn("one", F.lit(1)), tiebreak_order, "one", "equals"
    )
    positions = positions.selectExpr(
        "rank + equals AS position", "sequence", "offset", "rank", "ranks"
    )
    return _with_lcp(
        stage(positions.join(suffixes, ["sequence", "offset"]), "sorted-suffixes")
    )


def _rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Compute each suffix's final ``rank`` and its ``ranks`` at prefix lengths 1, 2, 4, ..."""
    n_suffixes = suffixes.count()
    resolved_dfs = []
    prefix_length = 1
    df = suffixes.selectExpr(
        "sequence",
        "offset",
        "length",
        "0L AS rank",
        "array() AS ranks",
        "symbol AS next",
    )
    df = _break_ties(df, block_id_by_hash(df, "next"), prefix_length)
    sequence_window = Window.partitionBy("sequence")
    while True:
        next_rank = F.lead("rank", prefix_length, -1).over(
            sequence_window.orderBy("offset")
        )
        updates = {"ranks": F.array_append("ranks", F.col("rank")), "next": next_rank}
        df = stage(
            df.withColumns(updates | {"busy": F.max("tied").over(sequence_window)}),
            "ranks",
        )
        resolved_dfs.append(
            df.where("NOT busy").select("sequence", "offset", "rank", "ranks")
        )
        if df.where("busy").isEmpty():
            return union_all(resolved_dfs)
        prefix_length *= 2
        block_id = block_id_by_number(df, "next", n_suffixes)
        reranked = _break_ties(df.where("tied").drop("tied"), block_id, prefix_length)
        df = df.where("busy AND NOT tied").unionByName(reranked)


def _break_ties(df: DataFrame, block_id: Column, prefix_length: int) -> DataFrame:
    """Rerank equal-rank suffixes by ``next``, flagging those that may still differ as ``tied``."""
    pair_counts = df.groupBy("rank", "next").agg(
        F.count("*").alias("count"),
        F.expr(f"count(*) > 1 AND max(length) > {prefix_length}").alias("tied"),
    )
    pair_counts = with_prefix_sum(
        pair_counts, Ordering(["rank"], "next", block_id), "count", "smaller"
    )
    # With both sides materialized, Spark can split the skewed partition of a very frequent pair.
    joined = df.join(stage(pair_counts.drop("count"), "pairs"), ["rank", "next"])
    return joined.withColumn("rank", F.col("rank") + F.col("smaller")).drop("smaller")


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Compute the LCP of adjacent suffixes (Kärkkäinen, Manzini and Puglisi, CPM 2009).

    If two adjacent suffixes are preceded by the same symbol, their LCP is reducible: it is one less
    than that of the suffixes starting at that symbol. Only irreducible pairs are compared, between
    the two powers of two implied by their ranks, for a total of O(n log n) symbol comparisons.
    """
    previous = suffixes.selectExpr("position + 1 AS position", "struct(*) AS other")
    n_equal_ranks = (
        "size(filter(zip_with(ranks, other.ranks, (a, b) -> a = b), same -> same))"
    )
    is_reducible = F.expr("coalesce(preceding = other.preceding, false)")
    pairs = suffixes.join(previous, "position").where(~is_reducible)
    pairs = pairs.where("symbol = other.symbol").selectExpr(
        "sequence",
        "offset",
        "other.sequence AS other_sequence",
        "other.offset AS other_offset",
        f"if(rank = other.rank, length, shiftleft(1, {n_equal_ranks} - 1)) AS at_least",
        f"least(length, other.length, shiftleft(1, {n_equal_ranks}) - 1) AS at_most",
    )
    pairs = stage(pairs, "neighbours")

    symbols = suffixes.select("sequence", "offset", "symbol")
    mismatches = (
        pairs.where("at_least < at_most")
        .selectExpr("*", "explode(sequence(at_least, at_most - 1)) AS step")
        .selectExpr("*", "offset + step AS here", "other_offset + step AS there")
        .join(symbols.toDF("sequence", "here", "ours"), ["sequence", "here"])
        .join(
            symbols.toDF("other_sequence", "there", "theirs"),
            ["other_sequence", "there"],
        )
        .where("ours != theirs")
    )
    upper_bounds = pairs.select("sequence", "offset", "at_most")
    upper_bounds = upper_bounds.union(mismatches.select("sequence", "offset", "step"))
    irreducible_lcps = upper_bounds.groupBy("sequence", "offset").agg(
        F.min("at_most").alias("known")
    )
    running_window = rows_through_current(
        Window.partitionBy("sequence").orderBy("offset")
    )
    lcp = F.max(F.col("offset") + F.zeroifnull("known")).over(running_window) - F.col(
        "offset"
    )
    joined = suffixes.join(irreducible_lcps, ["sequence", "offset"], "left")
    return joined.select("position", "sequence", "offset", "symbol", lcp.alias("lcp"))
