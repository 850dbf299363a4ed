"""Compute pairwise similarity within groups, in tiles of bounded size.

A member is a row of ``group, id, copies, payload``. Pairs are only materialized as cells of a
tile's similarity matrix; each tile emits at most one row per member. A group that spans more than
one block is oversized (``crowded``). Its members that are close to a single pivot form its ``core``
and are not compared with each other, so a large group of near-duplicates takes linear time.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.operators.lookup import Lookup
from motionmill.session import get_shuffle_partitions
from motionmill.workspace import stage

SimilarityFn = Callable[[Sequence[bytes]], np.ndarray]

_BLOCK_BYTES = 8 << 20
_TILES_PER_BATCH = 1024


def with_group_size(
    members: DataFrame, block_rows: int, payload_bytes: Column
) -> DataFrame:
    """Drop singleton groups and add ``load``, ``crowded`` and the ``pivot`` id.

    ``load`` is the fraction of a block that a member occupies. ``members`` should be materialized.
    """
    block_fraction = F.greatest(F.lit(1 / block_rows), payload_bytes / _BLOCK_BYTES)
    members = members.withColumn("load", block_fraction)
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        (F.sum("load") > 1).alias("crowded"),
        F.min("id").alias("pivot"),
    )
    return members.join(
        stage(group_stats.where("size > 1").drop("size"), "groups"), "group"
    )


def with_core_flag(
    oversized_groups: DataFrame, similarity: SimilarityFn, closeness: float
) -> DataFrame:
    """Add ``core``: whether the member's similarity to its pivot is at least ``closeness``."""

    @F.arrow_udf("boolean")
    def is_close_to_pivot(payloads: pa.Array, pivot_payloads: pa.Array) -> pa.Array:
        pairs = zip(payloads.to_pylist(), pivot_payloads.to_pylist(), strict=True)
        return pa.array(
            [similarity(pair)[0, 1] >= closeness for pair in pairs], pa.bool_()
        )

    pivots = oversized_groups.where("id = pivot").select(
        "group", F.col("payload").alias("centre")
    )
    joined = Lookup(stage(pivots, "pivots"), ["group"]).join(oversized_groups)
    return stage(
        joined.withColumn("core", is_close_to_pivot("payload", "centre")).drop(
            "centre"
        ),
        "cores",
    )


def link_similar_members(
    small_groups: DataFrame,
    oversized_groups: DataFrame | None,
    similarity: SimilarityFn,
    threshold: float,
) -> DataFrame:
    """Link the members of each group whose similarity is at least ``threshold``.

    Returns ``id, root, links``, with multiple rows per member of an oversized group. The edges from
    ``id`` to ``root`` have the same connected components as the links. A member's ``links`` sum to
    the number of copies it is linked to, counting all members of a core as linked to each other.
    """
    columns = ["group", "id", "copies", "payload"]
    tiles = small_groups.select(
        *columns, *(F.lit(0).alias(name) for name in ("block", "partner"))
    )
    if oversized_groups is not None:
        oversized_groups = _assign_blocks(oversized_groups)
        last_block = (
            F.col("rim_blocks")
            + F.when(~F.col("core"), F.col("core_blocks")).otherwise(0)
            - 1
        )
        partner_block = F.explode(F.sequence(F.lit(0), last_block)).alias("partner")
        tiles = tiles.union(
            oversized_groups.where("rim_blocks > 0").select(
                *columns, "block", partner_block
            )
        )
    tile_id = F.expr(
        "shiftleft(bigint(least(block, partner)), 32) + greatest(block, partner)"
    )
    edges = (
        tiles.select("group", tile_id.alias("tile"), "id", "block", "copies", "payload")
        .repartition(get_shuffle_partitions(tiles), "group", "tile")
        .sortWithinPartitions("group", "tile", "id")
        .mapInArrow(
            partial(_link_tiles, similarity, threshold),
            "id long, root long, links long",
        )
    )
    if oversized_groups is None:
        return edges
    return edges.union(
        oversized_groups.where("core").selectExpr("id", "pivot", "core_copies - copies")
    )


def _assign_blocks(oversized_groups: DataFrame) -> DataFrame:
    """Hash each group's non-core (rim) members to its first blocks and core members to the rest."""
    block_counts = oversized_groups.groupBy("group").agg(
        F.expr("ceil(sum(if(core, 0, load)))").alias("rim_blocks"),
        F.expr("ceil(sum(if(core, load, 0)))").alias("core_blocks"),
        F.expr("sum(if(core, copies, 0))").alias("core_copies"),
    )
    block_expr = "if(core, rim_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), rim_blocks))"
    joined = Lookup(stage(block_counts, "blocks"), ["group"]).join(oversized_groups)
    return joined.withColumn("block", F.expr(block_expr))


def _link_tiles(
    similarity: SimilarityFn, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    results = []
    for (_, tile_id), members in groupby(rows, itemgetter(0, 1)):
        _, _, ids, blocks, copies, payloads = zip(*members, strict=True)
        ids = np.array(ids)
        sides = ids if tile_id >> 32 == tile_id & 0xFFFFFFFF else np.array(blocks)
        adjacency = (similarity(payloads) >= threshold) & (sides[:, None] != sides)
        link_counts = adjacency @ np.array(copies)
        results.append(
            np.stack([ids, ids[_find_component_roots(adjacency)], link_counts])[
                :, link_counts > 0
            ]
        )
        if len(results) == _TILES_PER_BATCH:
            yield pa.record_batch(
                list(np.hstack(results).copy("C")), names=["id", "root", "links"]
            )
            results = []
    if results:
        yield pa.record_batch(
            list(np.hstack(results).copy("C")), names=["id", "root", "links"]
        )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
