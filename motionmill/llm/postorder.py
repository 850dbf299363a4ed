"""Binary Merkle trees stored as a log of their nodes in postorder.

Each internal node is the SHA-256 of its children's hex digests; the last node of a level may have
one child. Nodes become complete in postorder as leaves are appended, so building needs only a
stack. No pointers are needed either: the subtrees before leaf ``m`` are perfect, one per set bit of
``m``, and hold ``2m - popcount(m)`` nodes. A node's position is its last leaf's plus its level.

Many trees share one log. A ``tree`` has ``size`` leaves; ``place`` is a node's index in its level.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.session import get_shuffle_partitions
from motionmill.workspace import stage, write_table

_NODE_COLUMNS = ("tree", "size", "level", "place", "position", "digest")
_LOG_SCHEMA = (
    "tree long, size long, level long, place long, position long, digest binary"
)
_PATH_TYPE = "array<struct<sibling: string, on_left: boolean>>"
# Paths are assembled from segments of this many levels, so no node is looked up more than 16 times.
_SEGMENT_LEVELS = 4


def postorder_position(level_sql: str, index_sql: str) -> Column:
    """Return a node's position in its tree's log. Takes SQL expressions; needs a ``size`` column."""
    last_leaf = f"(least(shiftleft(({index_sql}) + 1, {level_sql}), size) - 1)"
    return F.expr(f"2 * {last_leaf} - bit_count({last_leaf}) + {level_sql}")


def tree_height(size: int) -> int:
    """Return the number of levels above the leaves in a tree with ``size`` leaves."""
    return max(size - 1, 0).bit_length()


def write_log(
    leaves: DataFrame, path: str, height: int, levels_per_pass: int
) -> DataFrame:
    """Build and write all nodes over ``leaves`` (``tree, size, place, digest``) up to ``height``.

    Each pass partitions its input into aligned ranges of ``2 ** levels_per_pass`` nodes, each of
    which forms an independent subtree. The next pass builds on the roots of those subtrees.
    """
    leaf_columns = {
        "level": F.lit(0),
        "position": postorder_position("0", "place"),
        "digest": F.unhex("digest"),
    }
    nodes = leaves.withColumns(leaf_columns).select(*_NODE_COLUMNS)
    for base_level in range(0, max(height, 1), levels_per_pass):
        top = base_level + levels_per_pass
        subtree_id = F.shiftright("place", levels_per_pass)
        partitioned = nodes.repartition(
            get_shuffle_partitions(nodes), "tree", subtree_id
        )
        new_nodes = partitioned.sortWithinPartitions("tree", "place").mapInArrow(
            partial(_build_nodes, top), _LOG_SCHEMA
        )
        nodes = write_table(new_nodes, f"{path}/from-level-{base_level}").where(
            F.col("level") == top
        )
    return read_log(leaves.sparkSession, path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes written by :func:`write_log`."""
    return spark.read.schema(_LOG_SCHEMA).parquet(path, recursiveFileLookup=True)


def get_roots(log: DataFrame) -> DataFrame:
    """Return the ``tree`` and hex ``digest`` of each tree's root."""
    roots = log.where("shiftright(size - 1, level) = 0")
    return roots.selectExpr("tree", "lower(hex(digest)) AS digest")


def with_audit_paths(
    df: DataFrame, log: DataFrame, height: int, level: int = 0
) -> DataFrame:
    """Add the audit ``path`` from each materialized row's node (``tree, size, place``) to its root.

    A path has one step per level: the hex ``sibling`` digest (empty if there is none) and its side.
    Rows share the upper parts of their paths, so those are looked up once per ancestor.
    """
    empty_path = F.array().cast(_PATH_TYPE)
    if level >= height:
        return df.withColumn("path", empty_path)
    nodes = df.select("tree", "size", "place").distinct()
    lower_paths = df.join(_path_segments(nodes, log, level), ["tree", "place"], "left")
    lower_paths = lower_paths.withColumn("path", F.coalesce("path", empty_path))
    if level + _SEGMENT_LEVELS >= height:
        return lower_paths
    ancestor_index = F.shiftright("place", _SEGMENT_LEVELS)
    ancestors = stage(
        df.select("tree", "size", ancestor_index.alias("place")).distinct(), "ancestors"
    )
    upper_paths = with_audit_paths(ancestors, log, height, level + _SEGMENT_LEVELS)
    upper_paths = upper_paths.selectExpr("tree", "place AS _above", "path AS _far")
    joined = lower_paths.withColumn("_above", ancestor_index).join(
        upper_paths, ["tree", "_above"], "left"
    )
    full_path = F.concat("path", F.coalesce("_far", empty_path))
    return joined.withColumn("path", full_path).drop("_above", "_far")


def compute_root(digest: Column | str, path: Column | str) -> Column:
    """Compute the root digest from a hex ``digest`` and its audit ``path``."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        pair = F.when(step.on_left, F.concat(step.sibling, node))
        return F.sha2(pair.otherwise(F.concat(node, step.sibling)), 256)

    return F.aggregate(path, digest, hash_with_sibling)


def _path_segments(nodes: DataFrame, log: DataFrame, base_level: int) -> DataFrame:
    """Return the first audit path segment for each of the ``nodes`` at ``base_level``."""
    top = base_level + _SEGMENT_LEVELS - 1
    sibling_sql = f"shiftright(place, level - {base_level}) ^ 1"
    steps = nodes.withColumn(
        "level", F.explode(F.sequence(F.lit(base_level), F.lit(top)))
    )
    has_sibling = F.expr(f"shiftleft({sibling_sql}, level) < size")
    sibling_positions = steps.where("shiftright(size - 1, level) > 0").withColumn(
        "position", F.when(has_sibling, postorder_position("level", sibling_sql))
    )
    digests = log.where(F.col("level").between(base_level, top)).select(
        "tree", "position", "digest"
    )
    step = F.struct("level", "digest", F.expr(f"({sibling_sql}) % 2 = 0 AS on_left"))
    steps_by_node = sibling_positions.join(
        digests, ["tree", "position"], "left"
    ).groupBy("tree", "place")
    hex_path_sql = "transform(steps, step -> (lower(hex(coalesce(step.digest, X''))), step.on_left))"
    return steps_by_node.agg(F.sort_array(F.collect_list(step)).alias("steps")).select(
        "tree", "place", F.expr(hex_path_sql).cast(_PATH_TYPE).alias("path")
    )


def _build_nodes(
    top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Consume sorted nodes, and emit each leaf and each completed ancestor up to level ``top``."""
    stack = []
    for batch in batches:
        log = []
        for node in zip(*batch.to_pydict().values(), strict=True):
            tree, size, level, index, position, digest = node
            if level == 0:
                log.append(node)
            while level < min(top, tree_height(size)):
                if index % 2:
                    digest = stack.pop() + digest
                elif index < (size - 1) >> level:
                    stack.append(digest)
                    break
                digest = hashlib.sha256(digest.hex().encode()).digest()
                level = level + 1
                index = index // 2
                position = position + 1
                log.append((tree, size, level, index, position, digest))
        if log:
            yield pa.record_batch(list(zip(*log, strict=True)), names=_NODE_COLUMNS)
