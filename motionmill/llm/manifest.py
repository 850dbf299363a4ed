"""Merkle manifests: one root digest for a whole dataset, and an inclusion proof for each row.

The rows of each group, such as a language, form the leaves of a Merkle tree, ordered by id. The
roots of these trees (*subroots*) are the leaves of a top-level tree. Given the top-level root, a
row can be verified from a few dozen digests, and two versions of a dataset differ in exactly the
groups whose subroots differ.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.llm import postorder
from motionmill.llm.numbering import with_row_numbers
from motionmill.operators.lookup import Lookup
from motionmill.schema import require_columns
from motionmill.workspace import short_lived, stage, write_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is null if the dataset is empty.

    ``leaves`` has ``doc_id, leaf, tree, size, place`` per row, and ``groups`` has ``group, tree,
    size, subroot``. ``log`` holds the nodes of the per-group trees, and ``top_log`` those of the
    top-level tree.
    """

    root: str | None
    fields: Sequence[str]
    n_groups: int
    largest_group: int
    leaves: DataFrame
    groups: DataFrame
    log: DataFrame
    top_log: DataFrame


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<bytes>:<text>``, or ``-`` if it is null."""
    texts = (F.col(f"`{name}`").cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text), F.lit(":"), text) for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    builder_levels: int = 10,
) -> Manifest:
    """Write the manifest of ``documents`` to the new directory ``path``. No text is shuffled.

    Every row becomes a leaf, including duplicates. Null ids and the null group sort first, and rows
    with the same id are ordered by digest. Only the columns in ``fields`` are hashed.
    ``builder_levels`` controls the amount of work per task and does not affect the result.
    """
    require_columns(documents, ["doc_id", group, *fields], "documents")
    if not 0 < builder_levels < 63:
        raise ValueError("builder_levels must be between 1 and 62")
    spark = documents.sparkSession
    key = F.struct(F.col(f"`{group}`").alias("value")).alias("key")
    with short_lived(spark):
        rows = stage(
            documents.select(key, "doc_id", leaf_digest(fields).alias("leaf")),
            "digests",
        )
        rows, _ = with_row_numbers(
            rows, [F.col("key.value"), F.col("doc_id"), F.col("leaf")], "number"
        )
        group_ranges = rows.groupBy("key").agg(
            F.min("number").alias("first"), F.count("*").alias("size")
        )
        group_ranges, n_groups = with_row_numbers(
            group_ranges, [F.col("first")], "tree"
        )
        group_ranges = stage(
            group_ranges.withColumn("name", F.to_json("key")), "groups"
        )
        max_group_size = group_ranges.selectExpr("coalesce(max(size), 0)").first()[0]

        joined = Lookup(group_ranges.drop("key"), ["name"]).join(
            rows.withColumn("name", F.to_json("key"))
        )
        leaves = joined.selectExpr(
            "doc_id", "leaf", "tree", "size", "number - first AS place"
        )
        leaves = write_table(leaves, f"{path}/leaves").withColumnRenamed(
            "leaf", "digest"
        )
        height = postorder.tree_height(max_group_size)
        log = postorder.write_log(leaves, f"{path}/log", height, builder_levels)

        groups = group_ranges.join(postorder.get_roots(log), "tree")
        groups = groups.selectExpr(
            "key.value AS `group`", "tree", "size", "digest AS subroot"
        )
        top_leaves = _groups_to_top_leaves(
            write_table(groups, f"{path}/groups"), n_groups
        )
        height = postorder.tree_height(n_groups)
        top_log = postorder.write_log(
            top_leaves, f"{path}/top-log", height, builder_levels
        )
        # Write the summary last, so that a readable manifest is always complete.
        postorder.get_roots(top_log).select(
            F.max("digest").alias("root"),
            F.lit(list(fields)).alias("fields"),
            F.lit(n_groups).alias("n_groups"),
            F.lit(max_group_size).alias("largest_group"),
        ).write.parquet(f"{path}/summary")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :func:`write_manifest`."""
    return Manifest(
        **spark.read.parquet(f"{path}/summary").first().asDict(),
        leaves=spark.read.parquet(f"{path}/leaves"),
        groups=spark.read.parquet(f"{path}/groups"),
        log=postorder.read_log(spark, f"{path}/log"),
        top_log=postorder.read_log(spark, f"{path}/top-log"),
    )


def with_merkle_proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to any subset of the manifest's ``leaves``.

    A proof lists the siblings from the leaf up to the root; see :func:`.postorder.compute_root`.
    """
    top_leaves = _groups_to_top_leaves(manifest.groups, manifest.n_groups)
    top_leaves = postorder.with_audit_paths(
        top_leaves, manifest.top_log, postorder.tree_height(manifest.n_groups)
    )
    top_leaves = stage(
        top_leaves.selectExpr("place AS tree", "digest AS subroot", "path AS upper"),
        "tops",
    )
    leaf_paths = postorder.with_audit_paths(
        leaves, manifest.log, postorder.tree_height(manifest.largest_group)
    )
    proof_columns = {
        "root": F.lit(manifest.root).cast("string"),
        "proof": F.concat("path", "upper"),
    }
    return (
        Lookup(top_leaves, ["tree"])
        .join(leaf_paths, "left")
        .withColumns(proof_columns)
        .drop("path", "upper")
    )


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Recompute the root from each row's digest and proof, and compare it with the manifest's root.

    Returns ``doc_id``, the manifest's ``leaf, subroot, root, proof``, and the row's ``folded_root``
    and ``verified``. A row is matched to the first leaf with the same digest, falling back to the
    first with the same id. An unmatched row has no proof and fails verification.
    """
    require_columns(documents, ["doc_id", *manifest.fields], "documents")
    rows = stage(
        documents.select("doc_id", leaf_digest(manifest.fields).alias("leaf")), "shown"
    )
    first_leaf = F.min(F.struct("tree", "place", "size", "leaf"))
    for join_key in ("leaf", "doc_id"):
        entries = stage(
            manifest.leaves.groupBy(join_key).agg(first_leaf.alias(f"by_{join_key}")),
            "entries",
        )
        rows = rows.join(entries, join_key, "left")
    rows = rows.selectExpr(
        "doc_id", "leaf AS shown", "coalesce(by_leaf, by_doc_id) AS entry"
    )
    with_proofs = with_merkle_proofs(
        manifest, stage(rows.select("doc_id", "shown", "entry.*"), "matched")
    )
    computed_root = postorder.compute_root("shown", "proof").alias("folded_root")
    result = with_proofs.select(
        "doc_id", "leaf", "subroot", "root", "proof", computed_root
    )
    return result.withColumn("verified", F.expr("coalesce(folded_root = root, false)"))


def _groups_to_top_leaves(groups: DataFrame, n_groups: int) -> DataFrame:
    return groups.selectExpr(
        "0L tree", f"{n_groups}L size", "tree AS place", "subroot AS digest"
    )
