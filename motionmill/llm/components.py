"""Connected components by repeated contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionmill.workspace import stage

# Duplicate clusters are close to star graphs centred on their smallest id, so ordering by id
# contracts them immediately. Long chains contract slowly that way, so later steps use a random
# order, which shrinks any graph by a constant factor.
_ID_ORDERED_STEPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` that has an edge ``(a, b)`` to another id with its ``component``.

    A component is identified by its smallest id. Each step maps every node to the first of itself
    and its neighbours in that step's order. This uses partial aggregation, and the joins are
    between staged tables, whose skewed partitions Spark can split, so the edges of a high-degree
    node never all end up in one task.
    """
    edges, mappings = _stage_edges(edges), []
    while not mappings or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (id, target)"
        )
        order_by_id = len(mappings) < _ID_ORDERED_STEPS
        sort_key = (
            F.col("target")
            if order_by_id
            else F.xxhash64("target", F.lit(len(mappings)))
        )
        mapping = stage(
            neighbours.groupBy("id").agg(F.min_by("target", sort_key).alias("target")),
            "moves",
        )
        mappings.append(mapping)
        for endpoint in "ab":
            joined = edges.join(mapping.withColumnRenamed("id", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
        edges = _stage_edges(edges)

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        composed = mapping.join(labels.toDF("target", "final"), "target", "left")
        labels = composed.select("id", F.coalesce("final", "target").alias("target"))
    if len(mappings) <= _ID_ORDERED_STEPS:
        return labels.withColumnRenamed("target", "component")
    labels = stage(labels, "labels")
    min_ids = stage(
        labels.groupBy("target").agg(F.min("id").alias("component")), "smallest"
    )
    return labels.join(min_ids, "target").select("id", "component")


def _stage_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(normalized.distinct(), "edges")
