"""Connected components of a graph of any size, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node that it can reach.

    Returns ``(node, label)``, one row per node. Each round hangs every node under its smallest
    neighbour, shortens those paths, and contracts the graph, so the number of rounds grows with
    the logarithm of the longest path. A hub's neighbours are only ever aggregated to their
    minimum. Edges with a null end are ignored; no edges give no rows.
    """
    pairs = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where("a is not null and b is not null")
    nodes = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")),
        "component-nodes",
    )
    pairs = materialize(pairs.where("a <> b").distinct(), "component-edges")
    while not pairs.isEmpty():
        parents = materialize(pairs.groupBy("a").agg(F.min("b").alias("parent")), "component-parents")
        while True:
            above = parents.select(F.col("a").alias("parent"), F.col("parent").alias("higher"))
            jumped = materialize(
                parents.join(above, "parent", "left").select(
                    "a", F.coalesce("higher", "parent").alias("parent"), F.col("higher").isNotNull().alias("moved")
                ),
                "component-parents",
            )
            parents = jumped.select("a", "parent")
            if jumped.where("moved").isEmpty():
                break
        renamed = parents.select(F.col("a").alias("label"), F.col("parent"))
        nodes = materialize(
            nodes.join(renamed, "label", "left").select("node", F.coalesce("parent", "label").alias("label")),
            "component-nodes",
        )
        up_a = parents.select("a", F.col("parent").alias("root_a"))
        up_b = parents.select(F.col("a").alias("b"), F.col("parent").alias("root_b"))
        ends = pairs.join(up_a, "a").join(up_b, "b", "left").select("root_a", F.coalesce("root_b", "b").alias("root_b"))
        pairs = materialize(
            ends.where("root_a <> root_b")
            .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b"))
            .distinct(),
            "component-edges",
        )
    return nodes
