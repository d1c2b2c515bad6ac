"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.tables import stored


def connected_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component``, the same number for all nodes that links connect.

    ``edges`` has a and b.  Every round lets each node follow its smallest
    neighbour and keeps one link between those followed, until no link is
    left.  With node numbers in no particular order, as hashes are, each round
    leaves a fraction of the nodes.  Nodes without a link are not returned.

    ``known`` has the components of earlier links; ``edges`` then needs the
    new links only, and the result covers both.
    """
    if known is not None:
        found = connected_components(
            edges.join(known.toDF("a", "to_a"), "a", "left").join(known.toDF("b", "to_b"), "b", "left")
            .select(F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b")))
        nodes = known.unionByName(found.select("node", F.col("node").alias("component"))).distinct()
        return stored(nodes.join(found.toDF("component", "to"), "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")), "components")
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        follows = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("node"), "to"),
                         "follows")
        left, right = follows.toDF("a", "to_a"), follows.toDF("b", "to_b")
        edges = stored(edges.join(left, "a").join(right, "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if found is None:
            found = follows.withColumnRenamed("to", "component")
        else:
            found = stored(found.join(follows.withColumnRenamed("node", "component"), "component", "left")
                           .select("node", F.coalesce("to", "component").alias("component")), "components")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
