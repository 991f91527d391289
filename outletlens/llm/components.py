"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest connected node (``component``) of every ``node`` in ``edges`` (``a``, ``b``).

    In each round every node moves to its smallest neighbour's smallest neighbour, and edges
    between nodes that have met disappear, so the graph shrinks by more than half.  Only
    minima are gathered per node, whatever its degree.  Edges with a null end are ignored.
    """
    edges = stored(edges.select("a", "b").dropna().where("a != b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        jump = stored(step.join(step.select(F.col("a").alias("to"), F.col("to").alias("beyond")), "to")
                      .select(F.col("a").alias("from"), "beyond"))
        moved = (edges.join(jump, F.col("a") == F.col("from")).select(F.col("beyond").alias("a"), "b")
                 .join(jump, F.col("b") == F.col("from")).select("a", F.col("beyond").alias("b")))
        edges = stored(moved.where("a != b").distinct())
        labels = labels.join(jump, F.col("component") == F.col("from"), "left").select(
            "node", F.coalesce("beyond", "component").alias("component"))
    return stored(labels)
