"""Connected components of a large, undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.storage import written


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """(node, parent): each node's smallest neighbour, where that is smaller than the node."""
    return (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
            .groupBy("node").agg(F.min("parent").alias("parent")))


def roots_of(parents: DataFrame) -> DataFrame:
    """(node, parent, depth) with each node's root as its parent, and the steps up to it.

    ``parents(node, parent)`` is a forest. Each pass halves its depth.
    """
    parents = parents.select("node", "parent", F.lit(1).alias("depth"))
    while True:
        parents = written(parents, "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"),
                               F.col("depth").alias("more"))
        if parents.join(above, "parent", "left_semi").isEmpty():
            return parents
        parents = parents.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``: the smallest node that it reaches.

    Each pass hangs every node below its smallest neighbour, then merges each tree into its root
    and keeps the edges between different trees. Hubs cost no more than other nodes: minima are
    combined before the shuffle, and joins read stored tables, so that skewed keys can be split.
    Nodes without an edge to another node are not listed.
    """
    edges = written(edges.filter("a != b").select("a", "b"), "edges")
    labels = None
    while not edges.isEmpty():
        roots = roots_of(_smallest_neighbours(edges)).drop("depth")
        if labels is None:
            labels = roots.select("node", F.col("parent").alias("component"))
        else:
            step = roots.select(F.col("node").alias("component"), F.col("parent").alias("root"))
            moved = (labels.join(step, "component", "left")
                     .select("node", F.coalesce("root", "component").alias("component")))
            # Roots of earlier passes get their first label now.
            labels = written(moved.unionByName(
                roots.withColumnRenamed("parent", "component")), "labels")
        for end in ("a", "b"):
            step = roots.select(F.col("node").alias(end), F.col("parent").alias("root"))
            edges = edges.join(step, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        edges = written(edges.filter("a != b").distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    itself = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(itself)
