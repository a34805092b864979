"""Connected components of an edge list, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.text import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest one: the larger neighbours, or the smaller ones."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = edges.join(least, "a")
    if large:
        return hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges(a, b)``; root is the smallest node it reaches.

    Alternates large-star and small-star steps, which keep the number of edges within that of the
    input and need a number of rounds that grows with the logarithm of the nodes. Self-loops and nulls
    are ignored, so a node with no other edge is absent. Each round is a written table, so a lost
    executor costs one round at most.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == before:
            break
        before = mark
        edges = saved(_star(_star(edges, True).distinct(), False).filter("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
