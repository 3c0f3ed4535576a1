"""Connected components of a graph of links, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # Nodes with many neighbours are hot only on this join's left side, which can be split.
    moved = both.join(least, "u")
    out = moved.where("v > u" if larger_only else "v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        out = out.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``; a component is named by its least node.

    Each round links larger neighbours to the least one around, then smaller
    ones, until every node hangs on its component's least node.  Rounds grow
    with the logarithm of the graph's size.  Self-links are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        seen = Observation()
        stars = _toward_least(_toward_least(edges, True), False)
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        edges = stars.observe(seen, F.count("*").alias("n"), mark.alias("mark")).checkpoint()
        now = (seen.get["n"], seen.get["mark"])
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
