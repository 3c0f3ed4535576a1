"""PIVOT clusterings kept right while the graph grows.

A vertex's place depends only on its neighbours of lower rank: it joins the
lowest of those pivots among them that the earliest round chose, and without one
it is a pivot itself, one round after the last of them was assigned.  New edges
can thus only change their higher ends, and from there on vertices next to a
changed one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.functions.hashing import rank_hash
from ccpivot.operators.pivot import broadcast_row_limit, materialize, materialize_observed, pivot_clustering

log = logging.getLogger(__name__)


def ranked_pairs(edges: DataFrame, seed: int) -> DataFrame:
    """``(low, high)``: every pair of different neighbours once, the end of lower rank first."""
    key = {c: F.struct(rank_hash(F.lit(seed), F.col(c)), F.col(c)) for c in ("src", "dst")}
    low_first = key["src"] < key["dst"]
    return edges.where("src != dst").select(
        F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("low"),
        F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("high")).distinct()


def fresh_places(edges: DataFrame, seed: int) -> DataFrame:
    """``(id, pivot, round)`` of every vertex, from a whole PIVOT run."""
    result = pivot_clustering(edges, seed)
    rounds = result.vertex_rounds()
    pivots = rounds.where("is_pivot").select("cluster", F.col("id").alias("pivot"))
    return rounds.join(pivots, "cluster").select("id", "pivot", "round")


def repair_places(pairs: DataFrame, places: DataFrame, added: DataFrame, seed: int) -> DataFrame:
    """``places`` ``(id, pivot, round)`` made right for a graph that has grown.

    ``pairs`` has all pairs of the graph as :func:`ranked_pairs` gives them, and
    ``added`` those that are new.  New vertices must be in ``places`` as their own
    pivots of round 1.  Each step works out the vertices anew whose lower
    neighbours changed.  The places of PIVOT's round k are final after 2k steps,
    so there are at most twice as many steps as rounds.
    """
    limit = broadcast_row_limit(pairs.sparkSession)

    def few(df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if rows <= limit else df

    count = F.count(F.lit(1)).alias("n")
    moved, n_moved = places.limit(0), 0
    stale, size = materialize_observed(added.select("high").distinct(), count)
    step = 0
    while size["n"]:
        step += 1

        def placed(df: DataFrame, end: str) -> DataFrame:
            """``df`` with the current ``pivot`` and ``round`` of its column ``end``."""
            now = few(moved.select(F.col("id").alias(end), F.struct("pivot", "round").alias("_now")), n_moved)
            then = places.select(F.col("id").alias(end), F.struct("pivot", "round").alias("_then"))
            return df.join(then, end).join(now, end, "left").select(*df.columns, F.coalesce("_now", "_then").alias("at")).select(
                *df.columns, "at.*")

        lower = placed(pairs.join(few(stale, size["n"]), "high", "left_semi"), "low")
        is_pivot = F.col("pivot") == F.col("low")
        best = F.min(F.when(is_pivot, F.struct("round", rank_hash(F.lit(seed), F.col("low")).alias("h"), "low")))
        anew = lower.groupBy("high").agg(best.alias("best"), F.max("round").alias("last")).select(
            "high", F.coalesce("best.low", "high").alias("new_pivot"),
            F.coalesce("best.round", F.col("last") + 1).alias("new_round"))
        changed = placed(anew, "high").where("pivot != new_pivot OR round != new_round").select(
            F.col("high").alias("id"), F.col("new_pivot").alias("pivot"), F.col("new_round").alias("round"))
        changed, found = materialize_observed(changed, count)
        log.info("repair step %d: %d vertices looked at, %d changed", step, size["n"], found["n"])
        if not found["n"]:
            break
        ids = few(changed.select("id"), found["n"])
        moved, total = materialize_observed(moved.join(ids, "id", "left_anti").unionByName(changed), count)
        n_moved = total["n"]
        stale, size = materialize_observed(
            pairs.join(ids.withColumnRenamed("id", "low"), "low", "left_semi").select("high").distinct(), count)
    return materialize(places.join(few(moved.select("id"), n_moved), "id", "left_anti").unionByName(moved))
