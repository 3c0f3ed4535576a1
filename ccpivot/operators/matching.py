"""Matchings of a graph: greedy completion, and short augmenting paths.

Both work in rounds that settle every choice no other can spoil, instead of
going through the edges one by one.  An edge that comes first among the live
edges at both of its ends is what the one-by-one order would take, so the result
is the same whatever the partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.operators.graph import graph_vertices, simple_graph
from ccpivot.operators.pivot import broadcast_row_limit, materialize, materialize_observed, number_by_hash
from ccpivot.operators.validate import matching_pairs, verify_matchings

log = logging.getLogger(__name__)


def _first_edges(live: DataFrame) -> DataFrame:
    """``(proposal, src, dst)`` of all edges that a greedy pass over ``live`` takes.

    ``live`` is ``(proposal, n, src, dst)`` with ``src < dst``; the pass goes by
    ascending ``n`` and takes an edge when neither end is taken yet.  Each round
    takes the edges that are first at both ends, and drops their neighbours.
    """
    limit = broadcast_row_limit(live.sparkSession)
    live, size = materialize_observed(live, F.count(F.lit(1)).alias("n"))
    taken = []
    while size["n"]:
        ends = live.select("proposal", "n", F.explode(F.array("src", "dst")).alias("id"))
        first = ends.groupBy("proposal", "id").agg(F.min("n").alias("n"))
        # An edge that is first at both ends is named twice.
        both = first.groupBy("proposal", "n").agg(
            F.count(F.lit(1)).alias("named"), F.min("id").alias("src"), F.max("id").alias("dst")).where("named = 2")
        won, count = materialize_observed(both.select("proposal", "src", "dst"), F.count(F.lit(1)).alias("n"))
        taken.append(won)
        gone = won.select("proposal", F.explode(F.array("src", "dst")).alias("id"))
        if 2 * count["n"] <= limit:
            gone = F.broadcast(gone)
        for end in ("src", "dst"):
            live = live.join(gone.withColumnRenamed("id", end), ["proposal", end], "left_anti")
        live, size = materialize_observed(live, F.count(F.lit(1)).alias("n"))
        log.info("matching round %d: %d edges taken, %d live", len(taken), count["n"], size["n"])
    out = live.select("proposal", "src", "dst")
    for won in taken:
        out = out.unionByName(won)
    return out


def complete_matchings(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Extend every valid proposal of ``matching`` to a maximal matching.

    Returns ``(proposal, src, dst, added)`` with ``src < dst``: a proposal's own
    pairs, and those added.  Pairs are tried by ascending MD5 of ``src,dst``,
    ties by ids, and added when both ends are free.  Proposals that
    :func:`verify_matchings` doesn't call ``ok`` give no rows.  All proposals
    advance in the same rounds, and only pairs free in some proposal enter them.
    """
    checks = materialize(verify_matchings(edges, matching).where("status = 'ok'").select("proposal"))
    own = materialize(matching_pairs(matching).join(checks, "proposal", "left_semi"))
    proposals = checks.agg(F.collect_list("proposal")).scalar()
    used = materialize(own.select("proposal", F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(
        F.collect_list("proposal").alias("used")))
    pairs = simple_graph(edges)
    for end in ("src", "dst"):
        pairs = pairs.join(used.select(F.col("id").alias(end), F.col("used").alias(f"_{end}")), end, "left")
    none = F.array().cast(used.schema["used"].dataType)
    free = F.array_except(proposals, F.concat(F.coalesce("_src", none), F.coalesce("_dst", none)))
    open_ = materialize(pairs.select("src", "dst", free.alias("free")).where(F.size("free") > 0))
    numbered = number_by_hash(open_, F.md5(F.concat_ws(",", "src", "dst")), ["src", "dst"], "n")
    added = _first_edges(numbered.select(F.explode("free").alias("proposal"), "n", "src", "dst"))
    return own.select("proposal", "src", "dst", F.lit(False).alias("added")).unionByName(
        added.select("proposal", "src", "dst", F.lit(True).alias("added")))


def large_matching(edges: DataFrame) -> DataFrame:
    """``(id, mate)`` for every vertex: a matching with at least two thirds of the most pairs possible.

    A greedy matching is improved along paths of three edges: when ``u - v`` and
    ``w - x`` are edges, ``v`` and ``w`` matched and ``u`` and ``x`` free, the
    two outer edges replace the inner one.  Each matched pair proposes one such
    path a round, and a path is used when it comes first at both free ends.  The
    search ends when no path is left.
    """
    graph = materialize(simple_graph(edges))
    numbered = number_by_hash(graph, F.md5(F.concat_ws(",", "src", "dst")), ["src", "dst"], "n")
    pairs = materialize(_first_edges(numbered.select(F.lit(0).alias("proposal"), "n", "src", "dst")).select("src", "dst"))
    both = graph.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("near")),
                                          F.struct(F.col("dst").alias("id"), F.col("src").alias("near")))).alias("e")).select("e.*")
    # Only edges between a matched and a free vertex can begin a path, and free vertices only get fewer.
    matched = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    outer = both.join(matched, "id", "left_semi").join(matched.withColumnRenamed("id", "near"), "near", "left_anti")
    outer, size = materialize_observed(outer, F.count(F.lit(1)).alias("n"))
    turn = 0
    while size["n"]:
        turn += 1
        # Two candidates a vertex are enough to find different ones for both ends of a pair.
        key = F.struct(F.xxhash64("near", "id", F.lit(turn)).alias("h"), "near")
        reach = outer.groupBy("id").agg(F.min(key).alias("low"), F.max(key).alias("high"))
        at = [reach.select(F.col("id").alias(end), F.col("low.near").alias(f"{end}_low"), F.col("high.near").alias(f"{end}_high"))
              for end in ("src", "dst")]
        paths = pairs.join(at[0], "src").join(at[1], "dst")
        same = F.col("src_low") == F.col("dst_low")
        from_src = F.when(same & (F.col("dst_high") == F.col("dst_low")), F.col("src_high")).otherwise(F.col("src_low"))
        from_dst = F.when(same, F.col("dst_high")).otherwise(F.col("dst_low"))
        paths = paths.select("src", "dst", from_src.alias("u"), from_dst.alias("x")).where("u != x")
        rank = F.struct(F.xxhash64("src", "dst", F.lit(turn)).alias("h"), "src", "dst")
        paths = materialize(paths.withColumn("rank", rank))
        first = paths.select("rank", F.explode(F.array("u", "x")).alias("id")).groupBy("id").agg(F.min("rank").alias("rank"))
        won = first.groupBy("rank").agg(F.count(F.lit(1)).alias("named")).where("named = 2").select("rank")
        used, count = materialize_observed(paths.join(won, "rank", "left_semi").drop("rank"), F.count(F.lit(1)).alias("n"))
        log.info("augmenting round %d: %d paths", turn, count["n"])
        if not count["n"]:
            break
        longer = used.select(F.explode(F.array(
            F.struct(F.least("u", "src").alias("src"), F.greatest("u", "src").alias("dst")),
            F.struct(F.least("x", "dst").alias("src"), F.greatest("x", "dst").alias("dst")))).alias("p")).select("p.*")
        pairs = materialize(pairs.join(used, ["src", "dst"], "left_anti").unionByName(longer))
        gone = used.select(F.explode(F.array("u", "x")).alias("near"))
        # The new matched vertices had no free neighbour, or the matching could have grown by one edge.
        outer, size = materialize_observed(outer.join(gone, "near", "left_anti"), F.count(F.lit(1)).alias("n"))
    mates = pairs.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("mate")),
                                           F.struct(F.col("dst").alias("id"), F.col("src").alias("mate")))).alias("m")).select("m.*")
    return graph_vertices(edges).join(mates, "id", "left").select("id", "mate")
