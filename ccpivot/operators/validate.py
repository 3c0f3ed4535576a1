"""Checks of supplied clusterings and proposed matchings against their graph.

Each check returns the offending rows; the verifiers fold them into one row
per run or proposal with a status, checked in a fixed order where the first
failure wins.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.operators.graph import canonical_edges, edge_ends, graph_vertices
from ccpivot.operators.score import RunScoring, run_health

log = logging.getLogger(__name__)


def duplicate_vertices(clustering: DataFrame) -> DataFrame:
    """``(run, id, occurrences)`` for ids a run lists more than once, whatever their labels.

    A clustering without a ``run`` column is checked as run 1.
    """
    if "run" not in clustering.columns:
        clustering = clustering.withColumn("run", F.lit(1).cast("long"))
    return (
        clustering.groupBy("run", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def clustering_checks(edges: DataFrame, clustering: DataFrame, degrees: tuple[DataFrame, dict] | None = None) -> DataFrame:
    """Per run: ``status, duplicates, missing, extra`` without the score.

    status is 'malformed' (a null label), else 'duplicate_vertex', else
    'vertex_mismatch' (missing or extra ids), else 'ok'.  Missing vertices are
    counted as ``n - |listed ids that are graph vertices|``, so no per-run copy
    of the vertex set is built.
    """
    if degrees is None:
        V = graph_vertices(edges).withColumn("in_graph", F.lit(True))
        n = V.agg(F.count(F.lit(1)).cast("long")).scalar()
    else:
        V = degrees[0].select("id", F.lit(True).alias("in_graph"))
        n = F.lit(int(degrees[1]["n"])).cast("long")
    listed = clustering.select("run", "id").distinct().join(V, ["id"], "left")
    cover = listed.groupBy("run").agg(
        F.sum(F.when(F.col("in_graph"), 1).otherwise(0)).cast("long").alias("_hit"),
        F.sum(F.when(F.col("in_graph"), 0).otherwise(1)).cast("long").alias("extra"),
    )
    out = run_health(clustering).join(cover, ["run"])
    out = out.withColumn("missing", (n - F.col("_hit")).cast("long"))
    status = (
        F.when(F.col("null_clusters") > 0, "malformed")
        .when(F.col("duplicates") > 0, "duplicate_vertex")
        .when(F.col("missing") + F.col("extra") > 0, "vertex_mismatch")
        .otherwise("ok")
    )
    return out.select("run", status.alias("status"), "duplicates", "missing", "extra")


def verify_clusterings(edges: DataFrame, clustering: DataFrame, strict: bool = False) -> DataFrame:
    """``(run, status, duplicates, missing, extra, disagreements)``, one row per run.

    Lenient: runs with a vertex mismatch are still scored (with a warning
    status); strict: only 'ok' runs get a score.  Malformed and duplicate runs
    never do.  A clustering without a ``run`` column is checked as run 1.
    """
    if "run" not in clustering.columns:
        clustering = clustering.withColumn("run", F.lit(1).cast("long"))
    from ccpivot.operators.pivot import materialize
    from ccpivot.operators.score import graph_degrees

    degrees = graph_degrees(edges)
    checks = materialize(clustering_checks(edges, clustering, degrees))
    scored_status = ["ok"] if strict else ["ok", "vertex_mismatch"]
    # One row per run: the runs to score are a short list.
    scored = checks.where(F.col("status").isin(scored_status)).select("run", "status", "missing", "extra").collect()
    runs = [r.run for r in scored]
    for r in scored:
        if r.status == "vertex_mismatch":
            log.warning("clustering run %s lacks %d graph vertices and lists %d others; it is scored all the same",
                        r.run, r.missing, r.extra)
    if not runs:
        return checks.withColumn("disagreements", F.lit(None).cast("long"))
    scores = RunScoring(edges, clustering, runs=runs, degrees=degrees).run_scores().select("run", "disagreements")
    return checks.join(scores, ["run"], "left").select(
        "run", "status", "duplicates", "missing", "extra", "disagreements"
    )


def complete_runs(edges: DataFrame, clustering: DataFrame) -> list:
    """Runs that list every graph vertex once, no other id and no null label."""
    checks = clustering_checks(edges, clustering)
    return sorted(r.run for r in checks.where(F.col("status") == "ok").select("run").collect())


# ---------------------------------------------------------------- matchings


def matching_pairs(matching: DataFrame) -> DataFrame:
    """Proposal rows with the smaller end first: ``(proposal, src, dst)``."""
    return canonical_edges(matching, keys=["proposal"])


def duplicate_matched_edges(matching: DataFrame) -> DataFrame:
    """``(proposal, src, dst, occurrences)`` for pairs listed more than once, in either direction."""
    return (
        matching_pairs(matching)
        .groupBy("proposal", "src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def foreign_matched_edges(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """Distinct proposal pairs that equal no edge row in either direction.

    The join key is the pair itself, so hub vertices do not concentrate it.
    """
    graph_pairs = canonical_edges(edges).distinct()
    foreign = matching_pairs(matching).distinct().join(graph_pairs, ["src", "dst"], "left_anti")
    return foreign.select("proposal", "src", "dst")


def overmatched_vertices(matching: DataFrame) -> DataFrame:
    """``(proposal, id, degree)`` for vertices at two or more proposal row ends."""
    return (
        edge_ends(matching, ["proposal"])
        .groupBy("proposal", "id")
        .agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") >= 2)
    )


def verify_matchings(edges: DataFrame, matching: DataFrame) -> DataFrame:
    """``(proposal, status, duplicates, foreign_edges, overmatched, size)``, one row per proposal.

    status: 'duplicate_edge', else 'not_subset', else 'not_matching', else
    'ok'.  A valid matching need not be maximal; size is its row count.
    """
    per_pair = matching_pairs(matching).groupBy("proposal", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    base = per_pair.groupBy("proposal").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("duplicates"),
    )
    foreign = foreign_matched_edges(edges, matching).groupBy("proposal").agg(
        F.count(F.lit(1)).alias("foreign_edges")
    )
    over = overmatched_vertices(matching).groupBy("proposal").agg(F.count(F.lit(1)).alias("overmatched"))
    out = base.join(foreign, ["proposal"], "left").join(over, ["proposal"], "left")
    fe = F.coalesce("foreign_edges", F.lit(0)).cast("long")
    ov = F.coalesce("overmatched", F.lit(0)).cast("long")
    status = (
        F.when(F.col("duplicates") > 0, "duplicate_edge")
        .when(fe > 0, "not_subset")
        .when(ov > 0, "not_matching")
        .otherwise("ok")
    )
    return out.select(
        "proposal",
        status.alias("status"),
        "duplicates",
        fe.alias("foreign_edges"),
        ov.alias("overmatched"),
        F.when(status == "ok", F.col("rows")).cast("long").alias("size"),
    )
