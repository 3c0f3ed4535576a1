"""Scoring clusterings by disagreements.

A listed pair is similar and every unlisted pair dissimilar.  A disagreement
is an edge row between two clusters or a missing pair inside one.  Negative
pairs are never materialised: the within-cluster pairs are counted from
cluster sizes, so the work is linear in vertices plus edge rows.

Edge rows are counted as given.  A self-loop or repeated row inside a cluster
takes one off the score and a repeated cut row adds one, so the score of a
dirty graph can be negative.  ``simple_graph`` gives the true objective.

Supplied clusterings hold many runs in one table ``(run, id, cluster)``.  The
lenient score follows the per-vertex formula
``cost = (cluster_size - 1 - intra) + (degree - intra)`` over every graph
vertex and listed id, where an unlisted vertex has cluster 0 and size 0, and
the run's score is the sum of costs divided by 2, truncated toward zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.operators.graph import graph_vertices, vertex_degrees
from ccpivot.operators.skew import skew_join


def cluster_sizes(clustering: DataFrame, keys: Sequence[str] = ("run",)) -> DataFrame:
    """``(keys..., cluster, size)``: rows per non-null label; a vertex listed twice counts twice."""
    return (
        clustering.where(F.col("cluster").isNotNull())
        .groupBy(*keys, "cluster")
        .agg(F.count(F.lit(1)).alias("size"))
    )


def size_histogram(sizes: DataFrame, keys: Sequence[str] = ("run",)) -> DataFrame:
    """``(keys..., size, clusters)``: how many clusters have each size."""
    return sizes.groupBy(*keys, "size").agg(F.count(F.lit(1)).alias("clusters"))


def run_health(clustering: DataFrame) -> DataFrame:
    """Per run: ``rows``, ``null_clusters`` and ``duplicates`` (ids listed more than once)."""
    per_id = clustering.groupBy("run", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count("cluster").alias("labelled")
    )
    return per_id.groupBy("run").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("n") - F.col("labelled")).cast("long").alias("null_clusters"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("duplicates"),
    )


def covered_runs(clustering: DataFrame) -> DataFrame:
    """Runs that list each id once and have no null cluster: ``(run)``."""
    h = run_health(clustering)
    return h.where((F.col("null_clusters") == 0) & (F.col("duplicates") == 0)).select("run")


def _run_list(runs: DataFrame) -> list:
    return sorted(r[0] for r in runs.distinct().collect())


def _per_run_vertices(vertices: DataFrame, runs: list) -> DataFrame:
    """Every graph vertex once per run, by replicating over the run list."""
    return vertices.select(F.explode(F.lit(runs).cast("array<long>")).alias("run"), "id")


def coverage_diff(edges: DataFrame, clustering: DataFrame) -> DataFrame:
    """``(run, id, problem)``: 'missing' graph vertices and 'extra' listed ids, per run.

    A clustering without a ``run`` column is checked as run 1.
    """
    if "run" not in clustering.columns:
        clustering = clustering.withColumn("run", F.lit(1).cast("long"))
    V = graph_vertices(edges)
    listed = clustering.select("run", "id").distinct()
    runs = _run_list(clustering.select("run"))
    if not runs:
        return listed.select("run", "id", F.lit("missing").alias("problem")).limit(0)
    missing = _per_run_vertices(V, runs).join(listed, ["run", "id"], "left_anti")
    extra = listed.join(V, ["id"], "left_anti")
    return missing.select("run", "id", F.lit("missing").alias("problem")).unionByName(
        extra.select("run", "id", F.lit("extra").alias("problem"))
    )


def graph_degrees(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpointed ``(id, degree)`` with its vertex count, degree sum and largest degree."""
    from ccpivot.operators.pivot import materialize_observed

    return materialize_observed(
        vertex_degrees(edges),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("degree"), F.lit(0)).alias("ends"),
        F.coalesce(F.max("degree"), F.lit(0)).alias("top"),
    )


class RunScoring:
    """Shared frames for the lenient score of the covered runs of a clustering table.

    ``universe``: ``(run, id, cluster, listed, degree)`` for every graph vertex
    and listed id of each covered run, cluster 0 for an unlisted vertex.
    ``labeled``: ``(run, src, dst, c_src, c_dst)`` for every edge row and run.

    The vertex degrees and the universe are checkpointed once, with their row
    counts observed on the way.  The edge rows join one row per vertex that
    holds its clusters of all runs, so their number does not grow with the runs
    until each task compares the clusters.  These joins broadcast the vertices
    when the universe is under the broadcast limit, and otherwise shuffle, with
    hub vertices (at most ``max_heavy`` clusters of theirs) joined map-side.
    """

    def __init__(self, edges: DataFrame, clustering: DataFrame, runs=None, hubs: DataFrame | None = None,
                 max_heavy: int | None = None, min_heavy_rows: int | None = None,
                 degrees: tuple[DataFrame, dict] | None = None):
        from ccpivot.operators.pivot import broadcast_row_limit, materialize, materialize_observed
        from ccpivot.operators.skew import DEFAULT_MAX_HEAVY, DEFAULT_MIN_HEAVY_ROWS

        max_heavy = max_heavy or DEFAULT_MAX_HEAVY
        min_heavy_rows = min_heavy_rows or DEFAULT_MIN_HEAVY_ROWS

        spark = edges.sparkSession
        self.edges = edges
        if runs is None:
            runs = covered_runs(clustering)
        self.runs = sorted(runs) if isinstance(runs, (list, tuple, set)) else _run_list(runs)
        run_lits = [F.lit(r) for r in self.runs]
        listed = clustering.where(F.col("run").isin(self.runs)).select("run", "id", "cluster")
        degrees, dstats = degrees or graph_degrees(edges)
        self.edge_rows = int(dstats["ends"]) // 2
        if hubs is None:
            most = max(1, max_heavy // max(1, len(self.runs)))
            threshold = max(min_heavy_rows, -(-int(dstats["ends"]) // most))
            hubs = materialize(degrees.where(F.col("degree") >= threshold).select("id")) if dstats["top"] >= threshold else None
        self.hubs = hubs
        graph = degrees.select(F.explode(F.array(*run_lits)).alias("run"), "id") if self.runs else listed.select("run", "id").limit(0)
        u = graph.join(listed, ["run", "id"], "full_outer").join(degrees, ["id"], "left")
        self.universe, ustats = materialize_observed(
            u.select(
                "run",
                "id",
                F.coalesce("cluster", F.lit(0)).cast("long").alias("cluster"),
                F.col("cluster").isNotNull().alias("listed"),
                F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
            ),
            F.count(F.lit(1)).alias("rows"),
        )
        small = int(ustats["rows"]) <= broadcast_row_limit(spark)
        # Cluster sizes: a cluster with at least 1/max_heavy of the listed rows
        # is large; there are few of those, and they join map-side.
        self.sizes, sstats = materialize_observed(
            cluster_sizes(listed),
            F.coalesce(F.sum("size"), F.lit(0)).alias("rows"),
            F.coalesce(F.max("size"), F.lit(0)).alias("top"),
        )
        big = max(min_heavy_rows, -(-int(sstats["rows"]) // max_heavy))
        self.big_clusters = (
            materialize(self.sizes.where(F.col("size") >= big).select("run", "cluster"))
            if sstats["top"] >= big else None
        )
        # A covered run has each graph vertex once, so position i of every array belongs to run i.
        labels = F.array_sort(F.collect_list(F.struct("run", "cluster"))).alias("labels")
        per_vertex = materialize(
            self.universe.where("degree > 0").groupBy("id").agg(labels).select("id", F.col("labels.cluster").alias("clusters"))
        )
        lab = edges.select("src", "dst")
        for end in ("src", "dst"):
            side = per_vertex.select(F.col("id").alias(end), F.col("clusters").alias(f"c_{end}"))
            if small:
                lab = lab.join(F.broadcast(side), [end])
            else:
                lab = skew_join(lab, side, [end], "inner", None if hubs is None else hubs.select(F.col("id").alias(end)))
        by_run = lab.withColumn("run", F.lit(self.runs).cast("array<long>"))
        self.labeled = by_run.select("src", "dst", F.inline(F.arrays_zip("run", "c_src", "c_dst"))).select(
            "run", "src", "dst", "c_src", "c_dst"
        )

    def intra_degrees(self) -> DataFrame:
        """``(run, id, intra_degree)``: edge-row ends whose other end shares the cluster."""
        same = self.labeled.where(F.col("c_src") == F.col("c_dst"))
        ends = same.select("run", F.explode(F.array("src", "dst")).alias("id"))
        per = ends.groupBy("run", "id").agg(F.count(F.lit(1)).alias("intra_degree"))
        return self.universe.select("run", "id").join(per, ["run", "id"], "left").select(
            "run", "id", F.coalesce("intra_degree", F.lit(0)).cast("long").alias("intra_degree")
        )

    def vertex_costs(self) -> DataFrame:
        """``(run, id, cluster, cluster_size, degree, intra_degree, cost)``."""
        u = skew_join(self.universe, self.sizes.withColumnRenamed("size", "cluster_size"), ["run", "cluster"], "left",
                      self.big_clusters)
        u = u.join(self.intra_degrees(), ["run", "id"], "left")
        size = F.when(F.col("listed"), F.coalesce("cluster_size", F.lit(0))).otherwise(F.lit(0)).cast("long")
        intra = F.coalesce("intra_degree", F.lit(0)).cast("long")
        return u.select(
            "run",
            "id",
            "cluster",
            size.alias("cluster_size"),
            "degree",
            intra.alias("intra_degree"),
            ((size - 1 - intra) + (F.col("degree") - intra)).alias("cost"),
        )

    def run_scores(self) -> DataFrame:
        """``(run, disagreements, cut_rows, intra_rows, within, missing)`` per covered run.

        The sum of vertex costs in closed form:
        ``2*within - missing + 2*edge_rows - 4*intra_rows``, halved toward zero.
        """
        m = F.lit(self.edge_rows).cast("long")
        within = self.sizes.groupBy("run").agg(F.expr("sum(size * (size - 1) div 2)").alias("within"))
        missing = self.universe.groupBy("run").agg(
            F.sum(F.when(F.col("listed"), 0).otherwise(1)).cast("long").alias("missing")
        )
        intra = self.labeled.groupBy("run").agg(
            F.sum(F.when(F.col("c_src") == F.col("c_dst"), 1).otherwise(0)).cast("long").alias("intra_rows")
        )
        runs = missing.join(within, ["run"], "left").join(intra, ["run"], "left")
        w = F.coalesce("within", F.lit(0))
        i = F.coalesce("intra_rows", F.lit(0))
        total = 2 * w - F.col("missing") + 2 * m - 4 * i
        # `div` truncates toward zero, as the per-vertex sum is halved.
        return runs.select(
            "run",
            total.alias("_total"),
            (m - i).alias("cut_rows"),
            i.cast("long").alias("intra_rows"),
            w.cast("long").alias("within"),
            "missing",
        ).select("run", F.expr("_total div 2").alias("disagreements"), "cut_rows", "intra_rows", "within", "missing")


def _as_runs(clustering: DataFrame) -> tuple[DataFrame, bool]:
    if "run" in clustering.columns:
        return clustering, False
    return clustering.withColumn("run", F.lit(0).cast("long")), True


def _single(df: DataFrame, added: bool) -> DataFrame:
    return df.drop("run") if added else df


def intra_degrees(edges: DataFrame, clustering: DataFrame) -> DataFrame:
    """``([run,] id, intra_degree)``: edge-row ends whose other end shares the cluster.

    ``clustering`` is ``(id, cluster)`` or, for many runs at once, ``(run, id, cluster)``.
    """
    cl, added = _as_runs(clustering)
    return _single(RunScoring(edges, cl).intra_degrees(), added)


def vertex_disagreements(edges: DataFrame, clustering: DataFrame) -> DataFrame:
    """``([run,] id, cluster, cluster_size, degree, intra_degree, cost)`` per vertex."""
    cl, added = _as_runs(clustering)
    return _single(RunScoring(edges, cl).vertex_costs(), added)


def disagreements(edges: DataFrame, clustering: DataFrame) -> DataFrame:
    """``([run,] disagreements)``: the objective, lenient about missing and extra vertices."""
    cl, added = _as_runs(clustering)
    return _single(RunScoring(edges, cl).run_scores().select("run", "disagreements"), added)
