"""Jobs that cluster the ``edges`` graph with PIVOT and describe the result."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.operators import bound, improve, search
from ccpivot.operators import pivot as pv
from ccpivot.scratch import Scratch
from ccpivot.sources.tables import edges_table
from ccpivot.sources.text import write_clustering

log = logging.getLogger(__name__)

SEED = 42
SEARCH_SEEDS = (42, 43, 44, 45)


def _run(spark: SparkSession, tables_dir: str, seed: int = SEED) -> pv.PivotResult:
    return pv.pivot_clustering(edges_table(spark, tables_dir), seed)


def _new_output(spark: SparkSession, label: str) -> str:
    return Scratch(spark, label).path("out")


def cluster_graph(spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Cluster the graph and write ``id,cluster`` lines to a new folder.

    The folder is refused before any work if it exists.  Returns the written
    clustering, read back with an explicit schema.
    """
    from ccpivot.scratch import path_exists

    out = output_dir or _new_output(spark, "cluster-graph")
    if path_exists(spark, out):
        raise FileExistsError(f"output folder {out} already exists")
    result = _run(spark, tables_dir, seed)
    # A warning, so that a session with default logging shows the seed.
    log.warning("clustered with seed %d in %d rounds, written to %s", seed, result.rounds, out)
    write_clustering(result.clustering(), out)
    return spark.read.schema("id long, cluster long").csv(out)


def rank_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-42 rank of every vertex: ``(id, rank)``."""
    edges = edges_table(spark, tables_dir)
    return pv.rank_vertices(pv.vertex_table(edges).select("id"), SEED)


def _first_round(spark: SparkSession, tables_dir: str):
    return pv.first_round(edges_table(spark, tables_dir), SEED)


def first_round_pivots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, rank, is_pivot)`` for the first round, self-loops ignored."""
    R, _, assigned = _first_round(spark, tables_dir)
    piv = assigned.where("is_pivot").select(F.col("r").alias("rank"), F.lit(True).alias("_p"))
    return R.select("id", "rank").join(piv, ["rank"], "left").select(
        "id", "rank", F.coalesce("_p", F.lit(False)).alias("is_pivot")
    )


def first_round_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, cluster)`` for vertices assigned in the first round."""
    R, _, assigned = _first_round(spark, tables_dir)
    return assigned.join(R.select(F.col("rank").alias("r"), "id"), ["r"]).select("id", "cluster")


def residual_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-loop edge rows, as given, with both ends unassigned after round one."""
    from ccpivot.operators.graph import drop_self_loops, induced_subgraph

    edges = edges_table(spark, tables_dir)
    R, hubs, assigned = pv.first_round(edges, SEED)
    live = R.select(F.col("rank").alias("r"), "id").join(assigned.select("r"), ["r"], "left_anti").select("id")
    return induced_subgraph(drop_self_loops(edges), live, hubs=None if hubs is None else hubs.select("id"))


def vertex_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, round, is_pivot)``: when each vertex was assigned."""
    return _run(spark, tables_dir).vertex_rounds().select("id", "round", "is_pivot")


def pivot_round_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: live vertices and edge rows at its start, pivots and assignments."""
    return pv.round_stats(_run(spark, tables_dir))


def pivot_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, rank)`` of every pivot: the greedy maximal independent set in rank order."""
    res = _run(spark, tables_dir)
    return res.assigned.where("is_pivot").join(res.ranks.select(F.col("rank").alias("r"), "id"), ["r"]).select(
        "id", F.col("r").alias("rank")
    )


def cluster_pivots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cluster, pivot_id, size)``: the pivot of a cluster is the vertex ranked ``cluster``."""
    res = _run(spark, tables_dir)
    sizes = res.assigned.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return sizes.join(res.ranks.select(F.col("rank").alias("cluster"), F.col("id").alias("pivot_id")), ["cluster"]).select(
        "cluster", "pivot_id", "size"
    )


def pivot_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: vertices, clusters, rounds and disagreements of the seed-42 clustering."""
    return pv.pivot_scores(_run(spark, tables_dir)).select("vertices", "clusters", "rounds", "disagreements")


def pivot_cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: size, edge rows inside it and edge rows leaving it."""
    return pv.cluster_quality(_run(spark, tables_dir))


def pivot_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(size, clusters)`` of the seed-42 clustering."""
    res = _run(spark, tables_dir)
    sizes = res.assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy(F.col("size").cast("long").alias("size")).agg(F.count(F.lit(1)).cast("long").alias("clusters"))


def pivot_vs_singletons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PIVOT's score against leaving every vertex alone (``edge_rows - 2 * loops``)."""
    s = pv.pivot_scores(_run(spark, tables_dir))
    single = F.col("edge_rows") - 2 * F.col("loops")
    return s.select(
        single.alias("singleton_disagreements"),
        F.col("disagreements").alias("pivot_disagreements"),
        (single - F.col("disagreements")).alias("saved"),
    )


def simple_graph_pivot_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The true objective of the seed-42 clustering on the simple graph: ``(pairs, disagreements)``."""
    s = pv.pivot_scores(_run(spark, tables_dir))
    return s.select(
        "pairs", (F.col("within") + F.col("pairs") - 2 * F.col("intra_pairs")).alias("disagreements")
    )


def seed_search(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                seeds=SEARCH_SEEDS, batch_size: int = 4) -> DataFrame:
    """``(seed, disagreements)`` for seeds 42..45, each appended to the trial log as it ends."""
    path = log_path or _new_output(spark, "seed-log")
    return search.seed_trials(edges_table(spark, tables_dir), list(seeds), log_path=path, batch_size=batch_size)


def best_seed_clustering(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         seeds=SEARCH_SEEDS) -> DataFrame:
    """The clustering of the best of seeds 42..45 (fewest disagreements, lowest seed).

    The seeds run as one batch, so the best clustering is taken from the
    batch instead of being replayed; it is written to a new folder.
    """
    from ccpivot.scratch import path_exists

    out = output_dir or _new_output(spark, "best-clustering")
    if path_exists(spark, out):
        raise FileExistsError(f"output folder {out} already exists")
    res = search.seed_batch(edges_table(spark, tables_dir), list(seeds))
    scores = pv.pivot_scores(res).select("seed", "disagreements")
    trials = search.best_trial(scores).select("seed").collect()
    best = trials[0].seed if trials else min(seeds)  # a graph without vertices scores no seed
    log.info("best seed %d", best)
    clustering = search.restrict(res, [(best,)]).clustering().select("id", "cluster")
    write_clustering(clustering, out)
    return spark.read.schema("id long, cluster long").csv(out).withColumn("seed", F.lit(best).cast("long"))


def hub_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, degree, round)`` of vertices with a thousandth of all edge-row ends or more.

    Tells which vertices skew a graph, and how early the seed-42 clustering takes them out.
    """
    result = _run(spark, tables_dir)
    ends = result.ranks.agg(F.sum("degree").alias("ends")).scalar()
    hubs = result.ranks.where(F.col("degree") * 1000 >= ends).select("id", "degree", F.col("rank").alias("r"))
    # At most 1,000 vertices can hold so large a share.
    return result.assigned.join(F.broadcast(hubs), "r").select("id", "degree", "round")


def cluster_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex pairs that share a cluster under seed 42, under seed 43, and under both.

    Counted from the sizes of clusters and of their overlaps, never by listing pairs.
    """
    labels = search.seed_batch(edges_table(spark, tables_dir), [42, 43]).clustering()
    both = labels.groupBy("id").agg(
        F.max(F.when(F.col("seed") == 42, F.col("cluster"))).alias("c42"),
        F.max(F.when(F.col("seed") == 43, F.col("cluster"))).alias("c43"),
    )
    overlaps = both.groupBy("c42", "c43").agg(F.count(F.lit(1)).alias("n"))
    sizes = (
        overlaps.select(F.lit("both").alias("kind"), "n")
        .unionByName(overlaps.groupBy("c42").agg(F.sum("n").alias("n")).select(F.lit("42").alias("kind"), "n"))
        .unionByName(overlaps.groupBy("c43").agg(F.sum("n").alias("n")).select(F.lit("43").alias("kind"), "n"))
    )
    pairs = F.expr("n * (n - 1) div 2")
    return sizes.agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, pairs)), F.lit(0)).cast("long").alias(f"pairs_{kind}")
        for kind in ("42", "43", "both")
    ])


def pruned_seed_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(seed, lost_round, disagreements)`` of seeds 42 to 51; losers are given up as soon as that is certain."""
    return search.pruned_trials(edges_table(spark, tables_dir), range(42, 52))


def seed_batch_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(batch_size, seed, disagreements)`` of seeds 42 to 45 in batches of one, two and four.

    The time that each size took is logged as a warning; the graph is read once
    before the first.
    """
    graph = pv.prepare_graph(edges_table(spark, tables_dir))
    out = None
    for size in (1, 2, 4):
        start = time.monotonic()
        trials = search.seed_trials(graph, SEARCH_SEEDS, batch_size=size)
        log.warning("batches of %d seeds: %.1f s for %d seeds", size, time.monotonic() - start, len(SEARCH_SEEDS))
        scored = trials.select(F.lit(size).cast("long").alias("batch_size"), "seed", "disagreements")
        out = scored if out is None else out.unionByName(scored)
    return out


def _write_improved(spark: SparkSession, found: improve.Improved, output_dir: str | None, label: str) -> DataFrame:
    out = output_dir or _new_output(spark, label)
    log.warning("%s: %d disagreements before, %d after %d steps, written to %s",
                label, found.before, found.after, len(found.scores) - 1, out)
    write_clustering(found.clustering, out)
    return spark.read.schema("id long, cluster long").csv(out)


def refine_pivot_clustering(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Move vertices of the seed-42 clustering to better clusters, and write the result to a new folder.

    ``(id, cluster)``, each cluster named by its lowest id.  The scores before
    and after are logged as a warning, so that a default session shows them.
    """
    return _write_improved(spark, improve.refine_clustering(_run(spark, tables_dir)), output_dir, "refine-clusters")


def merge_pivot_clusters(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge clusters of the seed-42 clustering while that lowers the score; written and logged likewise."""
    return _write_improved(spark, improve.merge_clusters(_run(spark, tables_dir)), output_dir, "merge-clusters")


def optimum_lower_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, third)``: bad triangles that share no pair, each of which costs any clustering a disagreement.

    Their number is logged as a warning, beside the disagreements of the seed-42
    clustering on the same pairs.
    """
    edges = edges_table(spark, tables_dir)
    packed = pv.materialize(bound.pack_bad_triangles(edges))
    least = packed.where("third IS NOT NULL").count() // 2
    score = pv.pivot_scores(pv.pivot_clustering(edges, SEED)).select(F.expr("within + pairs - 2 * intra_pairs")).first()[0]
    log.warning("no clustering has fewer than %d disagreements; PIVOT with seed %d has %d", least, SEED, score)
    return packed


def open_ended_seed_search(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                           trials: int | None = 4, first_seed: int | None = None,
                           batch_size: int = 4) -> DataFrame:
    """Consecutive seeds from a random first seed, each trial logged as it ends.

    Seeds run in batches of ``batch_size``.  ``trials=None`` runs until the
    process is stopped; a restart with the same log and first seed skips the
    logged seeds.  Returns the logged trials.
    """
    import secrets

    from ccpivot.sources.text import read_trials

    start = first_seed if first_seed is not None else secrets.randbelow(2**31 - 1)
    path = log_path or _new_output(spark, "open-search")
    edges = edges_table(spark, tables_dir)
    log.info("open-ended search from seed %d, log %s", start, path)
    s = start
    while trials is None or s < start + trials:
        n = batch_size if trials is None else min(batch_size, start + trials - s)
        search.seed_trials(edges, list(range(s, s + n)), log_path=path, batch_size=batch_size)
        s += n
    return read_trials(spark, path)


# Reference SQL (DuckDB).  PIVOT as a recursive query over graphs ``g`` and
# seeds: ranks by ``(md5('<seed>:<id>'), id)``, then one recursion step per
# round.  ``{edges}`` is a query giving ``(g, seed, src, dst)``.

PIVOT_SQL_TEMPLATE = """
WITH RECURSIVE
e AS ({edges}),
r AS (
  SELECT g, seed, id,
         row_number() OVER (PARTITION BY g, seed ORDER BY md5(seed::VARCHAR || ':' || id::VARCHAR), id) AS rk
  FROM (SELECT g, seed, src AS id FROM e UNION SELECT g, seed, dst FROM e)),
adj AS MATERIALIZED (
  SELECT DISTINCT a.g, a.seed, a.rk AS u, b.rk AS v
  FROM (SELECT g, seed, src, dst FROM e UNION SELECT g, seed, dst, src FROM e) x
  JOIN r a ON a.g = x.g AND a.seed = x.seed AND a.id = x.src
  JOIN r b ON b.g = x.g AND b.seed = x.seed AND b.id = x.dst
  WHERE x.src <> x.dst),
s(g, seed, rk, cluster, rnd, piv) AS (
  SELECT g, seed, rk, NULL::BIGINT, 0, NULL::BOOLEAN FROM r
  UNION ALL
  (WITH live AS (SELECT g, seed, rk, rnd FROM s WHERE cluster IS NULL),
        np AS (SELECT DISTINCT adj.g, adj.seed, adj.u FROM adj
               JOIN live l ON l.g = adj.g AND l.seed = adj.seed AND l.rk = adj.v
               WHERE adj.v < adj.u),
        piv AS (SELECT live.g, live.seed, live.rk FROM live
                LEFT JOIN np ON np.g = live.g AND np.seed = live.seed AND np.u = live.rk
                WHERE np.u IS NULL),
        claim AS (SELECT adj.g, adj.seed, adj.u AS rk, min(adj.v) AS c FROM adj
                  JOIN piv ON piv.g = adj.g AND piv.seed = adj.seed AND piv.rk = adj.v
                  GROUP BY adj.g, adj.seed, adj.u)
   SELECT live.g, live.seed, live.rk, coalesce(piv.rk, claim.c), live.rnd + 1, piv.rk IS NOT NULL
   FROM live
   LEFT JOIN piv ON piv.g = live.g AND piv.seed = live.seed AND piv.rk = live.rk
   LEFT JOIN claim ON claim.g = live.g AND claim.seed = live.seed AND claim.rk = live.rk)),
c AS (
  SELECT s.g, s.seed, r.id, r.rk, s.cluster, s.rnd::BIGINT AS rnd, s.piv
  FROM s JOIN r ON r.g = s.g AND r.seed = s.seed AND r.rk = s.rk
  WHERE s.cluster IS NOT NULL),
lab AS (
  SELECT e.g, e.seed, e.src, e.dst, a.cluster AS cs, b.cluster AS cd FROM e
  JOIN c a ON a.g = e.g AND a.seed = e.seed AND a.id = e.src
  JOIN c b ON b.g = e.g AND b.seed = e.seed AND b.id = e.dst),
sizes AS (SELECT g, seed, cluster, count(*) AS size FROM c GROUP BY g, seed, cluster),
score AS (
  SELECT k.g, k.seed, k.vertices, k.rounds, z.clusters,
         (z.within + m.rows - 2 * coalesce(i.intra, 0))::BIGINT AS disagreements
  FROM (SELECT g, seed, count(*) AS vertices, max(rnd) AS rounds FROM c GROUP BY g, seed) k
  JOIN (SELECT g, seed, count(*) AS clusters, sum(size * (size - 1) // 2) AS within FROM sizes GROUP BY g, seed) z
    ON z.g = k.g AND z.seed = k.seed
  JOIN (SELECT g, seed, count(*) AS rows FROM e GROUP BY g, seed) m ON m.g = k.g AND m.seed = k.seed
  LEFT JOIN (SELECT g, seed, count(*) AS intra FROM lab WHERE cs = cd GROUP BY g, seed) i
    ON i.g = k.g AND i.seed = k.seed)
"""

_EDGES_SEED_42 = "SELECT 'graph' AS g, 42::BIGINT AS seed, src, dst FROM edges"
_EDGES_SEEDS_42_TO_45 = (
    "SELECT 'graph' AS g, s.seed::BIGINT AS seed, src, dst FROM edges, (VALUES (42), (43), (44), (45)) s(seed)"
)
_PIVOT_42 = PIVOT_SQL_TEMPLATE.format(edges=_EDGES_SEED_42)
_PIVOT_42_TO_45 = PIVOT_SQL_TEMPLATE.format(edges=_EDGES_SEEDS_42_TO_45)

CLUSTER_GRAPH_SQL = _PIVOT_42 + "SELECT id, cluster FROM c"

VERTEX_ROUNDS_SQL = _PIVOT_42 + "SELECT id, rnd AS round, piv AS is_pivot FROM c"

PIVOT_SET_SQL = _PIVOT_42 + "SELECT id, rk AS rank FROM c WHERE piv"

CLUSTER_PIVOTS_SQL = _PIVOT_42 + """
SELECT c.cluster, p.id AS pivot_id, count(*)::BIGINT AS size
FROM c JOIN r p ON p.rk = c.cluster GROUP BY c.cluster, p.id
"""

PIVOT_DISAGREEMENTS_SQL = _PIVOT_42 + """
SELECT vertices::BIGINT AS vertices, clusters::BIGINT AS clusters, rounds::BIGINT AS rounds, disagreements FROM score
"""

PIVOT_SIZE_HISTOGRAM_SQL = _PIVOT_42 + """
SELECT size::BIGINT AS size, count(*)::BIGINT AS clusters FROM sizes GROUP BY size
"""

PIVOT_CLUSTER_QUALITY_SQL = _PIVOT_42 + """
SELECT z.cluster, z.size::BIGINT AS size, coalesce(i.n, 0)::BIGINT AS internal_rows, coalesce(o.n, 0)::BIGINT AS cut_rows
FROM sizes z
LEFT JOIN (SELECT cs AS cluster, count(*) AS n FROM lab WHERE cs = cd GROUP BY cs) i ON i.cluster = z.cluster
LEFT JOIN (SELECT cl AS cluster, count(*) AS n
           FROM (SELECT cs AS cl FROM lab WHERE cs <> cd UNION ALL SELECT cd FROM lab WHERE cs <> cd)
           GROUP BY cl) o ON o.cluster = z.cluster
"""

PIVOT_VS_SINGLETONS_SQL = _PIVOT_42 + """
SELECT (SELECT count(*) - 2 * count(*) FILTER (WHERE src = dst) FROM edges)::BIGINT AS singleton_disagreements,
       disagreements AS pivot_disagreements,
       ((SELECT count(*) - 2 * count(*) FILTER (WHERE src = dst) FROM edges) - disagreements)::BIGINT AS saved
FROM score
"""

SIMPLE_GRAPH_PIVOT_DISAGREEMENTS_SQL = _PIVOT_42 + """,
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)
SELECT (SELECT count(*) FROM p)::BIGINT AS pairs,
       ((SELECT sum(size * (size - 1) // 2) FROM sizes) + (SELECT count(*) FROM p)
        - 2 * (SELECT count(*) FROM p JOIN c x ON x.id = p.a JOIN c y ON y.id = p.b WHERE x.cluster = y.cluster))::BIGINT
        AS disagreements
"""

PIVOT_ROUND_STATS_SQL = _PIVOT_42 + """
SELECT k.rnd AS round,
       (SELECT count(*) FROM c WHERE c.rnd >= k.rnd)::BIGINT AS live_vertices,
       (SELECT count(*) FROM edges e JOIN c a ON a.id = e.src JOIN c b ON b.id = e.dst
        WHERE e.src <> e.dst AND a.rnd >= k.rnd AND b.rnd >= k.rnd)::BIGINT AS live_edge_rows,
       count(*) FILTER (WHERE k.piv)::BIGINT AS pivots,
       count(*)::BIGINT AS assigned
FROM c k GROUP BY k.rnd
"""

RANK_VERTICES_SQL = """
SELECT id, row_number() OVER (ORDER BY md5('42:' || id::VARCHAR), id) AS rank
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
"""

_FIRST_ROUND = f"""
WITH r AS ({RANK_VERTICES_SQL}),
adj AS (SELECT DISTINCT a.rank AS u, b.rank AS v FROM edges e
        JOIN r a ON a.id = e.src JOIN r b ON b.id = e.dst WHERE e.src <> e.dst),
und AS (SELECT u, v FROM adj UNION SELECT v, u FROM adj),
piv AS (SELECT rank FROM r WHERE NOT EXISTS (SELECT 1 FROM und WHERE und.u = r.rank AND und.v < r.rank)),
asg AS (SELECT rank AS rk, rank AS cluster FROM piv
        UNION ALL
        SELECT und.u, min(und.v) FROM und JOIN piv ON piv.rank = und.v GROUP BY und.u)
"""

FIRST_ROUND_PIVOTS_SQL = _FIRST_ROUND + """
SELECT id, rank, rank IN (SELECT rank FROM piv) AS is_pivot FROM r
"""

FIRST_ROUND_ASSIGNMENT_SQL = _FIRST_ROUND + """
SELECT r.id, asg.cluster FROM asg JOIN r ON r.rank = asg.rk
"""

RESIDUAL_GRAPH_SQL = _FIRST_ROUND + """
SELECT e.src, e.dst FROM edges e
WHERE e.src <> e.dst
  AND e.src NOT IN (SELECT r.id FROM asg JOIN r ON r.rank = asg.rk)
  AND e.dst NOT IN (SELECT r.id FROM asg JOIN r ON r.rank = asg.rk)
"""

SEED_SEARCH_SQL = _PIVOT_42_TO_45 + "SELECT seed, disagreements FROM score"

BEST_SEED_CLUSTERING_SQL = _PIVOT_42_TO_45 + """,
best AS (SELECT seed FROM score ORDER BY disagreements, seed LIMIT 1)
SELECT c.id, c.cluster, c.seed FROM c JOIN best USING (seed)
"""
