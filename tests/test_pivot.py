"""PIVOT on hand-worked graphs, against brute-force models, and its invariances."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ccpivot.operators.pivot import pivot_clustering, pivot_scores, round_stats
from tests.conftest import edges_df
from tests.models import brute_force_disagreements, greedy_mis, ranks_for, synchronous_pivot

# (edges, clusters of vertices 1..n with rank = id, rounds, score)
CASES = {
    "triangle": ([(1, 2), (1, 3), (2, 3)], [1, 1, 1], 1, 0),
    "bridge": ([(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)], [1, 1, 1, 4, 4, 4], 2, 1),
    "contested": ([(1, 3), (2, 3)], [1, 2, 1], 1, 1),
    "late_pivot": ([(1, 2), (2, 3), (3, 5), (4, 5)], [1, 1, 3, 4, 4], 2, 2),
    "hub_first": ([(1, 2), (1, 3), (1, 4), (1, 5)], [1, 1, 1, 1, 1], 1, 6),
    "hub_last": ([(1, 5), (2, 5), (3, 5), (4, 5)], [1, 2, 3, 4, 1], 1, 3),
    "path8": ([(i, i + 1) for i in range(1, 8)], [1, 1, 3, 3, 5, 5, 7, 7], 4, 3),
    "loop_only": ([(1, 2), (3, 3)], [1, 1, 3], 1, -1),
}


def identity_ranks(spark, n):
    return spark.createDataFrame([(i, i) for i in range(1, n + 1)], "id long, rank long")


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_cases_with_rank_equal_to_id(spark, name):
    pairs, clusters, rounds, score = CASES[name]
    res = pivot_clustering(edges_df(spark, pairs), ranks=identity_ranks(spark, len(clusters)))
    got = sorted((r.id, r.cluster) for r in res.clustering().collect())
    assert got == [(i + 1, c) for i, c in enumerate(clusters)]
    assert res.rounds == rounds
    assert pivot_scores(res).collect()[0].disagreements == score


def test_seeded_ranks_and_clusters(spark):
    pairs = CASES["bridge"][0]
    res = pivot_clustering(edges_df(spark, pairs), seed=42)
    assert sorted((r.id, r.rank) for r in res.ranks.collect()) == list(zip(range(1, 7), [4, 5, 3, 6, 1, 2]))
    assert sorted((r.id, r.cluster) for r in res.clustering().collect()) == list(zip(range(1, 7), [3, 3, 3, 1, 1, 1]))


def test_empty_graph(spark):
    res = pivot_clustering(edges_df(spark, []), seed=42)
    assert res.clustering().count() == 0
    row = pivot_scores(res).collect()[0]
    assert (row.vertices, row.disagreements) == (0, 0)


def random_graph(seed: int, n: int, m: int, loops: int = 3, repeats: int = 5):
    rng = random.Random(seed)
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    pairs += [(v, v) for v in rng.sample(range(n), loops)]
    pairs += [tuple(reversed(p)) for p in rng.sample(pairs, repeats)]
    return pairs


@pytest.mark.parametrize("graph_seed", [1, 2, 3])
def test_matches_synchronous_model(spark, graph_seed):
    pairs = random_graph(graph_seed, 60, 150)
    res = pivot_clustering(edges_df(spark, pairs), seed=7)
    rank = ranks_for({v for p in pairs for v in p}, 7)
    cluster, rounds, pivots = synchronous_pivot(pairs, rank)
    rows = res.vertex_rounds().collect()
    assert {r.id: r.cluster for r in rows} == cluster
    assert {r.id: r.round for r in rows} == rounds
    assert {r.id for r in rows if r.is_pivot} == pivots == greedy_mis(pairs, rank)
    # every member is its pivot or adjacent to it
    by_rank = {rk: v for v, rk in rank.items()}
    adj = {(min(a, b), max(a, b)) for a, b in pairs}
    for v, c in cluster.items():
        p = by_rank[c]
        assert v == p or (min(v, p), max(v, p)) in adj


@pytest.mark.parametrize("graph_seed", [4, 5])
def test_score_equals_brute_force_on_simple_graph(spark, graph_seed):
    pairs = sorted({(min(a, b), max(a, b)) for a, b in random_graph(graph_seed, 40, 120, 0, 0) if a != b})
    res = pivot_clustering(edges_df(spark, pairs), seed=3)
    cluster = {r.id: r.cluster for r in res.clustering().collect()}
    assert pivot_scores(res).collect()[0].disagreements == brute_force_disagreements(pairs, cluster)


def test_disjoint_cliques_score_zero_for_any_seed(spark):
    pairs = [(a, b) for base in (0, 10, 20) for a in range(base, base + 4) for b in range(a + 1, base + 4)]
    for seed in (1, 2, 3):
        res = pivot_clustering(edges_df(spark, pairs), seed=seed)
        assert pivot_scores(res).collect()[0].disagreements == 0


def test_invariant_to_order_direction_repeats_and_partitioning(spark):
    pairs = random_graph(9, 50, 120)
    base = sorted(pivot_clustering(edges_df(spark, pairs), seed=11).clustering().collect())
    shuffled = list(reversed([(b, a) for a, b in pairs])) + pairs[:10]
    df = edges_df(spark, shuffled).repartition(5)
    assert sorted(pivot_clustering(df, seed=11).clustering().collect()) == base


def test_hub_split_and_shuffle_path_agree_with_broadcast_path(spark):
    # A star plus a random graph, with hubs forced and broadcasts switched off.
    pairs = random_graph(12, 80, 200) + [(0, v) for v in range(1, 80)]
    df = edges_df(spark, pairs)
    expected = sorted(pivot_clustering(df, seed=5).vertex_rounds().collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        res = pivot_clustering(df, seed=5, hub_min_degree=10, max_hubs=10)
        assert res.hubs is not None and res.hubs.count() > 0
        assert sorted(res.vertex_rounds().collect()) == expected
        assert pivot_scores(res).collect()[0].disagreements == pivot_scores(
            pivot_clustering(df, seed=5)).collect()[0].disagreements
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_many_graphs_in_one_loop_match_separate_runs(spark):
    g1, g2 = random_graph(21, 30, 60), random_graph(22, 25, 50)
    rows = [("a", s, d) for s, d in g1] + [("b", s, d) for s, d in g2]
    df = spark.createDataFrame(rows, "g string, src long, dst long")
    res = pivot_clustering(df, seed=42, keys=["g"])
    both = {(r.g, r.id): r.cluster for r in res.clustering().collect()}
    for name, pairs in (("a", g1), ("b", g2)):
        alone = pivot_clustering(edges_df(spark, pairs), seed=42).clustering().collect()
        assert {(name, r.id): r.cluster for r in alone} == {k: v for k, v in both.items() if k[0] == name}


def test_round_stats_add_up(spark):
    pairs = random_graph(31, 70, 160)
    res = pivot_clustering(edges_df(spark, pairs), seed=2)
    stats = sorted(round_stats(res).collect(), key=lambda r: r["round"])
    assert stats[0].live_vertices == len({v for p in pairs for v in p})
    assert stats[0].live_edge_rows == sum(1 for a, b in pairs if a != b)
    assert sum(r.assigned for r in stats) == stats[0].live_vertices
    for a, b in zip(stats, stats[1:]):
        assert b.live_vertices == a.live_vertices - a.assigned


def test_max_rounds_fails_instead_of_partial_result(spark):
    pairs = [(i, i + 1) for i in range(1, 12)]
    with pytest.raises(RuntimeError):
        pivot_clustering(edges_df(spark, pairs), ranks=identity_ranks(spark, 12), max_rounds=2)


def test_no_python_udf_or_cartesian_product_in_round_plans(spark):
    from ccpivot.operators.pivot import assign_to_pivots, select_pivots, VertexJoin

    res = pivot_clustering(edges_df(spark, random_graph(41, 30, 60)), seed=1)
    live = res.ranks.select(F.col("rank").alias("r"))
    plan = assign_to_pivots(res.pairs, select_pivots(res.pairs, live), VertexJoin([], False, None))
    text = plan._jdf.queryExecution().executedPlan().toString()
    for bad in ("PythonUDF", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_pairs_meet_the_ranks_of_all_seeds_at_once(spark):
    from ccpivot.operators.pivot import pair_counts, rank_space_pairs, rank_vertices, vertex_table

    edges = edges_df(spark, [(1, 2), (2, 1), (2, 3), (3, 4), (4, 4), (5, 1), (6, 2)])
    counts, vertices = pair_counts(edges), vertex_table(edges)
    per_seed = {s: rank_vertices(vertices, s).select(F.lit(s).cast("long").alias("seed"), "id", "rank") for s in (7, 8)}
    together = rank_space_pairs(counts, per_seed[7].unionByName(per_seed[8]), seeds=[7, 8])
    for s, ranks in per_seed.items():
        alone = rank_space_pairs(counts, ranks.drop("seed"))
        found = together.where(F.col("seed") == s).select(*alone.columns)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, alone.collect()))


def test_tables_between_steps_are_read_by_column(spark):
    from ccpivot.operators.pivot import materialize

    table = materialize(spark.range(10).selectExpr("id", "id * 2 AS twice"))
    assert table.inputFiles() and table.agg(F.sum("twice")).first()[0] == 90


@pytest.fixture()
def no_broadcasts(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("packed_rows", [0, 250_000])
def test_graphs_too_large_for_row_broadcasts(spark, no_broadcasts, monkeypatch, packed_rows):
    from ccpivot.operators import pivot

    monkeypatch.setattr(pivot, "MAX_PACKED_ROWS", packed_rows)
    # More vertices than a row of a packed set holds.
    pairs = random_graph(14, 2500, 6000) + [(0, v) for v in range(1, 300)]
    rank = ranks_for({v for p in pairs for v in p}, 5)
    cluster, rounds, _ = synchronous_pivot(pairs, rank)
    res = pivot_clustering(edges_df(spark, pairs), seeds=[5, 6], hub_min_degree=100)
    rows = res.vertex_rounds().where("seed = 5").collect()
    assert {r.id: (r.cluster, r.round) for r in rows} == {v: (c, rounds[v]) for v, c in cluster.items()}
    inside = sum(cluster[a] == cluster[b] for a, b in pairs)
    sizes = [list(cluster.values()).count(c) for c in set(cluster.values())]
    assert pivot_scores(res).where("seed = 5").first().disagreements == sum(n * (n - 1) // 2 for n in sizes) + len(pairs) - 2 * inside


def test_a_round_moves_no_pairs_to_drop_those_of_assigned_vertices(spark, no_broadcasts):
    from ccpivot.operators.pivot import VertexJoin, pivot_round

    res = pivot_clustering(edges_df(spark, random_graph(15, 60, 150)), seed=1)
    live = res.ranks.select(F.col("rank").alias("r"))
    _, left, _ = pivot_round(res.pairs, live, VertexJoin([], False, packed=True))
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
