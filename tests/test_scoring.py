"""Scoring and verifying supplied clusterings on hand-worked cases."""

from __future__ import annotations

import pytest

from ccpivot.operators.score import RunScoring, coverage_diff
from ccpivot.operators.validate import duplicate_vertices, verify_clusterings
from tests.conftest import edges_df
from tests.models import brute_force_disagreements

BRIDGE = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]

# (added edges, clusters of 1..n with None for an unlisted vertex, costs of 1..n, score)
SCORING = {
    "two_triangles": ([], [1, 1, 1, 4, 4, 4], [0, 0, 1, 1, 0, 0], 1),
    "singletons": ([], [1, 2, 3, 4, 5, 6], [2, 2, 3, 3, 2, 2], 7),
    "one_cluster": ([], [1, 1, 1, 1, 1, 1], [3, 3, 2, 2, 3, 3], 8),
    "self_loop": ([(1, 1)], [1, 1, 1, 4, 4, 4], [-2, 0, 1, 1, 0, 0], 0),
    "repeated_inner_edge": ([(1, 2), (1, 2)], [1, 1, 1, 4, 4, 4], [-2, -2, 1, 1, 0, 0], -1),
    "repeated_cut_edge": ([(3, 4)], [1, 1, 1, 4, 4, 4], [0, 0, 2, 2, 0, 0], 2),
    "missing_vertex_odd_sum": ([], [1, 1, 1, 4, 4, None], [0, 0, 1, 2, 1, 1], 2),
    "two_missing_neighbours": ([], [1, 1, 1, 4, None, None], [0, 0, 1, 3, -1, -1], 1),
    "missing_beside_cluster_0": ([], [1, 1, 1, 0, 0, None], [0, 0, 1, 0, -1, -3], -1),
    "extra_vertex": ([], [1, 1, 1, 4, 4, 4, 4], [0, 0, 1, 2, 1, 1, 3], 4),
}


def clustering_df(spark, labels, run=1):
    rows = [(run, i + 1, c) for i, c in enumerate(labels) if c is not None]
    return spark.createDataFrame(rows, "run long, id long, cluster long")


@pytest.mark.parametrize("name", sorted(SCORING))
def test_vertex_costs_and_score(spark, name):
    added, labels, costs, score = SCORING[name]
    s = RunScoring(edges_df(spark, BRIDGE + added), clustering_df(spark, labels))
    got = {r.id: r.cost for r in s.vertex_costs().collect()}
    assert got == {i + 1: c for i, c in enumerate(costs)}
    assert s.run_scores().collect()[0].disagreements == score
    # the closed form equals the sum of vertex costs halved toward zero
    total = sum(costs)
    assert (abs(total) // 2) * (1 if total >= 0 else -1) == score


@pytest.mark.parametrize("name", sorted(SCORING))
def test_verify_status_and_strictness(spark, name):
    added, labels, _, score = SCORING[name]
    edges = edges_df(spark, BRIDGE + added)
    mismatch = None in labels or len(labels) != 6
    lenient = verify_clusterings(edges, clustering_df(spark, labels)).collect()[0]
    strict = verify_clusterings(edges, clustering_df(spark, labels), strict=True).collect()[0]
    assert lenient.status == strict.status == ("vertex_mismatch" if mismatch else "ok")
    assert lenient.disagreements == score
    assert strict.disagreements == (None if mismatch else score)


def test_duplicates_and_nulls_win_and_are_not_scored(spark):
    edges = edges_df(spark, BRIDGE)
    rows = [(1, i, 1) for i in range(1, 7)] + [(1, 2, 1)]  # a repeated row
    rows += [(2, i, 1) for i in range(1, 7)] + [(2, 3, None)]  # a null label and a repeat
    rows += [(3, i, i) for i in range(1, 6)]  # missing vertex 6
    df = spark.createDataFrame(rows, "run long, id long, cluster long")
    out = {r.run: r for r in verify_clusterings(edges, df).collect()}
    assert (out[1].status, out[1].duplicates, out[1].disagreements) == ("duplicate_vertex", 1, None)
    assert (out[2].status, out[2].disagreements) == ("malformed", None)
    assert (out[3].status, out[3].missing, out[3].extra) == ("vertex_mismatch", 1, 0)
    assert sorted(tuple(r) for r in duplicate_vertices(df).collect()) == [(1, 2, 2), (2, 3, 2)]
    diff = sorted(tuple(r) for r in coverage_diff(edges, df).collect())
    assert diff == [(3, 6, "missing")]


def test_score_equals_brute_force(spark):
    import random

    rng = random.Random(3)
    pairs = sorted({(min(a, b), max(a, b)) for a, b in ((rng.randrange(30), rng.randrange(30)) for _ in range(90)) if a != b})
    ids = sorted({v for p in pairs for v in p})
    labels = {v: rng.randrange(5) for v in ids}
    df = spark.createDataFrame([(1, v, c) for v, c in labels.items()], "run long, id long, cluster long")
    s = RunScoring(edges_df(spark, pairs), df)
    assert s.run_scores().collect()[0].disagreements == brute_force_disagreements(pairs, labels)


def test_runs_of_one_table_are_scored_apart(spark):
    """Runs with different labels, a missing vertex and an extra one keep their own clusters."""
    names = ["two_triangles", "singletons", "missing_vertex_odd_sum", "one_cluster", "extra_vertex"]
    runs = [clustering_df(spark, SCORING[name][1], run) for run, name in zip([9, 2, 40, 3, 11], names)]
    table = runs[0]
    for run in runs[1:]:
        table = table.unionByName(run)
    s = RunScoring(edges_df(spark, BRIDGE), table)
    assert {r.run: r.disagreements for r in s.run_scores().collect()} == {9: 1, 2: 7, 40: 2, 3: 8, 11: 4}
    cut = sorted((r.run, r.src, r.dst) for r in s.labeled.where("c_src <> c_dst AND run IN (9, 3)").collect())
    assert cut == [(9, 3, 4)]


def test_edge_rows_are_joined_once_for_all_runs(spark):
    """The comparison of runs comes after both joins, so they read each edge row once."""
    table = clustering_df(spark, [1, 1, 1, 4, 4, 4]).unionByName(clustering_df(spark, [1, 2, 3, 4, 5, 6], 2))
    plan = RunScoring(edges_df(spark, BRIDGE), table).labeled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1 and plan.count("Join Inner") == 2
    assert plan.index("Generate inline") < plan.index("Join Inner")


def test_single_clustering_without_run_column(spark):
    from ccpivot.operators.score import disagreements, intra_degrees, vertex_disagreements

    edges = edges_df(spark, BRIDGE)
    cl = spark.createDataFrame([(i, 1 if i <= 3 else 4) for i in range(1, 7)], "id long, cluster long")
    assert disagreements(edges, cl).collect()[0].disagreements == 1
    assert sorted((r.id, r.cost) for r in vertex_disagreements(edges, cl).collect()) == list(
        zip(range(1, 7), [0, 0, 1, 1, 0, 0]))
    assert sorted((r.id, r.intra_degree) for r in intra_degrees(edges, cl).collect()) == list(
        zip(range(1, 7), [2, 2, 2, 2, 2, 2]))


def test_hub_and_large_cluster_paths_agree(spark, data_dir):
    from ccpivot.sources.tables import clusterings_table, edges_table

    tables = f"{data_dir}/sf0.001"
    edges, cl = edges_table(spark, tables), clusterings_table(spark, tables)
    plain = RunScoring(edges, cl)
    want = sorted(tuple(r) for r in plain.vertex_costs().collect())
    want_runs = sorted(tuple(r) for r in plain.run_scores().collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        forced = RunScoring(edges, cl, max_heavy=1000, min_heavy_rows=5)
        assert forced.hubs is not None and forced.big_clusters is not None
        assert sorted(tuple(r) for r in forced.vertex_costs().collect()) == want
        assert sorted(tuple(r) for r in forced.run_scores().collect()) == want_runs
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_verify_single_clustering_without_run_column(spark):
    edges = edges_df(spark, BRIDGE)
    cl = spark.createDataFrame([(i, 1 if i <= 3 else 4) for i in range(1, 7)], "id long, cluster long")
    row = verify_clusterings(edges, cl, strict=True).collect()[0]
    assert (row.run, row.status, row.disagreements) == (1, "ok", 1)


def test_duplicates_and_coverage_without_run_column(spark):
    edges = edges_df(spark, BRIDGE)
    cl = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (7, 3)], "id long, cluster long")
    assert [tuple(r) for r in duplicate_vertices(cl).collect()] == [(1, 1, 2)]
    diff = sorted(tuple(r) for r in coverage_diff(edges, cl).collect())
    assert diff == [(1, 3, "missing"), (1, 4, "missing"), (1, 5, "missing"), (1, 6, "missing"), (1, 7, "extra")]
