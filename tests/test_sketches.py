"""Approximate counts and quantiles stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ccpivot.operators.graph import canonical_edges, graph_vertices, vertex_degrees
from ccpivot.operators.score import cluster_sizes
from ccpivot.operators.sketches import approx_distinct_pairs, approx_quantiles, approx_vertex_count
from ccpivot.sources.tables import clusterings_table, edges_table


def test_counts_within_two_percent(spark, data_dir):
    edges = edges_table(spark, f"{data_dir}/sf0.01")
    exact_v = graph_vertices(edges).count()
    exact_p = canonical_edges(edges).distinct().count()
    est_v = approx_vertex_count(edges).collect()[0][0]
    est_p = approx_distinct_pairs(edges).collect()[0][0]
    assert abs(est_v - exact_v) <= 0.02 * exact_v
    assert abs(est_p - exact_p) <= 0.02 * exact_p


def _within(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - slack * n)), min(n, math.ceil(target + slack * n))
    return got in values[lo - 1 : hi]


def test_degree_quantiles_near_their_positions(spark, data_dir):
    degrees = vertex_degrees(edges_table(spark, f"{data_dir}/sf0.01"))
    values = [r.degree for r in degrees.collect()]
    for r in approx_quantiles(degrees, "degree", [0.5, 0.9, 0.99, 0.999]).collect():
        assert _within(values, r.q, r.degree, 0.001)


def test_cluster_size_quantiles_per_run(spark, data_dir):
    sizes = cluster_sizes(clusterings_table(spark, f"{data_dir}/odd"))
    by_run = {}
    for r in sizes.collect():
        by_run.setdefault(r.run, []).append(r.size)
    out = approx_quantiles(sizes, "size", [0.5, 0.9, 0.99], keys=["run"]).collect()
    assert {r.run for r in out} == set(by_run)
    for r in out:
        assert _within(by_run[r.run], r.q, r.size, 0.01)
    assert sizes.where(F.col("cluster").isNull()).count() == 0
