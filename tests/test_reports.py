"""Reports and warnings: complete lists of rejects, mismatched runs, hubs and stability."""

from __future__ import annotations

import logging
import re

from ccpivot.operators.score import coverage_diff
from ccpivot.operators.validate import verify_clusterings
from ccpivot.plans import pivot
from tests.conftest import edges_df


def _reported(spark, caplog) -> int:
    [path] = re.findall(r"listed in (\S+)", caplog.text)
    return spark.read.parquet(path).count()


def test_mismatched_run_is_warned_about_and_scored(spark, caplog):
    labels = spark.createDataFrame([(5, 1, 1)], "run long, id long, cluster long")
    with caplog.at_level(logging.WARNING):
        [row] = verify_clusterings(edges_df(spark, [(1, 2)]), labels).collect()
    assert row.status == "vertex_mismatch" and row.disagreements is not None
    assert "run 5 lacks 1 graph vertices" in caplog.text


def test_more_runs_than_any_fixed_limit(spark):
    labels = spark.range(5000).selectExpr("id AS run", "1L AS id", "1L AS cluster")
    assert coverage_diff(edges_df(spark, [(1, 2)]), labels).count() == 5000


def _edges_table(spark, folder, pairs):
    edges_df(spark, pairs).write.parquet(f"{folder}/edges.parquet")


def test_hubs_and_stability_of_two_triangles(spark, out_dir):
    # Any pivot of a triangle takes it whole: three pairs in each, whatever the seed.
    _edges_table(spark, out_dir, [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (6, 6)])
    assert [tuple(r) for r in pivot.cluster_stability(spark, out_dir).collect()] == [(6, 6, 6)]
    hubs = sorted(tuple(r) for r in pivot.hub_report(spark, out_dir).collect())
    assert hubs == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 1), (5, 2, 1), (6, 4, 1)]


def test_empty_graph(spark, out_dir):
    _edges_table(spark, out_dir, [])
    assert [tuple(r) for r in pivot.cluster_stability(spark, out_dir).collect()] == [(0, 0, 0)]
    assert pivot.hub_report(spark, out_dir).count() == 0
    assert pivot.best_seed_clustering(spark, out_dir).count() == 0
