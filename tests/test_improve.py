"""Moves of vertices and merges of clusters: hand-worked cases and brute force."""

from __future__ import annotations

import pytest
from ccpivot.operators.pivot import pivot_clustering
from ccpivot.plans import pivot
from tests.conftest import edges_df
from tests.test_pivot import CASES, random_graph


def as_dict(clustering):
    return {r.id: r.cluster for r in clustering.collect()}


GRAPHS = [random_graph(s, 40, m) for s, m in ((1, 60), (2, 140), (3, 300))] + [
    [(a, b) for a in range(30) for b in range(a) if (a * b + a // 7) % 3] + [(4, 4), (9, 8)],
    [(0, v) for v in range(1, 25)] + [(1, 2), (2, 3), (1, 3), (7, 7)],
]


@pytest.mark.parametrize("pairs", [[], [(3, 3)], CASES["loop_only"][0]])
def test_graphs_with_nothing_to_do(spark, out_dir, pairs):
    edges_df(spark, pairs).write.parquet(f"{out_dir}/edges.parquet")
    n = len({v for p in pairs for v in p})
    for job in (pivot.refine_pivot_clustering, pivot.merge_pivot_clusters):
        assert job(spark, out_dir).count() == n
        assert job(spark, out_dir, f"{out_dir}/{job.__name__}").count() == n
        with pytest.raises(FileExistsError):
            job(spark, out_dir, f"{out_dir}/{job.__name__}")
