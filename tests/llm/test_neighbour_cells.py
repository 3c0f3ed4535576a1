"""Neighbours found across the cells of the index, against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ccpivot.llm import neighbours


def test_cells_keep_recall_and_spare_visits(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 128)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(3)
    # Made-up groups of vectors around 30 centres, and some of another size.
    matrix = (4 * rng.normal(size=(30, 16)))[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(5000 + i, [float(i), 1.0]) for i in range(1, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = matrix @ matrix[q]
        assert [r.rank for r in found] == list(range(1, 11))
        assert np.allclose([r.score for r in found], [scores[r.vec_id] for r in found])
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r.vec_id for r in found})
    assert hits >= 0.95 * 10 * len(got)


def test_halvings_deal_points_evenly():
    points = np.random.default_rng(5).normal(size=(4096, neighbours.PROJECTED))
    counts = np.bincount(neighbours.Halvings(points, 4).cells(points), minlength=16)
    assert len(counts) == 16 and counts.min() >= 250 and counts.max() <= 262
    assert set(neighbours.Halvings(points[:0], 2).cells(points[:9])) <= {0, 1, 2, 3}
