"""A clustering that is repaired batch by batch equals a fresh run over all rows so far."""

from __future__ import annotations

import os

import pytest

from ccpivot.operators.repair import fresh_places, ranked_pairs, repair_places
from ccpivot.streaming.clusters import cluster_graph_stream
from tests import models
from tests.conftest import edges_df
from tests.test_pivot import random_graph


def pivots_of(pairs) -> dict[int, int]:
    rank = models.ranks_for({v for p in pairs for v in p}, 42)
    by_rank = {r: v for v, r in rank.items()}
    return {v: by_rank[c] for v, c in models.synchronous_pivot(pairs, rank)[0].items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_a_fresh_run_after_every_batch(spark, out_dir, seed):
    table, state = os.path.join(out_dir, "edges.parquet"), os.path.join(out_dir, "state")
    pairs = random_graph(seed, 120, 300)
    # The last batches bring a hub, loops of old and new vertices, and only known rows.
    batches = [pairs[:150], pairs[150:170], pairs[170:], [(0, v) for v in range(1, 50)], [(3, 3), (900, 900)], pairs[:9]]
    seen = []
    for batch in batches:
        edges_df(spark, batch).coalesce(1).write.mode("append").parquet(table)
        seen += batch
        rows = cluster_graph_stream(spark, out_dir, state_dir=state).collect()
        assert len(rows) == len({r.id for r in rows})
        assert {r.id: r.pivot for r in rows} == pivots_of(seen)


def test_repair_keeps_the_rounds_of_a_fresh_run(spark):
    old, new = random_graph(4, 80, 150), random_graph(5, 80, 12)
    places = fresh_places(edges_df(spark, old + [(v, v) for v in range(80)]), 42)
    both = edges_df(spark, old + new + [(v, v) for v in range(80)])
    repaired = repair_places(ranked_pairs(both, 42), places, ranked_pairs(edges_df(spark, new), 42), 42)
    assert sorted(map(tuple, repaired.collect())) == sorted(map(tuple, fresh_places(both, 42).collect()))
