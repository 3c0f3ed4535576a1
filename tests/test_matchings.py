"""Matching verification statuses, in their order of precedence; completed and large matchings."""

from __future__ import annotations

import pytest

from ccpivot.operators.matching import complete_matchings, large_matching
from ccpivot.operators.validate import verify_matchings
from tests import models
from tests.conftest import edges_df
from tests.test_pivot import random_graph

BRIDGE = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]

CASES = [
    ([(1, 2), (4, 3), (5, 6)], BRIDGE, "ok", 3),
    ([(1, 2)], BRIDGE, "ok", 1),
    ([(1, 2), (2, 1)], BRIDGE, "duplicate_edge", None),
    ([(1, 6)], BRIDGE, "not_subset", None),
    ([(1, 2), (1, 6)], BRIDGE, "not_subset", None),
    ([(1, 2), (2, 3)], BRIDGE, "not_matching", None),
    ([(1, 1)], BRIDGE + [(1, 1)], "not_matching", None),
]


@pytest.mark.parametrize("proposal,graph,status,size", CASES)
def test_status(spark, proposal, graph, status, size):
    m = spark.createDataFrame([(1, a, b) for a, b in proposal], "proposal long, src long, dst long")
    row = verify_matchings(edges_df(spark, graph), m).collect()[0]
    assert (row.status, row.size) == (status, size)


def test_many_proposals_at_once(spark):
    rows = [(p, a, b) for p, (prop, _, _, _) in enumerate(CASES[:6]) for a, b in prop]
    m = spark.createDataFrame(rows, "proposal long, src long, dst long")
    out = {r.proposal: (r.status, r.size) for r in verify_matchings(edges_df(spark, BRIDGE), m).collect()}
    assert out == {p: (c[2], c[3]) for p, c in enumerate(CASES[:6])}


def test_completion_of_a_path(spark):
    # 1-2 is given, so 2-3 can't be added and 3-4 is; the others are no edge, and a loop.
    edges = edges_df(spark, [(1, 2), (3, 2), (3, 4), (4, 4), (2, 1)])
    proposed = spark.createDataFrame([(7, 2, 1), (8, 1, 4), (9, 4, 4)], "proposal long, src long, dst long")
    rows = sorted(tuple(r) for r in complete_matchings(edges, proposed).collect())
    assert rows == [(7, 1, 2, False), (7, 3, 4, True)]


@pytest.mark.parametrize("seed", [1, 2])
def test_completion_matches_one_pass_over_the_edges(spark, seed):
    pairs = random_graph(seed, 60, 150) + [(0, v) for v in range(1, 40)]
    greedy = sorted(models.greedy_completion(pairs, []))
    own = {1: greedy[:1], 2: greedy[3:9], 3: [(b, a) for a, b in greedy], 4: [greedy[0], greedy[0]], 5: [(900, 901)]}
    proposed = spark.createDataFrame([(p, a, b) for p, ab in own.items() for a, b in ab], "proposal long, src long, dst long")
    want = {(p, a, b, False) for p in (1, 2, 3) for a, b in map(sorted, own[p])}
    want |= {(p, a, b, True) for p in (1, 2, 3) for a, b in models.greedy_completion(pairs, own[p])}
    rows = [tuple(r) for r in complete_matchings(edges_df(spark, pairs), proposed).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_completion_of_nothing(spark):
    none = spark.createDataFrame([], "proposal long, src long, dst long")
    assert complete_matchings(edges_df(spark, BRIDGE), none).count() == 0
    assert large_matching(edges_df(spark, [])).count() == 0


@pytest.mark.parametrize("pairs", [
    [(1, 2), (2, 3), (3, 4)], [(5, 5)], random_graph(6, 200, 230),
    [(c, 10 * c + i) for c in range(1, 9) for i in range(5)] + [(c, c + 1) for c in range(1, 8)]])
def test_large_matching_can_not_grow(spark, pairs):
    rows = {r.id: r.mate for r in large_matching(edges_df(spark, pairs)).collect()}
    near = {v: set(n) for v, n in models.edge_rows_between(pairs).items()}
    assert set(rows) == set(near)
    free = {v for v, m in rows.items() if m is None}
    for v, m in rows.items():
        if m is None:
            assert not near[v] & free
        else:
            assert rows[m] == v and m in near[v]
            assert len((near[v] | near[m]) & free) < 2 or not near[v] & free or not near[m] & free
