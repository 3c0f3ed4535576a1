"""Graph projections, filters and joins on small hand-built tables."""

from __future__ import annotations

import pytest

from ccpivot.operators import graph as g
from tests.conftest import edges_df

# Repeats, both directions and a loop-only vertex (9).
DIRTY = [(2, 1), (1, 2), (1, 2), (2, 3), (9, 9), (3, 3)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_canonical_keeps_every_row_and_rejects_missing_ends(spark):
    assert rows(g.canonical_edges(edges_df(spark, DIRTY))) == sorted([(1, 2), (1, 2), (1, 2), (2, 3), (9, 9), (3, 3)])
    bad = spark.createDataFrame([(1, None)], "src long, dst long")
    with pytest.raises(Exception):
        g.canonical_edges(bad).collect()


def test_vertices_loops_simple_graph_and_degrees(spark):
    e = edges_df(spark, DIRTY)
    assert rows(g.graph_vertices(e)) == [(1,), (2,), (3,), (9,)]
    assert rows(g.drop_self_loops(e)) == sorted([(2, 1), (1, 2), (1, 2), (2, 3)])
    assert rows(g.simple_graph(e)) == [(1, 2), (2, 3)]
    assert dict(rows(g.vertex_degrees(e))) == {1: 3, 2: 4, 3: 3, 9: 2}
    extra = spark.createDataFrame([(1,), (7,)], "id long")
    assert rows(g.degrees_with_default(e, extra)) == [(1, 3), (7, 0)]
    assert rows(g.degree_histogram(g.vertex_degrees(e))) == [(2, 1), (3, 2), (4, 1)]


def test_top_degree_vertices_ties_by_id(spark):
    degrees = spark.createDataFrame([(5, 3), (2, 3), (7, 9), (1, 1)], "id long, degree long")
    assert rows(g.top_degree_vertices(degrees, 3)) == [(1, 7, 9), (2, 2, 3), (3, 5, 3)]


def test_label_edges_with_default_and_hubs(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (1, 4)] + [(1, v) for v in range(10, 20)])
    attrs = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "id long, c long")
    hubs = spark.createDataFrame([(1,)], "id long")
    plain = rows(g.label_edges(e, attrs, ["c"], default=0).select("src", "dst", "src_c", "dst_c"))
    split = rows(g.label_edges(e, attrs, ["c"], default=0, hubs=hubs).select("src", "dst", "src_c", "dst_c"))
    assert plain == split
    assert (1, 4, 100, 0) in plain and (2, 3, 200, 300) in plain


def test_induced_subgraph_keeps_rows_as_given(spark):
    e = edges_df(spark, DIRTY)
    keep = spark.createDataFrame([(1,), (2,), (2,), (9,)], "id long")
    assert rows(g.induced_subgraph(e, keep)) == sorted([(2, 1), (1, 2), (1, 2), (9, 9)])
    hubs = spark.createDataFrame([(2,)], "id long")
    assert rows(g.induced_subgraph(e, keep, hubs=hubs)) == rows(g.induced_subgraph(e, keep))


def test_graph_profile(spark):
    r = g.graph_profile(edges_df(spark, DIRTY)).collect()[0]
    assert tuple(r) == (6, 4, 2, 4, 2, 4)
