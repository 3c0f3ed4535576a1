"""Projections, filters and joins over edge tables.

An edge table has ``src`` and ``dst`` bigint columns and is a bag: rows may
repeat, appear in both directions, or be self-loops.  Optional ``keys`` name
columns that separate many graphs held in one table (one per file, per seed);
every operator then works per graph without mixing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ccpivot.operators.skew import (
    DEFAULT_MAX_HEAVY,
    DEFAULT_MIN_HEAVY_ROWS,
    heavy_keys,
    skew_join,
)


def canonical_edges(
    df: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = ()
) -> DataFrame:
    """Put the smaller endpoint first; one output row per input row.

    ``least`` and ``greatest`` skip NULLs, which would turn ``(1, NULL)`` into
    the loop ``(1, 1)``; a missing endpoint raises an error instead.
    """
    s, d = F.col(src), F.col(dst)
    missing = s.isNull() | d.isNull()
    lo = F.when(missing, F.raise_error(F.lit("edge row with a missing endpoint"))).otherwise(
        F.least(s, d)
    )
    return df.select(*keys, lo.cast("long").alias("src"), F.greatest(s, d).cast("long").alias("dst"))


def edge_ends(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per edge end: ``(keys..., id)``.  A self-loop gives two rows."""
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))


def graph_vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct endpoints.  A vertex whose only row is a self-loop is kept."""
    return edge_ends(edges, keys).distinct()


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Remove ``u = u`` rows and keep every other row as given.

    The vertex of a removed loop leaves the edge table, so take
    :func:`graph_vertices` before dropping loops when it must stay.
    """
    return edges.where(F.col("src") != F.col("dst"))


def simple_graph(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One ``(src < dst)`` row per unordered pair of different vertices."""
    return canonical_edges(drop_self_loops(edges), keys=keys).distinct()


def vertex_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., id, degree)``: edge-row ends per vertex.

    Every row counts, repeats included, and a self-loop adds 2.  Partial
    aggregation collapses a hub's rows in each map task before the shuffle.
    """
    return edge_ends(edges, keys).groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))


def degrees_with_default(
    edges: DataFrame, vertices: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Degrees of the given vertices; a vertex without edge rows gets 0."""
    return vertices.join(vertex_degrees(edges, keys), [*keys, "id"], "left").select(
        *keys, "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def degree_histogram(degrees: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., degree, vertices)``: how many vertices have each degree."""
    return degrees.groupBy(*keys, "degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_by(
    df: DataFrame, order: Sequence, k: int, keys: Sequence[str] = (), position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark runs a partial group limit before the shuffle, so a large group
    sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("long")).where(F.col(position) <= k)


def top_degree_vertices(degrees: DataFrame, k: int = 10) -> DataFrame:
    """``(position, id, degree)`` of the ``k`` highest degrees, ties by lower id."""
    top = degrees.orderBy(F.desc("degree"), F.asc("id")).limit(k)
    ranked = top_by(top, [F.desc("degree"), F.asc("id")], k)
    return ranked.select("position", "id", "degree")


def vertex_hubs(
    edges: DataFrame,
    keys: Sequence[str] = (),
    *,
    max_heavy: int = DEFAULT_MAX_HEAVY,
    min_rows: int = DEFAULT_MIN_HEAVY_ROWS,
) -> DataFrame:
    """Vertices with so many edge-row ends that joins should treat them apart.

    At most ``max_heavy`` rows: ``(keys..., id)``.
    """
    return heavy_keys(edge_ends(edges, keys), [*keys, "id"], max_heavy=max_heavy, min_rows=min_rows)


def label_edges(
    edges: DataFrame,
    attrs: DataFrame,
    attr_cols: Sequence[str],
    *,
    keys: Sequence[str] = (),
    default=None,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Attach vertex attributes to both ends: ``src_<a>`` and ``dst_<a>``.

    ``attrs`` has ``(keys..., id, attrs...)`` with one row per vertex.  An end
    without attributes gets ``default``.  Rows at hub vertices are joined
    against a broadcast of the hubs' attributes.
    """
    out = edges
    for end in ("src", "dst"):
        side = attrs.select(*keys, F.col("id").alias(end), *[F.col(a).alias(f"{end}_{a}") for a in attr_cols])
        side_hubs = None if hubs is None else hubs.select(*keys, F.col("id").alias(end))
        out = skew_join(out, side, [*keys, end], "left", side_hubs)
        if default is not None:
            for a in attr_cols:
                out = out.withColumn(f"{end}_{a}", F.coalesce(F.col(f"{end}_{a}"), F.lit(default)))
    return out


def induced_subgraph(
    edges: DataFrame, keep: DataFrame, *, keys: Sequence[str] = (), hubs: DataFrame | None = None
) -> DataFrame:
    """Edge rows whose two endpoints are both in ``keep`` ``(keys..., id)``.

    Rows keep their direction, repeats and attributes.
    """
    ids = keep.select(*keys, "id").distinct()
    out = edges
    for end in ("src", "dst"):
        side = ids.withColumnRenamed("id", end)
        side_hubs = None if hubs is None else hubs.select(*keys, F.col("id").alias(end))
        out = skew_join(out, side, [*keys, end], "left_semi", side_hubs)
    return out.select(*edges.columns)


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row: edge_rows, vertices, self_loops, distinct_pairs, repeated_rows, max_degree."""
    pairs = canonical_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    pair_stats = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("edge_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_pairs"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).cast("long").alias("self_loops"),
    )
    degree_stats = vertex_degrees(edges).agg(
        F.count(F.lit(1)).cast("long").alias("vertices"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("long").alias("max_degree"),
    )
    d = degree_stats.select(F.struct("vertices", "max_degree").alias("s")).scalar()
    return pair_stats.select(
        "edge_rows",
        d.getField("vertices").alias("vertices"),
        "self_loops",
        "distinct_pairs",
        (F.col("edge_rows") - F.col("distinct_pairs")).alias("repeated_rows"),
        d.getField("max_degree").alias("max_degree"),
    )
