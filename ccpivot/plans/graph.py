"""Jobs that describe the ``edges`` graph: its rows, vertices and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.operators import graph as g
from ccpivot.operators import sketches
from ccpivot.operators.skew import skew_join
from ccpivot.sources.tables import clusterings_table, edges_table

# The clustering run used by the labelling jobs.
LABEL_RUN = 3


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge row with its smaller endpoint first; row count unchanged."""
    return g.canonical_edges(edges_table(spark, tables_dir))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct endpoints ``(id)``, loop-only vertices included."""
    return g.graph_vertices(edges_table(spark, tables_dir))


def drop_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows with ``src != dst``, as given."""
    return g.drop_self_loops(edges_table(spark, tables_dir))


def simple_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unordered non-loop pairs, smaller id first."""
    return g.simple_graph(edges_table(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, degree)``: edge-row ends per vertex; a loop adds 2."""
    return g.vertex_degrees(edges_table(spark, tables_dir))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(degree, vertices)``."""
    return g.degree_histogram(g.vertex_degrees(edges_table(spark, tables_dir)))


def top_degree_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-degree vertices: ``(position, id, degree)``."""
    return g.top_degree_vertices(g.vertex_degrees(edges_table(spark, tables_dir)), 10)


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of graph size and dirt: rows, vertices, loops, distinct pairs, repeats, max degree."""
    return g.graph_profile(edges_table(spark, tables_dir))


def _run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusterings_table(spark, tables_dir).where(F.col("run") == LABEL_RUN).select("id", "cluster")


def cluster_edge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge row with both endpoints' clusters from run 3 (0 when unlisted).

    A listed NULL label stays NULL; an id listed twice repeats the row once
    per label combination, as a plain left join does.
    """
    edges = edges_table(spark, tables_dir)
    labels = _run_labels(spark, tables_dir).withColumn("_listed", F.lit(True))
    hubs = g.vertex_hubs(edges)
    out = edges
    for end in ("src", "dst"):
        side = labels.select(F.col("id").alias(end), F.col("cluster").alias(f"{end}_cluster"), F.col("_listed").alias(f"_{end}"))
        # Rows at hub vertices join a broadcast of the hubs' labels (a few rows each).
        out = skew_join(out, side, [end], "left", hubs.select(F.col("id").alias(end)))
        out = out.withColumn(
            f"{end}_cluster", F.when(F.col(f"_{end}").isNull(), F.lit(0)).otherwise(F.col(f"{end}_cluster"))
        )
    return out.select("src", "dst", F.col("src_cluster").cast("long"), F.col("dst_cluster").cast("long"))


def induced_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows with both endpoints listed in run 3, as given."""
    edges = edges_table(spark, tables_dir)
    keep = _run_labels(spark, tables_dir).select("id")
    return g.induced_subgraph(edges, keep, hubs=g.vertex_hubs(edges))


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the vertex count."""
    return sketches.approx_vertex_count(edges_table(spark, tables_dir))


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct unordered pairs, loops included."""
    return sketches.approx_distinct_pairs(edges_table(spark, tables_dir))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree at quantiles 0.5, 0.9, 0.99 and 0.999: ``(q, degree)``."""
    degrees = g.vertex_degrees(edges_table(spark, tables_dir))
    return sketches.approx_quantiles(degrees, "degree", [0.5, 0.9, 0.99, 0.999])


# Reference SQL (DuckDB) stating what the jobs above return, over views named
# after the tables.  The test suite compares each job with its statement.

CANONICAL_EDGES_SQL = "SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM edges"

GRAPH_VERTICES_SQL = "SELECT src AS id FROM edges UNION SELECT dst FROM edges"

DROP_SELF_LOOPS_SQL = "SELECT src, dst FROM edges WHERE src <> dst"

SIMPLE_GRAPH_SQL = """
SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edges WHERE src <> dst
"""

VERTEX_DEGREES_SQL = """
SELECT id, count(*)::BIGINT AS degree
FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)
GROUP BY id
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, count(*)::BIGINT AS vertices FROM ({VERTEX_DEGREES_SQL}) GROUP BY degree
"""

TOP_DEGREE_VERTICES_SQL = f"""
SELECT row_number() OVER (ORDER BY degree DESC, id)::BIGINT AS position, id, degree
FROM ({VERTEX_DEGREES_SQL})
QUALIFY position <= 10
"""

GRAPH_PROFILE_SQL = f"""
WITH pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges)
SELECT
  (SELECT count(*) FROM edges)::BIGINT AS edge_rows,
  (SELECT count(*) FROM ({GRAPH_VERTICES_SQL}))::BIGINT AS vertices,
  (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_loops,
  (SELECT count(*) FROM pairs)::BIGINT AS distinct_pairs,
  ((SELECT count(*) FROM edges) - (SELECT count(*) FROM pairs))::BIGINT AS repeated_rows,
  (SELECT coalesce(max(degree), 0) FROM ({VERTEX_DEGREES_SQL}))::BIGINT AS max_degree
"""

CLUSTER_EDGE_LABELS_SQL = """
WITH l AS (SELECT id, cluster FROM clusterings WHERE run = 3)
SELECT e.src, e.dst,
       CASE WHEN a.id IS NULL THEN 0 ELSE a.cluster END AS src_cluster,
       CASE WHEN b.id IS NULL THEN 0 ELSE b.cluster END AS dst_cluster
FROM edges e LEFT JOIN l a ON a.id = e.src LEFT JOIN l b ON b.id = e.dst
"""

INDUCED_SUBGRAPH_SQL = """
SELECT src, dst FROM edges
WHERE src IN (SELECT id FROM clusterings WHERE run = 3)
  AND dst IN (SELECT id FROM clusterings WHERE run = 3)
"""
