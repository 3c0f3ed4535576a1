"""Jobs that check the proposed ``matchings`` against ``edges``, complete them, and find a matching of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.operators import matching, validate
from ccpivot.sources.tables import edges_table, matchings_table


def verify_matchings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per proposal: status, the three fault counts, and the size when valid."""
    return validate.verify_matchings(edges_table(spark, tables_dir), matchings_table(spark, tables_dir))


def duplicate_matched_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(proposal, src, dst, occurrences)`` of pairs listed more than once."""
    return validate.duplicate_matched_edges(matchings_table(spark, tables_dir)).select(
        "proposal", "src", "dst", F.col("occurrences").cast("long")
    )


def foreign_matched_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(proposal, src, dst)`` of proposal pairs that are not graph edges."""
    return validate.foreign_matched_edges(edges_table(spark, tables_dir), matchings_table(spark, tables_dir))


def overmatched_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(proposal, id, degree)`` of vertices used by two or more proposal rows."""
    return validate.overmatched_vertices(matchings_table(spark, tables_dir)).select(
        "proposal", "id", F.col("degree").cast("long")
    )


def complete_matchings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(proposal, src, dst, added)``: every valid proposal, extended until no edge has two free ends."""
    return matching.complete_matchings(edges_table(spark, tables_dir), matchings_table(spark, tables_dir))


def large_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, mate)`` of every vertex in a matching with at least two thirds of the most pairs possible."""
    return matching.large_matching(edges_table(spark, tables_dir))


# Reference SQL (DuckDB).

_PAIRS = "SELECT proposal, least(src, dst) AS src, greatest(src, dst) AS dst FROM matchings"

DUPLICATE_MATCHED_EDGES_SQL = f"""
SELECT proposal, src, dst, count(*)::BIGINT AS occurrences FROM ({_PAIRS})
GROUP BY proposal, src, dst HAVING count(*) > 1
"""

FOREIGN_MATCHED_EDGES_SQL = f"""
SELECT DISTINCT proposal, src, dst FROM ({_PAIRS}) p
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE least(e.src, e.dst) = p.src AND greatest(e.src, e.dst) = p.dst)
"""

OVERMATCHED_VERTICES_SQL = """
SELECT proposal, id, count(*)::BIGINT AS degree
FROM (SELECT proposal, src AS id FROM matchings UNION ALL SELECT proposal, dst FROM matchings)
GROUP BY proposal, id HAVING count(*) >= 2
"""

VERIFY_MATCHINGS_SQL = f"""
WITH base AS (SELECT proposal, count(*) AS rows FROM matchings GROUP BY proposal),
d AS (SELECT proposal, count(*) AS n FROM ({DUPLICATE_MATCHED_EDGES_SQL}) GROUP BY proposal),
f AS (SELECT proposal, count(*) AS n FROM ({FOREIGN_MATCHED_EDGES_SQL}) GROUP BY proposal),
o AS (SELECT proposal, count(*) AS n FROM ({OVERMATCHED_VERTICES_SQL}) GROUP BY proposal),
x AS (
  SELECT base.proposal, base.rows, coalesce(d.n, 0) AS dup, coalesce(f.n, 0) AS fe, coalesce(o.n, 0) AS ov
  FROM base LEFT JOIN d USING (proposal) LEFT JOIN f USING (proposal) LEFT JOIN o USING (proposal))
SELECT proposal,
       CASE WHEN dup > 0 THEN 'duplicate_edge' WHEN fe > 0 THEN 'not_subset'
            WHEN ov > 0 THEN 'not_matching' ELSE 'ok' END AS status,
       dup::BIGINT AS duplicates, fe::BIGINT AS foreign_edges, ov::BIGINT AS overmatched,
       CASE WHEN dup = 0 AND fe = 0 AND ov = 0 THEN rows END::BIGINT AS size
FROM x
"""
