"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def edges_table(spark: SparkSession, folder: str) -> DataFrame:
    """The graph: ``(src, dst)``, a bag of rows in either direction."""
    return read_table(spark, folder, "edges").select("src", "dst")


def clusterings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied clusterings: ``(run, id, cluster)``, cluster nullable."""
    return read_table(spark, folder, "clusterings").select("run", "id", "cluster")


def matchings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed matchings: ``(proposal, src, dst)``."""
    return read_table(spark, folder, "matchings").select("proposal", "src", "dst")


def edge_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed edge files: ``(file, line_no, line)``."""
    return read_table(spark, folder, "edge_lines").select("file", "line_no", "line")


def trial_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw seed-search log lines: ``(graph, line)``."""
    return read_table(spark, folder, "trial_lines").select("graph", "line")
