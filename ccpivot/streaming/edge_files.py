"""Landed edge files loaded from a stream of lines.

Each micro-batch stages the canonical edges of its valid lines and records,
per file, its lines and first invalid line.  A file is released only while no
invalid line of it has been seen; a file with one is quarantined and its staged
rows are never released.  The released edges are the staged rows of files
that are not quarantined, deduplicated by ``(file, line_no)`` so a replayed
line cannot appear twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.operators.skew import heavy_keys, skew_join
from ccpivot.sources.edge_files import parse_edge_lines
from ccpivot.streaming.common import StreamState, table_stream

STAGED_SCHEMA = "file string, line_no long, src long, dst long"
STATUS_SCHEMA = "file string, lines long, first_bad_line long"


def quarantined_files(state: StreamState) -> DataFrame:
    """``(file, first_bad_line)`` of files with an invalid line so far."""
    st = state.read("file_status", STATUS_SCHEMA)
    return st.groupBy("file").agg(F.min("first_bad_line").alias("first_bad_line")).where(
        F.col("first_bad_line").isNotNull()
    )


def released_edges(state: StreamState) -> DataFrame:
    staged = state.read("staged", STAGED_SCHEMA).drop("batch").dropDuplicates(["file", "line_no"])
    bad = quarantined_files(state).select("file")
    return skew_join(staged, bad, ["file"], "left_anti", heavy_keys(staged.select("file"), ["file"]))


def edge_files_stream_load(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Run the stream over ``edge_lines``; return the released ``(file, line_no, src, dst)``."""
    state = StreamState(spark, "edge-file-stream", state_dir)
    lines = table_stream(spark, tables_dir, "edge_lines", "file string, line_no long, line string")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_edge_lines(batch).persist()
        state.write_batch(
            parsed.where("valid").select(
                "file", "line_no", F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
            ),
            "staged",
            batch_id,
        )
        status = parsed.groupBy("file").agg(
            F.count(F.lit(1)).alias("lines"), F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad_line")
        )
        state.write_batch(status, "file_status", batch_id)
        parsed.unpersist()

    state.run(lines.writeStream.foreachBatch(sink), available_now)
    return released_edges(state)
