"""Vertex degrees maintained while edge rows keep arriving.

A streaming count per vertex over exploded edge ends; partial aggregation in
each task keeps a hub's many rows from reaching one reducer.  Each micro-batch
writes the vertices whose degree changed; the degree table is the latest row
per vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.streaming.common import StreamState, table_stream


def current_degrees(state: StreamState) -> DataFrame:
    rows = state.read("degrees", "id long, degree long")
    return rows.groupBy("id").agg(F.max_by("degree", "batch").alias("degree"))


def vertex_degrees_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Run the stream over ``edges`` and return ``(id, degree)`` once the input is consumed."""
    state = StreamState(spark, "degree-stream", state_dir)
    edges = table_stream(spark, tables_dir, "edges", "src long, dst long")
    counts = edges.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch, "degrees", batch_id)

    state.run(counts.writeStream.outputMode("update").foreachBatch(sink), available_now)
    return current_degrees(state)
