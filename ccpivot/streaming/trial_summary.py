"""A per-graph seed-search summary kept up to date as log lines arrive.

Lines are parsed, distinct ``(graph, seed, disagreements)`` trials are kept in
the stream's deduplication state, and a streaming aggregate per graph emits the
graphs that changed in each micro-batch.  The summary is the latest row per
graph.  Restarting from the checkpoint skips processed files, and the trial
deduplication makes a re-read line harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.functions.parsing import trial_line_fields
from ccpivot.streaming.common import StreamState, table_stream

SUMMARY_SCHEMA = "graph string, trials long, best_seed long, best long, mean double, emar double"


def summary_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct trials per graph (update mode)."""
    seed, score = trial_line_fields(F.col("line"))
    trials = (
        lines.select("graph", seed.alias("seed"), score.alias("disagreements"))
        .where(F.col("seed").isNotNull() & F.col("disagreements").isNotNull())
        .dropDuplicates(["graph", "seed", "disagreements"])
    )
    return trials.groupBy("graph").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min(F.struct("disagreements", "seed")).alias("_b"),
        F.avg("disagreements").alias("mean"),
    )


def _finish(agg: DataFrame) -> DataFrame:
    return agg.select(
        "graph",
        F.col("trials").cast("long"),
        F.col("_b.seed").alias("best_seed"),
        F.col("_b.disagreements").alias("best"),
        F.col("mean").cast("double"),
        F.when(F.col("mean") != 0, 3 * F.col("_b.disagreements") / F.col("mean")).cast("double").alias("emar"),
    )


def current_summary(state: StreamState) -> DataFrame:
    """The latest summary row of every graph."""
    rows = state.read("summary", SUMMARY_SCHEMA)
    latest = rows.groupBy("graph").agg(F.max_by(F.struct(*rows.columns), "batch").alias("r"))
    return latest.select("r.*").drop("batch")


def trial_summary_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, available_now: bool = True
) -> DataFrame:
    """Run the stream over ``trial_lines`` and return the summary once the input is consumed."""
    state = StreamState(spark, "trial-summary-stream", state_dir)
    lines = table_stream(spark, tables_dir, "trial_lines", "graph string, line string")

    def sink(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(_finish(batch), "summary", batch_id)

    state.run(summary_updates(lines).writeStream.outputMode("update").foreachBatch(sink), available_now)
    return current_summary(state)
