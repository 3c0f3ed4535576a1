"""A PIVOT clustering kept up to date while edge rows keep arriving.

The first micro-batch is clustered from scratch.  Each later one adds its new
pairs to those kept so far, and repairs the last clustering from the changed
vertices outwards.  Every batch publishes the whole clustering, which is what a
fresh run over all rows so far would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.operators.graph import canonical_edges, graph_vertices
from ccpivot.operators.repair import fresh_places, ranked_pairs, repair_places
from ccpivot.streaming.common import StreamState, table_stream

PAIRS, PLACES = "low long, high long", "id long, pivot long, round long"


def current_clustering(state: StreamState) -> DataFrame:
    """``(id, pivot)`` as the last batch left it."""
    return state.read_last("places", PLACES).select("id", "pivot")


def cluster_graph_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, available_now: bool = True,
    seed: int = 42, max_files: int | None = None,
) -> DataFrame:
    """Run the stream over ``edges`` and return ``(id, pivot)`` once the input is consumed.

    ``max_files`` bounds the files that a micro-batch reads.  A stream that goes on
    with a ``state_dir`` must keep its seed.
    """
    state = StreamState(spark, "cluster-stream", state_dir)
    edges = table_stream(spark, tables_dir, "edges", "src long, dst long", max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = canonical_edges(batch)
        # A batch that is run again must not see what its first run left.
        pairs = state.read("pairs", PAIRS).where(F.col("batch") < batch_id).drop("batch")
        places = state.read_last("places", PLACES, before=batch_id)
        state.write_batch(ranked_pairs(rows, seed).join(pairs, ["low", "high"], "left_anti"), "pairs", batch_id)
        if places.isEmpty():
            state.write_batch(fresh_places(rows, seed), "places", batch_id)
            return
        added = spark.read.schema(PAIRS).parquet(state.batch_path("pairs", batch_id))
        new = graph_vertices(rows).join(places, "id", "left_anti").select(
            "id", F.col("id").alias("pivot"), F.lit(1).cast("long").alias("round"))
        repaired = repair_places(pairs.unionByName(added), places.unionByName(new), added, seed)
        state.write_batch(repaired, "places", batch_id)

    state.run(edges.writeStream.foreachBatch(sink), available_now)
    return current_clustering(state)
