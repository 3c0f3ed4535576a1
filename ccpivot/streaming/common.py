"""Shared plumbing: file-stream sources and batch-id keyed sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccpivot.scratch import Scratch


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` (``<tables_dir>/<name>.parquet``) as its files arrive.

    A table stored as a folder of part files is streamed from that folder, so
    each new part file is a new batch of rows; a table stored as one file is
    picked out of ``tables_dir`` by name.
    """
    from ccpivot.scratch import is_folder

    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


class StreamState:
    """Folders of one streaming job: its checkpoint and its batch-keyed outputs."""

    def __init__(self, spark: SparkSession, label: str, state_dir: str | None = None):
        self.spark = spark
        self.root = (state_dir or Scratch(spark, label).root).rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def write_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Write one micro-batch; a replay of the same batch replaces it."""
        df.write.mode("overwrite").parquet(self.batch_path(table, batch_id))

    def read(self, table: str, schema: str) -> DataFrame:
        from ccpivot.scratch import path_exists

        path = f"{self.root}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema + ", batch long")
        return self.spark.read.schema(schema + ", batch long").parquet(path)

    def read_last(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """The rows of the last micro-batch that wrote ``table``, or of the last one ``before`` a batch."""
        rows = self.read(table, schema)
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        return rows.where(F.col("batch") == rows.agg(F.max("batch")).first()[0]).drop("batch")

    def run(self, query_builder, available_now: bool = True):
        """Start the stream; with ``available_now`` process what is there and stop."""
        writer = query_builder.option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        q = writer.start()
        if available_now:
            q.awaitTermination()
        return q
