"""The session's shared checkpoint folder, and fresh folders under it.

Iterative jobs (PIVOT rounds, seed batches) cut their lineage with
``DataFrame.checkpoint``, which writes under ``spark.checkpoint.dir``, a folder
every executor can reach.  Outputs written without an explicit folder go to a
fresh folder beside them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    The library never picks a machine-local folder on its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


class Scratch:
    """A fresh folder for the files of one run, under the checkpoint folder.

    Jobs that write results without being given an output folder, and streams
    without a state folder, place them here; nothing in it is ever deleted by
    the library.
    """

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def report_rows(rows: DataFrame, label: str) -> str:
    """Write all ``rows`` of a report to a new Parquet table, and log its path and row count as a warning.

    Nothing is logged when the report is empty.  Returns the path.
    """
    spark = rows.sparkSession
    path = Scratch(spark, "report").path(label)
    rows.write.parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        log.warning("%s: %d rows, listed in %s", label, n, path)
    return path
