"""Approximate graph statistics from mergeable sketches.

HyperLogLog++ counts distinct vertices and pairs, and percentile_approx gives
degree and cluster-size quantiles.  Both keep a fixed-size state per task and
merge it, so no group or task ever holds the full set of values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.operators.graph import edge_ends

# Relative standard deviation of the distinct counts: a 2% bound is 4 sigma.
DEFAULT_RSD = 0.005
# percentile_approx rank error is about 1/accuracy of the row count.
DEFAULT_ACCURACY = 100_000


def approx_vertex_count(edges: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: ``vertices_estimate`` of the distinct endpoints."""
    return edge_ends(edges).agg(F.approx_count_distinct("id", rsd).cast("double").alias("vertices_estimate"))


def approx_distinct_pairs(edges: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: ``pairs_estimate`` of distinct unordered pairs, loops included."""
    pair = F.struct(F.least("src", "dst"), F.greatest("src", "dst"))
    return edges.agg(F.approx_count_distinct(pair, rsd).cast("double").alias("pairs_estimate"))


def approx_quantiles(
    values: DataFrame,
    value_col: str,
    qs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    out_col: str | None = None,
) -> DataFrame:
    """``(keys..., q, <value>)`` per requested quantile, one sketch per group."""
    out_col = out_col or value_col
    arr = F.percentile_approx(value_col, list(qs), accuracy).alias("_v")
    grouped = values.groupBy(*keys).agg(arr) if keys else values.agg(arr)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return grouped.select(
        *keys, F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v"))).alias("_z")
    ).select(*keys, F.col("_z.q").alias("q"), F.col("_z.v").cast("long").alias(out_col))
