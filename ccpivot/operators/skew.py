"""Joins that stay balanced when a few keys hold a large share of the rows.

Graphs have hubs: one vertex may be an endpoint of a third of all edge rows.
A plain shuffle join on the vertex id sends all of the hub's rows to one task.
Here the heavy keys are found first, with a threshold that proves their number
small, and the rows with a heavy key are joined map-side against a broadcast of
the other side restricted to those keys.  Only the light rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many keys are treated as heavy, so the broadcast stays small.
DEFAULT_MAX_HEAVY = 100_000
# Below this many rows a key fits comfortably in one task whatever its share.
DEFAULT_MIN_HEAVY_ROWS = 10_000


def heavy_threshold(counts: DataFrame, count_col: str, max_heavy: int, min_rows: int):
    """Row count from which a key is heavy: at least ``sum(counts) / max_heavy``.

    Since the counts add up to the total, no more than ``max_heavy`` keys can
    reach it.  Evaluated lazily as a scalar subquery.
    """
    return counts.agg(
        F.greatest(F.lit(min_rows), F.ceil(F.sum(count_col) / F.lit(max_heavy))).cast("long")
    ).scalar()


def heavy_keys(
    table: DataFrame,
    key_cols: Sequence[str],
    *,
    max_heavy: int = DEFAULT_MAX_HEAVY,
    min_rows: int = DEFAULT_MIN_HEAVY_ROWS,
) -> DataFrame:
    """Distinct values of ``key_cols`` that occur in at least the heavy threshold of rows.

    The result has at most ``max_heavy`` rows by construction.
    """
    counts = table.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_rows"))
    threshold = heavy_threshold(counts, "_rows", max_heavy, min_rows)
    return counts.where(F.col("_rows") >= threshold).select(*key_cols)


def skew_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str,
    heavy: DataFrame | None,
) -> DataFrame:
    """``big.join(small, on, how)`` with the heavy keys joined map-side.

    ``small`` must hold at most one row per key, so its heavy part is no larger
    than ``heavy``.  ``heavy`` holds the columns ``on`` and has a proven bound.
    Supports inner, left, left_semi and left_anti joins.
    """
    on = list(on)
    keep = big.columns if how in ("left_semi", "left_anti") else None
    if heavy is None:
        out = big.join(small, on, how)
    else:
        hot_keys = F.broadcast(heavy.select(*on))
        big_hot = big.join(hot_keys, on, "left_semi")
        big_cold = big.join(hot_keys, on, "left_anti")
        small_hot = small.join(hot_keys, on, "left_semi")
        out = big_hot.join(F.broadcast(small_hot), on, how).unionByName(big_cold.join(small, on, how))
    return out.select(*keep) if keep else out
