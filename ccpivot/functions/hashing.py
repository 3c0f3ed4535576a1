"""The seeded pseudo-random order of vertices used by PIVOT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_hash(seed: Column, vertex: Column) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<vertex>'``, both in decimal.

    Vertices are ranked by this text, ties by id, so the order depends only on
    the seed and the id: never on row order, partitioning or cluster size.
    """
    return F.md5(F.concat(seed.cast("string"), F.lit(":"), vertex.cast("string")))
