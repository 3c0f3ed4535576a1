"""Seeded parallel PIVOT clustering.

Vertices get a pseudo-random rank from the seed.  Each round, every live vertex
ranked below all of its live neighbours becomes a pivot and names its cluster
by its own rank; every other live vertex next to a pivot of this round joins
the lowest-ranked one.  Assigned vertices leave the graph and the rounds repeat
until no vertex is live.  A vertex goes to the pivot of the earliest round that
reaches it, so memberships can differ from sequential PIVOT while the pivots
are the same: the greedy maximal independent set in rank order.

The work is done in rank space: each vertex is replaced by its rank once, and
each distinct non-loop pair is stored once as ``(lo, hi)`` with ``lo < hi``.
A round then needs one distinct, one semi join, one grouped ``min`` and two anti
joins.  Every round is checkpointed to the shared checkpoint folder, so the plan
of round k does not grow with k and a lost executor costs one round at most.

A round only asks whether a vertex is in some set: the pivots, or those just
assigned.  Ranks count from 1 without gaps, so such a set is sent to every task,
as rows while they are few and as one bit per vertex otherwise, and the pairs stay
where they are.  Only the claims on vertices are shuffled.  Beyond some hundred
million vertices the joins shuffle, and pairs at hub vertices (a bounded set found
once) are joined map-side so that no task receives a hub's share of the graph.
Scores need the clusters of both ends, but only of pairs whose ends were assigned
in one round; these are kept apart and joined when a score is asked for.

Tables may hold many graphs at once, told apart by ``keys`` columns (a file, a
seed).  All graphs then advance together in one loop.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ccpivot.functions.hashing import rank_hash
from ccpivot.operators.skew import DEFAULT_MAX_HEAVY, DEFAULT_MIN_HEAVY_ROWS, skew_join
from ccpivot.scratch import Scratch

log = logging.getLogger(__name__)

# Hex digits of the hash prefix that splits the ranking into buckets (16**3 = 4096).
DEFAULT_RANK_BUCKET_DIGITS = 3
# Bytes a broadcast hash table spends per vertex row, counted generously.
BROADCAST_BYTES_PER_ROW = 64
# 64-bit words in a row of a packed vertex set, and rows of about 300 bytes that may be sent to every task.
PACKED_WORDS = 32
MAX_PACKED_ROWS = 250_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared checkpoint folder and cut its lineage.

    Reading a few columns of it, or rows of one kind, costs a fraction of what
    Spark's own checkpoints do, which hold every row as a serialized object.

    Broadcast joins keep their input's partitions and unions add them up, so
    the partition count is capped at ``spark.sql.shuffle.partitions`` first
    (a coalesce, which never shuffles).
    """
    spark = df.sparkSession
    path = Scratch(spark, "table").root
    target = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.coalesce(target).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize` that also returns aggregate ``metrics`` of the rows.

    The metrics are gathered by the writing job itself, with no extra job.
    """
    obs = Observation()
    out = materialize(df.observe(obs, *metrics))
    return out, obs.get


def broadcast_row_limit(spark: SparkSession) -> int:
    """Vertex rows that may be broadcast, from ``spark.sql.autoBroadcastJoinThreshold``."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", raw)
    if not m:
        return 0
    n = int(m.group(1)) * {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}[m.group(2)]
    return max(n, 0) // BROADCAST_BYTES_PER_ROW


def _seed_column(seed: int | None) -> Column:
    if seed is None:
        return F.col("seed")
    return F.lit(int(seed)).cast("long")


def number_by_hash(
    rows: DataFrame, hashed: Column, ties: Sequence[str], name: str, keys: Sequence[str] = (),
    bucket_digits: int = DEFAULT_RANK_BUCKET_DIGITS,
) -> DataFrame:
    """Number ``rows`` 1..n per graph, in column ``name``, by a hexadecimal hash and then by ``ties``.

    A global ``row_number`` would sort every row in one task.  Instead the
    rows are split into buckets by a prefix of the hash, numbered within each
    bucket, and shifted by the number of rows in earlier buckets.  The offsets
    table has at most ``16**bucket_digits`` rows per graph.
    """
    keys = list(keys)
    v = rows.withColumn("_h", hashed).withColumn("_b", F.substring("_h", 1, bucket_digits))
    counts = v.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if not keys:
        # One row per bucket: bounded by 16**bucket_digits whatever the graph size.
        offsets = F.broadcast(offsets)
    within = Window.partitionBy("_b", *keys).orderBy("_h", *ties)
    numbered = v.withColumn("_rn", F.row_number().over(within))
    out = numbered.join(offsets, [*keys, "_b"])
    return out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop("_h", "_b", "_rn", "_off")


def rank_vertices(
    vertices: DataFrame,
    seed: int | None = None,
    keys: Sequence[str] = (),
    bucket_digits: int = DEFAULT_RANK_BUCKET_DIGITS,
) -> DataFrame:
    """Give each vertex a distinct rank 1..n per graph, ordered by ``(md5('<seed>:<id>'), id)``.

    ``vertices`` has ``(keys..., id, ...)`` with distinct ids per graph; other
    columns are carried through.  With ``seed=None`` the seed is read from a
    ``seed`` column, so one table can rank many seeds at once.
    """
    return number_by_hash(vertices, rank_hash(_seed_column(seed), F.col("id")), ["id"], "rank", keys, bucket_digits)


def vertex_table(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., id, degree, loops)`` for every endpoint, loops included.

    ``degree`` counts edge-row ends (a loop adds 2); ``loops`` counts loop rows.
    """
    ends = edges.select(
        *keys,
        F.explode(F.array("src", "dst")).alias("id"),
        (F.col("src") == F.col("dst")).cast("long").alias("_loop"),
    )
    return ends.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("degree"),
        F.expr("sum(_loop) div 2").alias("loops"),
    )


def pack_ranks(members: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The set of ranks ``r`` in ``members`` ``(keys..., r)`` as bits: ``(keys..., _block, _words)``.

    Repeats are merged map-side, so a pair-sized input shuffles next to nothing.
    """
    words = members.groupBy(*keys, F.expr("r div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(r % 64)))").alias("_bits"))
    row = ", ".join(f"max(CASE WHEN _word % {PACKED_WORDS} = {i} THEN _bits END)" for i in range(PACKED_WORDS))
    return words.groupBy(*keys, F.expr(f"_word div {PACKED_WORDS}").alias("_block")).agg(
        F.expr(f"array({row})").alias("_words"))


class VertexJoin:
    """How pair-sized tables join a vertex-sized table in this round.

    ``broadcast``: the vertex side has a checked row count under the
    broadcast limit, so it is shipped to every task and pairs stay put.
    Otherwise the join shuffles; with ``hubs_r`` ``(keys..., r)``, pairs at a
    hub end are joined map-side against the hubs' part of the vertex side.
    ``packed``: sets of vertices, whose columns don't matter, are sent to
    every task as bits all the same.
    """

    def __init__(self, keys: Sequence[str], broadcast: bool, hubs_r: DataFrame | None = None, packed: bool = False):
        self.keys = list(keys)
        self.broadcast = broadcast
        self.hubs_r = hubs_r
        self.packed = packed and not broadcast

    def vertex_set(self, members: DataFrame, repeats: bool = False) -> DataFrame:
        """The vertices of ``members`` ``(keys..., r)`` in the form that :meth:`mark` and :meth:`without` take.

        ``repeats`` tells that a vertex may have several rows.
        """
        members = members.select(*self.keys, "r")
        if self.packed:
            return pack_ranks(members, self.keys)
        return members.distinct() if repeats else members

    def mark(self, rows: DataFrame, end: str, vset: DataFrame, name: str) -> DataFrame:
        """``rows`` with a boolean column ``name`` that tells whether the vertex in column ``end`` is in ``vset``."""
        if self.packed:
            block = F.expr(f"{end} div {64 * PACKED_WORDS}")
            found = rows.withColumn("_block", block).join(F.broadcast(vset), [*self.keys, "_block"], "left")
            member = F.expr(f"getbit(_words[int({end} div 64 % {PACKED_WORDS})], int({end} % 64)) = 1")
        else:
            found, member = self.join(rows, end, vset.withColumn("_in", F.lit(True)), "left"), F.col("_in")
        return found.select(*rows.columns, F.coalesce(member, F.lit(False)).alias(name))

    def without(self, live: DataFrame, vset: DataFrame) -> DataFrame:
        """The vertices ``live`` ``(keys..., r)`` that are not in ``vset``."""
        if self.packed:
            return self.mark(live, "r", vset, "_in").where("NOT _in").drop("_in")
        return live.join(F.broadcast(vset) if self.broadcast else vset, [*self.keys, "r"], "left_anti")

    def join(self, pairs: DataFrame, end: str, vset: DataFrame, how: str) -> DataFrame:
        """Join ``pairs`` on column ``end`` with ``vset`` ``(keys..., r, ...)``."""
        side = vset.withColumnRenamed("r", end)
        # The vertex comes first: sorting by a key with few values, such as a seed, compares whole rows.
        on = [end, *self.keys]
        if self.broadcast:
            return pairs.join(F.broadcast(side), on, how)
        # One row per vertex is hashed, so that the pairs, which are many more, needn't be sorted.
        hashed = side.hint("shuffle_hash")
        if self.hubs_r is None:
            return pairs.join(hashed, on, how)
        flag = F.col(f"{end}_hub")
        hot_side = side.join(F.broadcast(self.hubs_r.withColumnRenamed("r", end)), on, "left_semi")
        hot = pairs.where(flag).join(F.broadcast(hot_side), on, how)
        cold = pairs.where(~flag).join(hashed, on, how)
        return hot.unionByName(cold)


def pair_counts(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., a, b, mult)``: each unordered pair once (``a <= b``), loops included.

    ``mult`` counts the given rows of the pair in either direction.  Partial
    aggregation collapses repeats map-side, before the shuffle.  A row with a
    missing endpoint fails the job rather than become a loop.
    """
    from ccpivot.operators.graph import canonical_edges

    return (
        canonical_edges(edges, keys=keys)
        .select(*keys, F.col("src").alias("a"), F.col("dst").alias("b"))
        .groupBy(*keys, "a", "b")
        .agg(F.count(F.lit(1)).alias("mult"))
    )


def vertex_table_from_pairs(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., id, degree, loops)`` from pair counts; a loop adds 2 to the degree."""
    ends = pairs.select(
        *keys,
        F.explode(F.array("a", "b")).alias("id"),
        "mult",
        (F.col("a") == F.col("b")).alias("_loop"),
    )
    return ends.groupBy(*keys, "id").agg(
        F.sum("mult").alias("degree"),
        F.expr("sum(CASE WHEN _loop THEN mult ELSE 0 END) div 2").alias("loops"),
    )


def rank_space_pairs(
    counts: DataFrame, ranks: DataFrame, keys: Sequence[str] = (), hubs: DataFrame | None = None,
    broadcast: bool = False, seeds: Sequence[int] | None = None,
) -> DataFrame:
    """Non-loop pairs as ``(keys..., lo, hi, mult, lo_hub, hi_hub)`` in rank space.

    ``counts`` comes from :func:`pair_counts`; ``ranks`` has ``(keys..., id,
    rank)``.  With ``broadcast`` the ranks are shipped to every task;
    otherwise rows at ``hubs`` ``(keys..., id)`` join map-side.

    With ``seeds``, ``ranks`` and ``hubs`` have a ``seed`` too, and so has the
    result.  Each pair then meets the ranks of its ends under all seeds at once,
    and is copied per seed only after that.
    """
    keys = list(keys)
    if seeds:
        by_seed = [F.max(F.when(F.col("seed") == int(s), F.col("rank"))).alias(f"s{i}") for i, s in enumerate(seeds)]
        ranks = ranks.groupBy("id", *keys).agg(*by_seed).select(
            *keys, "id", F.struct(*[f"s{i}" for i in range(len(seeds))]).alias("rank"))
        hubs = None if hubs is None else hubs.select(*keys, "id").distinct()
    pairs = counts.where(F.col("a") != F.col("b"))
    if hubs is None:
        marked = ranks.withColumn("hub", F.lit(False))
    else:
        flag = F.broadcast(hubs.select(*keys, "id").withColumn("hub", F.lit(True)))
        marked = ranks.join(flag, [*keys, "id"], "left").withColumn("hub", F.coalesce("hub", F.lit(False)))
    for end in ("a", "b"):
        side = marked.select(*keys, F.col("id").alias(end), F.col("rank").alias(f"r{end}"), F.col("hub").alias(f"{end}_hub"))
        if broadcast:
            pairs = pairs.join(F.broadcast(side), [end, *keys])
        else:
            side_hubs = None if hubs is None else hubs.select(*keys, F.col("id").alias(end))
            pairs = skew_join(pairs, side.hint("shuffle_hash"), [end, *keys], "inner", side_hubs)
    if seeds:
        copies = F.array(*[
            F.struct(F.lit(int(s)).cast("long").alias("seed"), F.col(f"ra.s{i}").alias("ra"), F.col(f"rb.s{i}").alias("rb"))
            for i, s in enumerate(seeds)])
        pairs = pairs.select(*keys, "mult", "a_hub", "b_hub", F.inline(copies))
        keys = [*keys, "seed"]
    a_low = F.col("ra") < F.col("rb")
    return pairs.select(
        *keys,
        F.least("ra", "rb").alias("lo"),
        F.greatest("ra", "rb").alias("hi"),
        "mult",
        F.when(a_low, F.col("a_hub")).otherwise(F.col("b_hub")).alias("lo_hub"),
        F.when(a_low, F.col("b_hub")).otherwise(F.col("a_hub")).alias("hi_hub"),
    )


def select_pivots(live_edges: DataFrame, live: DataFrame, vj: VertexJoin | None = None) -> DataFrame:
    """Live vertices ``(keys..., r)`` ranked below all live neighbours.

    A vertex that is the higher end of any live pair is not a pivot.  Repeats
    are merged map-side first, so a hub sends one row per task.
    """
    vj = vj or VertexJoin([], False)
    return vj.without(live, vj.vertex_set(live_edges.select(*vj.keys, F.col("hi").alias("r")), repeats=True))


def assign_to_pivots(live_edges: DataFrame, pivots: DataFrame, vj: VertexJoin) -> DataFrame:
    """``(keys..., r, cluster, is_pivot)`` for this round's pivots and their live neighbours.

    A pivot names its cluster by its own rank; a neighbour takes the lowest
    rank among its pivot neighbours.  Pivots are never adjacent.
    """
    keys = vj.keys
    from_pivot = vj.mark(live_edges.select(*keys, "lo", "hi", "lo_hub"), "lo", vj.vertex_set(pivots), "_pivot").where("_pivot")
    claimed = from_pivot.groupBy(*keys, "hi").agg(F.min("lo").alias("cluster"))
    return pivots.select(*keys, "r", F.col("r").alias("cluster"), F.lit(True).alias("is_pivot")).unionByName(
        claimed.select(*keys, F.col("hi").alias("r"), "cluster", F.lit(False).alias("is_pivot"))
    )


def residual_edges(live_edges: DataFrame, gone: DataFrame, vj: VertexJoin) -> DataFrame:
    """Live pairs with neither end in the vertex set ``gone`` (an induced subgraph in rank space)."""
    ends = vj.mark(vj.mark(live_edges, "lo", gone, "_lo_gone"), "hi", gone, "_hi_gone")
    return ends.where("NOT _lo_gone AND NOT _hi_gone").select(*live_edges.columns)


def pivot_round(
    live_edges: DataFrame, live: DataFrame, vj: VertexJoin
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One synchronous round as lazy plans: ``(assigned, live_edges', live')``.

    ``assigned`` is ``(keys..., r, cluster, is_pivot)``; the residual pairs
    and live vertices keep their ranks.  :func:`pivot_clustering` runs the
    same steps with a checkpoint after the assignments.
    """
    assigned = assign_to_pivots(live_edges, select_pivots(live_edges, live, vj), vj)
    gone = vj.vertex_set(assigned)
    return assigned, residual_edges(live_edges, gone, vj), vj.without(live, gone)


def same_cluster_pairs(pairs: DataFrame, assigned: DataFrame, vj: VertexJoin) -> DataFrame:
    """Those of ``pairs`` whose ends have one cluster in ``assigned``: ``(keys..., mult)``."""
    for end in ("lo", "hi"):
        pairs = vj.join(pairs, end, assigned.select(*vj.keys, "r", F.col("cluster").alias(f"c_{end}")), "inner")
    return pairs.where("c_lo = c_hi").select(*vj.keys, "mult")


@dataclass
class PreparedGraph:
    """What PIVOT needs of a graph whatever the seed, checkpointed: see :func:`prepare_graph`."""

    counts: DataFrame
    vertices: DataFrame

    @property
    def sparkSession(self) -> SparkSession:
        return self.counts.sparkSession


def prepare_graph(edges: DataFrame | PreparedGraph, keys: Sequence[str] = ()) -> PreparedGraph:
    """Read ``edges`` once into pair counts and vertices, for any number of PIVOT runs."""
    if isinstance(edges, PreparedGraph):
        return edges
    counts = materialize(pair_counts(edges, keys))
    return PreparedGraph(counts, materialize(vertex_table_from_pairs(counts, keys)))


@dataclass
class PivotResult:
    """The outcome of :func:`pivot_clustering`; every table is lazy over checkpoints.

    ``ranks``: ``(keys..., id, rank, degree, loops)`` for every vertex.
    ``hubs``: ``(keys..., id, r)`` of the hub vertices, or None when there are none.
    ``pairs``: the loop-free graph in rank space ``(keys..., lo, hi, mult, ...)``.
    ``assigned``: ``(keys..., r, cluster, is_pivot, round)`` in rank space.
    ``vertices``: the number of vertices over all graphs.
    ``met``: the pairs whose ends were assigned in the same round; no other has both in one cluster.
    """

    keys: list[str]
    seed: int | None
    ranks: DataFrame
    hubs: DataFrame | None
    pairs: DataFrame
    assigned: DataFrame
    rounds: int
    vertices: int = 0
    met: DataFrame | None = None
    timings: list[float] = field(default_factory=list)

    @property
    def hubs_r(self) -> DataFrame | None:
        return None if self.hubs is None else self.hubs.select(*self.keys, "r")

    def vertex_join(self) -> VertexJoin:
        """Joins against a table with one row per vertex of the result."""
        limit = broadcast_row_limit(self.ranks.sparkSession)
        return VertexJoin(self.keys, 0 < self.vertices <= limit, self.hubs_r)

    @property
    def inside(self) -> DataFrame:
        """``(keys..., mult)`` of the pairs with both ends in one cluster."""
        return same_cluster_pairs(self.met, self.assigned, self.vertex_join())

    def _by_rank(self) -> DataFrame:
        return self.ranks.select(*self.keys, F.col("rank").alias("r"), "id")

    def vertex_rounds(self) -> DataFrame:
        """``(keys..., id, cluster, round, is_pivot)`` for every vertex."""
        return self.assigned.join(self._by_rank(), [*self.keys, "r"]).select(
            *self.keys, "id", "cluster", "round", "is_pivot"
        )

    def clustering(self) -> DataFrame:
        """``(keys..., id, cluster)``: one row per input vertex, cluster = its pivot's rank."""
        return self.vertex_rounds().select(*self.keys, "id", "cluster")

    def labeled_pairs(self) -> DataFrame:
        """Rank-space pairs with the cluster of each end: ``c_lo``, ``c_hi``."""
        vj = self.vertex_join()
        out = self.pairs
        for end in ("lo", "hi"):
            side = self.assigned.select(*self.keys, "r", F.col("cluster").alias(f"c_{end}"))
            out = vj.join(out, end, side, "inner")
        return out


def pivot_setup(
    edges: DataFrame | PreparedGraph,
    seed: int | None = None,
    *,
    keys: Sequence[str] = (),
    ranks: DataFrame | None = None,
    max_hubs: int = DEFAULT_MAX_HEAVY,
    hub_min_degree: int = DEFAULT_MIN_HEAVY_ROWS,
    bucket_digits: int = DEFAULT_RANK_BUCKET_DIGITS,
    seeds: Sequence[int] | None = None,
) -> tuple[DataFrame, DataFrame | None, DataFrame, int]:
    """Checkpoint the vertex ranks, the hub list and the rank-space pairs.

    Returns ``(ranks, hubs, pairs, n)``.  ``ranks``: ``(keys..., id, rank,
    degree, loops)``.  ``hubs``: ``(keys..., id, r)`` of vertices with degree
    at least ``sum(degree) / max_hubs`` (and ``hub_min_degree``), so at most
    ``max_hubs`` rows; None when empty.  ``pairs``: ``(keys..., lo, hi, mult,
    lo_hub, hi_hub)``.  ``n``: vertices over all graphs.

    With ``seeds``, every graph is ranked once per seed and a ``seed`` key is
    added; pair counts and degrees, which do not depend on the seed, are
    computed once and only then copied per seed.
    """
    keys = list(keys)
    if seed is None and ranks is None and not seeds and "seed" not in keys:
        raise ValueError("give a seed, ranks, or a 'seed' key column")
    spark = edges.sparkSession
    # The input is read once: pair counts feed both the vertex table and the
    # rank-space pairs.
    graph = prepare_graph(edges, keys)
    counts, vt = graph.counts, graph.vertices
    graph_keys = keys
    if seeds:
        per_seed = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in seeds])).alias("seed")
        vt = vt.select("*", per_seed)
        keys = [*keys, "seed"]
    if ranks is None:
        ranked = rank_vertices(vt, seed, keys, bucket_digits)
    else:
        ranked = vt.join(ranks.select(*keys, "id", "rank"), [*keys, "id"])
    R, stats = materialize_observed(
        ranked.select(*keys, "id", "rank", "degree", "loops"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("degree"), F.lit(0)).alias("ends"),
        F.coalesce(F.max("degree"), F.lit(0)).alias("top"),
    )
    n = int(stats["n"])
    threshold = max(hub_min_degree, -(-int(stats["ends"]) // max_hubs))
    hubs = None
    if n and stats["top"] >= threshold:
        # At most max_hubs vertices can reach the threshold: a bounded broadcast.
        hubs = materialize(R.where(F.col("degree") >= F.lit(threshold)).select(*keys, "id", F.col("rank").alias("r")))
    small = 0 < n <= broadcast_row_limit(spark)
    pairs = materialize(rank_space_pairs(counts, R, graph_keys, hubs, broadcast=small, seeds=seeds))
    return R, hubs, pairs, n


def packs_well(ranks: DataFrame, n: int, keys: Sequence[str] = (), seeds: Sequence[int] | None = None) -> bool:
    """Whether a set of the ``n`` vertices in ``ranks`` may be sent to every task as bits.

    Each graph has rows of its own, so very many small graphs don't pack.
    """
    most = MAX_PACKED_ROWS - n // (64 * PACKED_WORDS)
    if n <= broadcast_row_limit(ranks.sparkSession) or most <= 0:
        return False
    return (ranks.select(*keys).distinct().count() if keys else 1) * len(seeds or [0]) <= most


def pivot_clustering(
    edges: DataFrame | PreparedGraph,
    seed: int | None = None,
    *,
    keys: Sequence[str] = (),
    ranks: DataFrame | None = None,
    max_rounds: int | None = None,
    max_hubs: int = DEFAULT_MAX_HEAVY,
    hub_min_degree: int = DEFAULT_MIN_HEAVY_ROWS,
    bucket_digits: int = DEFAULT_RANK_BUCKET_DIGITS,
    on_graphs_done: Callable[[PivotResult, list[tuple]], None] | None = None,
    seeds: Sequence[int] | None = None,
    on_round: Callable[[int, dict[tuple, int]], set[tuple]] | None = None,
) -> PivotResult:
    """Cluster ``edges`` ``(keys..., src, dst)`` with seeded parallel PIVOT.

    Runs Spark jobs: a few to set up, then two checkpoints and one count per
    round.  ``ranks`` ``(keys..., id, rank)`` fixes the permutation instead of
    the seed.  ``seeds`` runs one graph per seed and key, with a ``seed`` key
    column in every result table.  ``on_graphs_done(result, keys)`` is called
    as soon as some graphs (for example the seeds of a batch) have no live
    vertex left.  ``on_round(round, settled)`` is called after each round with
    the disagreements that are final for each graph still running, on distinct
    pairs without loops, and returns the graphs to give up; it is meant for a few
    graphs.  If
    ``max_rounds`` is reached with live vertices the run fails rather than
    return a partial clustering.
    """
    keys = list(keys)
    spark = edges.sparkSession
    t0 = time.time()
    R, hubs, pairs, n = pivot_setup(
        edges, seed, keys=keys, ranks=ranks, max_hubs=max_hubs, hub_min_degree=hub_min_degree,
        bucket_digits=bucket_digits, seeds=seeds,
    )
    given_keys = keys
    if seeds:
        keys = [*keys, "seed"]
    result = PivotResult(keys, seed, R, hubs, pairs, spark.createDataFrame([], _assigned_schema(R, keys)), 0, n)
    log.info("pivot setup %.2fs, %d vertices", time.time() - t0, n)
    limit = broadcast_row_limit(spark)
    by_key = bool(on_graphs_done and keys)

    live = R.select(*keys, F.col("rank").alias("r"))
    live_edges = pairs.select(*keys, "lo", "hi", "mult", "lo_hub", "hi_hub")
    n_live, n_edges, hubs_r = n, 1, result.hubs_r
    live_keys = {tuple(r) for r in R.select(*keys).distinct().collect()} if by_key else None
    parts: list[DataFrame] = []
    packed = packs_well(R, n, given_keys, seeds)
    met = [live_edges.limit(0)]
    settled = _RoundTotals(keys, pairs) if on_round else None
    k = 0
    while n_live > 0:
        k += 1
        if max_rounds is not None and k > max_rounds:
            raise RuntimeError(f"PIVOT did not finish within {max_rounds} rounds")
        tr = time.time()
        round_tag = F.lit(k).cast("long").alias("round")
        if n_edges == 0:
            # No live pair: every live vertex is a pivot, and the run ends.
            parts.append(materialize(live.select(
                *keys, "r", F.col("r").alias("cluster"), F.lit(True).alias("is_pivot"), round_tag)))
            n_live = 0
        else:
            # Checkpoint the assignments first, then the next round's input
            # computed from them: two small plans.  When the live vertices fit
            # in a broadcast (a counted bound), as rows or as bits, pairs never move.
            small = n_live <= limit
            if small or packed:
                hubs_r = None
            vj = VertexJoin(keys, small, hubs_r, packed)
            assigned_k = materialize(assign_to_pivots(live_edges, select_pivots(live_edges, live, vj), vj))
            parts.append(assigned_k.select("*", round_tag))
            nxt = _next_state(live_edges, live, assigned_k, vj)
            if hubs_r is not None:
                nxt = nxt.join(F.broadcast(hubs_r.withColumn("_hub", F.lit(True))), [*keys, "r"], "left")
            else:
                nxt = nxt.withColumn("_hub", F.lit(None).cast("boolean"))
            metrics = _state_metrics()
            if by_key:
                live_key = F.when(F.col("kind") == "live", F.struct(*keys))
                metrics.append(F.collect_set(live_key).alias("live_keys"))
            state, counts = materialize_observed(nxt, *metrics)
            if hubs_r is not None and not counts["live_hubs"]:
                hubs_r = None  # every hub is assigned: no more hub rows to split off
            n_live, n_edges = int(counts["live"]), int(counts["edge"])
            live = state.where(F.col("kind") == "live").select(*keys, "r")
            live_edges = state.where(F.col("kind") == "edge").select(*keys, "lo", "hi", "mult", "lo_hub", "hi_hub")
            met.append(state.where(F.col("kind") == "met").select(*keys, "lo", "hi", "mult", "lo_hub", "hi_hub"))
            if settled is not None and (lost := on_round(k, settled.add(state, assigned_k, met[-1], result.vertex_join()))):
                kept = F.lit(True)
                for key in lost:
                    kept &= ~reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(keys, key)))
                live, live_edges = live.where(kept), live_edges.where(kept)
                n_live, n_edges = settled.drop(lost)
        result.timings.append(time.time() - tr)
        if by_key:
            # The graphs of a batch are few: their live set comes with the counts.
            still = {tuple(r) for r in counts["live_keys"]} if n_live else set()
            done_now = sorted(live_keys - still)
            live_keys = still
            if done_now:
                result.assigned, result.rounds, result.met = _union_all(parts), k, _union_all(met)
                on_graphs_done(result, done_now)
    result.met = _union_all(met)
    if k:
        result.assigned, result.rounds = _union_all(parts), k
    log.info("pivot: %d rounds in %.2fs", k, time.time() - t0)
    return result


class _RoundTotals:
    """Disagreements that are final, per graph, added up round by round.

    Every pair is settled when the first of its ends is assigned: a neighbour
    is lost unless both ends join one cluster, and so is every pair of members
    that aren't neighbours.
    """

    def __init__(self, keys: Sequence[str], pairs: DataFrame):
        self.keys = list(keys)
        self.all_pairs = {tuple(r)[:-1]: r[-1] for r in pairs.groupBy(*keys).count().collect()}
        self.within: dict[tuple, int] = {}
        self.live: dict[tuple, tuple[int, int]] = {}

    def add(self, state: DataFrame, assigned: DataFrame, met: DataFrame, vj: VertexJoin) -> dict[tuple, int]:
        """Count a round's result, and return the disagreements settled so far in the graphs it touched."""
        kind = F.col("kind")
        counts = state.groupBy(*self.keys).agg(*[F.count_if(kind == x) for x in ("live", "edge")]).collect()
        found = {tuple(r)[:-2]: tuple(r)[-2:] for r in counts}
        joined = {tuple(r)[:-1]: r[-1] for r in same_cluster_pairs(met, assigned, vj).groupBy(*self.keys).count().collect()}
        sizes = assigned.groupBy(*self.keys, "cluster").agg(F.count(F.lit(1)).alias("size"))
        within = sizes.groupBy(*self.keys).agg(F.expr("sum(size * (size - 1) div 2)")).collect()
        out = {}
        for *key, n in within:
            key = tuple(key)
            live, edges = found.get(key, (0, 0))
            self.live[key] = live, edges
            self.within[key] = self.within.get(key, 0) + n - 2 * joined.get(key, 0)
            out[key] = self.all_pairs.get(key, 0) - edges + self.within[key]
        return out

    def drop(self, keys: set[tuple]) -> tuple[int, int]:
        """Forget some graphs; live vertices and pairs of the others."""
        for key in keys:
            self.live.pop(key, None)
        return sum(v for v, _ in self.live.values()), sum(e for _, e in self.live.values())


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _state_metrics() -> list[Column]:
    """Live vertices, live pairs and live hubs of a round's output."""
    live = F.col("kind") == "live"
    return [
        F.count(F.when(live, 1)).alias("live"),
        F.count(F.when(F.col("kind") == "edge", 1)).alias("edge"),
        F.count(F.when(live & F.coalesce(F.col("_hub"), F.lit(False)), 1)).alias("live_hubs"),
    ]


def _as_state(df: DataFrame, keys: Sequence[str], kind: Column) -> DataFrame:
    """Rows of one kind in the shared round schema; missing columns are NULL."""
    none_l = F.lit(None).cast("long")
    none_b = F.lit(None).cast("boolean")
    cols = {"r": none_l, "lo": none_l, "hi": none_l, "mult": none_l, "lo_hub": none_b, "hi_hub": none_b}
    have = set(df.columns)
    return df.select(*keys, kind.alias("kind"),
                     *[F.col(c) if c in have else v.alias(c) for c, v in cols.items()])


def _next_state(live_edges: DataFrame, live: DataFrame, assigned: DataFrame, vj: VertexJoin) -> DataFrame:
    """The next round's live vertices and pairs, as ``live`` and ``edge`` rows.

    Pairs with both ends assigned in this round come along as ``met`` rows, so
    that scoring needs no second pass over the graph.
    """
    gone = vj.vertex_set(assigned)
    ends = vj.mark(vj.mark(live_edges, "lo", gone, "_lo_gone"), "hi", gone, "_hi_gone")
    kept = ends.where("_lo_gone = _hi_gone")
    kind = F.when(F.col("_lo_gone"), "met").otherwise("edge")
    return _as_state(vj.without(live, gone), vj.keys, F.lit("live")).unionByName(_as_state(kept, vj.keys, kind))


def _assigned_schema(R: DataFrame, keys: Sequence[str]) -> StructType:
    key_fields = [R.schema[c] for c in keys]
    return StructType(
        key_fields
        + [
            StructField("r", LongType()),
            StructField("cluster", LongType()),
            StructField("is_pivot", BooleanType()),
            StructField("round", LongType()),
        ]
    )


def pivot_scores(result: PivotResult) -> DataFrame:
    """Per graph: vertices, clusters, rounds, edge_rows, loops, intra_rows, pairs, intra_pairs, within, disagreements.

    disagreements = sum over clusters of size*(size-1)/2 + edge rows
    - 2 * (edge rows inside one cluster, loops and repeats included).
    Computed from cluster sizes and the pairs that the rounds put into one
    cluster, never by pairing the members of a cluster.
    """
    k = result.keys
    sizes = result.assigned.groupBy(*k, "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.max("round").alias("_last")
    )
    cluster_stats = sizes.groupBy(*k).agg(
        F.count(F.lit(1)).alias("clusters"),
        F.expr("sum(size * (size - 1) div 2)").alias("within"),
        F.max("_last").alias("rounds"),
    )
    # Apart from the others, so that a plan that doesn't want it leaves it out.
    all_pairs = result.pairs.groupBy(*k).agg(F.count(F.lit(1)).alias("pairs"))
    inside = result.inside.groupBy(*k).agg(
        F.count(F.lit(1)).alias("intra_pairs"), F.sum("mult").alias("intra_mult"))
    vstats = result.ranks.groupBy(*k).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.expr("sum(degree) div 2").alias("edge_rows"),
        F.sum("loops").cast("long").alias("loops"),
    )
    out = _combine(k, vstats, [cluster_stats, all_pairs, inside])

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    intra_rows = z("intra_mult") + z("loops")
    return out.select(
        *k,
        z("vertices").alias("vertices"),
        z("clusters").alias("clusters"),
        z("rounds").alias("rounds"),
        z("edge_rows").alias("edge_rows"),
        z("loops").alias("loops"),
        intra_rows.alias("intra_rows"),
        z("pairs").alias("pairs"),
        z("intra_pairs").alias("intra_pairs"),
        z("within").alias("within"),
        (z("within") + z("edge_rows") - 2 * intra_rows).alias("disagreements"),
    )


def _combine(keys: Sequence[str], base: DataFrame, others: Sequence[DataFrame]) -> DataFrame:
    """Attach per-graph aggregates to ``base``: a key join, or scalar subqueries for one graph."""
    out = base
    for o in others:
        if keys:
            out = out.join(o, list(keys), "left")
        else:
            s = o.select(F.struct(*o.columns).alias("s")).scalar()
            out = out.select("*", *[s.getField(c).alias(c) for c in o.columns])
    return out


def first_round(
    edges: DataFrame,
    seed: int | None = None,
    keys: Sequence[str] = (),
    **setup_options,
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """The first PIVOT round: ``(ranks, hubs, assigned)``.

    Ranks, hubs and pairs are checkpointed as in :func:`pivot_clustering`;
    ``assigned`` ``(keys..., r, cluster, is_pivot)`` is a lazy plan over them.
    """
    keys = list(keys)
    R, hubs, pairs, n = pivot_setup(edges, seed, keys=keys, **setup_options)
    live = R.select(*keys, F.col("rank").alias("r"))
    vj = VertexJoin(keys, 0 < n <= broadcast_row_limit(edges.sparkSession),
                    None if hubs is None else hubs.select(*keys, "r"), packs_well(R, n, keys))
    assigned, _, _ = pivot_round(pairs, live, vj)
    return R, hubs, assigned


def cluster_quality(result: PivotResult) -> DataFrame:
    """Per cluster: ``size``, ``internal_rows`` (loops and repeats included) and ``cut_rows``."""
    k = result.keys
    lab = result.labeled_pairs()
    inside = (
        lab.where(F.col("c_lo") == F.col("c_hi"))
        .groupBy(*k, F.col("c_lo").alias("cluster"))
        .agg(F.sum("mult").alias("_in"))
    )
    cut = (
        lab.where(F.col("c_lo") != F.col("c_hi"))
        .select(*k, F.explode(F.array("c_lo", "c_hi")).alias("cluster"), "mult")
        .groupBy(*k, "cluster")
        .agg(F.sum("mult").alias("cut_rows"))
    )
    members = result.assigned.join(
        result.ranks.select(*k, F.col("rank").alias("r"), "loops"), [*k, "r"]
    )
    sizes = members.groupBy(*k, "cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("loops").alias("_loops")
    )
    out = sizes.join(inside, [*k, "cluster"], "left").join(cut, [*k, "cluster"], "left")
    return out.select(
        *k,
        "cluster",
        F.col("size").cast("long").alias("size"),
        (F.coalesce("_in", F.lit(0)) + F.col("_loops")).cast("long").alias("internal_rows"),
        F.coalesce("cut_rows", F.lit(0)).cast("long").alias("cut_rows"),
    )


def round_stats(result: PivotResult) -> DataFrame:
    """Per round: ``live_vertices``, ``live_edge_rows``, ``pivots`` and ``assigned``.

    A non-loop edge row is live in round k when both ends are assigned in
    round k or later, so the per-round counts come from one labelled pass and
    a running sum over the (few) rounds.
    """
    k = result.keys
    per_round = result.assigned.groupBy(*k, "round").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.sum(F.when(F.col("is_pivot"), 1).otherwise(0)).alias("pivots"),
    )
    rounds_of = result.assigned.select(*k, "r", "round")
    vj = result.vertex_join()
    lab = result.pairs
    for end in ("lo", "hi"):
        lab = vj.join(lab, end, rounds_of.withColumnRenamed("round", f"round_{end}"), "inner")
    edge_last = lab.groupBy(*k, F.least("round_lo", "round_hi").alias("round")).agg(F.sum("mult").alias("_rows"))
    later = Window.partitionBy(*k).orderBy(F.desc("round")).rowsBetween(Window.unboundedPreceding, 0)
    out = per_round.join(edge_last, [*k, "round"], "left")
    return out.select(
        *k,
        "round",
        F.sum("assigned").over(later).cast("long").alias("live_vertices"),
        F.sum(F.coalesce("_rows", F.lit(0))).over(later).cast("long").alias("live_edge_rows"),
        F.col("pivots").cast("long").alias("pivots"),
        F.col("assigned").cast("long").alias("assigned"),
    )
