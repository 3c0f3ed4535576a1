"""Approximate nearest neighbours by inner product, from projections to a few dimensions.

One extra coordinate gives all indexed vectors the same length, which turns the
largest inner product into the smallest distance.  Vectors are then projected
with Gaussian, so 2-stable, weights: over its true square, a projected squared
distance follows a chi-square law.  The projected space is split into cells, each
vector lies in one, and a kd-tree holds the projections of a cell.  A query takes
leaves from near to far and measures their vectors exactly, until that law says
that a vector as near as the last answer would have shown up already with
probability ``CONFIDENCE``.  Nearer ones are likelier still to be found, so recall
is well above that value.  The nearest cell comes first; its answers tell which
other cells the query must look into.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
CONFIDENCE = 0.5
LEAF = 64
# Leaves that every query looks into before its stopping test.
FIRST_LEAVES = 32
# Vectors that a cell should have; those with twice as many are searched in parts.
CELL = 8192
# Queries that search a cell together; each such group costs one copy of the cell.
QUERY_BLOCK = 2048
# The space is halved at most so often, at medians of this many vectors a cell.
MAX_HALVINGS, SAMPLED_PER_CELL = 12, 16
ROWS_PER_SLICE = 1024


def chi_square_quantile(p: float, dimensions: int) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with probability ``p``."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


def project(vectors: np.ndarray, most: float | None = None) -> np.ndarray:
    """Projections of queries, or of indexed vectors whose largest squared length is ``most``."""
    rest = np.zeros(len(vectors))
    if most is not None:
        rest = np.sqrt(np.maximum(most - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack((vectors, rest)) @ np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, PROJECTED))


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    out = np.zeros((len(points), len(low)))
    for j in range(PROJECTED):
        x = points[:, j, None]
        out += np.maximum(np.maximum(low[:, j] - x, x - high[:, j]), 0) ** 2
    return out


class Halvings:
    """Planes that halve a sample of points again and again; the parts of the space are cells."""

    def __init__(self, sample: np.ndarray, times: int):
        self.times = times
        self.axis, self.value = np.zeros(2**times, int), np.zeros(2**times)
        parts = {0: sample}
        for i in range(2**times - 1):
            own = parts.pop(i)
            if len(own):
                self.axis[i] = np.argmax(np.ptp(own, axis=0))
                self.value[i] = np.median(own[:, self.axis[i]])
            upper = own[:, self.axis[i]] >= self.value[i]
            parts[2 * i + 1], parts[2 * i + 2] = own[~upper], own[upper]

    def cells(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), int)
        for _ in range(self.times):
            at = 2 * at + 1 + (points[np.arange(len(points)), self.axis[at]] >= self.value[at])
        return at - (2**self.times - 1)


class ProjectionTree:
    """Vectors in the leaves of a kd-tree over their projections; none has a squared length above ``most``."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, most: float):
        self.most = most
        points = project(vectors, most)
        leaves, parts = [], [np.arange(len(vectors))]
        while parts:
            part = parts.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            own = points[part]
            axis = np.argmax(np.ptp(own, axis=0))
            half = len(part) // 2
            order = np.argpartition(own[:, axis], half)
            parts += [part[order[:half]], part[order[half:]]]
        self.low = np.array([points[leaf].min(0) for leaf in leaves])
        self.high = np.array([points[leaf].max(0) for leaf in leaves])
        # Leaves have one size; a short one repeats its first vector, and repeats never count.
        rows = np.array([np.pad(leaf, (0, LEAF - len(leaf)), constant_values=leaf[0]) for leaf in leaves])
        self.real = np.arange(LEAF) < np.array([len(leaf) for leaf in leaves])[:, None]
        self.keys, self.vectors = keys[rows], vectors[rows]
        self.limit = chi_square_quantile(CONFIDENCE, PROJECTED)

    def reach(self, query: np.ndarray, score: float) -> float:
        """The squared projected distance at which the stopping test ends the search for ``score`` or more."""
        return self.limit * max(query @ query + self.most - 2 * score, 0)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, keys and inner products of the ``k`` nearest vectors of each query, nearest first.

        ``own`` has each query's key, whose vector is no answer.  The first
        leaves are taken query by query.  Their ``k``-th distance fixes how far
        the stopping test lets a query look, and the leaves within that reach
        are then measured leaf by leaf, for all queries that want them at once.
        A query that has ``k`` answers from elsewhere has the inner product of its
        ``last`` one, others have NaN.
        """
        bound = box_distances(project(queries), self.low, self.high)
        least = np.full(len(queries), -np.inf)
        found = [(np.empty(0, int), np.empty(0, int))]
        slots = np.arange(self.keys.size).reshape(self.keys.shape)
        for i, query in enumerate(queries):
            if last[i] == last[i]:
                bound[i, bound[i] > self.reach(query, last[i])] = np.inf
                least[i] = last[i] - 1e-9 * self.most
                continue
            near = np.argsort(bound[i])[:FIRST_LEAVES]
            scores = self.vectors[near] @ query
            use = self.real[near] & (self.keys[near] != own[i])
            places, scores = slots[near][use], scores[use]
            if len(scores) >= k:
                kth = np.partition(scores, -k)[-k]
                bound[i, bound[i] > self.reach(query, kth)] = np.inf
                # Matrix products round equal vectors' scores apart by a little.
                least[i] = kth - 1e-9 * self.most
                places = places[scores >= least[i]]
            bound[i, near] = np.inf
            found.append((np.full(len(places), i), places))
        for leaf in range(len(self.low)):
            wanting = np.flatnonzero(bound[:, leaf] < np.inf)
            if len(wanting):
                scores = queries[wanting] @ self.vectors[leaf].T
                i, j = np.nonzero((scores >= least[wanting, None]) & self.real[leaf])
                other = self.keys[leaf][j] != own[wanting[i]]
                found.append((wanting[i[other]], slots[leaf][j[other]]))
        number, places = (np.concatenate(c) for c in zip(*found))
        keys = self.keys.reshape(-1)[places]
        scores = np.einsum("ij,ij->i", queries[number], self.vectors.reshape(-1, queries.shape[1])[places])
        best = np.lexsort((keys, -scores, number))
        number, keys, scores = number[best], keys[best], scores[best]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        return number[rank < k], keys[rank < k], scores[rank < k]


def _by_size(embedding: pd.Series, work: Callable[..., list], *others: pd.Series) -> pd.Series:
    """``work(size, vectors, *others)`` of the rows, in slices of vectors with one size."""
    out, sizes = [None] * len(embedding), embedding.map(len).to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), ROWS_PER_SLICE):
            part = rows[at : at + ROWS_PER_SLICE]
            done = work(int(size), np.stack(embedding.iloc[part]), *(o.iloc[part].to_numpy() for o in others))
            for i, value in zip(part, done):
                out[i] = value
    return pd.Series(out, dtype=object)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, embedding, size)`` of distinct rows with an id and a finite vector other than zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad
                       & F.exists("embedding", lambda x: x != 0))
    return kept.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                       F.size("embedding").alias("size")).distinct()


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For rows of ``table`` ``(vec_id, embedding)`` where ``is_query`` holds, their ``k`` nearest other rows.

    Returns ``(query_id, rank, vec_id, score)``, ranks from 1, with the inner
    product in double precision as the score and ties in order of ``vec_id``.
    Vectors that are null, zero or hold null or non-finite components take no
    part, and vectors are only compared with those of their own size.

    Of equal vectors only the ``k + 1`` smallest ids are indexed: no answer can
    hold more.  Cells are cut at medians of a sample of at most about 65,000
    projections; every vector is indexed.  A cell is copied once per
    ``QUERY_BLOCK`` queries that visit it, so what is shuffled grows with the
    vectors and the visits.  Where all vectors are about equally far from each
    other, no cell is out of reach and a query visits them all.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table)
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = vectors.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).drop("_n").checkpoint()
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    sizes = {r["size"]: r for r in indexed.groupBy("size").agg(F.count("*").alias("n"), F.max(length).alias("most")).collect()}
    most = {size: r["most"] for size, r in sizes.items()}

    @F.pandas_udf("array<double>")
    def index_point(embedding: pd.Series) -> pd.Series:
        return _by_size(embedding, lambda size, rows: list(project(rows, most[size])))

    pointed = indexed.withColumn("point", index_point("embedding"))
    halvings = {}
    for size, r in sizes.items():
        times = min(MAX_HALVINGS, max(0, math.ceil(math.log2(r["n"] / CELL))))
        if times:
            share = int(1e6 * min(1, SAMPLED_PER_CELL * 2**times / r["n"])) + 1
            drawn = pointed.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(10**6)) < share))
            points = drawn.select("point").toArrow()["point"].combine_chunks()
            halvings[size] = Halvings(points.flatten().to_numpy().reshape(-1, PROJECTED), times)

    @F.pandas_udf("int")
    def cell_of(size: pd.Series, point: pd.Series) -> pd.Series:
        out = pd.Series(0, index=size.index)
        for own in set(size) & set(halvings):
            out[size == own] = halvings[own].cells(np.stack(point[size == own]))
        return out

    placed = pointed.withColumn("cell", cell_of("size", "point")).checkpoint() if halvings else pointed.withColumn("cell", F.lit(0))
    ends = [f(F.col("point")[j]).alias(f"{f.__name__}{j}") for f in (F.min, F.max) for j in range(PROJECTED)]
    boxes: dict[int, tuple[np.ndarray, ...]] = {}
    cells = placed.groupBy("size", "cell").agg(F.count("*").alias("n"), *ends).collect()
    for size in sizes:
        own = [r for r in cells if r["size"] == size]
        edges = np.array([r[3:] for r in own], float)
        boxes[size] = np.array([r["cell"] for r in own]), edges[:, :PROJECTED], edges[:, PROJECTED:]
    # One row a cell, and there are at most 4,096 cells for vectors of one size.
    parts = spark.createDataFrame([(r["size"], r["cell"], -(-r["n"] // (2 * CELL))) for r in cells], "size int, cell int, parts int")

    @F.pandas_udf("array<int>")
    def cells_to_visit(embedding: pd.Series, last: pd.Series, first: pd.Series) -> pd.Series:
        """The nearest cell on the ``first`` visit, then all others that the stopping test leaves within reach."""

        def choose(size: int, queries: np.ndarray, last: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
            names, low, high = boxes[size]
            away = box_distances(project(queries), low, high)
            nearest = away.argmin(1)
            reach = chi_square_quantile(CONFIDENCE, PROJECTED) * np.maximum(
                np.einsum("ij,ij->i", queries, queries) + most[size] - 2 * last, 0)
            wanted = ~(away > reach[:, None])
            wanted[np.arange(len(queries)), nearest] = False
            return [names[[n]] if f else names[w] for n, f, w in zip(nearest, first, wanted)]

        return _by_size(embedding, choose, last.astype(float), first)

    def search(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("vec_id")
        tree = ProjectionTree(block["vec_id"].to_numpy(), np.stack(block["embedding"]), most[block["size"].iloc[0]])
        own = wanted["vec_id"].to_numpy()
        number, keys, scores = tree.search(own, np.stack(wanted["embedding"]), k, wanted["last"].to_numpy(float))
        return pd.DataFrame({"query_id": own[number], "vec_id": keys, "score": scores})

    def visit(queries: DataFrame, first: bool) -> DataFrame:
        """``(query_id, vec_id, score)`` from the cells that ``queries`` ``(..., last)`` must look into."""
        sent = queries.withColumn("cells", cells_to_visit("embedding", "last", F.lit(first))).checkpoint()
        sent = sent.withColumn("cell", F.explode("cells")).drop("cells")
        shares = sent.groupBy("size", "cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("groups"))
        deal = F.broadcast(parts.join(shares, ["size", "cell"]))

        def dealt(df: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
            return df.join(deal, ["size", "cell"]).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(n_own)).cast("int")).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).drop("parts", "groups")

        left = dealt(sent, "group", "groups", "part", "parts").groupBy("size", "cell", "part", "group")
        # New names for the columns, since both sides stem from the same table.
        vectors_of_cells = placed.select(*[F.col(c).alias(c) for c in ("vec_id", "embedding", "size", "cell")])
        right = dealt(vectors_of_cells, "part", "parts", "group", "groups").groupBy("size", "cell", "part", "group")
        return left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def nearest(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = vectors.where(is_query)
    near = nearest(visit(queries.withColumn("last", F.lit(None).cast("double")), True)).checkpoint()
    if len(cells) > len(sizes):
        last = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
        near = nearest(near.drop("rank").unionByName(visit(queries.join(last, "vec_id", "left"), False)))
    return near.select("query_id", "rank", "vec_id", "score")
