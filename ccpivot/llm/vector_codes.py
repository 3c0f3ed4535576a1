"""Short codes for vectors: one byte for each part, naming the nearest entry of that part's codebook.

Codebooks come from a few rounds of k-means over all vectors, in whole numbers,
so the result doesn't depend on how Spark deals out the rows.  The nearest entry
is found by slicing and intersecting.  For each dimension the entries are sorted
by their coordinate, and before each place stands a bit mask of the entries so
far.  Two look-ups then give the entries within a radius in one dimension, and
the masks of all dimensions, ANDed, give the entries in a cube.  Only those are
measured.  The nearest is certain once it is no farther than the radius;
otherwise the radius grows to its distance, or doubles if the cube was empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Vectors searched at once; each needs up to ENTRIES distances.
BLOCK = 512


class EntryIndex:
    """The entries of one codebook, sorted by each of their coordinates."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, dimensions = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        words = -(-n // 64)
        own = np.zeros((n, words), np.uint64)
        own[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n, dtype=np.uint64) % np.uint64(64))
        # masks[d, k] has the k entries with the lowest coordinate d.
        self.masks = np.zeros((dimensions, n + 1, words), np.uint64)
        for d in range(dimensions):
            np.bitwise_or.accumulate(own[order[:, d]], axis=0, out=self.masks[d, 1:])
        self.first_radius = self._usual_distance()

    def _usual_distance(self) -> int:
        """Half the median distance between an entry and the one nearest to it."""
        if len(self.entries) < 2:
            return 1
        x = self.entries.astype(np.float64)
        length = (x * x).sum(1)
        apart = length[:, None] + length - 2 * x @ x.T
        np.fill_diagonal(apart, np.inf)
        return int(np.sqrt(max(np.median(apart.min(1)), 0)) / 2) + 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and an entry no farther apart than the point's radius in every dimension, in order."""
        found = np.full((len(points), self.masks.shape[2]), ~np.uint64(0))
        for d, (ordered, masks) in enumerate(zip(self.sorted, self.masks)):
            low = np.searchsorted(ordered, points[:, d] - radius)
            high = np.searchsorted(ordered, points[:, d] + radius, side="right")
            found &= masks[high] & ~masks[low]
        bits = np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its squared distance."""
        entry, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for at in range(0, len(points), BLOCK):
            open_ = np.arange(at, min(at + BLOCK, len(points)))
            radius = np.full(len(open_), self.first_radius)
            while len(open_):
                i, j = self.within(points[open_], radius)
                apart = points[open_[i]] - self.entries[j]
                squared = np.einsum("ij,ij->i", apart, apart)
                some, first = np.unique(i, return_index=True)
                least = np.minimum.reduceat(squared, first) if len(some) else squared
                is_least = np.flatnonzero(squared == np.repeat(least, np.diff(np.append(first, len(i)))))
                best = is_least[np.searchsorted(i[is_least], some)]
                entry[open_[some]], distance[open_[some]] = j[best], least
                radius *= 2
                sure = least <= (radius[some] // 2) ** 2
                radius[some] = np.sqrt(least).astype(np.int64) + 1
                left = np.ones(len(open_), bool)
                left[some[sure]] = False
                open_, radius = open_[left], radius[left]
        return entry, distance


@dataclass
class Codebooks:
    """``parts`` arrays of entries, each ``(entries, dimensions of a part)``, in whole numbers."""

    parts: list[np.ndarray]

    @property
    def size(self) -> int:
        return sum(p.shape[1] for p in self.parts)

    def text(self) -> str:
        """All components in decimal, by part, entry and position, joined by commas."""
        return ",".join(str(x) for p in self.parts for x in p.ravel().tolist())


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` components, and those, scaled and rounded down."""
    fits = pc.equal(pc.list_value_length(column), size)
    n = pc.sum(fits).as_py() or 0
    values = column.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return fits.to_numpy(zero_copy_only=False), np.floor(values * SCALE).astype(np.int64).reshape(n, size)


def finite_vectors(table: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has components, all of them finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where((F.size("embedding") > 0) & ~bad)


def train_codebooks(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of ``table`` ``(vec_id, embedding)`` from ``rounds`` of k-means over all its vectors.

    They start as the vectors with the smallest ids.  A round gives every part
    to its nearest entry, ties to the first, and moves the entry to the mean of
    its parts, rounded down; an entry without parts stays.  Each round reads the
    table once; only one sum per entry and dimension reaches the driver.

    The first vector fixes the length, which ``parts`` must divide; vectors of
    another length take no part.  Components must stay below 2**18, or squared
    distances pass 64 bits.  An empty table gives codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so 1 to 256 entries")
    vectors = finite_vectors(table).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    size = len(first[0]) if len(first) else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = Codebooks(np.split(whole_vectors(first, size)[1], parts, axis=1) if size else [np.zeros((0, 0), np.int64)] * parts)
    if not size:
        return books
    width = size // parts
    names = [f"s{i}" for i in range(width)]
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            indexes = [EntryIndex(p) for p in books.parts]
            totals = [np.zeros((len(p), width + 1), np.int64) for p in books.parts]
            for batch in batches:
                for part, index, total in zip(np.split(whole_vectors(batch["embedding"], size)[1], parts, axis=1),
                                              indexes, totals):
                    np.add.at(total, index.nearest(part)[0], np.column_stack((part, np.ones(len(part), np.int64))))
            for i, total in enumerate(totals):
                used = np.flatnonzero(total[:, -1])
                columns = [np.full(len(used), i), used, *total[used].T]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", *names, "n"])

        schema = ", ".join(f"{c} long" for c in ("part", "entry", *names, "n"))
        sums = vectors.select("embedding").mapInArrow(add_up, schema).groupBy("part", "entry")
        moved = [p.copy() for p in books.parts]
        for part, entry, n, *total in sums.agg(*[F.sum(c) for c in ("n", *names)]).collect():
            moved[part][entry] = np.array(total) // n
        books = Codebooks(moved)
    return books


def encode_vectors(table: DataFrame, books: Codebooks) -> DataFrame:
    """``row``, ``code`` and ``error`` for each row of ``table`` with a finite ``embedding``.

    ``row`` is a struct of all other columns.  ``code`` has two hexadecimal
    digits for each part, and ``error`` is the squared distance, in scaled whole
    numbers, between the vector and what its code stands for.  Both are null for
    vectors of another length than the codebooks'.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    others = [F.col(f"`{c}`") for c in table.columns if c != "embedding"]
    rows = finite_vectors(table).select(F.struct(*others).alias("row"), F.col("embedding").cast("array<double>").alias("_v"))
    out = rows.select("row").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    for f in out:
        f.nullable = True
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [EntryIndex(p) for p in books.parts if len(p)]
        for batch in batches:
            fits, points = whole_vectors(batch["_v"], books.size)
            found = [index.nearest(p) for index, p in zip(indexes, np.split(points, len(books.parts), axis=1))]
            text = np.column_stack([e for e, _ in found]).astype(np.uint8).tobytes().hex() if len(points) else ""
            digits = 2 * len(books.parts)
            place = pa.array(np.cumsum(fits) - 1, mask=~fits)
            codes = pa.array([text[i : i + digits] for i in range(0, len(text), digits)], pa.string()).take(place)
            errors = pa.array(sum((d for _, d in found), np.zeros(len(points), np.int64))).take(place)
            yield pa.RecordBatch.from_arrays([batch["row"], codes, errors], schema=schema)

    return rows.mapInArrow(run, out)
