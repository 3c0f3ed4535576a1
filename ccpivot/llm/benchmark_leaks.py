"""Benchmark passages that leaked into documents: SimHash windows, Hamming search, exact check.

Every benchmark item gets a 64-bit SimHash of its five-word shingles.  Windows
of the items' own sizes slide over each document; their fingerprints look up
items in a multi-index: the bits are split into blocks, and two fingerprints
within ``RADIUS`` agree in some block up to ``RADIUS // BLOCKS`` bits.  The
items found are compared exactly, by weighted Jaccard similarity, where a
shingle weighs as often as it occurs.  A document shorter than an item is one
window as a whole.

A window can only reach the similarity if most of its shingles are those of
items of its size.
Counting those first, with a table of hashed shingles, spares the fingerprints
of nearly all windows and loses none that could match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.llm.textarrays import SHINGLE_WORDS, hash_shingles, hash_words, row_chunks, text_buffer

SIMILARITY = 0.75
BLOCKS, RADIUS = 5, 19
_EDGES = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
TABLE_BITS = 22
# Items that go to every task at once; a larger benchmark is searched in parts of about this size.
PART_ITEMS = 20_000
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
LEAKS = "doc_id long, item_id long, similarity double, first_word long, n_words long, first_byte long, end_byte long"


def simhash(shingles: np.ndarray) -> int:
    """The fingerprint of some shingles, each weighing as often as it occurs."""
    ones = ((shingles[:, None] & _BIT) != 0).sum(0)
    return int(_BIT[2 * ones > len(shingles)].sum(dtype=np.uint64))


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles."""
    keys, of = np.unique(np.concatenate((one, other)), return_inverse=True)
    a, b = np.bincount(of[: len(one)], minlength=len(keys)), np.bincount(of[len(one) :], minlength=len(keys))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class LeakIndex:
    """Benchmark items by fingerprint block, apart by size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.shingles = [], []
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, text in items:
            data, offsets = text_buffer(pa.array([text]))
            words = hash_words(data, offsets)
            if len(words.hash) >= SHINGLE_WORDS:
                self.ids.append(item)
                self.shingles.append(hash_shingles(words)[0])
            elif len(words.hash):
                # Too short for a shingle: all its words in a row are one.
                self.short.setdefault(len(words.hash), {}).setdefault(
                    int(hash_shingles(words, len(words.hash))[0][0]), []).append(item)
        self.sizes = sorted({len(s) for s in self.shingles})
        self.fingerprints = np.array([simhash(s) for s in self.shingles], np.uint64)
        # By hashed shingle, the size of the items that have it, counted from 1; -1 for items of several sizes.
        self.table = np.zeros(1 << TABLE_BITS, np.int16)
        keys = []
        for i, s in enumerate(self.shingles):
            slots, size = (s >> np.uint64(64 - TABLE_BITS)).astype(np.int64), self.sizes.index(len(s)) + 1
            self.table[slots] = np.where((self.table[slots] == 0) | (self.table[slots] == size), size, -1)
            keys += [(self._key(len(s), k, self._block(int(self.fingerprints[i]), k)), i) for k in range(BLOCKS)]
        keys.sort()
        self.keys = np.array([k for k, _ in keys], np.int64)
        self.items = np.array([i for _, i in keys], np.int64)
        # Changes of a block by up to RADIUS // BLOCKS bits.
        self.changes = [np.array([sum(1 << b for b in bits) for r in range(RADIUS // BLOCKS + 1)
                                  for bits in combinations(range(_EDGES[k + 1] - _EDGES[k]), r)]) for k in range(BLOCKS)]

    @staticmethod
    def _block(fingerprint: int, k: int) -> int:
        return (fingerprint >> _EDGES[k]) & ((1 << (_EDGES[k + 1] - _EDGES[k])) - 1)

    @staticmethod
    def _key(size: int, k: int, value):
        return (size * BLOCKS + k) << 16 | value

    def near(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Items of ``size`` shingles whose fingerprints are within ``RADIUS``."""
        fingerprint, found = simhash(shingles), []
        for k in range(BLOCKS):
            wanted = self._key(size, k, self._block(fingerprint, k) ^ self.changes[k])
            a, b = np.searchsorted(self.keys, wanted), np.searchsorted(self.keys, wanted, side="right")
            found += [self.items[x:y] for x, y in zip(a[a < b], b[a < b])]
        items = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        apart = ((self.fingerprints[items] ^ np.uint64(fingerprint))[:, None] & _BIT != 0).sum(1)
        return items[apart <= RADIUS]

    def leaks(self, shingles: np.ndarray) -> dict[int, tuple[float, int]]:
        """For each item that some window matches, the best similarity and the first such window's start."""
        owner = self.table[(shingles >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        best: dict[int, tuple[float, int]] = {}
        for number, size in enumerate(self.sizes, 1):
            if SIMILARITY * size > len(shingles):
                break
            width = min(size, len(shingles))
            known = np.concatenate(([0], np.cumsum((owner == number) | (owner < 0))))
            # Two bags with similarity s share s / (1 + s) of their sizes' sum.
            enough = SIMILARITY / (1 + SIMILARITY) * (size + width) - 1e-9
            for start in np.flatnonzero(known[width:] - known[:-width] >= enough).tolist():
                window = shingles[start : start + width]
                for i in self.near(window, size).tolist():
                    s = weighted_similarity(window, self.shingles[i])
                    if s >= SIMILARITY and s > best.get(i, (0.0, 0))[0]:
                        best[i] = (s, start)
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``docs`` ``(doc_id, text)`` hold items of ``benchmark`` ``(item_id, text)``.

    One row per document row and item: the most similar window, the first of
    equals, by words and bytes.  An item of fewer than five words has no
    shingle and is found where a document has the same words in a row.  Null
    texts match nothing.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = max(1, -(-items.count() // PART_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_find_in_part(docs, items.where(part == i)) for i in range(parts)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _find_in_part(docs: DataFrame, items: DataFrame) -> DataFrame:
    rows = sorted(((r.item_id, r.text) for r in items.collect()), key=lambda r: (r[0] is not None, r))
    shared = docs.sparkSession.sparkContext.broadcast(LeakIndex(rows))
    names = [f.split()[0] for f in LEAKS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        least = index.sizes[0] * SIMILARITY if index.sizes else np.inf
        for batch in batches:
            doc_ids, found = batch["doc_id"], []
            data, offsets = text_buffer(batch["text"])
            for a, b in row_chunks(offsets):
                words = hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                shingles, rows = hash_shingles(words)
                known = index.table[(shingles >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] != 0
                total = np.concatenate(([0], np.cumsum(known)))
                for r in np.flatnonzero(total[rows[1:]] - total[rows[:-1]] >= least).tolist():
                    for i, (similarity, start) in index.leaks(shingles[rows[r] : rows[r + 1]]).items():
                        n = min(len(index.shingles[i]), int(rows[r + 1] - rows[r])) + SHINGLE_WORDS - 1
                        first, begin = words.row[r] + start, offsets[a + r] - offsets[a]
                        found.append((doc_ids[a + r].as_py(), index.ids[i], similarity, start, n,
                                      int(words.start[first] - begin), int(words.end[first + n - 1] - begin)))
                for size, items in index.short.items():
                    runs, rows = hash_shingles(words, size)
                    seen = set()
                    for at in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                        r = int(np.searchsorted(rows, at, side="right")) - 1
                        first, begin = words.row[r] + at - rows[r], offsets[a + r] - offsets[a]
                        for item in items[int(runs[at])] if (r, runs[at]) not in seen else ():
                            found.append((doc_ids[a + r].as_py(), item, 1.0, int(at - rows[r]), size,
                                          int(words.start[first] - begin), int(words.end[first + size - 1] - begin)))
                        seen.add((r, runs[at]))
            if found:
                types = [pa.int64(), pa.int64(), pa.float64(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, LEAKS)
