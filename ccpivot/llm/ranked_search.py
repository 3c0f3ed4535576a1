"""Ranked search for terms in whole documents, over an inverted index in shards.

A term is a run of letters and digits, where every character outside ASCII
counts as a letter and only ``A`` to ``Z`` are put in lower case.  Each shard of
the index holds some documents with, for each of their terms, a list of the
documents that have it and how often.

A shard answers a query in two ways at once.  Short lists are added up term at a
time: their sum, one accumulator per document, is a single list with a known
greatest value.  It then takes part, like one more term, in a pass over the long
lists, document at a time.  Lists that even together can't lift a document into
the query's best are not walked: the pass skips to the documents found in the
others.  The bar rises with each block of documents and from shard to shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ccpivot.llm.textarrays import CHUNK_BYTES, hash_words, row_chunks, text_buffer

_IS_TERM = np.zeros(256, bool)
_IS_TERM[128:] = True
_IS_TERM[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz"]] = True

# Text of the documents in one shard.
SHARD_BYTES = 4 << 20
# Postings of a query's short lists that are added up term at a time, in each shard.
SUMMED_POSTINGS = 4096
# Documents between two looks at the bar.
BLOCK = 1024
# Text of the queries that go to every task at once; more are searched in parts.
PART_BYTES = 16 << 20
_NULL_ID = np.iinfo(np.int64).min

INDEX = ("n_docs long, n_terms long, ids binary, lengths binary, "
         "terms binary, starts binary, docs binary, counts binary")
_INDEX_TYPES = [pa.int64()] * 2 + [pa.binary()] * 6
_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the terms of some rows, their rows in ascending order, and how often each counts."""
    none = np.zeros(0, np.int64)
    found = [(none.astype(np.uint64), none, none)]
    for a, b in row_chunks(offsets, CHUNK_BYTES):
        if offsets[b] - offsets[a] <= CHUNK_BYTES:
            words = hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ~_IS_TERM)
            found.append((words.hash, a + np.repeat(np.arange(b - a), np.diff(words.row)), np.ones(len(words.hash), np.int64)))
            continue
        # One long text, cut between terms.
        at, end = int(offsets[a]), int(offsets[b])
        while at < end:
            stop = min(at + CHUNK_BYTES, end)
            if stop < end:
                gaps = np.flatnonzero(~_IS_TERM[data[at:stop]])
                later = np.flatnonzero(~_IS_TERM[data[stop:end]]) if not len(gaps) else none
                stop = at + int(gaps[-1]) + 1 if len(gaps) else stop + int(later[0]) if len(later) else end
            hashes, counts = np.unique(hash_words(data[at:stop], np.array([0, stop - at]), ~_IS_TERM).hash, return_counts=True)
            found.append((hashes, np.full(len(hashes), a), counts))
            at = stop
    return tuple(np.concatenate(c) for c in zip(*found))


def _shard(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple:
    hashes, row, n = _terms(data, offsets)
    lengths = np.bincount(row, n, minlength=len(ids)).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes, row, n = hashes[order], row[order], n[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(hashes)])
    n = np.add.reduceat(n, first) if len(first) else n
    hashes, row = hashes[first], row[first]
    terms, starts = np.unique(hashes, return_index=True)
    parts = (ids.astype("<i8"), lengths.astype("<u4"), terms.astype("<u8"), np.append(starts, len(hashes)).astype("<u4"),
             row.astype("<u4"), n.astype("<u4"))
    return int((lengths > 0).sum()), int(lengths.sum()), *(p.tobytes() for p in parts)


def write_search_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index all ``docs`` ``(doc_id, text)`` as Parquet in the new ``folder``, and return the table.

    Terms are known by 64 bits of a hash.  A null text has no terms, a null id
    comes before all others, and rows that share an id are documents of their
    own.  Nothing is shuffled: each task indexes what it reads, in pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NULL_ID).to_numpy()
            data, offsets = text_buffer(batch["text"])
            for a, b in row_chunks(offsets, SHARD_BYTES):
                row = _shard(ids[a:b], data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _INDEX_TYPES)], _INDEX_NAMES)

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


class Best:
    """The ``k`` documents of a query with the highest scores so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k = k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def bar(self) -> int:
        """The score that a document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


class ShardReader:
    """One shard, with the postings of terms by the place of their hash in ``wanted``."""

    def __init__(self, row: dict, wanted: np.ndarray, n_docs: int, n_terms: int):
        def numbers(column: str, kind: str) -> np.ndarray:
            return np.frombuffer(row[column], kind)

        self.ids = numbers("ids", "<i8")
        self.share = 25 + 75 * numbers("lengths", "<u4").astype(np.int64) * n_docs // max(n_terms, 1)
        terms, self.starts = numbers("terms", "<u8"), numbers("starts", "<u4").astype(np.int64)
        self.docs, self.counts = numbers("docs", "<u4"), numbers("counts", "<u4")
        self.place = np.searchsorted(terms, wanted)
        self.found = np.append(terms, 0)[self.place] == wanted if len(terms) else np.zeros(len(wanted), bool)
        self.found &= self.place < len(terms)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents with a term, its value in each before weighing, and the greatest of them."""
        if term not in self.lists:
            a, b = self.starts[self.place[term]], self.starts[self.place[term] + 1]
            docs, n = self.docs[a:b].astype(np.int64), self.counts[a:b].astype(np.int64)
            values = 1_000_000_000 * n // (1000 * n + 8 * self.share[docs])
            self.lists[term] = docs, values, int(values.max())
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add to ``best`` what this shard has for a query of different ``terms``."""
        here = self.found[terms] & (weights > 0)
        lists = [(*self.postings(t), w) for t, w in zip(terms[here].tolist(), weights[here].tolist())]
        lists.sort(key=lambda x: len(x[0]))
        # Term at a time: one accumulator for each document of the short lists.
        n_short = int(np.searchsorted(np.cumsum([len(x[0]) for x in lists]), SUMMED_POSTINGS, side="right"))
        if n_short:
            total = np.zeros(len(self.ids), np.int64)
            for docs, values, _, weight in lists[:n_short]:
                total[docs] += weight * values
            docs = np.flatnonzero(total)
            lists = [(docs, total[docs], int(total.max()), 1), *lists[n_short:]]
        # Document at a time, in blocks: bounds[i] is the most that the first i lists can add.
        lists.sort(key=lambda x: x[2] * x[3])
        bounds = np.cumsum([0] + [top * weight for _, _, top, weight in lists])
        for begin in range(0, len(self.ids), BLOCK):
            bar = best.bar
            skipped = int(np.searchsorted(bounds, bar)) - 1
            if skipped == len(lists):
                return
            score = np.zeros(min(BLOCK, len(self.ids) - begin), np.int64)
            for docs, values, _, weight in lists[skipped:]:
                a, b = np.searchsorted(docs, (begin, begin + BLOCK))
                score[docs[a:b] - begin] += weight * values[a:b]
            candidates = np.flatnonzero((score > 0) & (score + bounds[skipped] >= bar))
            score = score[candidates]
            for i in range(skipped - 1, -1, -1):
                if not len(candidates):
                    break
                docs, values, _, weight = lists[i]
                at = np.minimum(np.searchsorted(docs, candidates + begin), len(docs) - 1)
                score += np.where(docs[at] == candidates + begin, weight * values[at], 0)
                open_ = score + bounds[i] >= bar
                candidates, score = candidates[open_], score[open_]
            if len(candidates):
                best.add(self.ids[candidates + begin], score)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``queries`` ``(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for scores
    above 0; equal scores are ranked by ascending id.  With N documents that
    have a term, L terms in all of them, and n in one document, a term found tf
    times there and in df documents adds ``w * (10**9 * tf div (1000 * tf + 8 *
    m))``, where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m =
    25 + 75 * n * N div L``.  A term that a query repeats adds as often.  Each
    query row is ranked on its own; one without text finds nothing.

    Queries go to all tasks in parts of at most about ``PART_BYTES``, one part
    after the other, and each task sends back ``k`` documents a query at most.
    """
    spark = index.sparkSession
    texts = queries.where(F.col("text").isNotNull()).select("item_id", "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    item = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")
    for i in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).toArrow()
        if len(rows):
            found = found.unionByName(_search_part(index, rows, item, k, n_docs, n_terms))
    return found


def _search_part(index: DataFrame, rows: pa.Table, item: str, k: int, n_docs: int, n_terms: int) -> DataFrame:
    spark = index.sparkSession
    hashes, row, n = _terms(*text_buffer(rows["text"]))
    wanted, term = np.unique(hashes, return_inverse=True)
    shared = spark.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms, starts in zip(batch["terms"], batch["starts"]):
                terms, n = np.frombuffer(terms.as_py(), "<u8"), np.diff(np.frombuffer(starts.as_py(), "<u4").astype(np.int64))
                _, here, there = np.intersect1d(terms, shared.value, assume_unique=True, return_indices=True)
                total[there] += n[here]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["term", "n"])

    found = index.select("terms", "starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    weight = np.zeros(len(wanted), np.int64)
    for t, df in found:
        weight[t] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    # One entry for each term of a query, with its weight as often as it is repeated.
    order = np.lexsort((term, row))
    row, term, n = row[order], term[order], n[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[: len(row)])
    times = np.add.reduceat(n, first) if len(first) else n
    row, term = row[first], term[first]
    cut = np.searchsorted(row, np.arange(1, len(rows)))
    plan = spark.sparkContext.broadcast((np.split(term, cut), np.split(weight[term] * times, cut)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in plan.value[0]]
        for batch in batches:
            for shard in range(len(batch)):
                reader = ShardReader({c: batch[c][shard].as_py() for c in _INDEX_NAMES[2:]}, shared.value, n_docs, n_terms)
                for terms, weights, b in zip(*plan.value, best):
                    reader.search(terms, weights, b)
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])), pa.array(ids, mask=ids == _NULL_ID),
             pa.array(np.concatenate([b.scores for b in best]))], ["query", "doc_id", "score"])

    hits = index.select(*_INDEX_NAMES[2:]).mapInArrow(run, "query long, doc_id long, score long")
    order_ = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order_)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(rows["item_id"].to_pylist())), f"query long, item_id {item}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
