"""Groups of near-duplicate documents: MinHash signatures with sequential Bayesian verification.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of ``SIMILARITY`` or more.  Bands of MinHash values bring likely
pairs together.  Their signatures are compared batch by batch, and a pair is
dropped as soon as the chance that it reaches the similarity, given the matches
so far, falls below ``MISS``.  What survives is checked on the full sets.

Equal sets count as one node throughout, and a group is searched from member to
member, always against those not reached yet.  So a crowd of copies costs about
one comparison each, and pairs within a group are never listed.

Large groups are searched in blocks that have some members in common, the
pivots.  That connects nearly all of a crowd; the few left over then meet every
block, so no pair goes unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.llm.components import connected_components
from ccpivot.llm.textarrays import hash_shingles, hash_words, mix, row_chunks, text_buffer

SIMILARITY = (75, 100)
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
BATCH = 32
# Chance, at each batch, that a pair given up would have been similar enough.
MISS = 1e-4
# Members of a bucket or a cluster that are compared in one group; larger ones are split into blocks.
BLOCK = 4096
# About so many members of a large group are in all of its blocks.
PIVOTS = 16
# Small groups of this many rows together make one call; each block of a large group has its own.
LANE_ROWS = 20_000

_rng = np.random.default_rng(75)
_FLIP = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTOR = _rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    data, offsets = text_buffer(column)
    for a, b in row_chunks(offsets):
        hashes, rows = hash_shingles(hash_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
        for x, y in zip(rows.tolist(), rows[1:].tolist()):
            own = np.sort(hashes[x:y])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own


def signature(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of a set, cut to 16 bits."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (((short[i : i + 2048, None] ^ _FLIP) * _FACTOR).min(0)), out=least)
    return (least >> np.uint32(16)).astype(np.uint16)


@lru_cache(maxsize=1)
def least_matches() -> list[int]:
    """After each batch, the fewest matches with which a pair stays.

    With all similarities equally likely at first, ``m`` matches of ``n`` give
    the similarity a beta distribution; its upper tail is summed on a grid.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    wanted = s >= SIMILARITY[0] / SIMILARITY[1]
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[wanted].sum() >= MISS * weight.sum():
                out.append(m)
                break
    return out


def likely_similar(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Positions of the signatures in ``others`` that may be similar enough to ``one``."""
    left, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for i, least in enumerate(least_matches()):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (others[left, part] == one[part]).sum(1)
        stay = matches >= least
        left, matches = left[stay], matches[stay]
    return left


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity exactly."""
    small, large = (one, other) if len(one) <= len(other) else (other, one)
    if SIMILARITY[1] * len(small) < SIMILARITY[0] * len(large):
        return False
    at = np.searchsorted(large, small)
    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return SIMILARITY[1] * both >= SIMILARITY[0] * (len(one) + len(other) - both)


def _reach(signatures: np.ndarray, confirm: Callable[[int, int], bool] | None) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected: a search from member to member, against those not reached yet."""
    waiting = np.arange(len(signatures))
    while len(waiting) > 1:
        todo, waiting = [int(waiting[0])], waiting[1:]
        while todo and len(waiting):
            i = todo.pop()
            near = likely_similar(signatures[i], signatures[waiting])
            if confirm:
                near = near[[confirm(i, int(j)) for j in waiting[near]]] if len(near) else near
            for j in waiting[near].tolist():
                yield i, j
                todo.append(j)
            waiting = np.delete(waiting, near)


def _bridge(signatures: np.ndarray, labels: np.ndarray, rest: np.ndarray,
            confirm: Callable[[int, int], bool] | None) -> Iterator[tuple[int, int]]:
    """Links that connect those of ``rest`` with what is similar to them under another label."""
    labels = labels.copy()
    for i in np.flatnonzero(rest).tolist():
        others = np.flatnonzero(labels != labels[i])
        for j in others[likely_similar(signatures[i], signatures[others])].tolist():
            if labels[j] != labels[i] and (confirm is None or confirm(i, j)):
                yield i, j
                labels[labels == labels[j]] = labels[i]


def _in_groups(members: DataFrame, attach: Callable[[DataFrame], DataFrame], read: Callable) -> DataFrame:
    """Links ``(a, b)`` that connect what is connected in each group of ``members`` ``(group, size, node)``.

    ``attach`` adds to such rows what ``read`` needs to compare their nodes.
    """
    rows, largest = members.agg(F.count("*"), F.max("size")).first()
    lanes = max(1, -(-rows // LANE_ROWS))

    def compare(spread: DataFrame) -> DataFrame:
        part = F.xxhash64("group", "block")
        lane = F.when(F.col("size") > BLOCK, part).otherwise(F.pmod(part, F.lit(lanes)))
        spread = attach(spread.withColumn("part", part).withColumn("lane", lane).drop("group", "size", "block"))
        return spread.groupBy("lane").applyInArrow(_find_links(read), "a long, b long")

    blocks, place = F.ceil(F.col("size") / BLOCK), F.xxhash64("node")
    is_pivot = (blocks > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("size") / PIVOTS)) == 0)
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    found = compare(members.withColumn("block", F.explode(F.when(is_pivot, every).otherwise(F.array(F.pmod(place, blocks))))))
    if (largest or 0) <= BLOCK:
        return found

    found = found.checkpoint()
    labels = connected_components(found).withColumnRenamed("component", "label")
    large = members.where(F.col("size") > BLOCK).join(labels, "node", "left")
    large = large.withColumn("label", F.coalesce("label", "node")).checkpoint()
    # Two nodes under different labels are not both under the group's most common one.
    counts = large.groupBy("group", "label").agg(F.count("*").alias("n"))
    main = counts.groupBy("group").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("total"))
    main = main.select("group", F.col("main.label").alias("main"), (F.col("total") - F.col("main.n")).alias("n_rest"))
    split = large.join(main.where("n_rest > 0"), "group").withColumn("rest", F.col("label") != F.col("main"))
    rests = F.ceil(F.col("n_rest") / BLOCK)
    met = F.transform(F.sequence(F.lit(0).cast("long"), rests - 1), lambda r: r * blocks + F.pmod(place, blocks))
    meets = F.transform(every, lambda b: F.pmod(place, rests) * blocks + b)
    split = split.withColumn("block", F.explode(F.when(F.col("rest"), F.array_union(meets, met)).otherwise(met)))
    return found.unionByName(compare(split.drop("main", "n_rest")))


def _find_links(read: Callable) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        part = table["part"].to_numpy()
        order = np.argsort(part, kind="stable")
        first = np.flatnonzero(np.append(True, part[order][1:] != part[order][:-1]))
        nodes, found = table["node"].to_numpy(), []
        signatures, similar_rows = read(table)
        for rows in np.split(order, first[1:]):
            if len(rows) < 2:
                continue
            confirm = similar_rows and (lambda i, j, rows=rows: similar_rows(rows[i], rows[j]))
            if "rest" in table.column_names:
                links = _bridge(signatures[rows], table["label"].to_numpy()[rows], table["rest"].to_numpy()[rows], confirm)
            else:
                links = _reach(signatures[rows], confirm)
            found += [(nodes[rows[i]], nodes[rows[j]]) for i, j in links]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _read_signatures(table: pa.Table) -> tuple[np.ndarray, None]:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, HASHES), None


def _read_texts(table: pa.Table) -> tuple[np.ndarray, Callable]:
    sets = list(shingle_sets(table["text"].combine_chunks()))
    return np.array([signature(s) for s in sets]).reshape(-1, HASHES), lambda i, j: similar(sets[i], sets[j])


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, node, signatures = [], [], []
        for s in shingle_sets(batch["text"]):
            size.append(len(s))
            # A set is known by the sum of its mixed hashes.
            node.append(int(mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None)
            signatures.append(signature(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["tie"], pa.array(size, pa.int64()), pa.array(node, pa.int64()),
             pa.array(signatures, pa.binary())], ["doc_id", "tie", "n_shingles", "node", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each band of each signature: four 16-bit values make a key."""
    for batch in batches:
        keys = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint64).reshape(-1, BANDS)
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().astype(np.int64)), pa.array(np.repeat(batch["node"].to_numpy(), BANDS))],
            ["bucket", "node"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates that each of ``docs`` ``(doc_id, text)`` belongs to.

    Returns ``doc_id``, ``tie`` (a hash of the text), ``n_shingles``,
    ``component_id``, the smallest id that links lead to, and ``group``, which
    tells groups apart whatever their ids.  A document without words is linked
    with none and has no ``group``.  A row without an id takes part, but names
    no group; alone, it has no ``component_id``.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    summary = keyed.select("doc_id", "tie", "text").mapInArrow(
        _summarise, "doc_id long, tie long, n_shingles long, node long, signature binary").checkpoint()
    nodes = summary.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "tie")).alias("first"), F.max("signature").alias("signature"))
    nodes = nodes.select("node", "first.doc_id", "first.tie", "signature").checkpoint()

    buckets = nodes.select("node", "signature").mapInArrow(_bands, "bucket long, node long")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(shared, "bucket").withColumnRenamed("bucket", "group").checkpoint()
    likely = _in_groups(members, lambda rows: rows.join(nodes.select("node", "signature"), "node"), _read_signatures)

    clusters = connected_components(likely).withColumnRenamed("component", "group")
    sizes = clusters.groupBy("group").agg(F.count("*").alias("size"))

    def with_text(rows: DataFrame) -> DataFrame:
        chosen = rows.join(nodes.drop("signature"), "node")
        same = chosen["doc_id"].eqNullSafe(keyed["doc_id"]) & (chosen["tie"] == keyed["tie"])
        return chosen.join(keyed, same).select(*rows.columns, "text")

    links = _in_groups(clusters.join(sizes, "group"), with_text, _read_texts)

    groups = nodes.select("node", "doc_id").join(connected_components(links), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(least, "component").select("node", "component_id", F.col("component").alias("group"))
    # A node may have any number of copies among the documents; only their side of the join is large.
    out = summary.drop("signature").join(named, "node", "left")
    return out.select("doc_id", "tie", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group")
