"""Removal of long passages that an earlier document already has.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id, so the first copy of a passage stays.  A suffix array
tells which: the longest previous factor of a suffix begins at the nearest
position before or after it, in suffix order, that has a smaller document.
Nobody can sort all suffixes of a large corpus, so only those that can have a
match are sorted, in parts:

1.  In every window of ``LENGTH`` bytes the short string with the smallest hash
    is its anchor.  Equal windows have equal anchors, at the same place.
2.  Anchors are compared in buckets of hashes; one found in a single document
    ends there, with its windows.
3.  The suffixes around the others are sorted bucket by bucket, and the previous
    and next smaller positions of each tell its longest previous factor.

Documents are kept in shards of bounded size.  A shard settles what it can on
its own: it sends one record of an anchor, and one copy of equal text, however
many of its documents have it.  The text around an anchor may still differ from
document to document, as at the ends of a common passage.  When an anchor has
``MANY_RUNS`` or more, its windows are dealt one by one, by their own hashes.  So
a passage found in a third of all documents does not gather in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.llm.textarrays import CHUNK_BYTES, byte_totals, mix, row_chunks, span_hashes, text_buffer

LENGTH = 50
ANCHOR = 16
SHARD_BYTES = 16 << 20
# Buckets for each shard: sorting suffixes takes much more memory than the text itself.
BUCKETS = 4
# Suffixes whose first LENGTH bytes are copied and sorted at once.
SORTED_AT_ONCE = 1 << 19
# Runs of one anchor that are not sorted in one bucket any more.
MANY_RUNS = 1 << 16
# A run's number of windows takes six bits of a byte.  The others mark an anchor with many runs, and the first run of
# each anchor that a shard has settled.  From _SETTLED_RUNS on, a shard tells the logarithm of its number of such runs.
_SIZE, _MANY, _FIRST = 63, 64, 128
_SETTLED_RUNS = 64
# What finding passages needs of a shard; only the last step reads the other columns.
_TEXT_COLUMNS = ["id", "tie", "text"]
_NULL_ID = np.iinfo(np.int64).min
_NOTES = "shard int, bucket int, settled boolean, data binary"
_NOTE_TYPES = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("settled", pa.bool_()), ("data", pa.binary())])


def _least_in_window(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of ``size`` values from each position on."""
    n, span, least = len(x) - size + 1, 1, x
    while span * 2 <= size:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    return np.minimum(least[:n], least[size - span : size - span + n])


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: first window, number of windows, hash of the anchor.

    Windows lie within one row of ``data[offsets[i]:offsets[i + 1]]``.
    """
    none = np.zeros(0, np.int64)
    found = [(none, none, none.astype(np.uint64))]
    for a, b in row_chunks(offsets, CHUNK_BYTES // 2):
        text, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if len(text) < LENGTH:
            continue
        begin = np.arange(len(text) - ANCHOR + 1)
        hashes = span_hashes(byte_totals(text), begin, begin + ANCHOR)
        # A value is a hash above its place, so the leftmost of equal hashes is least.
        bits = np.uint64(max(22, len(text).bit_length()))
        place = (np.uint64(1) << bits) - np.uint64(1)
        least = _least_in_window((hashes & ~place) | begin.astype(np.uint64), LENGTH - ANCHOR + 1) & place
        end_of_row = np.repeat(own[1:], np.diff(own))[: len(least)]
        start = np.flatnonzero(np.arange(len(least)) + LENGTH <= end_of_row)
        anchor = least[start].astype(np.int64)
        new = np.ones(len(start), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        found.append((start[first] + offsets[a], np.diff(np.append(first, len(start))), hashes[anchor[first]]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _pack(*columns: tuple[np.ndarray, str]) -> bytes:
    return b"".join(x.astype(t).tobytes() for x, t in columns)


def _unpack(blobs: list[bytes], *types: str) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns of all blobs, end to end, and the number of rows of each blob."""
    width = sum(np.dtype(t).itemsize for t in types)
    parts, sizes = [[np.zeros(0, t)] for t in types], []
    for blob in blobs:
        n, at = len(blob) // width, 0
        for part, t in zip(parts, types):
            part.append(np.frombuffer(blob, t, n, at))
            at += n * np.dtype(t).itemsize
        sizes.append(n)
    return [np.concatenate(p) for p in parts], np.array(sizes, np.int64)


def _notes(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_NOTE_TYPES.names, r)) for r in rows], _NOTE_TYPES)


def _groups(keys: np.ndarray):
    """Each distinct key with the positions that hold it, in order."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    return zip(found.tolist(), np.split(order, first[1:])) if len(found) else []


def _open_shard(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's rows in order of id and text, whatever order they came in; their ids, bytes and offsets."""
    ids = table["id"].combine_chunks().fill_null(_NULL_ID).to_numpy()
    table = table.take(pa.array(np.lexsort((table["tie"].to_numpy(), ids))))
    data, offsets = text_buffer(table["text"])
    return table, np.sort(ids), data, offsets


def _send_anchors(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        ids, data, offsets = _open_shard(table.select(_TEXT_COLUMNS))[1:]
        start, size, hashes = anchor_runs(data, offsets)
        del data
        order = np.argsort(hashes, kind="stable")
        start, size, hashes = start[order], size[order], hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        if not len(first):
            return _notes([])
        owner = ids[np.searchsorted(offsets, start, side="right") - 1]
        several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        n_runs = np.diff(np.append(first, len(hashes)))
        here = np.repeat(several, n_runs)
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        marked = size.copy()
        marked[first] |= _FIRST
        rows = [(shard, b, True, _pack((start[i], "<u4"), (marked[i], "u1")))
                for b, i in ((b, np.flatnonzero(here)[k]) for b, k in _groups(bucket[here]))]
        # Of an anchor that is settled here, others only need to know that it exists, and about how often.
        tell = ~here
        tell[first] = True
        size = np.where(here, _SETTLED_RUNS + np.repeat(np.log2(n_runs).astype(np.int64), n_runs), size)
        rows += [(shard, b, False, _pack((hashes[i] >> np.uint64(32), "<u4"), (start[i], "<u4"), (size[i], "u1")))
                 for b, i in ((b, np.flatnonzero(tell)[k]) for b, k in _groups(bucket[tell]))]
        return _notes(rows)

    return run


def _match_anchors(table: pa.Table, many: int) -> pa.Table:
    """Keep the runs whose anchors two shards have, or one shard has in two documents.

    Those of an anchor with ``many`` runs are marked.  A shard that settled such
    an anchor gets its first run back, with the mark and no windows.
    """
    settled = np.array(table["settled"].to_pylist(), bool)
    rows = [tuple(r.values())[:4] for r in table.filter(pa.array(settled)).select(_NOTE_TYPES.names).to_pylist()]
    asking = table.filter(pa.array(~settled))
    by_bucket = _groups(asking["bucket"].to_numpy())
    for bucket, of in by_bucket:
        part = asking.take(pa.array(of))
        (hashes, start, size), n = _unpack(part["data"].to_pylist(), "<u4", "<u4", "u1")
        shard = np.repeat(part["shard"].to_numpy(), n)
        order = np.argsort(hashes, kind="stable")
        hashes, start, size, shard = hashes[order], start[order], size[order], shard[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        if not len(first):
            continue
        several = np.minimum.reduceat(shard, first) != np.maximum.reduceat(shard, first)
        n_runs = np.diff(np.append(first, len(hashes)))
        settled_runs = size >= _SETTLED_RUNS
        weight = np.where(settled_runs, np.int64(1) << np.maximum(size.astype(np.int64) - _SETTLED_RUNS, 0), 1)
        is_many = np.repeat(several & (np.add.reduceat(weight, first) >= many), n_runs)
        keep = np.repeat(several, n_runs) & (is_many | ~settled_runs)
        size = np.where(settled_runs, 0, size) | np.where(is_many, _MANY, 0)
        start, size, shard = start[keep], size[keep], shard[keep]
        rows += [(s, bucket, True, _pack((start[i], "<u4"), (size[i], "u1"))) for s, i in _groups(shard)]
    return _notes(rows)


def _all_windows(size: np.ndarray) -> np.ndarray:
    """The mask of runs that match as a whole."""
    return (np.uint64(1) << size.astype(np.uint64)) - np.uint64(1)


def _bytes_of(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several spans, end to end."""
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(size.sum())]


def _is_later(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of some hashed texts a smaller document among their owners has too."""
    order = np.lexsort((owner, text))
    first = np.flatnonzero(np.append(True, text[order][1:] != text[order][:-1])[: len(order)])
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(owner[order][first], np.diff(np.append(first, len(order))))
    return owner > least


def _hash_spans(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the spans of ``size`` bytes from ``start`` on, each within one row."""
    out = np.zeros(len(start), np.uint64)
    row = np.searchsorted(offsets, start, side="right") - 1
    by_row = np.argsort(row, kind="stable")
    for a, b in row_chunks(offsets):
        i = by_row[np.searchsorted(row[by_row], a) : np.searchsorted(row[by_row], b)]
        begin = start[i] - offsets[a]
        out[i] = span_hashes(byte_totals(data[offsets[a] : offsets[b]]), begin, begin + size[i])
    return out


def _read_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and bucket of a shard's runs, and whether their anchors have many."""
    (start, code), n = _unpack(runs["data"].to_pylist(), "<u4", "u1")
    start, bucket = start.astype(np.int64), np.repeat(runs["bucket"].to_numpy(), n)
    size, many = (code & _SIZE).astype(np.int64), (code & _MANY) > 0
    # Notes that the shard settled begin with the first run of an anchor, and only they mark any.
    begin = (np.cumsum(n) - n)[n > 0]
    settled = np.repeat((code[begin] & _FIRST) > 0, n[n > 0])
    heads = np.flatnonzero(code & _FIRST)
    told = np.isin(start[heads], start[size == 0])
    many[settled] = told[np.cumsum((code & _FIRST) > 0)[settled] - 1]
    keep = size > 0
    return start[keep], size[keep], bucket[keep], many[keep]


def _send_text(buckets: int):
    """The text of each run for its bucket; of equal texts, only those of the smallest document."""

    def run(table: pa.Table, runs: pa.Table) -> pa.Table:
        if not len(table) or not len(runs):
            return _notes([])
        shard = table["shard"][0].as_py()
        ids, data, offsets = _open_shard(table.select(_TEXT_COLUMNS))[1:]
        start, size, bucket, many = _read_runs(runs)
        owner = ids[np.searchsorted(offsets, start, side="right") - 1]
        later = _is_later(_hash_spans(data, offsets, start, size + LENGTH - 1), owner)
        rows = [(shard, -1, True, _pack((start[later], "<u4"), (_all_windows(size[later]), "<u8")))]
        split, whole = np.flatnonzero(~later & many), ~later & ~many
        if len(split):
            n = size[split]
            first = np.cumsum(n) - n
            step = np.arange(n.sum()) - np.repeat(first, n)
            begin, of = np.repeat(start[split], n) + step, np.repeat(owner[split], n)
            text = _hash_spans(data, offsets, begin, np.full(len(begin), LENGTH))
            known = _is_later(text, of)
            mask = np.add.reduceat(np.where(known, np.uint64(1) << step.astype(np.uint64), np.uint64(0)), first)
            rows.append((shard, -1, True, _pack((start[split][mask > 0], "<u4"), (mask[mask > 0], "<u8"))))
            start, owner = np.append(start[whole], begin[~known]), np.append(owner[whole], of[~known])
            size = np.append(size[whole], np.ones(len(start) - whole.sum(), np.int64))
            bucket = np.append(bucket[whole], (text[~known] % np.uint64(buckets)).astype(np.int32))
        else:
            start, size, owner, bucket = start[whole], size[whole], owner[whole], bucket[whole]
        for b, i in _groups(bucket):
            head = _pack((start[i], "<u4"), (size[i], "u1"), (owner[i], "<i8"))
            rows.append((shard, b, False, np.int64(len(i)).tobytes() + head
                         + _bytes_of(data, start[i], size[i] + LENGTH - 1).tobytes()))
        return _notes(rows)

    return run


def _previous_smaller(x: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value, the nearest position before it, from ``start`` on, with a smaller one; else one before ``start``.

    A pointer that meets no smaller value goes on to where that value points, so pointers double their reach.
    """
    at = np.arange(len(x)) - 1
    left = np.flatnonzero((at >= start) & (x[at] >= x))
    while len(left):
        at[left] = at[at[left]]
        here = at[left]
        left = left[(here >= start[left]) & (x[here] >= x[left])]
    return at


def _have_factor(suffixes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which suffixes have a longest previous factor of at least ``LENGTH`` bytes, all of which are given.

    That factor begins at the previous or next position in suffix order that has
    a smaller document, and is as long as what all suffixes up to there share.
    So it is long enough when that position is in the suffix's own stretch.
    """
    order = np.argsort(suffixes, kind="stable")
    ordered, x = suffixes[order], document[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    end = np.append(new[1:], len(order))
    size = end - new
    start, out = np.repeat(new, size), np.empty(len(order), bool)
    before = _previous_smaller(x, start) >= start
    # The next smaller position is the previous one from behind.
    from_behind = np.repeat(len(order) - end, size)[::-1]
    after = (_previous_smaller(x[::-1], from_behind) >= from_behind)[::-1]
    out[order] = before | after
    return out


def earlier_matches(data: np.ndarray, begin: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which suffixes, from ``begin`` on, have a previous factor of ``LENGTH`` bytes in a smaller document.

    Suffixes are put in order by their first eight bytes, and then, about
    ``SORTED_AT_ONCE`` at a time, by all that matters of them.
    """
    out = np.zeros(len(begin), bool)
    if not len(begin):
        return out
    head = np.zeros(len(begin), np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | data[begin + k]
    order = np.argsort(head, kind="stable")
    head = head[order]
    windows, a = np.lib.stride_tricks.sliding_window_view(data, LENGTH), 0
    while a < len(order):
        b = int(np.searchsorted(head, head[min(a + SORTED_AT_ONCE, len(order)) - 1], side="right"))
        part = order[a:b]
        out[part] = _have_factor(windows[begin[part]].view(f"S{LENGTH}").ravel(), document[part])
        a = b
    return out


def _match_text(table: pa.Table) -> pa.Table:
    """For every run of windows, a bit mask of those that an earlier document has."""
    rows = []
    for bucket, of in _groups(table["bucket"].to_numpy()):
        part = table.take(pa.array(of))
        if bucket < 0:
            rows += [tuple(r[c] for c in _NOTE_TYPES.names) for r in part.to_pylist()]
            continue
        heads, texts, counts = [], [], []
        for blob in part["data"].to_pylist():
            n = int(np.frombuffer(blob, "<i8", 1)[0])
            heads.append(blob[8 : 8 + 13 * n])
            texts.append(np.frombuffer(blob, np.uint8, offset=8 + 13 * n))
            counts.append(n)
        (start, size, owner), _ = _unpack(heads, "<u4", "u1", "<i8")
        size, data = size.astype(np.int64), np.concatenate(texts)
        spans = size + LENGTH - 1
        # Equal spans of later documents match as a whole; only the first of each is sorted.
        begin = np.cumsum(spans) - spans
        whole = np.concatenate([span_hashes(byte_totals(data[begin[a] : begin[b - 1] + spans[b - 1]]),
                                            begin[a:b] - begin[a], begin[a:b] - begin[a] + spans[a:b])
                                for a, b in row_chunks(np.append(begin, len(data)))])
        later = _is_later(whole, owner)
        mask = np.where(later, _all_windows(size), np.uint64(0))
        left = np.flatnonzero(~later)
        n = size[left]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = earlier_matches(data, np.repeat(begin[left], n) + step, np.repeat(owner[left], n))
        bits = np.where(hit, np.uint64(1) << step.astype(np.uint64), np.uint64(0))
        mask[left] = np.add.reduceat(bits, np.cumsum(n) - n) if len(left) else 0
        shard = np.repeat(part["shard"].to_numpy(), counts)
        keep = mask > 0
        rows += [(s, bucket, True, _pack((start[keep][i], "<u4"), (mask[keep][i], "<u8"))) for s, i in _groups(shard[keep])]
    return _notes(rows)


def _cut(with_text: bool, schema: pa.Schema):
    def run(table: pa.Table, masks: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        table, _, data, offsets = _open_shard(table)
        (start, mask), _ = _unpack(masks["data"].to_pylist(), "<u4", "<u8")
        # At most LENGTH windows cover a byte.
        change = np.zeros(len(data) + 1, np.int16)
        for k in range(LENGTH - ANCHOR + 1):
            begin = start[(mask >> np.uint64(k)) & np.uint64(1) == 1].astype(np.int64) + k
            np.add.at(change, begin, 1)
            np.add.at(change, begin + LENGTH, -1)
        gone = np.cumsum(change[:-1], dtype=np.int16, out=change[:-1]) > 0
        rows = []
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            cut = gone[a:b]
            removed = int(cut.sum())
            kept = data[a:b][~cut].tobytes() if removed else data[a:b].tobytes()
            spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
            rows.append((b - a, removed, spans, hashlib.sha256(kept).hexdigest(),
                         kept.decode("utf-8", "ignore") if with_text else None))
        return pa.Table.from_arrays(
            [table["row"], *[pa.array(c, t) for c, t in zip(zip(*rows), schema.types[1:])]], schema=schema)

    return run


def remove_repeated_text(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Cut from each of ``docs`` ``(doc_id, text, ...)`` what a document with a smaller id has already.

    Returns ``row``, a struct of all columns but the text, with ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of the
    bytes left) and ``text``: those bytes without halves of cut characters, or
    null with ``with_text=False``.  A null text counts as empty, a null id comes
    before all others, and rows that share an id leave each other alone.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-total // SHARD_BYTES))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    shards = docs.select(
        F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("tie"))
    shards = shards.withColumn("shard", F.pmod(F.xxhash64("id", "tie"), F.lit(parts)).cast("int"))

    # What a shard has settled only passes through, so it is spread by shard instead of bucket.
    lane = F.when(F.col("settled"), F.col("shard")).otherwise(F.col("bucket")).alias("lane")
    anchors = shards.groupBy("shard").applyInArrow(_send_anchors(BUCKETS * parts), _NOTES)
    many = MANY_RUNS
    runs = anchors.select("*", lane).groupBy("lane").applyInArrow(lambda notes: _match_anchors(notes, many), _NOTES)
    texts = shards.groupBy("shard").cogroup(runs.groupBy("shard")).applyInArrow(_send_text(BUCKETS * parts), _NOTES)
    masks = texts.select("*", lane).groupBy("lane").applyInArrow(_match_text, _NOTES)
    out = shards.select("row").withColumns({
        "n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long"),
        "kept_sha256": F.lit(""), "text": F.lit("")}).schema
    for field in out:
        field.nullable = True
    return shards.groupBy("shard").cogroup(masks.groupBy("shard")).applyInArrow(_cut(with_text, to_arrow_schema(out)), out)
