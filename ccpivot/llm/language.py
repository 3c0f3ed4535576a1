"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to four bytes long with the counts
of the bytes that followed them.  A byte that a context has not seen costs an
escape and is looked up in the next shorter context, down to a uniform code.
With the counts frozen, a text's code length under a language is a sum of table
lookups; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
# Training documents of one language, and of all languages together.
MAX_DOCS_PER_LANGUAGE, MAX_DOCS = 1000, 10_000
UNDETERMINED = "und"
CHUNK_BYTES = 1 << 21
# Bytes coded at once; each needs about 100 bytes of working memory.
SLICE_BYTES = 1 << 17
# Stands before every text, so that first bytes have a full context too.
_START = b"\n" * ORDER
_EMPTY = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Table:
    """Rows of floats by integer key: open addressing, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        bits = max(4, int(len(keys) * 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys = np.full(1 << bits, _EMPTY)
        self.rows = np.zeros((1 << bits, rows.shape[1]), np.float32)
        left = np.arange(len(keys))
        at = self._slot(keys)
        while len(left):
            free = self.keys[at] == _EMPTY
            self.keys[at[free]] = keys[left[free]]  # of several for one slot, the last one stays
            placed = self.keys[at] == keys[left]
            self.rows[at[placed]] = rows[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _FACTOR) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and which keys are absent."""
        at = self._slot(keys)
        got = self.keys[at]
        missing = np.flatnonzero(got != keys)
        absent = missing[:0]
        while len(missing):
            gone = self.keys[at[missing]] == _EMPTY
            absent = np.concatenate((absent, missing[gone]))
            missing = missing[~gone]
            at[missing] = (at[missing] + 1) & self.mask
            missing = missing[self.keys[at[missing]] != keys[missing]]
        return at, absent


def _grams(data: np.ndarray) -> np.ndarray:
    """The last ``ORDER + 1`` bytes up to each position from ``ORDER`` on, as one integer."""
    n = len(data) - ORDER
    out = data[:n].astype(np.uint64)
    for k in range(1, ORDER + 1):
        out <<= np.uint64(8)
        out |= data[k : k + n]
    return out


def _joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, ``_START`` before each, and where each text's grams begin and end."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(_START + _START.join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    begin = np.concatenate(([0], np.cumsum(size + ORDER)))[:-1]
    return data, np.stack((begin, begin + size))


def _batches(column: pa.Array) -> Iterator[list[bytes | None]]:
    """A column's texts in lists of about ``CHUNK_BYTES``; a longer text comes alone."""
    held, size = [], 0
    for value in column.cast(pa.large_binary()):
        text = value.as_py()
        n = len(text or b"")
        if held and size + n > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += n
    if held:
        yield held


class LanguageModel:
    """Frozen PPM statistics of several languages, from counts of ``ORDER + 1`` byte grams."""

    def __init__(self, languages: list[str], grams: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        self.costs: list[_Table] = []
        self.escapes: list[_Table] = []
        n_lang = len(languages)
        shorter = None
        for order in range(ORDER + 1):
            keep = np.uint64((1 << (8 * (order + 1))) - 1)
            own = []
            for keys, counts in grams:
                k, inverse = np.unique(keys & keep, return_inverse=True)
                own.append((k, np.bincount(inverse, counts, len(k))))
            keys = np.unique(np.concatenate([k for k, _ in own])) if own else np.zeros(0, np.uint64)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            cost, escape = np.zeros((len(keys), n_lang)), np.zeros((len(contexts), n_lang))
            for i, (k, count) in enumerate(own):
                at = np.searchsorted(keys, k)
                total = np.bincount(of[at], count, len(contexts))
                kinds = np.bincount(of[at], minlength=len(contexts))
                seen = total > 0
                escape[seen, i] = -np.log2(kinds[seen] / (total + kinds)[seen])
                if shorter is None:
                    lower = np.full(len(keys), 8.0)
                else:
                    lower = shorter[1][np.searchsorted(shorter[0], keys & (keep >> np.uint64(8))), i]
                cost[:, i] = escape[of, i] + lower
                cost[at, i] = -np.log2(count / (total + kinds)[of[at]])
            shorter = (keys, cost)
            self.costs.append(_Table(keys, cost))
            self.escapes.append(_Table(contexts, escape))

    def _cost(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each gram's last byte after the others, by language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        table = self.costs[order]
        at, absent = table.find(grams)
        out = table.rows[at]
        if len(absent):
            rest = grams[absent]
            shorter = self._cost(rest & np.uint64((1 << (8 * order)) - 1), order - 1)
            at, unseen = self.escapes[order].find(rest >> np.uint64(8))
            escape = self.escapes[order].rows[at]
            escape[unseen] = 0
            out[absent] = shorter + escape
        return out

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits of each whole text under each language."""
        parts = [np.zeros((0, len(self.languages)))]
        for texts in _batches(column):
            data, spans = _joined(texts)
            total = np.zeros((len(texts), len(self.languages)))
            for at in range(0, len(data) - ORDER, SLICE_BYTES):
                cost = self._cost(_grams(data[at : at + SLICE_BYTES + ORDER]))
                begin, end = np.clip(spans - at, 0, len(cost))
                here = np.flatnonzero(end > begin)
                if len(here):
                    edges = np.stack((begin[here], end[here]), 1).ravel()
                    padded = np.concatenate((cost, np.zeros((1, cost.shape[1]), np.float32)))
                    total[here] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
            parts.append(total)
        return np.concatenate(parts)


def train_language_model(docs: DataFrame, most: int = MAX_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` ``(doc_id, text, lang)``: documents of each language, whole.

    A language with more documents gives about ``most``, picked by a hash of id
    and text below a threshold that follows from its count.  With many languages
    each gives fewer, so that all together stay within ``MAX_DOCS``.  Tasks count
    byte grams; only distinct grams with their counts reach the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").agg(F.count("*").alias("_n"))
    most = F.least(F.lit(most), F.greatest(F.lit(1), F.floor(F.lit(MAX_DOCS) / F.count("*").over(Window.partitionBy()))))
    # One row a language: the model itself has a column for each.
    share = counts.select("lang", (most / F.col("_n")).alias("_share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    texts = known.select("doc_id", "text", "lang").join(F.broadcast(share), "lang").where(place < F.col("_share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                for part in _batches(batch["text"].filter(pa.array(langs == lang))):
                    data, (begin, end) = _joined(part)
                    grams = _grams(data)
                    inside = np.zeros(len(grams) + 1, np.int32)
                    np.add.at(inside, begin, 1)
                    np.add.at(inside, end, -1)
                    keys, n = np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(keys), pa.string()),
                        "gram": pa.array(keys.astype(np.int64)), "n": pa.array(n, pa.int64())})

    grams = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    found = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"])
    languages = sorted(found["lang"].unique())
    parts = [found[found["lang"] == x] for x in languages]
    return LanguageModel(languages, [(p.gram.to_numpy().astype(np.uint64), p.n.to_numpy(np.float64)) for p in parts])


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[Column | str] = ()) -> DataFrame:
    """``keep`` columns, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row of ``docs``.

    ``score`` is the chance of the chosen language among all learned ones.  A
    text that is null or has no letter, or any text when nothing was learned,
    is ``und`` with score 0.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    chosen = docs.select(*keep, has_letter.alias("_letter"), F.col("text").alias("_text"))
    schema = chosen.drop("_letter", "_text").withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "bits_per_byte": F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in batches:
            letter = batch["_letter"].to_numpy(zero_copy_only=False).astype(bool) & bool(m.languages)
            best, score = np.full(len(letter), len(m.languages)), np.zeros(len(letter))
            rate = np.zeros(len(letter))
            if m.languages and len(letter):
                bits = m.code_lengths(batch["_text"])
                low = bits.min(1)
                size = np.array([len(t or b"") for part in _batches(batch["_text"]) for t in part])
                rate = low / np.maximum(size, 1)
                best = np.where(letter, bits.argmin(1), best)
                score = np.where(letter, 1 / np.exp2(np.maximum(low[:, None] - bits, -1000)).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(names[best], pa.string()), pa.array(score), pa.array(rate)], schema.names)

    return chosen.mapInArrow(run, schema)
