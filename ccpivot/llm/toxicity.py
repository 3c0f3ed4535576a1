"""Toxicity scores from logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are single words, pairs of neighbours and pairs with one word between
them, hashed into a fixed table.  A feature counts once per text.  FTRL keeps a
learning rate per coordinate and its L1 term leaves most weights at exactly
zero, so the model that goes to every task is a short list of (feature, weight).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccpivot.llm.textarrays import hash_words, mix, row_chunks, text_buffer

FEATURE_BITS = 20
# Upper bound on labelled texts used for training; they are trained on in one task.
MAX_TRAINING_ROWS = 20_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 10.0, 1.0

# Punctuation separates words here, so that "trash." and "trash" are one feature.
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PAIR = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25), np.uint64(0xC13FA9A902A6328F))


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, its ids and the row of each."""
    words = hash_words(data, offsets, _SEPARATOR)
    h = words.hash
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.row))
    shift = np.uint64(64 - FEATURE_BITS)
    out = [((h >> shift).astype(np.int64), row)]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        pair = mix(h[:-gap] * _PAIR[0] + h[gap:] * _PAIR[gap])[same]
        out.append(((pair >> shift).astype(np.int64), row[gap:][same]))
    return out


@dataclass
class ToxicityModel:
    """Non-zero weights by feature id, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each text; an empty or null text gets the intercept's."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        data, offsets = text_buffer(column)
        total = np.full(len(column), self.intercept)
        for a, b in row_chunks(offsets):
            for ids, row in _features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                used = np.flatnonzero(table[ids])
                once = np.unique((row[used] << FEATURE_BITS) | ids[used])
                total[a:b] += np.bincount(once >> FEATURE_BITS, table[once & ((1 << FEATURE_BITS) - 1)], b - a)
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _train(examples: list[tuple[float, np.ndarray]], epochs: int) -> tuple[np.ndarray, float]:
    """FTRL-proximal over ``(label, distinct feature ids)``; coordinate 0 past the table is the intercept."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(ids):
        zi = z[ids]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - np.where(ids == size, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[ids])) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            label, ids = examples[k]
            w = weights(ids)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - label
            root = np.sqrt(n[ids])
            n[ids] += g * g
            z[ids] += g - (np.sqrt(n[ids]) - root) / ALPHA * w
    w = weights(np.arange(size + 1))
    return w[:size], float(w[size])


def train_toxicity(examples: DataFrame, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit the model to ``examples`` ``(text, label)``, label 0 or 1; at most ``MAX_TRAINING_ROWS`` rows.

    Features are extracted where the texts lie; only their ids reach the one
    task that runs the updates.  No examples give a model that scores 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            labels = batch["label"].to_pylist()
            for a, b in row_chunks(offsets):
                kinds = _features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                once = np.unique(np.concatenate([(row << FEATURE_BITS) | ids for ids, row in kinds]))
                cut = np.searchsorted(once, np.arange(b - a + 1) << FEATURE_BITS)
                ids = (once & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array(labels[a:b], pa.float64()),
                    "ids": pa.array([ids[x:y].tobytes() for x, y in zip(cut, cut[1:])], pa.binary()),
                })

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for label, ids in zip(batch["label"].to_pylist(), batch["ids"].to_pylist()):
                rows.append((ids, label))
        rows.sort()  # the order in which rows arrive must not change the model
        full = np.int32(1 << FEATURE_BITS)
        w, intercept = _train([(y, np.append(np.frombuffer(x, np.int32), full)) for x, y in rows], epochs)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(np.append(used, -1), pa.int64()),
            "weight": pa.array(np.append(w[used], intercept), pa.float64()),
        })

    features = examples.select("text", F.col("label").cast("double").alias("label")).where("label IS NOT NULL")
    features = features.mapInArrow(extract, "label double, ids binary")
    # At most 2**FEATURE_BITS rows come back, and far fewer under L1.
    learned = features.repartition(1).mapInArrow(fit, "feature long, weight double").toPandas()
    inner = learned[learned.feature >= 0].sort_values("feature")
    intercept = learned.loc[learned.feature < 0, "weight"].sum()
    return ToxicityModel(inner.feature.to_numpy(), inner.weight.to_numpy(np.float32), float(intercept))


def sample_labels(labels: DataFrame, label: str, most: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, label)`` of at most ``most`` labelled documents, picked by a hash of the id.

    A document labelled more than once takes its highest label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[Column | str] = ()) -> DataFrame:
    """``keep`` columns and ``score``, the probability that a text is toxic, for every row of ``docs``."""
    kept = docs.select(*keep, F.col(text).alias("_text"))
    out = kept.drop("_text").withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(model.score(batch["_text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], score], out.names)

    return kept.mapInArrow(run, out)
