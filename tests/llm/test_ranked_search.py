"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ccpivot.llm import ranked_search
from ccpivot.llm.ranked_search import search, write_search_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def score_all(docs, queries, k):
    """Every document that scores, for every query, without an index."""
    bags = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df, out = Counter(t for _, b in bags for t in b), []
    for item, text in queries:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t, n in terms(text).items() if t in bag)
            if score > 0:
                scored.append((-score, i is not None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    """Documents and queries with common and rare terms, copies, and odd rows."""
    rng = random.Random(3)
    vocabulary = ["the", "The", "éa", "Éa", "日本", "x1"] + [f"w{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, rng.choice([" ", "-", "\n_"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(900, None), (901, ""), (902, "?! _"), (7, "w1 w2"), (None, "w3 w4")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 15)))) for i in range(30)]
    queries += [(30, docs[7][1]), (31, None), (32, "absent"), (33, "the " * 9), (34, "w5 w6"), (34, "w7")]
    return docs, queries


@pytest.mark.parametrize("shard", [4 << 20, 900])
def test_ranks_match_scores_of_all_documents(spark, out_dir, monkeypatch, made_up, shard):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard)
    docs, queries = made_up
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    index = write_search_index(table, f"{out_dir}/index")
    assert (index.count() > 10) == (shard == 900)
    found = search(index, spark.createDataFrame(queries, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect())) == score_all(docs, queries, 10)


@pytest.mark.parametrize("summed", [0, 40, 4096])
@pytest.mark.parametrize("block", [7, 64, 1024])
def test_short_and_long_lists_give_the_same_scores(monkeypatch, made_up, summed, block):
    monkeypatch.setattr(ranked_search, "SUMMED_POSTINGS", summed)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    docs = [(i, t) for i, t in made_up[0] if i is not None and t]
    ids = np.array([i for i, _ in docs])
    row = dict(zip(ranked_search._INDEX_NAMES, ranked_search._shard(ids, *ranked_search.text_buffer(pa.array([t for _, t in docs])))))
    wanted = np.unique(ranked_search._terms(*ranked_search.text_buffer(pa.array([t for _, t in made_up[1]])))[0])
    reader = ranked_search.ShardReader(row, wanted, row["n_docs"], row["n_terms"])
    rng = np.random.default_rng(1)
    for _ in range(40):
        terms = rng.choice(len(wanted), 12, replace=False)
        weights = rng.integers(0, 50, 12) ** 3
        total = np.zeros(len(docs), np.int64)
        for t, w in zip(terms[reader.found[terms]], weights[reader.found[terms]]):
            places, values, _ = reader.postings(t)
            total[places] += w * values
        order = np.lexsort((ids, -total))[:10]
        best = ranked_search.Best(10)
        reader.search(terms, weights, best)
        assert (best.ids.tolist(), best.scores.tolist()) == (ids[order][total[order] > 0].tolist(), total[order][total[order] > 0].tolist())


def test_long_texts_and_empty_tables(spark, out_dir, monkeypatch):
    monkeypatch.setattr(ranked_search, "CHUNK_BYTES", 64)
    docs = [(1, "one two " * 500), (2, "x" * 300 + " two"), (3, "three")]
    queries = [(1, "two"), (2, "x" * 300), (3, "one three")]
    ask = spark.createDataFrame(queries, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    data, offsets = ranked_search.text_buffer(table.toArrow()["text"])
    hashes, rows, n = ranked_search._terms(data, offsets)
    assert [int(n[rows == r].sum()) for r in range(3)] == [1000, 2, 1] and len(set(hashes.tolist())) == 4
    index = write_search_index(table, f"{out_dir}/index")
    assert sorted(map(tuple, search(index, ask).collect())) == score_all(docs, queries, 10)
    assert search(index, ask.where("item_id > 9")).count() == 0
    empty = write_search_index(table.where("doc_id > 9"), f"{out_dir}/none")
    assert search(empty, ask).count() == 0
