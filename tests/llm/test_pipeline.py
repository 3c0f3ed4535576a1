"""The corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import words


def test_each_stage_takes_effect(spark, out_dir):
    base, item = words(1, 100), words(2, 30)
    texts = [base, base + " end", words(3, 60), words(4, 20) + " " + base[:300], words(5, 50) + " " + item, "?!", None]
    rows = [(i, t, "en", "src", len(t or ""), 7, "x", 0) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, tie long, ids string, _text long"
    spark.createDataFrame([*rows, rows[2]], schema).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert sorted(out) == [0, 2, 3]
    assert out[0].text == base and base[:300] not in out[3].text and out[3].n_chars == len(out[3].text)


def test_leaks_without_an_id_are_dropped(spark, out_dir):
    item, clean = words(2, 30), words(3, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean), (2, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, out_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, clean), (1, clean), (2, None)], key=str)


def test_empty_corpus(spark, out_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark, out_dir):
    """Made up: unrelated texts with one id, near copies without ids, repeated rows and texts without words."""
    base, other, third = words(1, 100), words(3, 60), words(4, 60)
    rows = [(1, other), (1, third), *[(None, f"{base} {i}") for i in range(4)], (2, None), (None, ""), (None, ""), (1, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, out_dir).collect()]
    near = [r for r in kept if r[1] and r[1].startswith(base)]
    assert len(near) == 1 and near[0] in rows
    assert sorted((r for r in kept if r not in near), key=str) == sorted(
        [(1, other), (1, third), (2, None), (None, ""), (None, "")], key=str)


def test_a_corpus_without_labels_stays(spark, out_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, out_dir).count() == 2
