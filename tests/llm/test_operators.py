"""The corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ccpivot.llm import bpe, language, repeated_text, simple8b, web_archive
from ccpivot.llm import near_duplicates as near
from ccpivot.llm.benchmark_leaks import find_leaks
from ccpivot.llm.bpe import BytePairEncoder, encode_texts
from ccpivot.llm.components import connected_components
from ccpivot.llm.language import LanguageModel, identify_language, train_language_model
from ccpivot.llm.near_duplicates import near_duplicates
from ccpivot.llm.neighbours import nearest_neighbours
from ccpivot.llm.page_text import extract_text, page_text
from ccpivot.llm.repeated_text import remove_repeated_text
from ccpivot.llm.token_files import WordTokenizer, read_token_files, write_token_files
from ccpivot.llm.toxicity import score_toxicity, train_toxicity
from ccpivot.llm.web_archive import read_archives, write_archives

DOCS = "doc_id long, text string, lang string, tie string, node string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, and null, empty, short, long and repeated rows."""
    base = words(1, 120)
    texts = [base, base, base + " tail", "start " + base.upper(), words(2, 80), words(3, 40) + " " + words(2, 30),
             None, "", " \n", "one two", "One TWO", "?!", "x" * 200_000, words(5, 20_000), "é" * 60, "é" * 60]
    rows = [(i, t, "en", "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[4], (None, base, None, None, None), (4, "other", "en", "", "")], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _sets(rows):
    out = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return out


def test_near_duplicates_match_brute_force(docs, no_docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets, group = _sets(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)
    got = near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    assert near_duplicates(no_docs).count() == 0


def test_large_groups_are_compared_in_small_parts(spark, monkeypatch):
    """Made up: a crowd of near copies, and a chain of texts that are only like their neighbours."""
    base, long = words(7, 200), words(8, 1600).split()
    texts = [f"{base} {words(1000 + i, 1)}{i}" for i in range(600)] + [" ".join(long[5 * i : 5 * i + 100]) for i in range(300)]

    def limited(read):
        def run(table):
            assert len(table) < 300
            return read(table)

        return run

    monkeypatch.setattr(near, "BLOCK", 50)
    monkeypatch.setattr(near, "LANE_ROWS", 100)
    for name in [n for n in ("_read_texts", "_exact_links") if hasattr(near, n)]:
        monkeypatch.setattr(near, name, limited(getattr(near, name)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(near_duplicates(table).select("doc_id", "component_id").collect())
    assert got == {i: 0 if i < 600 else 600 for i in range(900)}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def _cut_one_by_one(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    key = {i: -1 if i is None else i for i, _ in rows}
    first: dict[bytes, int] = {}
    for i, b in rows:
        for s in range(len(b) - 49):
            first[b[s : s + 50]] = min(first.get(b[s : s + 50], key[i]), key[i])
    want = []
    for i, b in rows:
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 49):
            if first[b[s : s + 50]] < key[i]:
                gone[s : s + 50] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want.append((i, len(b), int(gone.sum()), int(np.diff(gone, prepend=False)[gone].sum()), hashlib.sha256(kept).hexdigest()))
    return want


@pytest.mark.parametrize("at_once", [1 << 19, 50])
def test_previous_factors(monkeypatch, at_once):
    """Which suffixes of made-up bytes start with 50 bytes that a smaller document has."""
    monkeypatch.setattr(repeated_text, "SORTED_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    data = np.concatenate([np.frombuffer(x, np.uint8) for x in (b"\0" * 200, b"ab" * 150, bytes(range(256)) * 3)])
    begin = rng.permutation(len(data) - 50)
    document = rng.integers(0, 30, len(begin))
    text, first = data.tobytes(), {}
    for b, d in zip(begin.tolist(), document.tolist()):
        first[text[b : b + 50]] = min(d, first.get(text[b : b + 50], d))
    want = [first[text[b : b + 50]] < d for b, d in zip(begin.tolist(), document.tolist())]
    assert repeated_text.earlier_matches(data, begin, document).tolist() == want


def test_anchors_need_little_memory():
    """Looking for anchors takes a bounded amount of memory beside the text, here random letters made up for the test."""
    data = np.random.default_rng(1).integers(97, 123, 4 << 20).astype(np.uint8)
    tracemalloc.start()
    try:
        repeated_text.anchor_runs(data, np.arange(0, len(data) + 1, 4096))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20


def test_repeated_text_matches_brute_force(docs, no_docs):
    want = _cut_one_by_one(docs)
    got = remove_repeated_text(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert remove_repeated_text(no_docs).count() == 0


def test_a_common_passage_does_not_gather_in_one_bucket(spark, monkeypatch):
    """Made up: one passage in all documents, each time between other words."""
    passage, match = words(70, 40), repeated_text._match_text
    rows = [(i, f"{words(2000 + i, 12)} {passage} {words(5000 + i, 12)}") for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string")

    def limited(notes):
        sent = notes.filter(pa.array([b >= 0 for b in notes["bucket"].to_pylist()]))
        assert sum(len(d) for d in sent["data"].to_pylist()) < 70_000
        return match(notes)

    monkeypatch.setattr(repeated_text, "_match_text", limited)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 8192)
    monkeypatch.setattr(repeated_text, "MANY_RUNS", 100, raising=False)
    got = remove_repeated_text(table).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(_cut_one_by_one(table))


def test_leaks_are_found_where_they_stand(spark, docs, no_docs):
    item, other = words(50, 30), words(51, 30)
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    text = words(52, 50) + "\n" + item.upper() + " " + words(53, 9)
    leaky = docs.unionByName(docs.sparkSession.createDataFrame([(99, text, "", "", "")], DOCS))
    [leak] = find_leaks(leaky, benchmark).collect()
    assert (leak.doc_id, leak.item_id, leak.similarity, leak.first_word) == (99, 1, 1.0, 50)
    assert text[leak.first_byte : leak.end_byte] == item.upper()
    assert find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(leaky, benchmark.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame(
        [(1, "four words in all"), (2, "one"), (3, "Not here"), (4, "ONE"), (5, "?! .")], "item_id long, text string")
    texts = ["say four  words\nin ALL one", "four words in", "four words in", "all", "one two one", "one", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.doc_id, r.item_id, r.first_word, texts[r.doc_id][r.first_byte : r.end_byte]) for r in find_leaks(docs, benchmark).collect()]
    assert sorted(found) == [(0, 1, 1, "four  words\nin ALL"), *[(0, i, 5, "one") for i in (2, 4)],
                             *[(d, i, 0, "one") for d in (4, 5) for i in (2, 4)]]


def test_files_are_read_back_by_several_tasks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "PACKAGE_BYTES", 1000)
    pages = spark.createDataFrame([(i, "u", f"{i} " * 500) for i in range(12)], "page_id long, url string, html string")
    files = write_archives(pages.repartition(2), f"{out_dir}/pages")
    found = read_archives(files).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 12 and len({r.task for r in found}) == files.count() > 1


def test_a_document_shorter_than_an_item_is_compared(spark):
    items = {i: words(60 + i, n).split() for i, n in enumerate((12, 20, 30, 60, 200))}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    short = spark.createDataFrame([(i, " ".join(w[1:-1])) for i, w in items.items()], "doc_id long, text string")
    for leak in find_leaks(short, benchmark).collect():
        n = len(items.pop(leak.doc_id))
        assert (leak.item_id, leak.first_word, leak.n_words, leak.first_byte) == (leak.doc_id, 0, n - 2, 0)
        assert leak.similarity == (n - 6) / (n - 4)
    assert not items


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(docs, no_docs):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), BytePairEncoder(path)
    rng = random.Random(3)
    pieces = ["a", "Hello", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'LL", "é", "é", "<|endoftext|>", "日本", "²", "12", "-", "🙂"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        ids = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids and own.decode(packed) == text
    for r in encode_texts(docs, path, keep=["doc_id", "text"]).collect():
        assert r.decoded == (r.text or "") and r.n_tokens == len(r.ids) // 4
    assert encode_texts(no_docs, path).count() == 0


def test_bpe_with_a_full_word_cache(monkeypatch):
    path = _tokenizer("byte_bpe_50k.json")
    text = " ".join(words(i % 3, 30) for i in range(9))
    whole = BytePairEncoder(path).encode(text)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 8)
    small = BytePairEncoder(path)
    assert small.encode(text) == whole
    assert len(small) <= 4 and len(small.older) <= 4


@pytest.mark.parametrize("values", [[], [5], [0] * 61, [1] * 1000, list(range(50_000)), [2**64 - 1, 0, 2**60, 2**60 - 1] * 50])
def test_simple8b_round_trip(values):
    values = np.array(values, np.uint64)
    words_, offsets = simple8b.encode(values)
    assert (simple8b.decode(words_, offsets, len(values)) == values).all()


def test_words_have_the_ids_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordTokenizer(path)
    rng = random.Random(4)
    pieces = ["a", "Hello", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'LL", "'", "é", "É", "e\u0301", "İ", "Ɓ", "Σ", "ß",
              "<|endoftext|>", "日本", "²", "12", "-", "🙂", *map(chr, range(0x180))]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_hold_the_corpus_in_order(docs, no_docs, out_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    got = read_token_files(write_token_files(docs, _tokenizer("word_bpe_49k.json"), out_dir)).orderBy("start").collect()
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids) and len(ids) == docs.count()
    texts = {(r.doc_id, tuple([*library.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in docs.collect()}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got} == texts
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert read_token_files(write_token_files(no_docs, _tokenizer("word_bpe_49k.json"), out_dir)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)))]
    vectors += [(i, vectors[0][1]) for i in range(400, 440)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    matrix, hits = np.array([v for _, v in vectors]), 0
    for q, found in got.items():
        scores = np.round(matrix @ matrix[q], 9)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(440), -scores))[:5].tolist()) & set(found))
    assert sorted(got) == list(range(0, 440, 20)) and hits >= 0.9 * 5 * len(got)
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_archives_round_trip(spark, out_dir):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a/", page), (1, None, page), (2, "http://b/\r\nX: y", page), (4, "c", None), (5, "d", "short"), (6, "e", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in read_archives(write_archives(pages, out_dir)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i].payload == (data if got[i].record_type == "response" else None)
    assert read_archives(write_archives(pages.limit(0), out_dir)).count() == 0


def test_page_text_layout(spark):
    html = ("<head><title>no</title><body><h1>A &amp; B</h1><p>one <b>two</b><p>three<br>four<ul><li>a<li>b</ul>"
            "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><div hidden>no</div><i style='display:none'>no</i>end")
    assert page_text(html) == "A & B\n\none two\n\nthree\nfour\n\n- a\n- b\n\nName       N\nlong name  1\n\nend"
    odd = [None, "", "<", "<p", "<a 'x", "</b></b>", "<!-- x", "<div>" * 3000 + "deep", "<table><td colspan=9x>y"]
    table = spark.createDataFrame([(h,) for h in odd], "html string")
    assert [r.text for r in extract_text(table).collect()] == ["", "", "<", "", "", "", "", "deep", "y"]


def test_page_text_of_formulas_drawings_and_forms():
    formula = "<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>."
    assert page_text(formula) == "so x=1."
    drawing = "<svg><title>no</title><defs/><path d='M0'/><defs><text>no</text></defs><text>left</text><text>right</text></svg> end"
    assert page_text(drawing) == "left right end"
    assert page_text("<desc>shown</desc> a<text>b</text>") == "shown ab"
    assert page_text("Note<textarea>\na &lt; b\n  c</textarea>end") == "Note\na < b\n  c\nend"
    options = "<option>one<option{}>two<option>three</select> end"
    assert page_text("Pick<select>" + options.format("")) == "Pick one end"
    assert page_text("Pick<select>" + options.format(" selected")) == "Pick two end"
    assert page_text("Pick<select multiple>" + options.format("")) == "Pick one two three end"


def test_toxicity_on_held_out_texts(spark, no_docs):
    # Made up: one rare word marks a text.
    rows = [(i, words(i, 40) + (" vile, " if i % 4 == 0 else " mild ") + words(i + 9000, 40), float(i % 4 == 0)) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = train_toxicity(table.where("doc_id < 900"))
    scored = score_toxicity(table.where("doc_id >= 900"), model, keep=["label"]).collect()
    assert sum((r.score >= 0.3) == bool(r.label) for r in scored) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("?",)], "text string")
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, model).collect())
    assert train_toxicity(no_docs.selectExpr("text", "1 AS label")).intercept == 0


def test_language_on_held_out_texts(spark, docs, no_docs, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_language_model(table.where("doc_id % 3 > 0"), 50)
    named = identify_language(table.where("doc_id % 3 = 0"), model, keep=["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in named) >= 0.95 * len(named)
    odd = {r.text: r.lang_pred for r in identify_language(docs, model, keep=["text"]).collect()}
    assert {odd[None], odd[""], odd["?!"]} == {"und"} and odd["one two"] != "und"
    untrained = train_language_model(no_docs)
    assert {r.lang_pred for r in identify_language(docs, untrained).collect()} == {"und"}


def test_code_lengths_do_not_depend_on_slices(monkeypatch):
    grams = [np.unique(language._grams(np.frombuffer(words(i, 200).encode(), np.uint8)), return_counts=True) for i in (1, 2)]
    model = LanguageModel(["a", "b"], grams)
    texts = pa.array([words(1, 50), None, "", "x", words(3, 70), "é", ""])
    whole = model.code_lengths(texts)
    alone = np.concatenate([model.code_lengths(texts[i : i + 1]) for i in range(len(texts))])
    monkeypatch.setattr(language, "SLICE_BYTES", 7)
    assert np.allclose(whole, alone) and np.allclose(whole, model.code_lengths(texts))
    assert (whole[[1, 2, 6]] == 0).all() and (whole[[0, 3, 4, 5]] > 0).all()
