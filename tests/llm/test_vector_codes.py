"""Vector codes against plain k-means over all distances, in whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from ccpivot.llm.vector_codes import EntryIndex, encode_vectors, train_codebooks

SCHEMA = "vec_id long, embedding array<float>, code string"


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = ((points[:, None] - entries[None]) ** 2).sum(2)
    return apart.argmin(1), apart.min(1)


@pytest.mark.parametrize("spread", [1, 4, 1000])
@pytest.mark.parametrize("entries", [1, 3, 64, 65, 256])
def test_entries_found_are_the_nearest(spread, entries):
    rng = np.random.default_rng(entries)
    # A small spread gives many ties.
    book, points = (rng.integers(-spread, spread + 1, (n, 5)) for n in (entries, 700))
    points[:3] *= 1000
    for got, want in zip(EntryIndex(book).nearest(points), nearest(points, book)):
        assert np.array_equal(got, want)


def test_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [float("nan")] * 8, "x"), (903, [None] + [0.0] * 7, "x"),
           (904, [float("inf")] * 8, "x"), (905, [1.0] * 4, "x"), (7, vectors[7].tolist(), "again")]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    books = train_codebooks(table, parts=2, entries=16, rounds=3)

    whole = np.floor(np.vstack((vectors, vectors[7:8])).astype(float) * 1024).astype(np.int64)
    # Row 7 occurs twice, so it also starts two entries.
    first = whole[[0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11, 12, 13, 14]]
    codes, errors = [], 0
    for part, book, got in zip(np.split(whole, 2, axis=1), np.split(first, 2, axis=1), books.parts):
        book = book.copy()
        for _ in range(3):
            own = nearest(part, book)[0]
            for k in set(own):
                book[k] = part[own == k].sum(0) // (own == k).sum()
        assert np.array_equal(got, book)
        entry, distance = nearest(part, book)
        codes.append(entry)
        errors = errors + distance
    want = {(i % 300 if i < 300 else 7, f"{a:02x}{b:02x}", int(e)) for i, (a, b, e) in enumerate(zip(*codes, errors))}
    got = encode_vectors(table, books).select("row.vec_id", "code", "error", "row.code").collect()
    assert len(got) == 302
    assert {tuple(r)[:3] for r in got if r.vec_id != 905} == want
    assert [tuple(r) for r in got if r.vec_id == 905] == [(905, None, None, "x")]
    assert books.text().count(",") == 16 * 8 - 1


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, [0.5, -0.0001], "x")], SCHEMA)
    books = train_codebooks(one, parts=2)
    assert [p.tolist() for p in books.parts] == [[[512]], [[-1]]]
    assert encode_vectors(one, books).select("code", "error").collect() == [("0000", 0)]
    none = train_codebooks(one.where("vec_id > 1"))
    assert encode_vectors(one.where("vec_id > 1"), none).count() == 0
    assert encode_vectors(one, none).select("code").collect() == [(None,)]
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(one, parts=4)
