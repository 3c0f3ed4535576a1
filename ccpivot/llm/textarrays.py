"""Word and shingle hashes of whole Arrow batches of text, without a loop over words.

A word is a maximal run of bytes other than space and the five ASCII controls
from tab to carriage return; ``A`` to ``Z`` count as lower case.  Hashes are
64-bit sums of a random value per byte times a power of an odd number, so the
hash of any word follows from two running totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text handled at once; each byte needs about 40 bytes of working memory, in every task of an executor.
CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_EXACT_VALUE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_WORD_FACTOR = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets, from 0; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row comes alone."""
    n, a = len(offsets) - 1, 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, side="right")) - 1)
        yield a, min(b, n)
        a = min(b, n)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def byte_totals(data: np.ndarray) -> np.ndarray:
    """Running totals from which :func:`span_hashes` gets the hash of any span of ``data``; case counts."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_VALUE[data] * _power_tables(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def span_hashes(totals: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[begin, end)``, equal for equal bytes wherever they stand."""
    return mix((totals[end] - totals[begin]) * _power_tables(len(totals))[1][begin])


@dataclass
class Words:
    """The words of some rows: ``start`` and ``end`` bytes, ``hash``, and ``row`` offsets into them."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _IS_SPACE) -> Words:
    """Find and hash the words of rows ``data[offsets[i]:offsets[i + 1]]`` (offsets from 0).

    ``separator`` flags the byte values that stand between words.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~separator[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[offsets[:-1]] = False  # a row never continues the word that ends the row before it
    start = np.flatnonzero(inside & ~before[:n])
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:n], out=total[1:])
    return Words(start, end, mix((total[end] - total[start]) * inverse[start]), np.searchsorted(start, offsets))


def hash_shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words in a row, in order, and row offsets into them.

    A row with fewer words, but one at least, has one shingle: all its words.
    """
    h, row = words.hash, words.row
    n_words = np.diff(row)
    n = len(h)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs += h[k : k + len(runs)] * _WORD_FACTOR[k]
    count = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.concatenate(([0], np.cumsum(count)))
    source = np.arange(offsets[-1]) + np.repeat(row[:-1] - offsets[:-1], count)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    out = np.empty(offsets[-1], np.uint64)
    whole = np.ones(len(out), bool)
    whole[offsets[:-1][short]] = False
    out[whole] = runs[source[whole]]
    for i in short:
        own = h[row[i] : row[i + 1]]
        out[offsets[i]] = (own * _WORD_FACTOR[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), offsets
