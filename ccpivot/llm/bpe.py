"""Byte-pair encoding and decoding with a published vocabulary.

A word starts as a doubly linked list of byte symbols.  A priority queue holds
the merge rank of every neighbouring pair; the lowest rank merges first, and an
entry whose symbols have changed since it was queued is skipped.  Words repeat,
so each task keeps the encoding of those it has met.  Decoding concatenates the
vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters, numbers, contractions or other signs, the first two and the last with one space before them; white space.
WORD_PATTERN = r" ?[{L}]++| ?[{N}]++|'(?:[stmd]|re|ve|ll)| ?[^{S}{L}{N}]++|[{S}]+(?![^{S}])|[{S}]+"
# Most Western text has no character from here on, which a smaller and faster pattern can split.
LATIN_END = 0x250
# Words kept by each Python worker, about 200 bytes each.
CACHED_WORDS = 400_000
ROWS_PER_SLICE = 256


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_patterns() -> tuple[re.Pattern, re.Pattern, regex.Pattern]:
    """A search for characters from ``LATIN_END`` on, the word pattern without them, and the whole one."""
    latin = WORD_PATTERN
    for name, kind in (("L", r"\p{L}+"), ("N", r"\p{N}+"), ("S", r"\s+")):
        runs = regex.findall(kind, "".join(map(chr, range(LATIN_END))))
        latin = latin.replace(f"{{{name}}}", "".join(f"{re.escape(r[0])}-{re.escape(r[-1])}" for r in runs))
    whole = WORD_PATTERN.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}").replace("{S}", r"\s")
    return re.compile(f"[^\0-{chr(LATIN_END - 1)}]"), re.compile(latin), regex.compile(whole)


class BytePairEncoder(dict):
    """Encodes text with the byte-level BPE model in a ``tokenizers`` JSON file.

    As a mapping, it gives the ids of a word as little-endian 32-bit integers
    and works them out on first use.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.byte_id = [0] * 256
        for letter, b in letters.items():
            self.byte_id[b] = vocab[letter]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left] << 24 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.nothing = len(self.merged)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            if token not in self.special:
                self.strings[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        self.beyond_latin, self.latin_words, self.all_words = word_patterns()
        self.numbers = list(range(-1, 1000))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS // 2:  # words in use move on from the older half, the others go with it
            self.older = dict(self)
            self.clear()
        packed = self.older.get(word)
        if packed is None:
            ids = self.merge(word.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = packed
        return packed

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word.

        Queue entries are ``rank << 32 | position``.  A rank belongs to one pair
        of symbols, so an entry is stale when the pair now there has another.
        """
        rank_of, merged_to, nothing = self.ranks.get, self.merged, self.nothing
        symbol = [self.byte_id[b] for b in word]
        n = len(symbol)
        if n + 2 > len(self.numbers):
            self.numbers = list(range(-1, 2 * n))
        before, after = self.numbers[:n], self.numbers[2 : n + 2]
        queue = [rank << 32 | i for i in range(n - 1)
                 if (rank := rank_of(symbol[i] << 24 | symbol[i + 1], nothing)) != nothing]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbol[i] < 0 or rank_of(symbol[i] << 24 | symbol[j], nothing) != rank:
                continue
            symbol[i], symbol[j] = merged_to[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(symbol[i] << 24 | symbol[k], nothing)) != nothing:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbol[h] << 24 | symbol[i], nothing)) != nothing:
                heappush(queue, rank << 32 | h)
        return [s for s in symbol if s >= 0]

    def split(self, text: str) -> list[str]:
        """The words that merges never cross; together they are the text."""
        return (self.all_words if self.beyond_latin.search(text) else self.latin_words).findall(text)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; special tokens written in it count as such."""
        parts = self.split_special.split(text) if self.split_special else [text]
        if len(parts) == 1:
            return b"".join(map(self.__getitem__, self.split(text)))
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(struct.pack("<I", self.special[part]))
            else:
                out += map(self.__getitem__, self.split(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids, special tokens included."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    """The encoder of a file, one for all tasks of a Python worker."""
    return BytePairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, keep: list[Column | str] = (), ids: bool = True) -> DataFrame:
    """``keep`` columns of every row, its encoding, and digests of a decoding of it.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers), ``decoded_sha256`` (of the decoded text in UTF-8) and, with
    ``ids``, the ids themselves as ``ids`` and the decoded text as ``decoded``.
    ``tokenizer`` is a file that every executor can read.  Null text counts as
    empty, which has no tokens.
    """
    chosen = docs.select(*keep, F.col("text").alias("_text"))
    schema = chosen.drop("_text").withColumns(
        {"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}).schema
    if ids:
        schema = schema.add("ids", "binary").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for whole in batches:
            for at in range(0, len(whole), ROWS_PER_SLICE):
                batch = whole.slice(at, ROWS_PER_SLICE)
                rows = []
                for value in batch["_text"]:
                    packed = encoder.encode(value.as_py() or "")
                    text = encoder.decode(packed)
                    rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                                 hashlib.sha256(text.encode()).hexdigest(), *((packed, text) if ids else ())))
                types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return chosen.mapInArrow(run, schema)
