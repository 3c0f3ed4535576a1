"""Token-id files: whole corpora as Simple-8b streams in document order.

A file holds segments, one after the other, each with consecutive documents:

    counts      3 x int64: documents, ids, words
    doc_ids     int64 each; the smallest int64 stands for a null id
    lengths     int64 each: ids of the document
    blocks      int64 each: first word of every block, then the number of words
    words       uint64 each, as in :mod:`ccpivot.llm.simple8b`

All numbers are little-endian.  The index table that comes with the files has a
row per segment with its file, place and size, so a reader fetches any segment
with one ranged read.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ccpivot.llm.bpe import byte_letters
from ccpivot.llm.files import open_for_ranges, open_new_file
from ccpivot.llm.simple8b import decode, encode

END_ID = 2
# A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 20
# Segments that one task reads back.
SEGMENTS_PER_TASK = 8
CACHED_WORDS = 600_000
# Most Western words have no character from here on.  Lower case keeps those before it there, save the dotted capital I.
LATIN_END = 0x180
NOT_LATIN = re.compile(f"[^\0-{chr(LATIN_END - 1)}]|\u0130")
_NULL_ID = np.iinfo(np.int64).min

INDEX_SCHEMA = "file string, part int, segment int, offset long, bytes long, docs long, ids long"


def latin_pieces() -> re.Pattern:
    """What the vocabulary's splitter keeps of a lower-case Latin word: endings, letters, single digits, other signs."""
    kinds = {}
    for name in "LN":
        runs = regex.findall(rf"\p{{{name}}}+", "".join(map(chr, range(LATIN_END))))
        kinds[name] = "".join(f"{re.escape(r[0])}-{re.escape(r[-1])}" for r in runs)
    letters, digits = kinds["L"], kinds["N"]
    return re.compile(rf"'(?:[stmd]|re|ve|ll)|[{letters}]+|[{digits}]|[^\t-\r \x85\xa0{letters}{digits}]+")


class WordTokenizer(dict):
    """A ``tokenizers`` vocabulary that drops white space; as a mapping, the ids of each word it has met.

    Such a vocabulary treats the words between spaces one by one, so a text's
    ids are its words' ids in a row.  The library's normalizer and splitter
    take far longer than its merges, so a Latin word is put in lower case and
    split here, and only its pieces go to the library's model.  Other words go
    through the whole library.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.split_latin = latin_pieces().findall

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if NOT_LATIN.search(word):
            packed = self._whole(word)
        else:
            ids = []
            for piece in self.split_latin(word.lower()):
                letters = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
                ids += [t.id for t in self.model.tokenize(letters)]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if self.special.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, one for all tasks of a Python worker."""
    return WordTokenizer(path)


def pack_segment(doc_ids: list[int | None], encoded: list[bytes]) -> tuple[bytes, int]:
    """The bytes of a segment and its number of ids."""
    lengths = np.array([len(e) // 4 for e in encoded], "<i8")
    words, blocks = encode(np.frombuffer(b"".join(encoded), "<u4"))
    keys = np.array([_NULL_ID if d is None else d for d in doc_ids], "<i8")
    head = np.array([len(keys), lengths.sum(), len(words)], "<i8")
    return b"".join(x.tobytes() for x in (head, keys, lengths, blocks.astype("<i8"), words.astype("<u8"))), int(head[1])


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths, and all ids of a segment."""
    docs, ids, words = np.frombuffer(data, "<i8", 3).tolist()
    blocks = -(-ids // 128) + 1
    numbers = np.frombuffer(data, "<i8", 2 * docs + blocks, 24)
    packed = np.frombuffer(data, "<u8", words, 24 + 8 * len(numbers))
    return numbers[:docs], numbers[docs : 2 * docs], decode(packed, numbers[2 * docs :], ids).astype("<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = END_ID) -> DataFrame:
    """Encode ``docs`` ``(doc_id, text)`` and write them under ``folder`` in ascending ``doc_id`` order.

    Returns the index of the files, checkpointed, so the files are written once
    and only those of finished tasks are named.  Null ids come first, rows that
    share an id stand together, and a null text has no ids of its own.
    ``end_id`` closes each document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(tokenizer)
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        uri, out, rows = "", None, []
        doc_ids, encoded, held, place = [], [], 0, 0

        def close_segment() -> None:
            nonlocal uri, out, doc_ids, encoded, held, place
            if out is None:
                uri, out = open_new_file(folder, f"tokens-{part:05d}", ".s8b")
            data, ids = pack_segment(doc_ids, encoded)
            out.write(data)
            rows.append((uri, part, len(rows), place, len(data), len(doc_ids), ids))
            doc_ids, encoded, held, place = [], [], 0, place + len(data)

        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text.as_py() or "")
                doc_ids.append(key.as_py())
                encoded.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= SEGMENT_IDS:
                    close_segment()
        if doc_ids:
            close_segment()
        if out is not None:
            out.close()
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # The text's hash splits an id that many rows share, and fixes their order.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_tie"))
    ordered = keyed.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    return ordered.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA).checkpoint()


def read_token_files(index: DataFrame, ids: bool = True) -> DataFrame:
    """Every document of the files in ``index``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before this one.  ``ids``, left
    out on request, and the checksum are over little-endian 32-bit integers.
    """
    # One row per file part: as many as the writer had tasks.
    parts = index.groupBy("part").agg(F.sum("ids").alias("_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = parts.select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.join(base, "part").withColumn("start", F.col("_base") + F.coalesce(F.sum("ids").over(inside), F.lit(0)))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_for_ranges(row["file"]) as f:
                    keys, lengths, values = unpack_segment(f.read_at(row["bytes"], row["offset"]))
                cut = np.concatenate(([0], np.cumsum(lengths)))
                own = [values[a:b].tobytes() for a, b in zip(cut.tolist(), cut[1:].tolist())]
                columns = [pa.array(keys, mask=keys == _NULL_ID), pa.array(row["start"] + cut[:-1]), pa.array(lengths),
                           pa.array([zlib.crc32(x) for x in own], pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    columns + ([pa.array(own, pa.binary())] if ids else []),
                    ["doc_id", "start", "n_tokens", "ids_crc32"] + (["ids"] if ids else []))

    # Index rows are so small that Spark would give them all to one task, which then reads every file.
    tasks = max(1, -(-index.count() // SEGMENTS_PER_TASK))
    spread = placed.select("file", "offset", "bytes", "start").repartitionByRange(tasks, "file", "offset")
    return spread.mapInArrow(run, schema)
