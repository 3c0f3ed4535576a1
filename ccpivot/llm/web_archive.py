"""Web archives: WARC records inside ZIP packages, written by tasks and read by byte range.

A package written here holds two members, both stored without compression of
their own: the records, each a gzip member, and an index line per record with its
place.  The reader parses the ZIP directory itself, plain or ZIP64, so it can fetch
any record from shared storage without unpacking the rest.  It follows all stored
indexes to the archives they name, so packages with several of them are read whole.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ccpivot.llm.files import open_for_ranges, open_new_file

ARCHIVES, INDEXES = "archive/", "indexes/"
RECORDS, INDEX = "data.warc.gz", "index.cdxj"
# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 100
# A package is closed once its records take this many bytes.
PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20
# Pages carry no capture time of their own.
CAPTURED = "1970-01-01T00:00:00Z"
ROWS_PER_SLICE = 64


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A gzip member with one record: a response, or a revisit of page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]+", "%20", url))
    if original is not None:
        head.append(f"WARC-Refers-To: <urn:page:{original}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(member: bytes) -> dict:
    """Type, ids, digest, full payload size, and the payload itself (None in a revisit) of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page = {k: re.sub(r"^<urn:page:|>$", "", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to")}
    kind = fields["warc-type"]
    return {
        "page_id": int(page["warc-record-id"]) if page["warc-record-id"] else None,
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "record_type": kind,
        "refers_to": int(page["warc-refers-to"]) if page["warc-refers-to"] else None,
        "payload": payload if kind == "response" else None,
    }


@dataclass
class Member:
    """A stored member of a ZIP package: where its bytes begin, and how many there are."""

    offset: int
    size: int


def zip_members(f: pa.NativeFile) -> dict[str, Member]:
    """The stored members of a package by name, from its central directory.

    Reads the end of the file, the directory and each member's local header.
    Compressed members are left out: they can't be read by range.
    """
    size = f.size()
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
    tail = f.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        locator = tail[end - 20 : end]
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("broken ZIP64 package: no locator")
        (at,) = struct.unpack("<Q", locator[8:16])
        entries, length, start = struct.unpack("<QQQ", f.read_at(56, at)[32:56])
    directory, at, members = f.read_at(length, start), 0, {}
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("broken ZIP package: bad directory entry")
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra, e = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while e + 4 <= len(extra):
            kind, n = struct.unpack("<HH", extra[e : e + 4])
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[e + 4 : e + 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            e += 4 + n
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", f.read_at(4, header + 26))
            members[name] = Member(header + 30 + local_name + local_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def read_records(f: pa.NativeFile) -> Iterator[dict]:
    """Every record of a package, found through its indexes; neighbours are fetched together.

    A record that several indexes list comes once.  An archive that no index
    lists is an error, since its records would be lost.
    """
    members = zip_members(f)
    archives = {name.removeprefix(ARCHIVES): m for name, m in members.items() if name.startswith(ARCHIVES) and m.size}
    listed: dict[str, set[tuple[int, int]]] = {name: set() for name in archives}
    for name, member in members.items():
        if name.startswith(INDEXES) and re.search(r"\.cdxj?(\.gz)?$", name):
            lines = f.read_at(member.size, member.offset)
            for line in (gzip.decompress(lines) if name.endswith(".gz") else lines).splitlines():
                # Lines of another form are headers.
                if b" {" in line and not line.startswith(b"!"):
                    place = json.loads(line[line.index(b" {") :])
                    listed[place["filename"]].add((int(place["offset"]), int(place["length"])))
    for name, places in listed.items():
        if not places:
            raise ValueError(f"no index lists the records of {name}")
        yield from _records_at(f, archives[name], sorted(places))


def _records_at(f: pa.NativeFile, records: Member, places: list[tuple[int, int]]) -> Iterator[dict]:
    i = 0
    while i < len(places):
        j = i + 1
        while j < len(places) and places[j][0] + places[j][1] - places[i][0] <= READ_BYTES:
            j += 1
        begin = places[i][0]
        data = f.read_at(places[j - 1][0] + places[j - 1][1] - begin, records.offset + begin)
        for offset, length in places[i:j]:
            yield parse_record(data[offset - begin : offset - begin + length])
        i = j


class _Package:
    """A package being written: records stream to storage, the index follows at the end."""

    def __init__(self, folder: str, stem: str):
        self.uri, self.out = open_new_file(folder, stem, ".wacz")
        self.zip = zipfile.ZipFile(io.BufferedWriter(_Raw(self.out)), "w", zipfile.ZIP_STORED, allowZip64=True)
        self.records = self.zip.open(zipfile.ZipInfo(ARCHIVES + RECORDS), "w", force_zip64=True)
        self.lines, self.size = [], 0

    def add(self, member: bytes, page_id: int | None) -> None:
        place = json.dumps({"filename": RECORDS, "offset": self.size, "length": len(member), "page_id": page_id})
        self.lines.append(f"- {re.sub(r'[^0-9]', '', CAPTURED)} {place}\n")
        self.records.write(member)
        self.size += len(member)

    def close(self) -> tuple[str, int]:
        self.records.close()
        self.zip.writestr(zipfile.ZipInfo(INDEXES + INDEX), "".join(self.lines))
        self.zip.close()
        self.zip.fp = None
        self.out.close()
        return self.uri, len(self.lines)


class _Raw(io.RawIOBase):
    """An Arrow output stream as a plain one that only goes forward."""

    def __init__(self, out: pa.NativeFile):
        self.out = out

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.out.write(bytes(data))
        return len(data)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` ``(page_id, url, html)`` as WARC packages; returns ``(file, records)``, checkpointed.

    Among pages with the same payload of ``MIN_SHARED_BYTES`` or more, the
    smallest ``page_id`` gets a response and the others revisit it.  Shorter
    payloads, and pages that share that smallest id, are responses too.  Null
    html is an empty payload.
    """
    html = F.coalesce("html", F.lit("")).alias("html")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html)
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long_enough = F.octet_length("html") >= MIN_SHARED_BYTES
    shared = rows.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("_n"))
    # Only the pages' side can have many rows of a digest, and such joins split them.
    marked = rows.join(shared.where("_n > 1").drop("_n"), "digest", "left")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, package, done = TaskContext.get().partitionId(), None, []
        for whole in batches:
            for at in range(0, len(whole), ROWS_PER_SLICE):
                for row in whole.slice(at, ROWS_PER_SLICE).to_pylist():
                    package = package or _Package(folder, f"pages-{part:05d}")
                    package.add(warc_record(row["page_id"], row["url"], row["html"].encode(), row["digest"],
                                            row["original"]), row["page_id"])
                    if package.size >= PACKAGE_BYTES:
                        done.append(package.close())
                        package = None
        if package:
            done.append(package.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["file", "records"])

    chosen = marked.select("page_id", "url", "html", "digest", original.alias("original"))
    return chosen.mapInArrow(run, "file string, records long").checkpoint()


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages named in ``files`` ``(file, ...)``.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, unless left out, ``payload``.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
              + (", payload binary" if payloads else ""))
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    fields = [pa.field(f.split()[0], t) for f, t in zip(schema.split(", "), types)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                with open_for_ranges(uri) as f:
                    held, size = [], 0
                    for record in read_records(f):
                        held.append({x.name: record[x.name] for x in fields})
                        size += len(record["payload"] or b"") if payloads else 100
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(fields))
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, pa.schema(fields))

    # One task a package; left to itself, Spark would give the few short rows to a single task.
    return files.select("file").repartitionByRange(max(1, files.count()), "file").mapInArrow(run, schema)
