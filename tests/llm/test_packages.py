"""Packages with several archives and indexes, and ZIP64 directories."""

from __future__ import annotations

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest

from ccpivot.llm.web_archive import read_records, warc_record, zip_members


def package(archives: dict[str, list[bytes]], indexes: dict[str, list[str]]) -> pa.BufferReader:
    """A package whose indexes list all records of the archives they name."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        for name, records in archives.items():
            z.writestr(f"archive/{name}", b"".join(records))
        for index, names in indexes.items():
            lines = ["!meta 0 {\"format\": \"cdxj\"}"]
            for name in names:
                at = 0
                for record in archives[name]:
                    lines.append("com,example)/ 2020 " + json.dumps({"filename": name, "offset": str(at), "length": str(len(record))}))
                    at += len(record)
            data = "\n".join(lines).encode()
            z.writestr(f"indexes/{index}", gzip.compress(data) if index.endswith(".gz") else data)
    return pa.BufferReader(out.getvalue())


def records(first: int, n: int) -> list[bytes]:
    return [warc_record(i, f"http://x/{i}", b"page %d" % i, "00", None) for i in range(first, first + n)]


ARCHIVES = {"a.warc.gz": records(0, 3), "b/c.warc.gz": records(10, 2)}


def test_all_indexes_and_archives_are_followed():
    f = package(ARCHIVES, {"one.cdxj": ["a.warc.gz"], "two.cdx.gz": ["b/c.warc.gz", "a.warc.gz"]})
    assert [(r["page_id"], r["payload"]) for r in read_records(f)] == [(i, b"page %d" % i) for i in (0, 1, 2, 10, 11)]


def test_an_archive_without_an_index_is_an_error():
    with pytest.raises(ValueError, match="no index lists the records of b/c.warc.gz"):
        list(read_records(package(ARCHIVES, {"one.cdxj": ["a.warc.gz"]})))


def test_zip64_fields_are_read(monkeypatch):
    # With a lower limit, sizes and places are written as ZIP64 writes those over 4 GB.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    f = package(ARCHIVES, {"one.cdxj": list(ARCHIVES)})
    data = f.read_at(f.size(), 0)
    assert b"PK\x06\x06" in data and b"PK\x06\x07" in data
    assert [r["page_id"] for r in read_records(f)] == [0, 1, 2, 10, 11]


def test_more_members_than_a_plain_directory_counts():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(65_600):
            z.writestr(zipfile.ZipInfo(str(i)), b"x")
    members = zip_members(pa.BufferReader(out.getvalue()))
    assert len(members) == 65_600 and members["65599"].size == 1
