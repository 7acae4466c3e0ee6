"""Packages: exact round trips, and agreement with Python's own ZIP and gzip readers."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tirelire.context import new_folder
from tirelire.llm import archives

# Made-up pages: equal, NULL, empty and long payloads, odd urls.
PAGES = [
    (1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://b.example/x y\nz", "<p>é</p>"), (3, "u", None), (4, "u", ""),
    (5, "http://c.example/", "line\r\n\r\nline " * 20_000), (6, "http://d.example/", "unique"), (7, "", "\x00\n"),
]


def expected(least: int) -> set[tuple]:
    payload = {i: (h or "").encode() for i, _, h in PAGES}
    out = set()
    for i, p in payload.items():
        last = max(j for j, q in payload.items() if q == p)
        seen = len(p) >= least and last != i
        digest = base64.b32encode(hashlib.sha1(p).digest()).decode()
        out.add((i, len(p), digest, "revisit" if seen else "response", last if seen else None))
    return out


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 900)
    monkeypatch.setattr(archives, "READ_BYTES", 1000)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    for least in (0, 5):
        folder = new_folder(spark, "test-archive")
        archives.write_packages(pages.repartition(2), folder, least)
        records = archives.read_packages(spark, folder).collect()
        assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in records} == expected(least)
        html = {i: (h or "").encode() for i, _, h in PAGES}
        assert all(bytes(r["payload"]) == html[r["page_id"]] for r in records if r["record_type"] == "response")
        for file in spark.read.format("binaryFile").load(folder).select("content").collect():
            with zipfile.ZipFile(io.BytesIO(file["content"])) as package:
                assert package.testzip() is None and package.comment == b"\n"
                assert gzip.decompress(package.read(archives.WARC_MEMBER)).startswith(b"WARC/1.1\r\n")


def test_directories_of_foreign_files(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # above the limit, Python writes ZIP64 records
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2 if limit == 10 else 65535)
        data = io.BytesIO(b"")
        with zipfile.ZipFile(data, "w") as file:
            for name in ("a", "é", "c"):
                file.writestr(name, name * 30)
            file.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
            file.comment = b"a comment with PK\x05\x06 inside"
        content = data.getvalue()
        found = archives.read_directory(io.BytesIO(content), len(content))
        assert {n: content[s : s + length].decode() for n, (s, length) in found.items()} == {n: n * 30 for n in ("a", "é", "c")}


def foreign_record(number: int, kind: str = "response", size: int = 10) -> bytes:
    """A made-up record as other programs write them."""
    body = f"HTTP/1.1 200 OK\r\nX: y\r\n\r\n{'p' * size}{number}".encode()
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:0-{number}>\r\nwarc-target-uri: http://h/{number}\r\n"
    return f"{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_packages_of_other_programs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SCAN_BYTES", 400)
    records = [foreign_record(i, "request" if i % 4 == 3 else "response", i * 300) for i in range(12)]
    packed = [gzip.compress(r) for r in records]
    line = lambda name, at, of: f'h 2020 {{"url": "u", "filename": "{name}", "offset": "{at}", "length": "{len(of)}"}}\n'
    one, two, three, plain = packed[:3], packed[3:6], packed[6:9], records[9:]
    indexes = ["".join(line(name, sum(map(len, of[:i])), r) for i, r in enumerate(of)) for name, of in (("1.warc.gz", one), ("2.warc.gz", two))]
    files = {"archive/1.warc.gz": b"".join(one), "archive/2.warc.gz": b"".join(two), "archive/3.warc.gz": b"".join(three),
             "archive/4.warc": b"".join(plain), "indexes/a.cdxj": indexes[0], "indexes/b.cdx.gz": gzip.compress(indexes[1].encode())}
    with zipfile.ZipFile(f"{tmp_path}/a.wacz", "w") as file:
        for name, content in files.items():
            file.writestr(name, content)
    found = {r["url"]: (r["record_type"], r["payload_bytes"], bytes(r["payload"])) for r in archives.read_packages(spark, str(tmp_path)).collect()}
    assert found == {f"http://h/{i}": ("response", 300 * i + len(str(i)), b"p" * 300 * i + str(i).encode()) for i in range(12) if i % 4 != 3}


def test_a_package_without_an_archive_is_an_error():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("indexes/index.cdxj", "")
    with pytest.raises(ValueError, match="no archive"):
        list(archives.package_records(data, len(data.getvalue())))


def test_no_pages(spark):
    folder = new_folder(spark, "test-archive")
    archives.write_packages(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert archives.read_packages(spark, folder).select(F.count("*")).first()[0] == 0
