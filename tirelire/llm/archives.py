"""Web archives packaged as ZIP files: writing them, and reading single records.

A package holds WARC files, one gzip member per record, and indexes of the
records. All are stored without further compression, so a reader finds them
through the ZIP directories at the end of the file and then reads any record by
its byte range; nothing is ever extracted. Packages of other programs may hold
several archives and indexes, and archives that no index covers are scanned.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.context import new_folder
from tirelire.llm.tables import SHUFFLE_CLEANUP, corpus_table, stored

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

# A package is closed once its records take this much.
PACKAGE_BYTES = 16 << 20
# Neighbouring records are read together up to this size.
READ_BYTES = 4 << 20
# Archives without an index are read through in steps of this size.
SCAN_BYTES = 1 << 16
# About this much of the packages is read by one task.
TASK_BYTES = 32 << 20

# Capture time of pages whose table has none.
CAPTURED = "2000-01-01T00:00:00Z"
RECORD_ID = "<urn:x-page:{}>"

GZIP = b"\x1f\x8b"
END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response.

    Both carry the HTTP headers, so a revisit still tells the payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": re.sub(r"[\r\n]", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = RECORD_ID.format(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def package(records: list[bytes], urls: list[str]) -> bytes:
    """A ZIP file with the records and their index, whose comment is one newline."""
    index, offset = [], 0
    for record, url in zip(records, urls):
        index.append(f"{url or '-'} {json.dumps({'offset': offset, 'length': len(record)})}\n")
        offset += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        file.writestr(WARC_MEMBER, b"".join(records))
        file.writestr(INDEX_MEMBER, "".join(index))
        file.comment = b"\n"
    return out.getvalue()


def write_packages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archives every row of ``pages`` (``page_id``, ``url``, ``html``) as packages in ``folder``.

    A NULL html is an empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest ``page_id`` is stored
    and the others refer to it. Rows that repeat as a whole are stored each;
    rows without a ``page_id`` are stored without referring. Other columns are
    ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digested = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n"))
    kept = digested.filter(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    # Stored, so that Spark can split the pages of a payload that very many share.
    kept = stored(kept.filter("copies > 1").drop("copies"), "shared-payloads")
    revisits = digested.filter(F.col("n") >= min_revisit_bytes).join(kept, "digest").filter("page_id != refers_to")
    revisits = revisits.select(F.col("page_id").alias("of"), "digest", "refers_to").distinct()
    planned = pages.join(
        revisits, (pages["page_id"] == revisits["of"]) & (F.sha1(pages["payload"]) == revisits["digest"]), "left"
    ).select("page_id", "url", "payload", "refers_to")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, urls, size = [], [], 0

        def closed() -> pa.RecordBatch:
            # The text writer ends the file with a newline, which is the package's comment.
            return pa.record_batch([pa.array([package(records, urls)[:-1]], pa.binary())], ["package"])

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                urls.append(re.sub(r"\s", "%20", url.as_py() or ""))
                records.append(warc_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()))
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield closed()
                    records, urls, size = [], [], 0
        if records:
            yield closed()

    packages = planned.mapInArrow(pack, "package binary").select(F.col("package").cast("string"))
    # Spark's own writer works on every file system and drops what failed tasks leave.
    conf = pages.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        packages.write.option("maxRecordsPerFile", 1).text(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def read_directory(file, size: int) -> dict[str, tuple[int, int]]:
    """``name: (start, length)`` of the stored members of a ZIP file, from its directories."""

    def at(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557)  # the longest comment, and the record before it
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(END, 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = at(tail_start + end - 20, 20) if tail_start + end >= 20 else b""
    if locator.startswith(LOCATOR64):
        record = at(struct.unpack_from("<Q", locator, 8)[0], 56)
        if not record.startswith(END64):
            raise ValueError("damaged ZIP file: its ZIP64 record is not where it should be")
        length, start = struct.unpack_from("<QQ", record, 40)

    members, directory, place = {}, at(start, length), 0
    while place < len(directory):
        method, packed, plain = struct.unpack_from("<10xH8xII", directory, place)
        name_size, extra_size, comment_size, local = struct.unpack_from("<28xHHH8xI", directory, place)
        name = directory[place + 46 : place + 46 + name_size].decode("utf-8", "replace")
        extra = directory[place + 46 + name_size :][:extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            own_name, own_extra = struct.unpack("<26xHH", at(local, 30))
            members[name] = (local + 30 + own_name + own_extra, packed)
        place += 46 + name_size + extra_size + comment_size
    return members


def _page_number(record_id: str | None) -> int | None:
    """The ``page_id`` in a record id that ``warc_record`` made, else None."""
    found = re.fullmatch(re.escape(RECORD_ID).replace(r"\{\}", r"(-?\d+)"), record_id or "")
    return int(found[1]) if found else None


def parse_record(record: bytes) -> dict | None:
    """The fields of one record, gzipped or plain; None if it is neither a response nor a revisit.

    A missing digest or length is taken from the payload. A payload that does
    not match its SHA-1 is an error, unless the record keeps it as it was sent,
    in chunks.
    """
    head, _, block = (gzip.decompress(record) if record.startswith(GZIP) else record).partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    name, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if kind == "response":
        found = payload_digest(payload)
        if name == "sha1" and digest != found and not re.search(rb"(?i)\r\ntransfer-encoding:", http):
            raise ValueError(f"damaged record {fields.get('warc-record-id')}: its payload does not match its digest")
        digest = digest or found
    return {
        "page_id": _page_number(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind,
        "refers_to": _page_number(fields.get("warc-refers-to")), "payload_digest": digest or None,
        "payload_bytes": len(payload) if kind == "response" else int(length[1]) if length else None,
        "payload": payload if kind == "response" else None,
    }


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def _open(path: str):
    """A file on any file system that Arrow knows, for reading at any place."""
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


def _package_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def _scanned(file, start: int, length: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of each record of an archive, found by reading through it."""
    place, end = start, start + length
    while place < end:
        file.seek(place)
        data = file.read(min(SCAN_BYTES, end - place))
        if data.startswith(GZIP):
            member, size = zlib.decompressobj(31), 0
            while data and not member.eof:
                member.decompress(data)  # dropped, as only the end of the record matters
                size += len(data) - len(member.unused_data)
                data = file.read(min(SCAN_BYTES, end - place - size))
            if not member.eof:
                raise ValueError("damaged archive: its last record is cut off")
        else:
            head = data.partition(b"\r\n\r\n")[0]
            found = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            if not found:
                raise ValueError("damaged archive: a record does not tell its length")
            size = len(head) + 4 + int(found[1]) + 4
        yield place, size
        place += size


def package_records(file, size: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of every record of the archives in one package.

    Indexes name the archive of a record by its file name, or leave it out where
    there is only one. Archives that no index names are scanned. A package
    without a stored archive is an error.
    """
    members = read_directory(file, size)
    archives = {name.rpartition("/")[2]: place for name, place in members.items() if name.endswith((".warc.gz", ".warc"))}
    if not archives:
        raise ValueError("the package has no archive that is stored without compression")
    indexed: dict[str, set[tuple[int, int]]] = {}
    for name, (start, length) in members.items():
        if not name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")):
            continue
        file.seek(start)
        lines = file.read(length)
        for line in (gzip.decompress(lines) if lines.startswith(GZIP) else lines).splitlines():
            if b"{" in line and not line.startswith(b"!"):
                entry = json.loads(line[line.index(b"{") :])
                archive = entry.get("filename", next(iter(archives)) if len(archives) == 1 else "").rpartition("/")[2]
                if archive in archives and "offset" in entry and "length" in entry:
                    indexed.setdefault(archive, set()).add((int(entry["offset"]), int(entry["length"])))
    for archive, (start, length) in archives.items():
        if archive in indexed:
            yield from ((start + offset, n) for offset, n in sorted(indexed[archive]))
        else:
            yield from _scanned(file, start, length)


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, start, length)``: where each record of the packages in ``folder`` lies."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with _open(path) as file:
                    places = list(package_records(file, size))
                yield pa.record_batch(
                    [pa.array([path] * len(places)), pa.array([p[0] for p in places], pa.int64()),
                     pa.array([p[1] for p in places], pa.int64())],
                    ["path", "start", "length"],
                )

    return _package_files(spark, folder).mapInArrow(read, "path string, start long, length long")


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Every response and revisit of the packages in ``folder``, read by its byte range.

    Columns: ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload``; a revisit has no payload of its own, and records of
    other programs have no ``page_id``.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group: list[tuple[str, int, int]] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                near = group and row[0] == group[0][0] and row[1] == sum(group[-1][1:])
                if group and not (near and row[1] + row[2] - group[0][1] <= READ_BYTES):
                    yield _records(group)
                    group = []
                group.append(row)
            if group:
                yield _records(group)

    # Ranges are short rows for long records, so the tasks are counted by what they will read.
    size = _package_files(spark, folder).agg(F.sum("length")).first()[0] or 0
    index = record_index(spark, folder).repartitionByRange(1 + size // TASK_BYTES, "path", "start")
    index = index.sortWithinPartitions("path", "start")
    return index.mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
    )


def _records(group: list[tuple[str, int, int]]) -> pa.RecordBatch:
    """The records of neighbouring byte ranges of one file."""
    path, first, _ = group[0]
    with _open(path) as file:
        file.seek(first)
        data = file.read(sum(group[-1][1:]) - first)
    rows = [parse_record(data[start - first : start - first + length]) for _, start, length in group]
    return pa.RecordBatch.from_pylist([row for row in rows if row], schema=RECORD_SCHEMA)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archives all ``pages`` into new packages and returns what a reader finds in them."""
    folder = new_folder(spark, "web-archive")
    write_packages(corpus_table(spark, location, "pages"), folder)
    return read_packages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
