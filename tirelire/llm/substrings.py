"""Exact removal of word windows that repeat within a document or across documents.

Every window of consecutive words gets a Rabin-Karp hash. The hashes are dealt
by range into buckets; each bucket finds, for every hash, the first document
that has it, and tells the later ones. Documents then drop every word that a
repeated window covers, so overlapping windows merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.words import rolling, word_hashes

WINDOW_WORDS = 20

# Text whose windows are sorted together before they are sent on.
CHUNK_BYTES = 4 << 20
# Text per bucket, so that a bucket's hashes fit a worker's memory with room to spare.
BUCKET_BYTES = 8 << 20

NO_ID = np.iinfo(np.int64).min


def window_hashes(text: bytes | None, window_words: int) -> tuple[int, np.ndarray]:
    """Number of words of ``text`` and the hash of the window starting at each word."""
    words = word_hashes(text or b"")
    starts = np.arange(max(0, len(words) - window_words + 1))
    return len(words), rolling(words, starts, starts + window_words)


def _planes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value of packets of these sizes: where its first byte lies, and how far apart its bytes are."""
    starts = np.cumsum(sizes) - sizes
    return np.repeat(7 * starts, sizes) + np.arange(sizes.sum()), np.repeat(sizes, sizes)


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """64-bit values as one packet per slice that begins at ``starts``.

    A packet holds differences, byte plane by byte plane, which Spark's shuffle
    compresses well. All packets are made at once, so many small ones cost
    little more than a few large ones.
    """
    values = values.view(np.uint64)
    steps = np.diff(values, prepend=np.uint64(0))
    steps[starts] = values[starts]
    sizes = np.diff(np.append(starts, len(values)))
    first, apart = _planes(sizes)
    data = np.empty(8 * len(values), np.uint8)
    for i, plane in enumerate(steps.view(np.uint8).reshape(-1, 8).T):
        data[first + i * apart] = plane
    offsets = pa.array(8 * np.append(starts, len(values)), pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(data)])


def unpacked(packets: pa.ChunkedArray) -> np.ndarray:
    """The unsigned values behind ``packed``, those of all packets in a row."""
    out = [np.zeros(0, np.uint64)]
    for chunk in packets.cast(pa.binary()).chunks:
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        sizes = np.diff(offsets) // 8
        first, apart = _planes(sizes)
        steps = np.empty((len(first), 8), np.uint8)
        for i in range(8):
            steps[:, i] = data[first + i * apart]
        steps = steps.view(np.uint64).ravel()
        total = np.cumsum(steps, dtype=np.uint64)
        starts = np.cumsum(sizes) - sizes
        out.append(total - np.repeat(total[starts] - steps[starts], sizes))
    return np.concatenate(out)


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """True where a new value begins."""
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.zeros(0, bool)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of about ``CHUNK_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(NO_ID if doc_id is None else doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or b"")
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _sent(places: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> list[pa.Array]:
    """``place``, ``hashes`` and ``docs`` of one packet for each value of the sorted ``places``."""
    starts = np.flatnonzero(_runs(places))
    return [pa.array(places[starts].astype(np.int64)), packed(hashes, starts), packed(docs, starts)]


def _sent_to_groups(hashes: np.ndarray, docs: np.ndarray, groups: int) -> list[pa.Array]:
    """``_sent`` to the group of each document, its id modulo the number of groups."""
    group = docs % groups
    order = np.argsort(group, kind="stable")
    return _sent(group[order], hashes[order], docs[order])


def _group_count(size: int) -> int:
    """Groups for ``size`` bytes of text: a prime number, so that ids with regular gaps spread evenly."""
    n = size // BUCKET_BYTES + 1
    while any(n % i == 0 for i in range(2, isqrt(n) + 1)):
        n += 1
    return n


def _announced(texts: DataFrame, window_words: int, buckets: int) -> DataFrame:
    """``(place, hashes, docs, repeated)``: the distinct windows of each chunk of documents.

    A chunk sends each hash once, with the first document that has it, to the
    bucket of the hash. That its other documents repeat the hash is known at
    once; this goes straight to their groups, so a passage shared by very many
    documents never meets in one bucket.
    """

    def announce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches):
            order = np.argsort(np.array(ids, np.int64), kind="stable")
            hashes = [window_hashes(chunk[i], window_words)[1] for i in order]
            docs = np.repeat(np.array(ids, np.int64)[order], [len(h) for h in hashes])
            all_hashes = np.concatenate(hashes)
            by_hash = np.argsort(all_hashes, kind="stable")
            all_hashes, docs = all_hashes[by_hash], docs[by_hash]
            new = _runs(all_hashes)
            first = docs[new][np.cumsum(new) - 1] if len(docs) else docs
            later = (docs != first) & (new | (docs != np.roll(docs, 1)))
            bucket = ((all_hashes[new] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            for repeated, columns in (
                (False, _sent(bucket, all_hashes[new], docs[new])),
                (True, _sent_to_groups(all_hashes[later], docs[later], buckets)),
            ):
                marks = pa.array(np.full(len(columns[0]), repeated))
                yield pa.record_batch([*columns, marks], ["place", "hashes", "docs", "repeated"])

    return texts.mapInArrow(announce, "place long, hashes binary, docs binary, repeated boolean")


def _repeats(announced: DataFrame, groups: int) -> DataFrame:
    """``(place, hashes, docs)``: per document group, windows that an earlier document has."""

    def settle(bucket: pa.Table) -> pa.Table:
        names = ["place", "hashes", "docs"]
        known = bucket.filter(bucket["repeated"]).select(names)
        own = bucket.filter(pc.invert(bucket["repeated"]))
        hashes, docs = unpacked(own["hashes"]), unpacked(own["docs"]).view(np.int64)
        order = np.argsort(hashes)
        hashes, docs = hashes[order], docs[order]
        new = _runs(hashes)
        first = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1] if len(docs) else docs
        later = docs != first
        found = pa.table(_sent_to_groups(hashes[later], docs[later], groups), names)
        return pa.concat_tables([known.cast(found.schema), found])

    return announced.groupBy("place").applyInArrow(settle, "place long, hashes binary, docs binary")


def _covered(n_words: int, repeated: np.ndarray, window_words: int) -> np.ndarray:
    """Which words lie in a window whose entry in ``repeated`` is true."""
    steps = np.zeros(n_words + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window_words, -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed, removed)`` per row of ``docs``.

    A word goes if a window of ``window_words`` words that covers it also
    starts earlier: in a document with a smaller ``doc_id`` or earlier in the
    same text. Windows are judged on the texts as given. ``text`` has the words
    that stay, joined by single spaces, and ``removed`` the maximal intervals
    of word numbers (from 0, end excluded) that went.

    A NULL text has no words and gives an empty one. Rows that repeat a
    ``doc_id`` are neither earlier nor later than each other, so both stay; rows
    without a ``doc_id`` count as the earliest. Other columns of ``docs`` are
    ignored. Windows count as equal when their 64-bit hashes are: for n distinct
    windows in the corpus the chance of any mix-up is about n**2 / 2**65.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    groups = _group_count(size)
    # Stored, so that the hashes' shuffle files are gone before the texts are shuffled.
    repeats = stored(_repeats(_announced(texts, window_words, groups), groups), "repeated-windows")

    def remove(_: tuple, texts: pa.Table, repeats: pa.Table) -> pa.Table:
        hashes, owners = unpacked(repeats["hashes"]), unpacked(repeats["docs"]).view(np.int64)
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
        rows = []
        for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text")):
            text = text.as_py() or b""
            n_words, own = window_hashes(text, window_words)
            key = NO_ID if doc_id is None else doc_id
            known = hashes[np.searchsorted(owners, key) : np.searchsorted(owners, key, "right")]
            again = np.ones(len(own), bool)
            again[np.unique(own, return_index=True)[1]] = False
            if len(known):
                again |= np.isin(own, known)
            gone = _covered(n_words, again, window_words)
            words = text.split()
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            kept = b" ".join(w for w, out in zip(words, gone.tolist()) if not out) if len(edges) else b" ".join(words)
            spans = [{"start": int(a), "end": int(b)} for a, b in edges]
            rows.append((doc_id, kept, n_words, int(gone.sum()), spans))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        schema = pa.schema([
            ("doc_id", pa.int64()), ("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
            ("removed", pa.list_(span)),
        ])
        return pa.Table.from_arrays(
            [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema
        )

    # No earlier document exists for rows without an id, so these may go anywhere.
    grouped = texts.withColumn("place", F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(groups)))
    cleaned = grouped.groupBy("place").cogroup(repeats.groupBy("place")).applyInArrow(
        remove,
        "doc_id long, text binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def repeated_word_removal(spark: SparkSession, location: str) -> DataFrame:
    """Per document of ``documents``: how many words repeat earlier text, and a digest of the rest."""
    cleaned = without_repeated_windows(corpus_table(spark, location, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
