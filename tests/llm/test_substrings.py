"""Removal of repeated word windows against a direct search, over small chunks and buckets."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tirelire.llm import substrings


def plain_removal(rows, n: int) -> dict[int, tuple[str, int, int]]:
    seen, out = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    for i in sorted(split):
        w = split[i]
        gone = set()
        for s in range(len(w) - n + 1):
            if seen.setdefault(tuple(w[s : s + n]), (i, s)) != (i, s):
                gone |= set(range(s, s + n))
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


def test_removal_matches_a_direct_search(docs, rows, monkeypatch):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 9000)
    for n in (20, 3):
        found = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in substrings.without_repeated_windows(docs, n).collect()}
        assert found == plain_removal(rows, n)


def test_removed_intervals_are_maximal(docs):
    for r in substrings.without_repeated_windows(docs, 5).collect():
        assert sum(s["end"] - s["start"] for s in r["removed"]) == r["n_removed"]
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


def test_rows_that_repeat_an_id_both_stay(spark):
    text = " ".join(map(str, range(30)))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = substrings.without_repeated_windows(twice)
    assert sorted((r["doc_id"], r["n_removed"]) for r in found.collect()) == [(1, 0), (1, 0), (2, 30)]


def test_empty_table(no_docs):
    assert substrings.without_repeated_windows(no_docs).count() == 0


def test_rows_without_an_id_come_first(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (None, text), (-7, text)], "doc_id long, text string")
    found = substrings.without_repeated_windows(docs)
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found.collect()) == [(-7, 30), (0, 0), (0, 0)]


def test_packets_come_back():
    values = np.array([5, 2**64 - 1, 0, 7, 7, 1], np.uint64)
    for starts in ([0], [0, 1, 4], range(6)):
        packets = substrings.packed(values, np.array(starts))
        assert len(packets) == len(starts)
        assert (substrings.unpacked(pa.chunked_array([packets])) == values).all()
        cut = pa.chunked_array([packets.slice(0, 1), packets.slice(1)])
        assert (substrings.unpacked(cut) == values).all()
    assert len(substrings.unpacked(pa.chunked_array([], pa.binary()))) == 0


def test_a_chunk_sends_no_more_packets_than_it_has_windows(spark, docs, rows):
    texts = docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").coalesce(1)
    windows = sum(max(0, len((t or "").split()) - 19) for _, t, _ in rows)
    for buckets in (1, 101, 10**9 + 7):
        sent = substrings._announced(texts, 20, buckets)
        assert sent.filter("NOT repeated").count() <= min(buckets, windows)
        assert sent.filter("repeated").count() <= min(buckets, len(rows))


def test_groups_are_prime():
    assert [substrings._group_count(n * substrings.BUCKET_BYTES) for n in (0, 1, 3, 7, 13)] == [1, 2, 5, 11, 17]
