"""Benchmark passages in documents against a direct search."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tirelire.llm import decontamination as d


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def items(rows):
    texts = {i: t for i, t, _ in rows}
    long = max((t for t in texts.values() if t), key=lambda t: len(split(t)))
    part = " ".join(split(long)[100:125])
    return [(1, part.upper()), (2, part), (10, "Word!"), (3, None), (4, " .. "), (5, "a, b"), (6, "never Seen here at all, of course, in any text whatsoever, no"),
            (7, " ".join(split(long)[300:310])), (7, " ".join(split(long)[305:320]))]


@pytest.fixture(scope="module")
def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def plain_hits(rows, items) -> dict[int, tuple[int, set[int], set[str]]]:
    out = {}
    for i, text, _ in rows:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if p else 0):
                for s in range(len(w) - n + 1):
                    if w[s : s + n] == p[k : k + n]:
                        hit |= set(range(s, s + n))
                        found.add(str(item))
        out[i] = (len(w), hit, found)
    return out


@pytest.mark.parametrize("limit", [d.BROADCAST_NGRAMS, 0])
def test_hits_match_a_direct_search(docs, rows, items, benchmark, limit, monkeypatch):
    monkeypatch.setattr(d, "BROADCAST_NGRAMS", limit)
    found = {r["doc_id"]: (r["n_words"], set(r["hit_words"]), set(r["items"])) for r in d.contamination(docs, benchmark).collect()}
    expected = plain_hits(rows, items)
    assert found == expected
    clean = {i for i, (_, hit, _) in expected.items() if not hit}
    kept = d.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == clean


def test_spans_are_cut_and_the_rest_is_unchanged(docs, rows, items, benchmark):
    expected = plain_hits(rows, items)
    texts = {i: t for i, t, _ in rows}
    for r in d.without_benchmark_spans(docs, benchmark).collect():
        _, hit, _ = expected[r["doc_id"]]
        if hit:
            assert split(r["text"]) == [w for k, w in enumerate(split(texts[r["doc_id"]])) if k not in hit]
        else:
            assert r["text"] == texts[r["doc_id"]]


def test_a_shuffle_carries_no_words(docs):
    assert [kind for _, kind in d.window_rows(docs, [10, 2]).dtypes] == ["bigint", "int", "int", "bigint"]


def test_rows_that_repeat_are_judged_alike(docs, benchmark):
    twice = d.contamination(docs.unionByName(docs), benchmark).select("doc_id", "n_words", F.size("hit_words"), F.size("items"))
    once = d.contamination(docs, benchmark).select("doc_id", "n_words", F.size("hit_words"), F.size("items"))
    assert sorted(map(tuple, twice.collect())) == sorted(2 * list(map(tuple, once.collect())))


def test_empty_tables(docs, no_docs, benchmark):
    assert d.contamination(no_docs, benchmark).count() == 0
    assert d.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()
