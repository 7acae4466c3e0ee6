"""Source targets against sharing step by step, and copies against their limits."""

from __future__ import annotations

import pytest

from tirelire.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full


def test_targets_are_shared_until_none_is_above(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500, None: 100}, {"a": 1, "b": 1, "c": 998}, {"x": 7}, {"B": 5, "a": 0, "é": 70}):
        table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
        found = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_with_whole_copies(spark, docs, rows):
    mixed = [r.asDict() for r in mixing.mix_sources(docs).collect()]
    words = {i: len((t or "").split()) for i, t, _ in rows}
    assert {r["doc_id"]: r["size"] for r in mixed} == words and len(mixed) == len(rows)
    for source in {s for _, _, s in rows}:
        own = [r for r in mixed if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        missing = own[0]["target"] - sum(r["taken"] for r in own)
        # One document is longer than what its source may give: then all others are taken as often as allowed.
        if max(r["size"] for r in own) < own[0]["target"]:
            assert abs(missing) <= 0.02 * own[0]["target"] + 3
        assert not [r for r in own if 0 < r["size"] <= missing and r["copies"] < 3]
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in mixed)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in mixed}


def test_documents_repeat_as_often_as_they_are_taken(docs, no_docs):
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}
    assert mixing.mix_sources(no_docs).count() == 0


def test_rows_that_share_an_id_are_taken_each_by_their_own_count(spark):
    long, short = "w " * 60, "v " * 7
    table = [(1, long, "a"), (1, short, "b"), (2, short, "b"), (2, short, "b"), (None, short, "b"), (None, long, "a"), (3, None, "a")]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    taken = {}
    for r in mixing.mix_sources(docs).collect():
        key = r["doc_id"], r["source"], r["size"]
        taken[key] = taken.get(key, 0) + r["copies"]
    found = {}
    for r in mixing.mixed_documents(docs).collect():
        key = r["doc_id"], r["source"], len((r["text"] or "").split())
        found[key] = found.get(key, 0) + 1
    assert found == {k: n for k, n in taken.items() if n} and found[3, "a", 0] == 1
    # Two sevenths of all 148 words, in texts of 7 words.
    assert sum(n for (_, source, _), n in found.items() if source == "b") == 6
