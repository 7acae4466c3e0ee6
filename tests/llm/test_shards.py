"""Shards against their promises: every row dealt once, bytes evened out, slots without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tirelire.llm import shards


def by_shard(found: list) -> dict[int, list]:
    out = defaultdict(list)
    for row in found:
        out[row["shard"]].append(row)
    return out


def test_every_row_gets_a_slot(docs, rows):
    found = shards.shard_documents(docs).collect()
    data = lambda text: (text or "").encode()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len(data(t)) + 1, zlib.crc32(data(t))) for i, t, _ in rows
    )
    for held in by_shard(found).values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))


@pytest.mark.parametrize("hot", ["copies", "rows", "empty"])
def test_shards_are_even_beside_a_hot_text(spark, hot):
    """A third of the made-up rows hold one text, repeat as a whole, or are empty."""
    table = [(i, f"text {i} " + "word " * (i * i % 97)) for i in range(6000)]
    extra = {"copies": lambda i: (i, "one text " * 30), "rows": lambda i: (7000, "one text " * 30), "empty": lambda i: (i, None)}
    docs = spark.createDataFrame(table + [extra[hot](7000 + i) for i in range(3000)], "doc_id long, text string")
    found = by_shard(shards.shard_documents(docs.repartition(6)).collect())
    sizes = [sum(r["size"] for r in held) for held in found.values()]
    assert len(sizes) == 16
    mean, largest = sum(sizes) / 16, 500
    assert max(abs(s - mean) for s in sizes) < 0.001 * mean + largest
    assert found == by_shard(shards.shard_documents(docs.repartition(3)).collect()) or hot == "rows"


def test_no_range_is_overfull(spark):
    rows = 40_000
    docs = spark.range(rows).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', repeat('x', CAST(id % 300 AS INT))) AS text")
    sized = shards.measured(docs)
    total = sized.selectExpr("sum(size)").first()[0]
    held = shards.ranges_of(sized, total, rows).groupBy("range", "piece").count()
    assert held.selectExpr("max(count)").first()[0] <= shards.OVERFULL * rows / shards.RANGES + 1


def test_fewer_rows_than_shards(spark, no_docs):
    assert shards.shard_documents(no_docs).count() == 0
    one = spark.createDataFrame([(None, "a text")], "doc_id long, text string")
    assert [(r["doc_id"], r["size"], r["slot"]) for r in shards.shard_documents(one).collect()] == [(None, 7, 0)]


def test_work_stays_in_spark(docs):
    plan = shards.shard_documents(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
