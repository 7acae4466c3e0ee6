"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tirelire.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps: dict[int, int], bits: int) -> dict[int, int]:
    low = {d: d for d in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_match_all_pairs(docs, rows):
    fps = {i: plain_fingerprint(t) for i, t, _ in rows}
    for bits in (2, 12):
        low = plain_components(fps, bits)
        found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs, 3, bits).collect()}
        assert found == {i: (f"{fps[i]:016x}", low[i]) for i in fps}


def test_fingerprint_of_a_text_in_pieces(monkeypatch, rows):
    texts = [t.encode() for _, t, _ in rows if t]
    whole = [simhash.text_fingerprint(t) for t in texts]
    real = simhash.pieces
    monkeypatch.setattr(simhash, "pieces", lambda text: real(text, 40))
    assert [simhash.text_fingerprint(t) for t in texts] == whole


def test_links_of_a_tile_pair_connect_all_close_pairs():
    rng = np.random.default_rng(1)
    values = np.unique(np.concatenate([rng.integers(0, 2**62, 50), 2 ** rng.integers(0, 40, 300) + 2 ** rng.integers(0, 40, 300)]))
    a, b = simhash._links_between(values, values, 2)
    assert len(a) < len(values)
    low = plain_components({int(v): int(v) for v in values}, 2)
    label = {int(v): int(v) for v in values}
    for _ in values:
        for u, v in zip(a.tolist(), b.tolist()):
            label[u] = label[v] = min(label[u], label[v])
    assert label == low


def test_the_fullest_tile_is_compared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 20)
    monkeypatch.setattr(simhash, "TASK_COMPARISONS", 4000)
    # Four bits in each quarter: all fingerprints share one tile.
    rng = np.random.default_rng(2)
    fps = {sum(1 << (16 * q + int(b)) for q in range(4) for b in rng.choice(15, 4, replace=False)) for _ in range(500)}
    fps |= {f ^ 0b11 for f in fps if (f & 0b11).bit_count() == 1}
    distinct = spark.createDataFrame([(f,) for f in fps], "fp long")
    tiles = simhash._tiles(distinct)
    pairs = simhash._block_pairs(tiles, 2)
    blocks = tiles.count()
    assert tiles.select("tile").distinct().count() == 1 and pairs.count() == blocks * (blocks + 1) // 2
    per_task = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 20 and max(r["count"] for r in per_task) < pairs.count() / 5
    low = plain_components({f: f for f in fps}, 2)
    links = simhash.fingerprint_links(distinct).collect()
    label = {f: f for f in fps}
    for _ in range(10):
        for u, v in links:
            label[u] = label[v] = min(label[u], label[v])
    assert label == low and len(set(low.values())) < len(fps)


def test_one_document_of_each_group_stays(docs, no_docs, rows):
    low = plain_components({i: plain_fingerprint(t) for i, t, _ in rows}, 2)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(low.values()))
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    one, two, three = "one text about the sea", "quite another text on hills", "a third text with trees in it"
    table = [(1, one), (2, one), (2, two), (3, three), (3, three), (4, three), (5, two)]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, one), (2, two), (3, three)]
