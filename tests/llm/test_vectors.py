"""Vector codes and clusters against plain integer arithmetic, vector by vector."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tirelire.llm import clusters, codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster int, v string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors: a frequent one, ties, huge components, and rows that are left out."""
    rng = random.Random(5)
    base = [[rng.choice([-0.5, -0.1, 0.0, 0.3, 1.25]) + c / 10 for c in range(8)] for c in range(12)]
    vectors = [[x + rng.uniform(-0.2, 0.2) for x in rng.choice(base)] for _ in range(150)] + [base[0]] * 90
    vectors += [[400_000.0] * 8, [-400_000.0] * 7 + [1.0], [0.0] * 8]
    out = [(i, v, i % 3 if i % 7 else None) for i, v in enumerate(vectors)]
    out += [(5, base[3], 1), (5, base[3], 1), (None, base[4], None)]
    odd = [None, [], [1.0] * 7, [1.0] * 9, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] + [1.0] * 7, [1e30] * 8]
    out += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "c", 1, "v") for r in rows], SCHEMA).repartition(4)


def whole(rows: list[tuple], scale: int) -> list[tuple]:
    kept = [r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) and abs(x) < 1e29 for x in r[1])]
    return [(i, [math.floor(float(np.float32(x)) * scale) for x in v], label) for i, v, label in kept]


def plain_nearest(vector: list[int], entries: list[list[int]]) -> tuple[int, int]:
    distances = [sum((a - b) ** 2 for a, b in zip(vector, e)) for e in entries]
    return distances.index(min(distances)), min(distances)


def plain_means(vectors: list[list[int]], entries: list[list[int]], rounds: int) -> list[list[int]]:
    for _ in range(rounds):
        found = [plain_nearest(v, entries)[0] for v in vectors]
        groups = [[v for v, f in zip(vectors, found) if f == e] for e in range(len(entries))]
        entries = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, entries)]
    return entries


def by_id(row: tuple) -> tuple:
    return row[0] is None, row[0], row[1]


def test_codes_match_plain_arithmetic(vectors, rows):
    kept = sorted(whole(rows, 256), key=by_id)
    books = []
    for part in (0, 2, 4, 6):
        pieces = [v[part : part + 2] for _, v, _ in kept]
        books.append(plain_means(pieces, pieces[:10], 2))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = []
    for i, v, label in kept:
        found = [plain_nearest(v[2 * p : 2 * p + 2], book) for p, book in enumerate(books)]
        want.append((i, "".join(f"{entry:02x}" for entry, _ in found), sum(d for _, d in found), label))
    errors = {label: sum(w[2] for w in want if w[3] == label) for label in (None, 0, 1, 2)}
    got = codes.compress(vectors, dimensions=8, parts=4, entries=10, rounds=2).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got), key=key) == sorted(((i, c, e, errors[label], digest) for i, c, e, label in want), key=key)


def test_decoded_vectors_are_as_far_away_as_their_error(spark, vectors, rows):
    kept = codes.integer_vectors(vectors, 8, 256)
    books = codes.learn_codebooks(kept, 8, 4, 10, 1)
    found = codes.decoded(codes.encoded(kept, books), books).collect()
    exact = {i: v for i, v, _ in whole(rows, 256)}
    for row in found:
        if row["vec_id"] not in (5, None):
            assert sum((a - round(256 * b)) ** 2 for a, b in zip(exact[row["vec_id"]], row["embedding"])) == row["error"]


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(2**27), 2**27, (40, 6)), rng.integers(-(2**27), 2**27, (6, 9))
    a[0], b[:, 0] = 2**27, -(2**27)
    want = [[sum(int(x) * int(y) for x, y in zip(row, column)) for column in b.T] for row in a]
    assert codes.exact_product(a, b).tolist() == want
    assert codes.exact_product(a * 0, b).tolist() == [[0] * 9] * 40


def test_clusters_match_plain_arithmetic(vectors, rows):
    kept = whole(rows, 64)
    name = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    order = sorted(kept, key=lambda r: (r[0] is None, name(r[0]), r[1]))
    centroids = plain_means([v for _, v, _ in kept], [v for _, v, _ in order[:9]], 3)
    want = [(i, *plain_nearest(v, centroids)) for i, v, _ in kept]
    got = clusters.cluster_vectors(vectors, dimensions=8, clusters=9).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted((tuple(r[:3]) for r in got), key=key) == sorted(want, key=key)
    for row in got:
        assert row["inertia"] == sum(d for _, _, d in want)
        assert row["cluster_inertia"] == sum(d for _, c, d in want if c == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()


def test_few_or_no_vectors(spark, vectors):
    two = spark.createDataFrame([(1, [0.5] * 8, None), (2, [0.25] * 8, None)], "vec_id long, embedding array<float>, label int")
    assert sorted(r["code"] for r in codes.compress(two, 8, parts=4).collect()) == ["00" * 4, "01" * 4]
    assert {r["distance"] for r in clusters.cluster_vectors(two, 8).collect()} == {0}
    none = vectors.filter("vec_id > 2000")
    assert codes.compress(none, 8, parts=4).count() == clusters.cluster_vectors(none, 8).count() == 0
