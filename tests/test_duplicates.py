"""Volunteer records of one person, and the components behind them."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_matches_statement
from tirelire.operators.components import connected_components
from tirelire.plans import reports


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_duplicates_match_duckdb(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_statement(reports.duplicate_volunteers(spark, folder), folder, "duplicate_volunteers", ["queteur_id"])


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)]
    edges += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(5, 5), (None, 6), (7, 8), (8, 7)]
    low = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in low:
        for u, v in edges:
            if u in low and v in low and u != v:
                low[u] = low[v] = min(low[u], low[v])
    table = spark.createDataFrame(edges, "u long, v long")
    assert {r["node"]: r["component"] for r in connected_components(table).collect()} == low
