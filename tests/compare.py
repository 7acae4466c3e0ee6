"""Compares a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb

from tirelire.operators.duckdb_sql import duckdb_statement


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, key: list[str], rel: float = 1e-9):
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(expected_cols), (got_cols, expected_cols)
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    want = [dict(zip(expected_cols, r)) for r in expected_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        index = {tuple(r[k] for k in key): r for r in want}
        assert len(index) == len(want), "expected rows repeat a key"
        for row in got:
            k = tuple(row[c] for c in key)
            assert k in index, f"unexpected key {k}"
            other = index[k]
            bad = {c: (row[c], other[c]) for c in got_cols if not _same(row[c], other[c], rel)}
            assert not bad, f"key {k}: {bad}"
    else:
        for row, other in zip(got, want):
            bad = {c: (row[c], other[c]) for c in got_cols if not _same(row[c], other[c], rel)}
            assert not bad, bad


def assert_matches_statement(spark_df, location: str, name: str, key: list[str], rel: float = 1e-9):
    cols, rows = duckdb_rows(location, duckdb_statement(name))
    assert_same_rows(spark_df, cols, rows, key, rel)
