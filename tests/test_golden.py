"""A hand-built unit with eight sessions, and edge cases, with results worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tirelire.functions.text import loose_id, token_is_valid
from tirelire.operators import lookups as J
from tirelire.operators import statistics as A
from tirelire.operators.profiles import history_freshness
from tirelire.sources.schemas import DENOMINATION_COLUMNS, POINT_QUETE, QUETEUR, TRONC_QUETEUR, YEARLY_GOAL

AS_OF = dt.datetime(2020, 6, 30)
T = dt.datetime


def _rows(schema, dicts):
    return [tuple(d.get(f.name) for f in schema.fields) for d in dicts]


def _session(i, vol, point, depart, retour, counted=True, deleted=False, **money):
    row = {"id": i, "ul_id": 1, "queteur_id": vol, "point_quete_id": point, "tronc_id": i,
           "depart_theorique": T(2020, 1, 1, 8), "depart": depart, "retour": retour,
           "comptage": T(2020, 7, 1) if counted else None, "deleted": deleted,
           "don_cheque": Decimal("0"), "don_creditcard": Decimal("0")}
    row.update({c: 0 for c in DENOMINATION_COLUMNS})
    row.update(money)
    return row


@pytest.fixture(scope="module")
def unit(spark):
    one_of_each = {c: 1 for c in DENOMINATION_COLUMNS}
    sessions = [
        _session(1, 10, 100, T(2020, 5, 16, 9), T(2020, 5, 16, 10, 30, 59), **one_of_each,
                 don_cheque=Decimal("10"), don_creditcard=Decimal("5")),
        _session(2, 10, 101, T(2020, 6, 16, 9, 0, 30), T(2020, 6, 16, 9, 1, 29), euro2=10),
        _session(3, 10, 100, T(2020, 6, 17, 9), None, euro1=4, don_cheque=None, don_creditcard=Decimal("7")),
        _session(4, 10, 100, T(2020, 6, 18, 9), T(2020, 6, 18, 10), deleted=True, euro50=1),
        _session(5, 10, 100, T(2020, 6, 19, 9), None, counted=False),
        _session(6, 11, 102, T(2020, 6, 17, 9), T(2020, 6, 17, 10), euro10=1),
        _session(7, 10, 100, T(2019, 5, 18, 9), T(2019, 5, 18, 11), euro5=2),
        _session(8, 12, 100, None, None, euro20=1),
    ]
    tq = spark.createDataFrame(_rows(TRONC_QUETEUR, sessions), TRONC_QUETEUR)
    q = spark.createDataFrame(_rows(QUETEUR, [
        {"id": 10, "ul_id": 1, "active": True, "first_name": "Ana", "last_name": "Bé"},
        {"id": 11, "ul_id": 1, "active": False, "first_name": "Bo", "last_name": "Cé"},
        {"id": 12, "ul_id": 1, "active": True, "first_name": "Cy", "last_name": "Dé"},
    ]), QUETEUR)
    pq = spark.createDataFrame(_rows(POINT_QUETE, [{"id": i, "ul_id": 1, "name": f"P{i}"} for i in (100, 101, 102)]),
                               POINT_QUETE)
    goals = spark.createDataFrame(_rows(YEARLY_GOAL, [{"id": 1, "ul_id": 1, "year": 2020, "amount": Decimal("1000")}]),
                                  YEARLY_GOAL)
    return tq, q, pq, goals


def test_volunteer_year_statistics(unit):
    tq, q, pq, goals = unit
    got = {(r.queteur_id, r.year): r for r in A.volunteer_stats_per_year(tq, q, pq, goals).collect()}
    assert set(got) == {(10, 2019), (10, 2020), (12, None)}
    want = {
        (10, 2019): ("10.00", "0.00", None, "1.20", 120, 1, 1, 3, 1),
        (10, 2020): ("923.88", "12.00", "1000", "164.12", 90, 3, 2, 3, 4),
        (12, None): ("20.00", "0.00", None, "0.80", None, 1, 1, 3, 0),
    }
    for key, (amount, card, goal, weight, minutes, n, points, total, days) in want.items():
        r = got[key]
        assert r.amount == Decimal(amount) and r.amount_cb == Decimal(card)
        assert r.amount_year_objective == (Decimal(goal) if goal else None)
        assert r.weight == Decimal(weight) and r.time_spent_in_minutes == minutes
        assert (r.number_of_tronc_queteur, r.number_of_point_quete, r.total_number_of_point_quete,
                r.number_of_days_quete) == (n, points, total, days)


def test_unit_current_year_statistics(unit):
    tq, _, pq, goals = unit
    [r] = A.unit_stats_current_year(tq, pq, goals, AS_OF).collect()
    assert (r.ul_id, r.year, r.amount, r.amount_cb, r.amount_year_objective, r.weight) == (
        1, 2020, Decimal("933.88"), Decimal("12.00"), Decimal("1000"), Decimal("164.82"))
    assert (r.time_spent_in_minutes, r.number_of_tronc_queteur, r.number_of_point_quete,
            r.total_number_of_point_quete, r.number_of_days_quete, r.number_of_calendar_days) == (150, 4, 3, 3, 4, 3)


def test_averages_counts_and_rankings(unit):
    tq, q, _, _ = unit
    avg = {(r.queteur_id, r.year): r.average_amount for r in A.average_amount_per_year(tq).collect()}
    assert avg[(10, 2020)] == pytest.approx(307.96)
    counts = {(r.queteur_id, r.year): r.number_of_tronc_queteur for r in A.sessions_per_year(tq).collect()}
    assert counts[(10, 2020)] == 4
    r1 = sorted(A.ranking_by_amount(tq, q).collect(), key=lambda r: r.position)
    assert [(r.queteur_id, r.amount, r.position) for r in r1] == [(10, Decimal("933.88"), 1), (12, Decimal("20.00"), 2)]
    r2 = A.ranking_current_year(tq, q, AS_OF).collect()
    assert [(r.queteur_id, r.amount, r.position) for r in r2] == [(10, Decimal("923.88"), 1)]


def _identities(spark, pairs):
    return spark.createDataFrame(
        [(i, f"uid-{vol}", "ok", 1, vol) for i, vol in enumerate(pairs)],
        "request_id BIGINT, uid STRING, status STRING, ul_id BIGINT, queteur_id BIGINT",
    )


def test_history_and_prepared_sessions(spark, unit):
    tq, q, pq, _ = unit
    hist = J.session_history(_identities(spark, [10, 11]), tq, q, pq, AS_OF).collect()
    ten = sorted((r for r in hist if r.uid == "uid-10"), key=lambda r: r.position)
    assert [(r.id, r.amount, r.time_spent_in_hours) for r in ten] == [
        (3, None, None), (2, Decimal("20.00"), Decimal("0.0164")), (1, Decimal("903.88"), Decimal("1.5164"))]
    assert [r.id for r in hist if r.uid == "uid-11"] == [6]
    prepared = J.prepared_sessions(_identities(spark, [10, 11, 12]), tq, q, pq).collect()
    assert sorted((r.uid, r.tronc_queteur_id) for r in prepared) == [("uid-10", 3), ("uid-10", 5), ("uid-12", 8)]


def test_two_goals_for_a_used_year_fail(spark, unit):
    tq, q, pq, goals = unit
    doubled = goals.unionByName(goals.withColumn("id", F.lit(2).cast("bigint")))
    with pytest.raises(Exception, match="several yearly goals"):
        A.volunteer_stats_per_year(tq, q, pq, doubled).collect()


def test_negative_span_is_minus_one_minute(spark):
    from tirelire.functions.durations import minutes_between

    df = spark.createDataFrame([(T(2020, 1, 1, 10), T(2020, 1, 1, 9, 58, 30))], "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    assert df.select(minutes_between("a", "b").alias("m")).first().m == -1


def test_token_shapes(spark):
    cases = [(None, False), ("a" * 35, False), ("a-b-c-d-e-" + "x" * 26, False),
             ("a" * 32 + "----", True), ("00000000-0000-4000-8000-000000000001", True),
             (" 0000000-0000-4000-8000-000000000001", True)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "token STRING")
    assert [r.v for r in df.select(token_is_valid(F.col("token")).alias("v")).collect()] == [v for _, v in cases]


def test_loose_ids(spark):
    df = spark.createDataFrame([("12",), (" 12",), ("12abc",), ("abc",), (None,), ("-3x",)], "v STRING")
    assert [r.i for r in df.select(loose_id(F.col("v")).alias("i")).collect()] == [12, 12, 12, None, None, -3]


def test_history_freshness_bounds(spark):
    rows = [(300, 1, True), (301, 1, False), (60, 0, True), (61, 0, False), (-10, 1, True), (30, None, False)]
    df = spark.createDataFrame(
        [(AS_OF - dt.timedelta(seconds=s), n) for s, n, _ in rows], "updated TIMESTAMP_NTZ, size INT")
    _, fresh = history_freshness(F.col("updated"), F.col("size"), AS_OF)
    assert [r.f for r in df.select(fresh.alias("f")).collect()] == [f for _, _, f in rows]


def test_registration_gender_is_true_only_for_one(spark):
    from tirelire.operators.changes import registration_rows
    from tirelire.sources.schemas import REGISTRATION_REQUESTS

    reqs = spark.createDataFrame([(i, f"u{i}", man) for i, man in enumerate([1, 0, 2, None])],
                                 "request_id BIGINT, uid STRING, man INT")
    reqs = reqs.select(*[F.col(f.name) if f.name in reqs.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in REGISTRATION_REQUESTS.fields])
    got = {r.request_id: r.man for r in registration_rows(reqs, AS_OF).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}
