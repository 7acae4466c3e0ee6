"""Jobs that find what units should correct or could not know, against plain searches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_statement, assert_same_rows, duckdb_rows
from tirelire.operators import forecast, neighbours, outings, typing_errors
from tirelire.operators.duckdb_sql import duckdb_statement
from tirelire.plans import reports
from tirelire.sources.schemas import POINT_QUETE, REGISTRATION_REQUESTS, TRONC_QUETEUR, UL_SETTINGS
from tirelire.sources.tables import TableFolder

CASES = [
    ("implausible_counts", ["id", "denomination"]),
    ("overlapping_outings", ["kind", "first_id", "second_id"]),
    ("nearby_points", ["point_quete_id", "position"]),
    ("mistyped_unit_tokens", ["request_id"]),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name,key", CASES)
def test_matches_duckdb_statement(spark, request, tables, name, key):
    folder = request.getfixturevalue(tables)
    assert_matches_statement(getattr(reports, name)(spark, folder), folder, name, key)


def _made_up(spark, schema, rows: list[dict], folder: str):
    names = [f.name for f in schema.fields]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
    df.repartition(3).write.parquet(folder + ".tmp")
    df.toPandas().to_parquet(folder)
    return df


def test_outings_of_minutes_and_of_years(spark, tmp_path):
    rng = random.Random(4)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(400):
        left = start + dt.timedelta(seconds=rng.randrange(10**7), microseconds=rng.choice([0, 0, 999_999]))
        length = dt.timedelta(seconds=rng.choice([1, 600, 6 * 3600, 6 * 3600 - 1, 50_000, 400_000, 10**8]) * rng.choice([1, 1, -1]))
        rows.append({"id": i, "ul_id": rng.choice([1, 2, None]), "tronc_id": rng.choice([1, 2, 3, None]),
                     "queteur_id": rng.choice([*range(9), None]), "depart": left, "retour": left + length,
                     "deleted": rng.random() < 0.05})
    rows += [dict(r, id=r["id"] + 1000, depart=r["retour"], retour=r["retour"] + dt.timedelta(hours=1)) for r in rows[:50]]
    tq = _made_up(spark, TRONC_QUETEUR, rows, f"{tmp_path}/tronc_queteur.parquet")
    want = duckdb_rows(str(tmp_path), duckdb_statement("overlapping_outings"))
    assert len(want[1]) > 500
    assert_same_rows(outings.overlapping_outings(tq), *want, ["kind", "first_id", "second_id"])
    assert outings.overlapping_outings(tq.filter("id < 0")).count() == 0


def test_nearest_points_everywhere_on_the_globe(spark, tmp_path):
    rng = random.Random(6)
    places = [(48.85, 2.35)] * 40 + [(48.85 + rng.uniform(0, 3e-4), 2.35 + rng.uniform(0, 3e-4)) for _ in range(120)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(-17.0, lon + rng.uniform(-0.01, 0.01)) for lon in (179.99, -179.99) for _ in range(8)]
    places += [(90.0, 0.0), (90.0, 77.0), (-90.0, 1.0), (91.0, 0.0), (None, 2.0), (5.0, None), (0.0, 180.0), (0.0, -180.0)]
    rows = [{"id": i, "latitude": a, "longitude": b} for i, (a, b) in enumerate(places)]
    pq = _made_up(spark, POINT_QUETE, rows, f"{tmp_path}/point_quete.parquet")
    want = duckdb_rows(str(tmp_path), duckdb_statement("nearby_points"))
    assert_same_rows(neighbours.nearby_points(pq), *want, ["point_quete_id", "position"])
    few = neighbours.nearby_points(pq.filter("id IN (0, 170, 171)"))
    assert few.count() == 6 and neighbours.nearby_points(pq.filter("id < 0")).count() == 0


def _repeated_rows_broadcast(plan: str) -> bool:
    """Whether a broadcast table holds several rows for each row it is made from, so that its size is not foreseen."""
    depth = None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = at
        if depth is not None and "Generate" in line:
            return True
    return False


def test_no_task_holds_all_cells_of_all_points(spark, tmp_path, monkeypatch):
    rng = random.Random(12)
    places = [(45 + rng.gauss(0, w), 3 + rng.gauss(0, w)) for w in (1e-5, 1e-3, 1e-2, 1.0) for _ in range(300)]
    places += [(-21.1, 55.5), (-21.2, 55.6), (70.0, -150.0), (45.0, -177.0)]
    rows = [{"id": i, "latitude": a, "longitude": b} for i, (a, b) in enumerate(places)]
    pq = _made_up(spark, POINT_QUETE, rows, f"{tmp_path}/point_quete.parquet")
    plans = []

    def noted(df, name, write=neighbours.written_copy):
        plans.append(df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(neighbours, "written_copy", noted)
    found = neighbours.nearby_points(pq)
    assert_same_rows(found, *duckdb_rows(str(tmp_path), duckdb_statement("nearby_points")), ["point_quete_id", "position"])
    assert plans and not any(_repeated_rows_broadcast(p) for p in plans)


def test_every_single_edit_is_found(spark, tmp_path):
    rng = random.Random(8)
    tokens = ["".join(rng.choices("abcAB1-", k=n)) for n in (0, 1, 2, 3, 5, 8, 8, 9, 36, 36)]
    settings = [{"id": i, "ul_id": i % 7, "token_benevole": t, "token_benevole_1j": t[::-1]} for i, t in enumerate(tokens)]
    typed = ["", " ", "x" * 5000, None]
    for t in tokens:
        typed += [t.upper() + " ", "  " + t]
        for i in range(len(t) + 1):
            typed += [t[:i] + t[i + 1 :], t[:i] + "z" + t[i:], t[:i] + "z" + t[i + 1 :], t[:i] + t[i + 1 : i + 2] + t[i : i + 1] + t[i + 2 :]]
    requests = [{"request_id": i, "uid": "u", "ul_registration_token": t} for i, t in enumerate(typed)]
    _made_up(spark, UL_SETTINGS, settings, f"{tmp_path}/ul_settings.parquet")
    asked = _made_up(spark, REGISTRATION_REQUESTS, requests, f"{tmp_path}/registration_requests.parquet")
    known = spark.read.schema(UL_SETTINGS).parquet(f"{tmp_path}/ul_settings.parquet")
    want = duckdb_rows(str(tmp_path), duckdb_statement("mistyped_unit_tokens"))
    assert_same_rows(typing_errors.mistyped_unit_tokens(asked, known), *want, ["request_id"])


def test_an_edit_is_a_character_and_not_a_byte(spark):
    settings = spark.createDataFrame([(1, 9, "caféteria", None)], UL_SETTINGS)
    asked = spark.createDataFrame([(1, "cafeteria"), (2, "CAFéTERIA "), (3, "cafteria"), (4, "cfateria")], "request_id BIGINT, ul_registration_token STRING")
    found = {r["request_id"]: r["ul_id"] for r in typing_errors.mistyped_unit_tokens(asked, settings).collect()}
    assert found == {1: 9, 2: 9, 3: 9, 4: None}


def _share_in_order(rows) -> float:
    """How often, of a volunteer who returned and one who did not, the first had the higher probability."""
    ranked = sorted((r["probability"], r["returned"]) for r in rows)
    yes, no, pairs = 0, 0, 0.0
    i = 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        here = sum(r for _, r in ranked[i:j])
        pairs += here * (no + (j - i - here) / 2)
        yes, no, i = yes + here, no + (j - i - here), j
    return pairs / (yes * no)


def test_forecast_holds_in_the_back_test(spark, sf001):
    rows = reports.returning_volunteers_forecast(spark, sf001).collect()
    assert len({(r["queteur_id"], r["year"]) for r in rows}) == len(rows)
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert {r["returned"] for r in rows if r["year"] == 2027} == {None}
    tested = [r for r in rows if r["year"] == 2026]
    assert _share_in_order(tested) >= 0.7
    mean = lambda values: sum(values) / len(tested)
    assert abs(mean(r["probability"] for r in tested) - mean(r["returned"] for r in tested)) < 0.15


def test_forecast_does_not_look_ahead(spark, sf001):
    tq = TableFolder(spark, sf001).tronc_queteur
    years = [forecast.volunteer_years(t) for t in (tq, tq.filter(F.year("depart") < 2026))]
    now, then = ({r["queteur_id"]: r["probability"] for r in forecast.forecast_for(y, 2026).collect()} for y in years)
    assert now.keys() == then.keys() and all(abs(now[k] - then[k]) < 1e-9 for k in now)
    first = forecast.forecast_for(years[0], 2018).collect()
    assert {r["probability"] for r in first} == {0.5}
