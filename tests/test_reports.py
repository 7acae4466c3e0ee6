"""Reports and data checks against DuckDB, brute force and exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.compare import assert_matches_statement, duckdb_rows
from tirelire.operators import checks as C
from tirelire.operators.referents import referent_chain_roots
from tirelire.plans import reports as P
from tirelire.sources.schemas import QUETEUR
from tirelire.sources.tables import TableFolder

CASES = [
    ("daily_unit_totals", ["ul_id", "depart_date"]),
    ("point_usage_stats", ["id"]),
    ("session_state_counts", ["ul_id", "state"]),
    ("denomination_totals", ["ul_id", "year"]),
    ("unit_year_over_year", ["ul_id", "year"]),
    ("unit_goal_progress", ["ul_id", "year"]),
    ("volunteer_lifetime_totals", ["queteur_id"]),
    ("cumulative_daily_amounts", ["ul_id", "depart_date"]),
    ("new_and_returning_volunteers", ["ul_id", "year"]),
    ("departures_by_hour", ["ul_id", "hour"]),
    ("session_quality_report", ["ul_id", "issue"]),
    ("quarantine_invalid_sessions", ["id"]),
    ("goal_conflicts", ["ul_id", "year"]),
    ("unit_token_conflicts", ["token"]),
    ("registration_duplicates", ["first_request_id"]),
    ("unit_setup_gaps", ["ul_id"]),
    ("unit_registration_funnel", ["ul_id"]),
    ("profile_link_check", ["uid"]),
    ("referent_chain_roots", ["queteur_id"]),
    ("parent_unit_totals", ["ul_id", "year"]),
    ("peak_boxes_out", ["ul_id", "year"]),
    ("point_hour_yield", ["point_quete_id", "hour"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_duckdb_statement(spark, sf001, name, key):
    assert_matches_statement(getattr(P, name)(spark, sf001), sf001, name, key)


@pytest.mark.parametrize("name,key", CASES)
def test_odd_tables(spark, odd, name, key):
    assert_matches_statement(getattr(P, name)(spark, odd), odd, name, key)


EXACT_DISTINCT = """
SELECT ul_id, CAST(year(depart) AS INTEGER) AS year, count(DISTINCT queteur_id) AS n
FROM tronc_queteur WHERE deleted = false AND comptage IS NOT NULL GROUP BY ALL
"""

EXACT_AMOUNTS = """
SELECT ul_id, CAST(year(depart) AS INTEGER) AS year,
  CAST(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard AS DOUBLE) AS amount
FROM tronc_queteur
WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    from tests.conftest import data_root

    location = f"{data_root()}/{folder}"
    _, rows = duckdb_rows(location, EXACT_DISTINCT)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.ul_id, r.year): r.estimated_volunteers for r in P.approx_distinct_volunteers(spark, location).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_estimates_within_two_percent(spark, folder):
    import math

    from tests.conftest import data_root

    location = f"{data_root()}/{folder}"
    _, rows = duckdb_rows(location, EXACT_AMOUNTS)
    groups: dict = {}
    for ul, year, amount in rows:
        if amount is not None:
            groups.setdefault((ul, year), []).append(amount)
    got = {(r.ul_id, r.year): (r.p50, r.p90) for r in P.approx_session_amount_quantiles(spark, location).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        for q, est in zip((0.5, 0.9), got[k]):
            exact = values[max(math.ceil(q * len(values)), 1) - 1]
            assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9, (k, q, est, exact)


def _brute_force_roots(links: dict[int, int | None]) -> dict[int, tuple]:
    out = {}
    for start in links:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = links.get(cur)
            if nxt is None or nxt not in links:
                out[start] = (cur, depth, False)
                break
            if nxt in seen:
                out[start] = (None, None, True)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def test_referent_chains_match_brute_force(spark):
    # Made-up links: a long chain, a self-reference, a 3-cycle with a tail, a dangling link.
    links = {i: i + 1 for i in range(1, 40)}
    links[40] = None
    links.update({100: 100, 200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 300: 999, 301: 300})
    rows = [(k, v) for k, v in links.items()]
    base = spark.createDataFrame(rows, "id BIGINT, referent_volunteer BIGINT")
    q = base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in QUETEUR.fields])
    got = {r.queteur_id: (r.root_id, r.depth, r.in_cycle) for r in referent_chain_roots(q).collect()}
    assert got == _brute_force_roots(links)


def test_quarantine_and_clean_cover_counted_sessions_once(spark, sf001):
    t = TableFolder(spark, sf001)
    clean, quarantine = C.split_counted_sessions(C.checked_sessions(t.tronc_queteur, t.point_quete))
    counted = t.tronc_queteur.filter((F.col("deleted") == F.lit(False)) & F.col("comptage").isNotNull())
    ids = clean.select("id").unionByName(quarantine.select("id"))
    assert ids.count() == counted.count() == ids.distinct().count()
    assert clean.columns == t.tronc_queteur.columns


def test_dashboard_agrees_with_statistics_and_preferences(spark):
    from tirelire.context import DEFAULT_AS_OF
    from tirelire.operators import statistics as A

    folder = f"{data_root()}/sf0.1"  # large enough for long leaderboards
    t = TableFolder(spark, folder)
    boards: dict = {}
    for r in P.unit_dashboard(spark, folder).collect():
        boards.setdefault(r.ul_id, []).append(r)
    assert len(boards) == t.ul.count()
    stats = {r.ul_id: r for r in A.unit_stats_current_year(t.tronc_queteur, t.point_quete, t.yearly_goal,
                                                            DEFAULT_AS_OF).collect()}
    ranking = A.ranking_current_year(t.tronc_queteur, t.queteur, DEFAULT_AS_OF).collect()
    longest = 0
    for ul_id, rows in boards.items():
        s = stats.get(ul_id)
        assert {r.amount for r in rows} == {s.amount if s else None}
        assert {r.number_of_tronc_queteur for r in rows} == {s.number_of_tronc_queteur if s else 0}
        hidden = rows[0].rq_display_queteur_ranking == "NON"
        want = [] if hidden else sorted((x.position, x.queteur_id) for x in ranking if x.ul_id == ul_id)
        assert sorted((r.position, r.queteur_id) for r in rows) == (want or [(None, None)]) if want else len(rows) == 1
        longest = max(longest, len(want))
    assert longest > 10  # whole leaderboards, not their top
