"""Jobs over empty tables return empty results instead of failing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tirelire.operators import checks as C
from tirelire.operators import reports as R
from tirelire.operators import statistics as A
from tirelire.operators.ordering import with_position
from tirelire.operators.referents import referent_chain_roots
from tirelire.sources.schemas import POINT_QUETE, QUETEUR, TRONC_QUETEUR, YEARLY_GOAL


def test_empty_tables_give_empty_results(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)

    tq, q, pq, goals = empty(TRONC_QUETEUR), empty(QUETEUR), empty(POINT_QUETE), empty(YEARLY_GOAL)
    as_of = dt.datetime(2026, 7, 1)
    results = [
        with_position(empty("g BIGINT, id BIGINT"), ["g"], [F.col("id")]),
        with_position(empty("g BIGINT, id BIGINT"), [], [F.col("id")]),
        A.volunteer_stats_per_year(tq, q, pq, goals),
        A.unit_stats_current_year(tq, pq, goals, as_of),
        A.ranking_by_amount(tq, q),
        referent_chain_roots(q),
        R.cumulative_daily_amounts(tq),
        R.approx_session_amount_quantiles(tq),
        R.approx_distinct_volunteers(tq),
        R.new_and_returning_volunteers(tq),
        C.session_quality_report(tq, q, pq),
    ]
    assert [df.count() for df in results] == [0] * len(results)
