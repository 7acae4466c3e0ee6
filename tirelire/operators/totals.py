"""Session totals that can be added up and taken back, and statistics made from them.

The volunteer statistics need one pass over all sessions. Their totals per
volunteer, year, unit, point and day are kept instead: a changed session takes
its old share back and adds its new one, so a night's commands cost as much as
the sessions they changed, not as all sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.functions import durations, money
from tirelire.operators import sessions
from tirelire.operators.statistics import stats_of_points

KEYS = ["queteur_id", "year", "ul_id", "point_quete_id", "day"]

# Sums that are NULL when no session has a value; beside each, ``<name>_n`` counts the values.
SUMS = ["cents", "centigrams", "card_cents", "minutes"]
COUNTS = ["used", "sessions"]


def session_totals(tq: DataFrame) -> DataFrame:
    """Totals of ``tq`` per (volunteer, year, unit, point, day of the month of the departure).

    ``sessions`` counts all sessions, ``used`` the live counted ones, and only
    these add to the sums. ``day`` is a bit mask of one day.
    """
    used = sessions.is_counted()
    values = {
        "cents": money.amount_cents(),
        "centigrams": money.weight_centigrams(),
        "card_cents": (F.col("don_creditcard") * F.lit(100)).cast("bigint"),
        "minutes": durations.minutes_between("depart", "retour"),
    }
    sums = [F.coalesce(F.sum(F.when(used, values[c])), F.lit(0)).alias(c) for c in SUMS]
    counts = [F.count(F.when(used, values[c])).alias(f"{c}_n") for c in SUMS]
    return tq.filter(F.col("queteur_id").isNotNull()).groupBy(
        "queteur_id", F.year("depart").alias("year"), "ul_id", "point_quete_id", durations.day_bit(F.col("depart")).alias("day")
    ).agg(*sums, *counts, F.count_if(used).alias("used"), F.count("*").alias("sessions"))


def _added(totals: DataFrame) -> DataFrame:
    summed = [c for c in totals.columns if c not in KEYS]
    return totals.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in summed])


def totals_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to the totals when the sessions ``before`` become ``after``."""
    old = session_totals(before)
    taken = old.select(*KEYS, *[(-F.col(c)).alias(c) for c in old.columns if c not in KEYS])
    return _added(session_totals(after).unionByName(taken))


def with_change(totals: DataFrame, change: DataFrame) -> DataFrame:
    """``totals`` with ``change`` added; groups without sessions disappear."""
    return _added(totals.unionByName(change)).filter("sessions != 0")


def stats_of_totals(
    totals: DataFrame, q: DataFrame, pq: DataFrame, yearly_goal: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """The rows of ``volunteer_stats_per_year`` over the sessions behind ``totals``."""
    per_point = totals.groupBy("queteur_id", "year", "ul_id", "point_quete_id").agg(
        *[F.when(F.sum(f"{c}_n") > 0, F.sum(c)).alias(f"_{c}") for c in SUMS],
        F.sum("used").alias("_used"), F.bit_or("day").alias("_days"),
    )
    return stats_of_points(per_point, q, pq, yearly_goal, units)


def refreshed_stats(
    stats: DataFrame, totals: DataFrame, change: DataFrame, q: DataFrame, pq: DataFrame, yearly_goal: DataFrame
) -> DataFrame:
    """``stats`` with the groups that ``change`` touches made anew from ``totals``, which include it.

    A departure counts for the days of all units of its volunteer and year, so
    these two tell which groups are touched.
    """
    touched = change.select(F.col("queteur_id").alias("_q"), F.col("year").alias("_y")).distinct()
    same = lambda df: (df["queteur_id"] == touched["_q"]) & df["year"].eqNullSafe(touched["_y"])
    fresh = stats_of_totals(totals.join(touched, same(totals), "left_semi"), q, pq, yearly_goal)
    return stats.join(touched, same(stats), "left_anti").unionByName(fresh)
