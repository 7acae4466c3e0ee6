"""Unit dashboards: this year's totals against the goal, the leaderboard, and the
preferences that govern what the unit's volunteers see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.functions.text import loose_id
from tirelire.operators import statistics as A
from tirelire.operators.lookups import DEFAULT_PREFERENCES


def unit_preference_documents(ul_prefs: DataFrame) -> DataFrame:
    """Per unit id, its preferences when it has exactly one document, else the defaults."""
    fields = list(DEFAULT_PREFERENCES)
    per_unit = ul_prefs.select(loose_id(F.col("ul_id")).alias("ul_id"), *fields).filter(
        F.col("ul_id").isNotNull()
    ).groupBy("ul_id").agg(F.count(F.lit(1)).alias("_docs"), F.any_value(F.struct(*fields)).alias("_doc"))
    return per_unit.select(
        "ul_id", *[F.when(F.col("_docs") == 1, F.col("_doc." + f)).alias(f) for f in fields],
        (F.col("_docs") == 1).alias("_own"),
    )


def unit_dashboard(
    ul: DataFrame, ul_prefs: DataFrame, tq: DataFrame, q: DataFrame, pq: DataFrame,
    yearly_goal: DataFrame, as_of: dt.datetime,
) -> DataFrame:
    """Per unit and volunteer on its leaderboard: the unit's totals, goal and preferences, and the place.

    The leaderboard has all active volunteers of the year by amount. A unit that
    does not show rankings to its volunteers (``rq_display_queteur_ranking`` is
    ``NON``), or has nobody to rank, has one row without a volunteer. A unit with
    zero or several preference documents gets the defaults, as the app does.
    """
    stats = A.unit_stats_current_year(tq, pq, yearly_goal, as_of).select(
        "ul_id", "amount", "amount_year_objective", "number_of_tronc_queteur",
        "number_of_point_quete", "number_of_calendar_days",
    )
    leaders = A.ranking_current_year(tq, q, as_of).select(
        F.col("ul_id").alias("_board"), "position", "queteur_id", "first_name", "last_name",
        F.col("amount").alias("volunteer_amount"),
    )
    prefs = unit_preference_documents(ul_prefs)
    units = ul.select(F.col("id").alias("ul_id"), "name", F.col("date_demarrage_rcq").isNotNull().alias("enabled"))
    joined = (
        units.join(stats, on="ul_id", how="left")
        .join(prefs, on="ul_id", how="left")
    )
    own = F.coalesce(F.col("_own"), F.lit(False))
    pref = {f: F.when(own, F.col(f)).otherwise(F.lit(v)) for f, v in DEFAULT_PREFERENCES.items()}
    shows_ranking = F.coalesce(pref["rq_display_queteur_ranking"] != F.lit("NON"), F.lit(True))
    return joined.join(leaders, (F.col("ul_id") == F.col("_board")) & shows_ranking, "left").select(
        "ul_id", "name", "enabled",
        F.lit(as_of.year).alias("year"),
        F.coalesce(F.col("number_of_tronc_queteur"), F.lit(0)).cast("bigint").alias("number_of_tronc_queteur"),
        "amount", "amount_year_objective",
        F.when(F.col("amount_year_objective") != 0,
               (F.col("amount") / F.col("amount_year_objective")).cast("double")).alias("progress"),
        F.coalesce(F.col("number_of_point_quete"), F.lit(0)).cast("bigint").alias("number_of_point_quete"),
        F.coalesce(F.col("number_of_calendar_days"), F.lit(0)).cast("bigint").alias("number_of_calendar_days"),
        *[pref[f].alias(f) for f in DEFAULT_PREFERENCES],
        "position", "queteur_id", "first_name", "last_name", "volunteer_amount",
    )
