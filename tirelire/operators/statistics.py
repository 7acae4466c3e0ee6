"""Yearly statistics per volunteer and per unit, averages, counts and leaderboards.

Every statistic starts with partial (map-side) aggregation over the session
table, so a unit or volunteer holding a large share of the sessions costs no
more than any other: every task reduces its rows to one row per key before the
shuffle. Unit-level lookups (goals, point counts) are joined to the small
aggregated rows, broadcast when their size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.functions import durations, money
from tirelire.operators import sessions
from tirelire.operators.ordering import with_position
from tirelire.sources.schemas import TOTAL

MEASURE_COLUMNS = [
    "amount", "amount_cb", "amount_year_objective", "weight", "time_spent_in_minutes",
    "number_of_tronc_queteur", "number_of_point_quete", "total_number_of_point_quete",
    "number_of_days_quete",
]

VOLUNTEER_STATS_COLUMNS = ["ul_id", "queteur_id", "year", "first_name", "last_name", *MEASURE_COLUMNS]

UNIT_STATS_COLUMNS = ["ul_id", "year", *MEASURE_COLUMNS, "number_of_calendar_days"]


def goals_by_unit_year(yearly_goal: DataFrame) -> DataFrame:
    """One row per (ul_id, year) with its goal and how many goal rows carry it."""
    return yearly_goal.groupBy("ul_id", "year").agg(
        F.count(F.lit(1)).alias("_goal_rows"), F.max("amount").alias("_goal")
    )


def with_year_objective(stats: DataFrame, yearly_goal: DataFrame) -> DataFrame:
    """Adds ``amount_year_objective``: the unit's goal for the row's year, NULL if none.

    A used (ul_id, year) with several goal rows has no single goal, and the job
    fails rather than pick one.
    """
    # Unit-level goals, sized by Spark from their file.
    goals = goals_by_unit_year(yearly_goal)
    joined = stats.join(goals, on=["ul_id", "year"], how="left")
    objective = F.when(
        F.col("_goal_rows") > 1,
        F.raise_error(F.concat(
            F.lit("several yearly goals for unit "), F.col("ul_id").cast("string"),
            F.lit(" and year "), F.col("year").cast("string"),
        )),
    ).otherwise(F.col("_goal")).cast(TOTAL)
    return joined.withColumn("amount_year_objective", objective).drop("_goal_rows", "_goal")


def with_total_points(stats: DataFrame, pq: DataFrame) -> DataFrame:
    """Adds ``total_number_of_point_quete``: all the unit's points, used or not; 0 if none."""
    # Stored, so that Spark sizes one row per unit and not the whole point table.
    counts = written_copy(pq.groupBy("ul_id").agg(F.count(F.lit(1)).alias("_points")), "unit-points")
    return stats.join(counts, on="ul_id", how="left").withColumn(
        "total_number_of_point_quete", F.coalesce(F.col("_points"), F.lit(0)).cast("bigint")
    ).drop("_points")


def restrict_to_units(df: DataFrame, units: DataFrame | None) -> DataFrame:
    """Keeps the rows whose ``ul_id`` is in ``units`` (a frame with an ``ul_id`` column)."""
    if units is None:
        return df
    return df.join(units.select("ul_id").distinct(), on="ul_id", how="left_semi")


def volunteer_stats_per_year(
    tq: DataFrame, q: DataFrame, pq: DataFrame, yearly_goal: DataFrame,
    units: DataFrame | None = None,
) -> DataFrame:
    """Per (session unit, volunteer, year of departure): the nine measures and names.

    Sessions used are live, counted and belong to an active volunteer. The
    number of days is the number of distinct days of the month the volunteer
    departed that year over all of their sessions, whatever their unit, state
    or deletion, so it is computed before any unit restriction.

    The sessions are reduced once, with map-side partial aggregation, to one
    row per (unit, volunteer, year, point) carrying the measures of its used
    sessions and a bit mask of all departure days.
    """
    used = sessions.is_counted()
    # Sessions of no volunteer have no row here, and their common NULL key would meet in one task.
    per_point = tq.filter(F.col("queteur_id").isNotNull()).groupBy(
        "queteur_id", F.year("depart").alias("year"), "ul_id", "point_quete_id"
    ).agg(
        F.sum(F.when(used, money.amount_cents())).alias("_cents"),
        F.sum(F.when(used, money.weight_centigrams())).alias("_centigrams"),
        F.sum(F.when(used, F.col("don_creditcard") * F.lit(100)).cast("bigint")).alias("_card_cents"),
        F.sum(F.when(used, durations.minutes_between("depart", "retour"))).alias("_minutes"),
        F.count_if(used).alias("_used"),
        F.bit_or(durations.day_bit(F.col("depart"))).alias("_days"),
    )
    return stats_of_points(per_point, q, pq, yearly_goal, units)


def stats_of_points(
    per_point: DataFrame, q: DataFrame, pq: DataFrame, yearly_goal: DataFrame,
    units: DataFrame | None = None,
) -> DataFrame:
    """The volunteer statistics from one row per (unit, volunteer, year, point).

    The rows are hash partitioned by volunteer; the per-(unit, volunteer, year)
    totals (where each row is one distinct point), the OR of the day masks per
    (volunteer, year) and the join with the volunteers then need no further
    shuffle.
    """
    groups = (
        per_point.repartition("queteur_id")
        .groupBy("queteur_id", "year", "ul_id")
        .agg(
            money.from_hundredths(F.sum("_cents")).alias("amount"),
            money.from_hundredths(F.sum("_card_cents")).alias("amount_cb"),
            money.from_hundredths(F.sum("_centigrams")).alias("weight"),
            F.sum("_minutes").cast("bigint").alias("time_spent_in_minutes"),
            F.sum("_used").cast("bigint").alias("number_of_tronc_queteur"),
            F.count_if((F.col("_used") > 0) & F.col("point_quete_id").isNotNull()).cast("bigint")
            .alias("number_of_point_quete"),
            F.bit_or("_days").alias("_days"),
        )
    )
    volunteer_year = Window.partitionBy("queteur_id", "year")
    with_days = groups.withColumn(
        "number_of_days_quete",
        F.when(F.col("year").isNull(), F.lit(0).cast("bigint"))
        .otherwise(durations.days_in_mask(F.bit_or("_days").over(volunteer_year))),
    ).filter(F.col("number_of_tronc_queteur") > 0)
    active = q.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("queteur_id"), "first_name", "last_name"
    )
    stats = with_days.join(active, on="queteur_id", how="inner")
    stats = restrict_to_units(stats, units)
    stats = with_total_points(with_year_objective(stats, yearly_goal), pq)
    return stats.select(*VOLUNTEER_STATS_COLUMNS)


def unit_stats_current_year(
    tq: DataFrame, pq: DataFrame, yearly_goal: DataFrame, as_of: dt.datetime,
    units: DataFrame | None = None,
) -> DataFrame:
    """Per session unit, this year's measures over live counted sessions of any volunteer.

    ``number_of_days_quete`` counts the distinct days of the month of one
    volunteer's departures this year (the volunteer of the unit's used session
    with the smallest id), over all of that volunteer's sessions of the year.
    ``number_of_calendar_days`` counts the distinct departure dates of the
    unit's used sessions.
    """
    year = as_of.year
    this_year = tq.filter(sessions.departs_in_year(year))
    # One row per (unit, point, departure date) of the used sessions. Distinct points
    # and dates are then counted by partial sums, never with a unit's rows in one task.
    per_point_day = this_year.filter(sessions.is_counted()).groupBy(
        "ul_id", "point_quete_id", F.to_date("depart").alias("_date")
    ).agg(
        F.sum(money.amount_cents()).alias("_cents"),
        F.sum(money.weight_centigrams()).alias("_centigrams"),
        F.sum((F.col("don_creditcard") * F.lit(100)).cast("bigint")).alias("_card_cents"),
        F.sum(durations.minutes_between("depart", "retour")).alias("_minutes"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("id", "queteur_id"), "id").alias("_first"),
    )
    units_rows = (
        per_point_day.groupBy("ul_id")
        .agg(
            money.from_hundredths(F.sum("_cents")).alias("amount"),
            money.from_hundredths(F.sum("_card_cents")).alias("amount_cb"),
            money.from_hundredths(F.sum("_centigrams")).alias("weight"),
            F.sum("_minutes").cast("bigint").alias("time_spent_in_minutes"),
            F.sum("_n").cast("bigint").alias("number_of_tronc_queteur"),
            F.count_distinct("point_quete_id").cast("bigint").alias("number_of_point_quete"),
            F.count_distinct("_date").cast("bigint").alias("number_of_calendar_days"),
            F.min_by(F.col("_first.queteur_id"), F.col("_first.id")).alias("_day_volunteer"),
        )
        .withColumn("year", F.lit(year).cast("int"))
    )
    units_rows = restrict_to_units(units_rows, units)
    # Day masks of every volunteer of the year (one partially aggregated pass);
    # each unit then looks up the mask of its chosen volunteer.
    day_masks = (
        this_year.filter(F.col("queteur_id").isNotNull())
        .groupBy("queteur_id")
        .agg(F.bit_or(durations.day_bit(F.col("depart"))).alias("_days"))
        .withColumnRenamed("queteur_id", "_day_volunteer")
    )
    stats = units_rows.join(day_masks, on="_day_volunteer", how="left").withColumn(
        "number_of_days_quete", durations.days_in_mask(F.col("_days"))
    )
    stats = with_total_points(with_year_objective(stats, yearly_goal), pq)
    return stats.select(*UNIT_STATS_COLUMNS)


def average_amount_per_year(tq: DataFrame) -> DataFrame:
    """Mean session amount per volunteer and year of departure over live sessions.

    The exact decimal sum of the non-NULL amounts is divided by their number
    and only then turned into a double.
    """
    return (
        tq.filter(sessions.is_live())
        .groupBy("queteur_id", F.year("depart").alias("year"))
        .agg(F.sum(money.amount_cents()).alias("_cents"), F.count(money.amount_cents()).alias("_n"))
        .select(
            "queteur_id", "year",
            F.when(
                F.col("_n") > 0,
                (F.col("_cents").cast("decimal(20,0)") / (F.col("_n") * 100).cast("decimal(20,0)")).cast("double"),
            )
            .alias("average_amount"),
        )
    )


def sessions_per_year(tq: DataFrame) -> DataFrame:
    """Live sessions per volunteer and year of departure, counted or not."""
    return (
        tq.filter(sessions.is_live())
        .groupBy("queteur_id", F.year("depart").alias("year"))
        .agg(F.count(F.lit(1)).alias("number_of_tronc_queteur"))
    )


def _ranking(tq: DataFrame, q: DataFrame, units: DataFrame | None) -> DataFrame:
    totals = restrict_to_units(tq, units).groupBy("ul_id", "queteur_id").agg(money.total_amount().alias("amount"))
    active = q.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("queteur_id"), "first_name", "last_name"
    )
    ranked = totals.join(active, on="queteur_id", how="inner").select(
        "ul_id", "queteur_id", "first_name", "last_name", "amount"
    )
    return with_position(
        ranked, ["ul_id"], [F.col("amount").desc_nulls_last(), F.col("queteur_id").asc()]
    )


def ranking_by_amount(tq: DataFrame, q: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """All-time leaderboard of active volunteers per unit: largest amount first, NULL last.

    ``units`` (``ul_id``) limits it to some units, before anything is summed or sorted.
    """
    return _ranking(tq.filter(sessions.is_live()), q, units)


def ranking_current_year(
    tq: DataFrame, q: DataFrame, as_of: dt.datetime, units: DataFrame | None = None
) -> DataFrame:
    """This year's leaderboard of active volunteers per unit, or of ``units`` only."""
    return _ranking(tq.filter(sessions.is_live() & sessions.departs_in_year(as_of.year)), q, units)


def table_counts(tq: DataFrame, profiles: DataFrame) -> DataFrame:
    """Number of sessions (deleted included) and of app profiles, as one row.

    Both tables are counted in one aggregation over their tagged rows, with no join.
    """
    tagged = tq.select(F.lit(True).alias("_session")).unionByName(
        profiles.select(F.lit(False).alias("_session"))
    )
    return tagged.agg(
        F.count_if(F.col("_session")).cast("bigint").alias("nb_tq"),
        F.count_if(~F.col("_session")).cast("bigint").alias("queteur_collection_size"),
    )
