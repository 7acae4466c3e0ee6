"""Campaign reports for the units' operators and the bank deposits.

All are aggregations with partial (map-side) aggregation over the sessions,
followed where needed by joins on the small aggregated results. Windows only
run over already aggregated rows whose groups are naturally small (the days
of one unit's year, the years of one unit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelire.functions import durations, money
from tirelire.operators import sessions
from tirelire.operators.statistics import goals_by_unit_year
from tirelire.sources.schemas import DENOMINATION_COLUMNS, TOTAL


def _dated_counted(tq: DataFrame) -> DataFrame:
    return tq.filter(sessions.is_counted() & F.col("depart").isNotNull())


def daily_unit_totals(tq: DataFrame) -> DataFrame:
    """Per unit and departure date: sessions, distinct volunteers, amount, weight and minutes."""
    return _dated_counted(tq).groupBy("ul_id", F.to_date("depart").alias("depart_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("queteur_id").alias("volunteers"),
        money.total_amount().alias("amount"),
        money.total_weight().alias("weight"),
        F.sum(durations.minutes_between("depart", "retour")).cast("bigint").alias("time_spent_in_minutes"),
    )


def point_usage_stats(pq: DataFrame, tq: DataFrame) -> DataFrame:
    """Per collection point, used or not: counted sessions, volunteers, amount, last departure."""
    usage = tq.filter(sessions.is_counted()).groupBy(F.col("point_quete_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.count_distinct("queteur_id").alias("_volunteers"),
        money.total_amount().alias("amount"),
        F.max("depart").alias("last_depart"),
    )
    return pq.select("id", "ul_id", "name").join(usage, on="id", how="left").select(
        "id", "ul_id", "name",
        F.coalesce(F.col("_sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("_volunteers"), F.lit(0)).cast("bigint").alias("volunteers"),
        "amount", "last_depart",
    )


def session_state_counts(tq: DataFrame) -> DataFrame:
    """Per unit, live sessions that are prepared, departed, returned or counted."""
    return tq.filter(sessions.is_live()).groupBy(
        "ul_id", sessions.session_state().alias("state")
    ).agg(F.count(F.lit(1)).alias("sessions"))


def denomination_totals(tq: DataFrame) -> DataFrame:
    """Per unit and year, coins and notes of each kind plus cheque and card gifts."""
    return tq.filter(sessions.is_counted()).groupBy("ul_id", F.year("depart").alias("year")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(F.col(c).cast("bigint")).alias(c) for c in DENOMINATION_COLUMNS],
        money.total_money("don_cheque").alias("don_cheque"),
        money.total_money("don_creditcard").alias("don_creditcard"),
    )


def _unit_year_amounts(tq: DataFrame) -> DataFrame:
    return _dated_counted(tq).groupBy("ul_id", F.year("depart").alias("year")).agg(
        money.total_amount().alias("amount")
    )


def unit_year_over_year(tq: DataFrame) -> DataFrame:
    """Per unit and year, the amount beside the previous year's and the change.

    The previous year is exactly ``year - 1``: a gap year gives no previous
    amount, it does not reach further back.
    """
    amounts = _unit_year_amounts(tq.filter(F.col("ul_id").isNotNull()))
    previous = amounts.select(
        "ul_id", (F.col("year") + 1).alias("year"), F.col("amount").alias("previous_amount")
    )
    return amounts.join(previous, on=["ul_id", "year"], how="left").select(
        "ul_id", "year", "amount", "previous_amount",
        (F.col("amount") - F.col("previous_amount")).cast(TOTAL).alias("amount_change"),
    )


def unit_goal_progress(tq: DataFrame, yearly_goal: DataFrame) -> DataFrame:
    """Per unit and year, the amount collected as a share of the yearly goal.

    A key with several goal rows has no single goal and fails the job.
    """
    amounts = _unit_year_amounts(tq)
    goals = goals_by_unit_year(yearly_goal)
    joined = amounts.join(goals, on=["ul_id", "year"], how="left")
    goal = F.when(
        F.col("_goal_rows") > 1,
        F.raise_error(F.concat(F.lit("several yearly goals for unit "), F.col("ul_id").cast("string"),
                               F.lit(" and year "), F.col("year").cast("string"))),
    ).otherwise(F.col("_goal")).cast(TOTAL)
    return joined.withColumn("amount_year_objective", goal).select(
        "ul_id", "year", "amount", "amount_year_objective",
        # The exact decimal quotient, turned into a double once.
        F.when(F.col("amount_year_objective") != 0,
               (F.col("amount") / F.col("amount_year_objective")).cast("double"))
        .alias("progress"),
    )


def volunteer_lifetime_totals(q: DataFrame, tq: DataFrame) -> DataFrame:
    """Per volunteer, active or not: all-time counted sessions, amount, first and last
    departure and the number of years with a departure."""
    totals = tq.filter(sessions.is_counted()).groupBy(F.col("queteur_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_sessions"),
        money.total_amount().alias("amount"),
        F.min("depart").alias("first_depart"),
        F.max("depart").alias("last_depart"),
        F.count_distinct(F.year("depart")).alias("_years"),
    )
    return q.select("id", "ul_id").join(totals, on="id", how="left").select(
        F.col("id").alias("queteur_id"), "ul_id",
        F.coalesce(F.col("_sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        "amount", "first_depart", "last_depart",
        F.coalesce(F.col("_years"), F.lit(0)).cast("bigint").alias("years_active"),
    )


def cumulative_daily_amounts(tq: DataFrame) -> DataFrame:
    """Per unit and departure date, the day's amount and the running total of its year."""
    days = (
        _dated_counted(tq).filter(F.col("ul_id").isNotNull())
        .groupBy("ul_id", F.to_date("depart").alias("depart_date"))
        .agg(money.total_amount().alias("day_amount"))
    )
    # A group is one unit's days of one year: at most 366 rows.
    so_far = (
        Window.partitionBy("ul_id", F.year("depart_date"))
        .orderBy("depart_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        "ul_id", "depart_date", "day_amount",
        F.sum("day_amount").over(so_far).cast(TOTAL).alias("running_amount"),
    )


def new_and_returning_volunteers(tq: DataFrame) -> DataFrame:
    """Per unit and year: active volunteers, first-timers, and those back from the year before."""
    used = _dated_counted(tq).filter(F.col("ul_id").isNotNull() & F.col("queteur_id").isNotNull())
    active = used.select("ul_id", "queteur_id", F.year("depart").alias("year")).distinct()
    first_year = used.groupBy("queteur_id").agg(F.min(F.year("depart")).alias("_first"))
    last_year = active.select(
        "ul_id", "queteur_id", (F.col("year") + 1).alias("year"), F.lit(True).alias("_back")
    )
    flagged = active.join(first_year, on="queteur_id", how="inner").join(
        last_year, on=["ul_id", "queteur_id", "year"], how="left"
    )
    return flagged.groupBy("ul_id", "year").agg(
        F.count(F.lit(1)).alias("volunteers"),
        F.count_if(F.col("_first") == F.col("year")).cast("bigint").alias("new_volunteers"),
        F.count_if(F.coalesce(F.col("_back"), F.lit(False))).cast("bigint").alias("returning_volunteers"),
    )


def departures_by_hour(tq: DataFrame) -> DataFrame:
    """Per unit and wall-clock hour of departure, the number of live departures."""
    return tq.filter(sessions.is_live() & F.col("depart").isNotNull()).groupBy(
        "ul_id", F.hour("depart").alias("hour")
    ).agg(F.count(F.lit(1)).alias("departures"))


# Size of the distinct-count sketch, as log2 of its number of buckets. A small
# group is kept as a list of hashed values, so its count is exact up to hash
# collisions of about one in 2^26; a large one has a relative standard error of
# about 0.4%, so a 5% error is more than ten standard errors away.
DISTINCT_SKETCH_LG_BUCKETS = 16

# Rank accuracy of the quantile sketch: rank error about 1 / 10,000 of a group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_volunteers(tq: DataFrame) -> DataFrame:
    """Estimated distinct volunteers per unit and year, from a mergeable HLL sketch.

    Sketches are built per task and merged in the shuffle, so no distinct
    (unit, year, volunteer) rows are ever moved.
    """
    sketch = F.hll_sketch_agg(F.col("queteur_id"), DISTINCT_SKETCH_LG_BUCKETS)
    return tq.filter(sessions.is_counted()).groupBy("ul_id", F.year("depart").alias("year")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("estimated_volunteers")
    )


def approx_session_amount_quantiles(tq: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of session amounts per unit and year."""
    # Quantiles of the exact amounts in cents, turned into euros once per group.
    amounts = _dated_counted(tq).select("ul_id", "depart", money.amount_cents().alias("cents")).filter(
        F.col("cents").isNotNull()
    )
    q = F.percentile_approx("cents", [0.5, 0.9], QUANTILE_ACCURACY)
    return amounts.groupBy("ul_id", F.year("depart").alias("year")).agg(q.alias("_q")).select(
        "ul_id", "year",
        (F.col("_q")[0] / F.lit(100.0)).alias("p50"),
        (F.col("_q")[1] / F.lit(100.0)).alias("p90"),
    )
