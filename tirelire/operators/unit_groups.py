"""Totals of a unit together with all units below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.functions import money
from tirelire.operators import sessions


def unit_groups(ul: DataFrame) -> DataFrame:
    """``(group_id, ul_id)``: every unit with itself and each unit below it, once.

    Each round joins the paths known so far end to end, which doubles their
    length, until no new pair appears; cycles of parents end the same way.
    """
    ids = ul.select(F.col("id").alias("group_id")).distinct()
    links = ul.select(F.col("id_structure_rattachement").alias("group_id"), F.col("id").alias("ul_id"))
    own = ids.withColumn("ul_id", F.col("group_id"))
    pairs = written_copy(links.join(ids, "group_id", "left_semi").unionByName(own).distinct(), "unit-groups")
    known = pairs.count()
    while True:
        below = pairs.select(F.col("group_id").alias("middle"), F.col("ul_id").alias("below"))
        longer = pairs.join(below, F.col("ul_id") == F.col("middle")).select("group_id", F.col("below").alias("ul_id"))
        pairs = written_copy(longer.distinct(), "unit-groups")
        found = pairs.count()
        if found == known:
            return pairs
        known = found


def parent_unit_totals(ul: DataFrame, tq: DataFrame) -> DataFrame:
    """Per unit and year of departure, what the unit and all units below it collected.

    A volunteer of several units of the group counts once. Sessions are reduced
    to one row per unit, year and volunteer before they meet the groups.
    """
    groups = unit_groups(ul)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("units"))
    reduced = (
        tq.filter(sessions.is_counted() & F.col("depart").isNotNull())
        .groupBy("ul_id", F.year("depart").alias("year"), "queteur_id")
        .agg(F.count("*").alias("n"), F.sum(money.amount_cents()).alias("cents"))
    )
    totals = reduced.join(groups, "ul_id").groupBy("group_id", "year").agg(
        F.sum("n").alias("sessions"),
        F.count_distinct("queteur_id").alias("volunteers"),
        money.from_hundredths(F.sum("cents")).alias("amount"),
    )
    return totals.join(sizes, "group_id").select(
        F.col("group_id").alias("ul_id"), "year", "units", "sessions", "volunteers", "amount"
    )
