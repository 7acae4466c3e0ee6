"""What sessions do while their box is out: boxes out together, clashes, money per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.functions import durations, money
from tirelire.functions.durations import HOUR_MICROS, micros_of_day
from tirelire.operators import sessions


def _returned_later() -> Column:
    return F.col("retour") > F.col("depart")


def peak_boxes_out(tq: DataFrame) -> DataFrame:
    """Per unit and year of departure, the most boxes out at one moment and the first such moment.

    A box is out from its departure until just before its return, counted or not.
    Departures and returns are summed per moment, then added up within each
    clock hour and over the hours, so no task sorts all sessions of a unit.
    """
    out = tq.filter(sessions.is_live() & _returned_later()).select(
        "ul_id", F.year("depart").alias("year"),
        F.explode(F.array(
            F.struct(F.col("depart").alias("at"), F.lit(1).alias("step")),
            F.struct(F.col("retour").alias("at"), F.lit(-1).alias("step")),
        )).alias("e"),
    )
    group = ["ul_id", "year"]
    hour = [F.to_date("at").alias("day"), F.hour("at").alias("hour")]
    moments = out.groupBy(*group, "e.at").agg(F.sum("e.step").alias("step")).select("*", *hour)
    within = Window.partitionBy(*group, "day", "hour").orderBy("at")
    hours = (
        moments.withColumn("boxes", F.sum("step").over(within))
        .groupBy(*group, "day", "hour")
        .agg(F.sum("step").alias("step"), F.min(F.struct((-F.col("boxes")).alias("less"), "at")).alias("top"))
    )
    # At most one row per clock hour of the unit's year.
    earlier = Window.partitionBy(*group).orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = hours.withColumn("before", F.coalesce(F.sum("step").over(earlier), F.lit(0)))
    top = F.min(F.struct((F.col("top.less") - F.col("before")).alias("less"), F.col("top.at").alias("at")))
    return peaks.groupBy(*group).agg(top.alias("top")).select(
        *group, (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at")
    )


# Slots in which overlaps are looked for: 6 hours, and each next length 8 times the one before.
SLOT_SECONDS, SLOT_GROWTH = 6 * 3600, 8


def overlapping_outings(tq: DataFrame) -> DataFrame:
    """Pairs of live sessions in which one volunteer, or one box of a unit, was out twice at once.

    ``(kind, first_id, second_id, overlap_from, overlap_until)``, each pair once
    per kind. A session touches at most two slots of the shortest length that is
    not below its own, so a box that was out for months costs no more than one
    that was out for an hour. Of two sessions, the one that leaves later leaves
    in a slot that the other touches; only such pairs are compared.
    """
    seconds = [durations.seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c)) for c in ("depart", "retour")]
    out = tq.filter(sessions.is_live() & _returned_later()).select(
        "id", "depart", "retour", seconds[0].alias("left"), seconds[1].alias("back"),
        F.explode(F.array(
            F.struct(F.lit("volunteer").alias("kind"), F.col("queteur_id").alias("owner"), F.lit(0).cast("bigint").alias("number")),
            F.struct(F.lit("box").alias("kind"), F.col("ul_id").alias("owner"), F.col("tronc_id").alias("number")),
        )).alias("k"),
    ).select("id", "depart", "retour", "left", "back", "k.*").filter("owner IS NOT NULL AND number IS NOT NULL")
    length = F.greatest(F.col("back") - F.col("left") + 1, F.lit(SLOT_SECONDS)) / SLOT_SECONDS
    sized = written_copy(
        out.withColumn("slot_size", F.ceil(F.round(F.log(float(SLOT_GROWTH), length), 9)).cast("int")), "outings"
    )
    # A handful of lengths, as each is 8 times the one before.
    sizes = [row[0] for row in sized.select("slot_size").distinct().collect()]

    def slot(second: str, size: Column) -> Column:
        return F.floor(F.col(second) / (F.pow(F.lit(SLOT_GROWTH), size) * SLOT_SECONDS)).cast("bigint")

    own = F.col("slot_size")
    earlier = sized.withColumn("slot", F.explode(F.sequence(slot("left", own), slot("back", own))))
    later = sized.select(
        "kind", "owner", "number", F.col("id").alias("other_id"), F.col("depart").alias("other_depart"),
        F.col("retour").alias("other_retour"), "left", F.explode(F.lit(sizes).cast("array<int>")).alias("slot_size"),
    ).withColumn("slot", slot("left", own)).drop("left")
    pairs = earlier.join(later, ["kind", "owner", "number", "slot_size", "slot"]).filter(
        (F.col("other_depart") < F.col("retour"))
        & ((F.col("other_depart") > F.col("depart")) | ((F.col("other_depart") == F.col("depart")) & (F.col("other_id") > F.col("id"))))
    )
    return pairs.select(
        "kind", F.least("id", "other_id").alias("first_id"), F.greatest("id", "other_id").alias("second_id"),
        F.col("other_depart").alias("overlap_from"), F.least("retour", "other_retour").alias("overlap_until"),
    )


def point_hour_yield(tq: DataFrame, pq: DataFrame) -> DataFrame:
    """Per collection point and hour of the day: hours spent, amount, and amount per hour.

    The amount of a counted session is spread evenly over its time out. A
    session gives at most 24 rows, however long it lasts.
    """
    used = tq.filter(sessions.is_counted() & _returned_later()).select(
        "point_quete_id", money.amount_cents().alias("cents"),
        F.hour("depart").alias("first_hour"),
        micros_of_day(F.col("depart")).alias("start"),
        (F.date_diff("retour", "depart") * F.lit(24 * HOUR_MICROS) + micros_of_day(F.col("retour"))).alias("end"),
    ).filter("cents IS NOT NULL AND point_quete_id IS NOT NULL")
    clock_hours = F.floor(F.col("end") / HOUR_MICROS).cast("int") - F.col("first_hour")
    touched = F.sequence(F.col("first_hour"), F.col("first_hour") + F.least(clock_hours, F.lit(23)))
    parts = used.withColumn("hour", F.explode(F.transform(touched, lambda h: h % 24)))

    def spent_until(moment: str) -> Column:
        """Time in the hour of day from midnight of the departure day to ``moment``."""
        of_day = F.col(moment) % (24 * HOUR_MICROS) - F.col("hour") * F.lit(HOUR_MICROS)
        days = F.floor(F.col(moment) / (24 * HOUR_MICROS))
        return days * HOUR_MICROS + F.greatest(F.lit(0), F.least(F.lit(HOUR_MICROS), of_day))

    spent = parts.withColumn("spent", spent_until("end") - spent_until("start")).filter("spent > 0")
    totals = spent.groupBy("point_quete_id", "hour").agg(
        (F.sum("spent") / HOUR_MICROS).alias("hours_spent"),
        (F.sum(F.col("cents") * (F.col("spent") / (F.col("end") - F.col("start")))) / 100).alias("amount"),
    )
    known = totals.join(pq.select(F.col("id").alias("point_quete_id")), "point_quete_id", "left_semi")
    return known.withColumn("amount_per_hour", F.col("amount") / F.col("hours_spent"))
