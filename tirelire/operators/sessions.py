"""Per-session measures and the session filters the jobs share.

The jobs filter sessions differently (live, counted, this year, active
volunteer...), so each job composes these small predicates itself rather than
sharing one "valid sessions" view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelire.functions import durations, money


def is_live() -> Column:
    """Not deleted. Deletion is only a flag; a NULL flag is not a live session."""
    return F.col("deleted") == F.lit(False)


def is_counted() -> Column:
    """Live and counted: the money has been counted."""
    return is_live() & F.col("comptage").isNotNull()


def departs_in_year(year: int) -> Column:
    """The departure falls in ``year`` (wall-clock); a NULL departure is in no year."""
    return F.year("depart") == F.lit(year)


def is_open() -> Column:
    """Live, planned, and not yet both departed and returned."""
    return (
        is_live()
        & F.col("depart_theorique").isNotNull()
        & (F.col("depart").isNull() | F.col("retour").isNull())
    )


def with_measures(tq: DataFrame) -> DataFrame:
    """Adds ``amount``, ``weight``, ``time_spent_in_minutes`` and ``time_spent_in_hours``."""
    return tq.select(
        "*",
        money.amount().alias("amount"),
        money.weight().alias("weight"),
        durations.minutes_between("depart", "retour").alias("time_spent_in_minutes"),
        durations.hours_between("depart", "retour").alias("time_spent_in_hours"),
    )


def session_measures(tq: DataFrame) -> DataFrame:
    """Money, weight and time spent of every session, deleted and open ones included."""
    return with_measures(tq).select(
        "id", "amount", "weight", "time_spent_in_minutes", "time_spent_in_hours"
    )


def open_sessions(tq: DataFrame) -> DataFrame:
    """Boxes still out or waiting to leave, with their state, for the unit's operators."""
    return tq.filter(is_open()).select(
        "id", "ul_id", "queteur_id", "point_quete_id", "tronc_id", "depart_theorique", "depart",
        F.when(F.col("depart").isNull(), F.lit("prepared")).otherwise(F.lit("departed")).alias("state"),
    )


def session_state() -> Column:
    """The furthest state a session reached: counted, returned, departed or prepared."""
    return (
        F.when(F.col("comptage").isNotNull(), F.lit("counted"))
        .when(F.col("retour").isNotNull(), F.lit("returned"))
        .when(F.col("depart").isNotNull(), F.lit("departed"))
        .otherwise(F.lit("prepared"))
    )
