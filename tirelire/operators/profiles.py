"""App profiles: typed ids, snapshot age and freshness of the cached history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelire.functions.durations import seconds_between, wall_clock
from tirelire.functions.text import iso_utc_to_wall_clock, loose_id

# A cached history is served without a refresh while it is at most this many
# seconds old: 300 when it holds sessions, 60 when it is empty.
FRESH_SECONDS_NON_EMPTY = 300
FRESH_SECONDS_EMPTY = 60


def history_size() -> Column:
    """Number of entries in the cached history; NULL when there is no array."""
    return F.when(F.col("historiqueTQ").isNotNull(), F.size("historiqueTQ")).cast("int")


def read_profiles(queteurs: DataFrame) -> DataFrame:
    """Profiles with ids parsed from text and the snapshot time as a wall-clock value."""
    return queteurs.select(
        "uid",
        loose_id(F.col("ul_id")).alias("ul_id"),
        loose_id(F.col("queteur_id")).alias("queteur_id"),
        "secteur", "registration_approved", "reject_reason", "queteur_registration_token",
        "approval_seq",
        history_size().alias("history_size"),
        iso_utc_to_wall_clock(F.col("historiqueTQLastUpdate")).alias("history_updated"),
    )


def identity_columns(queteurs: DataFrame) -> DataFrame:
    """``uid`` with its parsed ``ul_id`` and ``queteur_id``: who a caller is."""
    return queteurs.select(
        "uid",
        loose_id(F.col("ul_id")).alias("ul_id"),
        loose_id(F.col("queteur_id")).alias("queteur_id"),
    )


def history_freshness(updated: Column, size: Column, as_of: dt.datetime) -> tuple[Column, Column]:
    """(age in whole seconds, fresh) of a cached history.

    Fresh needs both a time and an array, and an age of at most 300 seconds,
    or 60 for an empty array; a time in the future is fresh. Never NULL.
    """
    age = seconds_between(updated, wall_clock(as_of))
    limit = F.when(size > 0, F.lit(FRESH_SECONDS_NON_EMPTY)).otherwise(F.lit(FRESH_SECONDS_EMPTY))
    fresh = F.coalesce(updated.isNotNull() & size.isNotNull() & (age <= limit), F.lit(False))
    return age, fresh


def history_staleness(queteurs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Which profiles' cached session histories are stale and due for a refresh."""
    typed = read_profiles(queteurs)
    age, fresh = history_freshness(F.col("history_updated"), F.col("history_size"), as_of)
    return typed.select("uid", "history_updated", age.alias("age_seconds"), "history_size",
                        fresh.alias("fresh"))
