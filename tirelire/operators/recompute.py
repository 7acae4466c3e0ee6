"""The scheduled job: rebuild the stored statistics of every enabled unit.

One plan per kind of statistics replaces the per-unit tasks of a scheduler:
the statistics are computed for all enabled units at once, then every stored
row of those units is replaced (even by nothing, when a unit has no sessions
left) and other units keep theirs. Each store gets a new version, so a failure
leaves the previous one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.operators import statistics as A
from tirelire.sources.stores import SnapshotStore

VOLUNTEER_KIND = "queteurStats"
UNIT_KIND = "ULStats"
KINDS = (VOLUNTEER_KIND, UNIT_KIND)

# Names of the stored tables.
VOLUNTEER_STORE = "ul_queteur_stats_per_year"
UNIT_STORE = "ul_stats_current_year"


def enabled_unit_ids(ul: DataFrame) -> DataFrame:
    """Ids of the units with a start date; a date in the future counts."""
    return ul.filter(F.col("date_demarrage_rcq").isNotNull()).select(F.col("id").alias("ul_id"))


def recompute_statistics(
    tq: DataFrame, q: DataFrame, pq: DataFrame, yearly_goal: DataFrame, ul: DataFrame,
    stores: dict[str, SnapshotStore], as_of: dt.datetime, kinds: tuple[str, ...] = KINDS,
) -> dict[str, int]:
    """Rebuilds each requested kind in its store; returns the published versions.

    An unknown kind, or no enabled unit, is an error raised before anything is
    written. The volunteer-year days are counted over all units before the
    rows are restricted to the enabled ones.
    """
    unknown = [k for k in kinds if k not in KINDS]
    if unknown:
        raise ValueError(f"unknown statistics kind: {', '.join(unknown)}")
    units = enabled_unit_ids(ul)
    if units.limit(1).count() == 0:
        raise ValueError("no enabled unit")
    fresh = {
        VOLUNTEER_KIND: lambda: A.volunteer_stats_per_year(tq, q, pq, yearly_goal, units=units),
        UNIT_KIND: lambda: A.unit_stats_current_year(tq, pq, yearly_goal, as_of, units=units),
    }
    versions = {}
    for kind in kinds:
        versions[kind] = stores[kind].replace_units(fresh[kind](), units)
    return versions
