"""The lasting tables that jobs share, each in its own folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tirelire.context import store_folder
from tirelire.operators import recompute as R
from tirelire.sources.schemas import QUETEURS, TRONC_QUETEUR, VOLUNTEER_STATS
from tirelire.sources.stores import SnapshotStore, UnitStore


def profile_store(spark: SparkSession) -> SnapshotStore:
    """The app profiles as the jobs leave them."""
    return SnapshotStore(spark, store_folder(spark, "profiles"), QUETEURS)


def session_store(spark: SparkSession) -> SnapshotStore:
    """The sessions as the jobs leave them."""
    return SnapshotStore(spark, store_folder(spark, "sessions"), TRONC_QUETEUR)


def statistics_stores(spark: SparkSession) -> dict[str, SnapshotStore]:
    """The stored statistics: volunteer rows in one folder per unit, and one row per unit."""
    root = store_folder(spark, "statistics")
    return {
        R.VOLUNTEER_KIND: UnitStore(spark, f"{root}/{R.VOLUNTEER_STORE}", VOLUNTEER_STATS),
        R.UNIT_KIND: SnapshotStore(spark, f"{root}/{R.UNIT_STORE}"),
    }
