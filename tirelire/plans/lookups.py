"""Jobs answering the app's read requests, and the profile and unit listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelire.context import as_of, store_folder, written_copy
from tirelire.operators import lookups as J
from tirelire.operators import profiles as Pr
from tirelire.operators import sessions as S
from tirelire.operators import statistics as A
from tirelire.operators.recompute import UNIT_STORE
from tirelire.sources.stores import SnapshotStore
from tirelire.sources.tables import TableFolder


def _identities(t: TableFolder, endpoint: str) -> DataFrame:
    return J.resolve_identities(J.requests_for(t.lookup_requests, endpoint), t.queteurs)


def read_profiles(spark: SparkSession, location: str) -> DataFrame:
    """App profiles with typed ids and a typed snapshot time."""
    return Pr.read_profiles(TableFolder(spark, location).queteurs)


def history_staleness(spark: SparkSession, location: str) -> DataFrame:
    """Which profiles' cached session histories are due for a refresh."""
    return Pr.history_staleness(TableFolder(spark, location).queteurs, as_of(spark))


def resolve_identities(spark: SparkSession, location: str) -> DataFrame:
    """The caller of every request that names one, mapped to unit and volunteer ids."""
    t = TableFolder(spark, location)
    return J.resolve_identities(t.lookup_requests.filter("uid IS NOT NULL"), t.queteurs)


def volunteer_details(spark: SparkSession, location: str) -> DataFrame:
    """For each caller, their volunteer record with their unit's contact details."""
    t = TableFolder(spark, location)
    return J.volunteer_details(_identities(t, "volunteer_details"), t.queteur, t.ul)


def validate_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Shape check of the unit registration tokens of the token lookups."""
    t = TableFolder(spark, location)
    return J.validate_tokens(J.requests_for(t.lookup_requests, "unit_by_token"))


def unit_by_token(spark: SparkSession, location: str) -> DataFrame:
    """The unit each registration token belongs to, with its contact details."""
    t = TableFolder(spark, location)
    return J.units_by_token(J.requests_for(t.lookup_requests, "unit_by_token"), t.ul_settings, t.ul)


def unit_preferences(spark: SparkSession, location: str) -> DataFrame:
    """Each caller's unit display and autonomy preferences, or the defaults."""
    t = TableFolder(spark, location)
    return J.unit_preferences(_identities(t, "unit_prefs"), t.ul_prefs)


def unit_stats_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Each caller's unit row of the current-year statistics.

    They are those that the scheduled rebuild stored; only when there are none
    are they computed here.
    """
    t = TableFolder(spark, location)
    stats = SnapshotStore(spark, f"{store_folder(spark, 'statistics')}/{UNIT_STORE}").read()
    if stats is None:
        stats = written_copy(
            A.unit_stats_current_year(t.tronc_queteur, t.point_quete, t.yearly_goal, as_of(spark)), "unit-stats"
        )
    return J.unit_stats_lookup(_identities(t, "unit_stats"), stats)


def caller_standing(spark: SparkSession, location: str) -> DataFrame:
    """Each caller's own place in their unit's leaderboards, unless the unit hides rankings."""
    t = TableFolder(spark, location)
    callers = written_copy(_identities(t, "unit_stats"), "callers")
    units = callers.select("ul_id").filter("ul_id IS NOT NULL").distinct()
    return J.caller_standing(
        callers, t.ul_prefs,
        A.ranking_current_year(t.tronc_queteur, t.queteur, as_of(spark), units),
        A.ranking_by_amount(t.tronc_queteur, t.queteur, units),
    )


def session_history(spark: SparkSession, location: str) -> DataFrame:
    """Each caller's counted sessions of this year, newest first."""
    t = TableFolder(spark, location)
    return J.session_history(_identities(t, "session_history"), t.tronc_queteur, t.queteur,
                             t.point_quete, as_of(spark))


def prepared_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Each caller's planned sessions not yet both departed and returned."""
    t = TableFolder(spark, location)
    return J.prepared_sessions(_identities(t, "prepared_sessions"), t.tronc_queteur, t.queteur, t.point_quete)


def open_sessions(spark: SparkSession, location: str) -> DataFrame:
    """All boxes still out or waiting to leave, for the units' operators."""
    return S.open_sessions(TableFolder(spark, location).tronc_queteur)


def enabled_units(spark: SparkSession, location: str) -> DataFrame:
    """Units whose statistics the scheduled job rebuilds, oldest start first."""
    return J.enabled_units(TableFolder(spark, location).ul)


def syncable_volunteers(spark: SparkSession, location: str) -> DataFrame:
    """Volunteers eligible to have their id copied into their app profile."""
    return J.syncable_volunteers(TableFolder(spark, location).queteur)
