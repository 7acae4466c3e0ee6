"""Jobs that change tables: approvals, registrations, departures and returns,
id resync, history refresh and the scheduled statistics rebuild.

Each job stores its new tables and returns what was stored, read back. The tables
have fixed names below the folder that ``spark.tirelire.stores`` names. Every job
continues from the newest stored version there, whichever job made it, so they may
run in any order; rows that are new in the table folder join. Without that setting
every run starts from the table folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.context import as_of, new_folder, store_folder, written_copy
from tirelire.operators import changes as M
from tirelire.operators import recompute as R
from tirelire.operators import statistics as A
from tirelire.operators import totals as S
from tirelire.operators.differences import changed_fields
from tirelire.operators.profiles import read_profiles
from tirelire.plans.stores import profile_store, session_store, statistics_stores
from tirelire.sources.messages import decode_approvals, decoded_once
from tirelire.sources.stores import SnapshotStore, append_new_rows, export_documents
from tirelire.sources.tables import TableFolder


def decode_approval_messages(spark: SparkSession, location: str) -> DataFrame:
    """Raw approval messages turned into typed decisions, bad ones flagged."""
    return decode_approvals(TableFolder(spark, location).approval_messages)


def approval_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """One outcome per approval message."""
    t = TableFolder(spark, location)
    return M.approval_outcomes(decode_approvals(t.approval_messages), t.queteurs)


def apply_registration_approvals(spark: SparkSession, location: str) -> DataFrame:
    """Profiles after the approval decisions; the table and the outcomes are stored."""
    t = TableFolder(spark, location)
    decisions = decoded_once(t.approval_messages)

    def approved(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
        matches = written_copy(M.token_matches(profiles, decisions), "token-matches")
        return M.apply_approvals(profiles, decisions, matches), M.approval_outcomes(decisions, profiles, matches)

    store = profile_store(spark)
    outcomes = store.update(approved, t.queteurs, "uid")
    append_new_rows(outcomes, store_folder(spark, "approval-outcomes"), "seq")
    return M.approved_profile_view(store.read())


def register_volunteers(spark: SparkSession, location: str) -> DataFrame:
    """Registration requests stored with new tokens, returned as stored."""
    rows = M.registration_rows(TableFolder(spark, location).registration_requests, as_of(spark))
    return M.store_registrations(rows, store_folder(spark, "registrations"), uuid.uuid4().hex)


def apply_departures_and_returns(spark: SparkSession, location: str) -> DataFrame:
    """Sessions after the app's departure and return commands; table and outcomes stored."""
    t = TableFolder(spark, location)
    callers = profile_store(spark).current(t.queteurs, "uid")
    store = session_store(spark)
    outcomes = store.update(
        lambda tq: M.apply_departures_and_returns(tq, t.tronc_updates, callers), t.tronc_queteur, "id"
    )
    append_new_rows(outcomes, store_folder(spark, "command-outcomes"), "seq")
    return store.read()


def departure_return_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """One outcome per departure or return command."""
    t = TableFolder(spark, location)
    return M.apply_departures_and_returns(t.tronc_queteur, t.tronc_updates, t.queteurs)[1]


def resync_volunteer_ids(spark: SparkSession, location: str) -> DataFrame:
    """Profiles after copying eligible volunteers' ids; table and no-profile report stored."""
    t = TableFolder(spark, location)
    store = profile_store(spark)
    missing = store.update(lambda profiles: M.resync_volunteer_ids(profiles, t.queteur), t.queteurs, "uid")
    append_new_rows(missing, store_folder(spark, "resync-no-profile"), "id")
    return read_profiles(store.read()).select("uid", "ul_id", "queteur_id")


def refresh_history_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Profiles after rebuilding the stale cached histories; the table is stored."""
    t = TableFolder(spark, location)
    sessions = session_store(spark).current(t.tronc_queteur, "id")
    store = profile_store(spark)
    store.update(
        lambda profiles: (M.refresh_history_snapshots(profiles, sessions, t.queteur, t.point_quete, as_of(spark)), None),
        t.queteurs, "uid",
    )
    return read_profiles(store.read()).select("uid", "history_size", "history_updated")


def recompute_unit_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Scheduled rebuild of both statistics stores for the enabled units.

    Other units keep the rows they had in the stores. Returns the volunteer-year store after the run.
    """
    t = TableFolder(spark, location)
    stores = statistics_stores(spark)
    sessions = session_store(spark).current(t.tronc_queteur, "id")
    R.recompute_statistics(sessions, t.queteur, t.point_quete, t.yearly_goal, t.ul, stores, as_of(spark))
    return stores[R.VOLUNTEER_KIND].read()


def _stored_totals(totals: SnapshotStore, sessions: SnapshotStore, source: DataFrame) -> DataFrame:
    """The totals of the current sessions: stored ones with the new sessions of ``source``, else all made anew.

    Stored totals carry the number of the session version that they belong to.
    """
    found = sessions.latest()
    version = None if found is None else totals.tagged(f"sessions {found[0]}")
    if version is None:
        return S.session_totals(sessions.current(source, "id"))
    known = sessions.read(found[0]).select("id")
    return S.with_change(totals.read(version), S.session_totals(source.join(known, "id", "left_anti")))


def update_stored_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Nightly run: departures and returns first, then the enabled units' statistics.

    Empty statistics stores are first filled for every unit from the sessions as
    they are. Then the commands change the sessions, which are stored, and the
    statistics of the enabled units are rebuilt from them; other units keep their
    stored rows. Totals of all sessions are stored beside them, so a later run
    adds up what the commands changed and reads no other session for the
    volunteers' statistics. A failed run leaves every store as it was last
    published, and a repeated one changes nothing. Returns the volunteer-year store.
    """
    t = TableFolder(spark, location)
    stores, sessions = statistics_stores(spark), session_store(spark)
    volunteers, units = stores[R.VOLUNTEER_KIND], stores[R.UNIT_KIND]
    kept = SnapshotStore(spark, store_folder(spark, "session-totals"))
    totals = written_copy(_stored_totals(kept, sessions, t.tronc_queteur), "session-totals")
    if volunteers.latest() is None:
        volunteers.publish(S.stats_of_totals(totals, t.queteur, t.point_quete, t.yearly_goal))
    if units.latest() is None:
        current = sessions.current(t.tronc_queteur, "id")
        units.publish(A.unit_stats_current_year(current, t.point_quete, t.yearly_goal, as_of(spark)))

    callers = profile_store(spark).current(t.queteurs, "uid")

    def commanded(tq: DataFrame) -> tuple[DataFrame, tuple[DataFrame, DataFrame]]:
        resolved = written_copy(M.resolve_commands(t.tronc_updates, callers, tq), "resolved-commands")
        updated, outcomes = M.sessions_and_outcomes(tq, resolved)
        return updated, (outcomes, S.totals_change(*M.changed_sessions(tq, resolved)))

    outcomes, change = sessions.update(commanded, t.tronc_queteur, "id")
    append_new_rows(outcomes, store_folder(spark, "command-outcomes"), "seq")
    version = sessions.latest()[0]
    kept.publish(S.with_change(totals, change), tag=f"sessions {version}")

    enabled = R.enabled_unit_ids(t.ul)
    volunteers.replace_units(S.stats_of_totals(kept.read(), t.queteur, t.point_quete, t.yearly_goal, enabled), enabled)
    R.recompute_statistics(
        sessions.read(), t.queteur, t.point_quete, t.yearly_goal, t.ul, stores, as_of(spark), kinds=(R.UNIT_KIND,)
    )
    return volunteers.read()


def statistics_changes(spark: SparkSession, location: str) -> DataFrame:
    """What the app's departure and return commands change in the volunteer statistics, figure by figure.

    Two versions of the statistics are stored and compared: over the sessions as
    they are, and with the groups that the commands touch made anew.
    """
    t = TableFolder(spark, location)
    tq = session_store(spark).current(t.tronc_queteur, "id")
    callers = profile_store(spark).current(t.queteurs, "uid")
    resolved = written_copy(M.resolve_commands(t.tronc_updates, callers, tq), "resolved-commands")
    totals = written_copy(S.session_totals(tq), "session-totals")
    change = written_copy(S.totals_change(*M.changed_sessions(tq, resolved)), "totals-change")
    store = SnapshotStore(spark, store_folder(spark, "compared-statistics"))
    old = store.publish(S.stats_of_totals(totals, t.queteur, t.point_quete, t.yearly_goal))
    new = store.publish(S.refreshed_stats(
        store.read(old), S.with_change(totals, change), change, t.queteur, t.point_quete, t.yearly_goal
    ))
    return changed_fields(
        store.read(old), store.read(new), ["ul_id", "queteur_id", "year"], A.MEASURE_COLUMNS, "decimal(18,2)"
    )


def export_volunteer_stats_documents(spark: SparkSession, location: str) -> DataFrame:
    """Volunteer-year statistics written as JSON documents, returned as read back."""
    t = TableFolder(spark, location)
    stats = A.volunteer_stats_per_year(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal)
    path = new_folder(spark, "volunteer-stats-documents")
    export_documents(stats, path)
    docs = spark.read.text(path).select(F.col("value").alias("document"))
    keys = F.from_json("document", "ul_id BIGINT, queteur_id BIGINT, year INT")
    return docs.select(keys.alias("k"), "document").select("k.ul_id", "k.queteur_id", "k.year", "document")
