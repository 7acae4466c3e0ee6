"""Change jobs: DuckDB statements, reruns that change nothing, and store behaviour."""

from __future__ import annotations

import json
import re
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tirelire.context import DEFAULT_AS_OF, new_folder
from tirelire.operators import changes as M
from tirelire.operators import recompute as R
from tirelire.operators import statistics as A
from tirelire.plans import changes as P
from tirelire.sources.messages import decode_approvals
from tirelire.sources.stores import SnapshotStore
from tirelire.sources.tables import TableFolder

CASES = [
    ("decode_approval_messages", ["seq"]),
    ("approval_outcomes", ["seq"]),
    ("apply_registration_approvals", ["uid"]),
    ("departure_return_outcomes", ["seq"]),
    ("apply_departures_and_returns", ["id"]),
    ("resync_volunteer_ids", ["uid"]),
    ("recompute_unit_statistics", ["ul_id", "queteur_id", "year"]),
]


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[key]))


def test_departures_rerun_changes_nothing(spark, sf001):
    t = TableFolder(spark, sf001)
    once, _ = M.apply_departures_and_returns(t.tronc_queteur, t.tronc_updates, t.queteurs)
    once = once.cache()
    twice, _ = M.apply_departures_and_returns(once, t.tronc_updates, t.queteurs)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == t.tronc_queteur.count()


def test_approvals_rerun_changes_nothing(spark, sf001):
    t = TableFolder(spark, sf001)
    decisions = decode_approvals(t.approval_messages)
    once = M.apply_approvals(t.queteurs, decisions).cache()
    twice = M.apply_approvals(once, decisions)
    cols = [c for c in once.columns if c != "historiqueTQ"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert once.count() == t.queteurs.count()


def test_approvals_in_two_batches_equal_one(spark, sf001):
    t = TableFolder(spark, sf001)
    decisions = decode_approvals(t.approval_messages)
    whole = M.apply_approvals(t.queteurs, decisions)
    # newer messages first, older ones later: the older ones must not win
    first = M.apply_approvals(t.queteurs, decisions.filter(F.col("seq") % 2 == 0)).cache()
    second = M.apply_approvals(first, decisions.filter(F.col("seq") % 2 == 1))
    cols = M.APPROVED_PROFILE_COLUMNS
    assert whole.select(cols).exceptAll(second.select(cols)).count() == 0


def test_resync_rerun_changes_nothing(spark, sf001):
    t = TableFolder(spark, sf001)
    once, missing = M.resync_volunteer_ids(t.queteurs, t.queteur)
    once = once.cache()
    twice, _ = M.resync_volunteer_ids(once, t.queteur)
    assert once.select("uid", "queteur_id").exceptAll(twice.select("uid", "queteur_id")).count() == 0
    assert set(r.status for r in missing.collect()) <= {"no_profile"}


def test_registrations_get_unique_v4_tokens(spark, sf001):
    t = TableFolder(spark, sf001)
    stored = P.register_volunteers(spark, sf001).collect()
    assert len(stored) == t.registration_requests.count()
    tokens = [r.queteur_registration_token for r in stored]
    assert len(set(tokens)) == len(tokens)
    shape = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(shape.match(tok) and uuid.UUID(tok).version == 4 for tok in tokens)
    by_id = {r.request_id: r for r in t.registration_requests.collect()}
    for r in stored:
        assert r.man is (by_id[r.request_id].man == 1)
        assert r.firebase_uid == by_id[r.request_id].uid
        assert r.created == DEFAULT_AS_OF


def test_recompute_replaces_enabled_units_only(spark, sf001):
    t = TableFolder(spark, sf001)
    root = new_folder(spark, "test-stats")
    stores = {
        R.VOLUNTEER_KIND: SnapshotStore(spark, f"{root}/v"),
        R.UNIT_KIND: SnapshotStore(spark, f"{root}/u"),
    }
    enabled = [r.ul_id for r in R.enabled_unit_ids(t.ul).collect()]
    disabled = [r.id for r in t.ul.filter(F.col("date_demarrage_rcq").isNull()).collect()]
    template = A.volunteer_stats_per_year(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal).limit(1).collect()[0]
    # stale rows: one for an enabled unit that has no statistics, one for a disabled unit
    stale = spark.createDataFrame(
        [template.asDict() | {"ul_id": enabled[0], "queteur_id": -1, "year": 1990},
         template.asDict() | {"ul_id": disabled[0], "queteur_id": -2, "year": 1990}],
        A.volunteer_stats_per_year(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal).schema,
    )
    stores[R.VOLUNTEER_KIND].publish(stale)
    R.recompute_statistics(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal, t.ul, stores, DEFAULT_AS_OF)
    after = stores[R.VOLUNTEER_KIND].read()
    assert after.filter(F.col("queteur_id") == -1).count() == 0
    assert after.filter(F.col("queteur_id") == -2).count() == 1
    first = after.filter(F.col("queteur_id") >= 0).cache()
    R.recompute_statistics(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal, t.ul, stores, DEFAULT_AS_OF)
    again = stores[R.VOLUNTEER_KIND].read().filter(F.col("queteur_id") >= 0)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    units = stores[R.UNIT_KIND].read()
    expected = A.unit_stats_current_year(t.tronc_queteur, t.point_quete, t.yearly_goal, DEFAULT_AS_OF)
    expected = expected.join(R.enabled_unit_ids(t.ul), "ul_id", "left_semi")
    assert units.exceptAll(expected).count() == 0 and expected.exceptAll(units).count() == 0


def test_recompute_rejects_unknown_kind_and_no_unit(spark, sf001):
    t = TableFolder(spark, sf001)
    root = new_folder(spark, "test-stats")
    stores = {k: SnapshotStore(spark, f"{root}/{k}") for k in R.KINDS}
    with pytest.raises(ValueError):
        R.recompute_statistics(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal, t.ul,
                               stores, DEFAULT_AS_OF, kinds=("bogus",))
    no_units = t.ul.withColumn("date_demarrage_rcq", F.lit(None).cast("timestamp_ntz"))
    with pytest.raises(ValueError):
        R.recompute_statistics(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal, no_units,
                               stores, DEFAULT_AS_OF)
    assert all(s.read() is None for s in stores.values())


def test_exported_documents_parse_to_the_statistics(spark, sf001):
    t = TableFolder(spark, sf001)
    docs = {(r.ul_id, r.queteur_id, r.year): json.loads(r.document, parse_float=Decimal)
            for r in P.export_volunteer_stats_documents(spark, sf001).collect()}
    stats = A.volunteer_stats_per_year(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal).collect()
    assert len(docs) == len(stats)
    for row in stats:
        doc = docs[(row.ul_id, row.queteur_id, row.year)]
        assert set(doc) == set(row.asDict())
        for k, v in row.asDict().items():
            assert (doc[k] is None and v is None) or doc[k] == v, (k, doc[k], v)


def test_history_refresh_rebuilds_only_stale_profiles(spark, sf001):
    from tirelire.operators import lookups as J
    from tirelire.operators.profiles import history_staleness

    t = TableFolder(spark, sf001)
    refreshed = M.refresh_history_snapshots(t.queteurs, t.tronc_queteur, t.queteur, t.point_quete, DEFAULT_AS_OF)
    before = {r.uid: r for r in t.queteurs.collect()}
    after = {r.uid: r for r in refreshed.collect()}
    assert set(before) == set(after)
    fresh = {r.uid: r.fresh for r in history_staleness(t.queteurs, DEFAULT_AS_OF).collect()}
    # the expected history of every profile, from the history lookup with one request per profile
    requests = t.queteurs.select(F.monotonically_increasing_id().alias("request_id"), "uid",
                                 F.lit("session_history").alias("endpoint"))
    ids = J.resolve_identities(requests, t.queteurs)
    rows = J.session_history(ids, t.tronc_queteur, t.queteur, t.point_quete, DEFAULT_AS_OF).collect()
    expected: dict = {}
    for r in rows:
        expected.setdefault(r.uid, []).append(r)
    for uid, row in after.items():
        if fresh[uid]:
            assert row.historiqueTQ == before[uid].historiqueTQ
            assert row.historiqueTQLastUpdate == before[uid].historiqueTQLastUpdate
        else:
            assert row.historiqueTQLastUpdate == "2026-07-01T00:00:00.000Z"
            want = sorted(expected.get(uid, []), key=lambda r: -r.id)
            assert [e.id for e in row.historiqueTQ] == [w.id for w in want]
            assert [e.amount for e in row.historiqueTQ] == [w.amount for w in want]
            assert [e.time_spent_in_hours for e in row.historiqueTQ] == [w.time_spent_in_hours for w in want]
    # rerun at the same clock: every profile is now fresh or empty-and-fresh, nothing changes
    again = {r.uid: r for r in M.refresh_history_snapshots(
        refreshed, t.tronc_queteur, t.queteur, t.point_quete, DEFAULT_AS_OF).collect()}
    assert all(again[u].historiqueTQ == after[u].historiqueTQ for u in after)


def test_documents_round_trip_through_json(spark, sf001):
    import tempfile

    from tirelire.sources.stores import export_documents
    from tirelire.sources.tables import read_documents

    t = TableFolder(spark, sf001)
    folder = tempfile.mkdtemp(prefix="documents-") + "/queteurs"
    export_documents(t.queteurs, folder)
    back = read_documents(spark, folder, "queteurs")
    cols = [c for c in t.queteurs.columns if c != "historiqueTQ"]
    assert back.select(cols).exceptAll(t.queteurs.select(cols)).count() == 0
    assert t.queteurs.select(cols).exceptAll(back.select(cols)).count() == 0
    assert back.filter(F.size("historiqueTQ") > 0).count() == t.queteurs.filter(F.size("historiqueTQ") > 0).count()
