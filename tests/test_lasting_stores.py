"""Jobs that share lasting stores: no job loses what another one changed."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F
from tirelire.context import STORES_SETTING
from tirelire.operators import statistics as A
from tirelire.operators.differences import changed_fields
from tirelire.plans import changes as P
from tirelire.sources.schemas import VOLUNTEER_STATS
from tirelire.sources.stores import SnapshotStore, StoreConflict, UnitStore
from tirelire.sources.tables import TableFolder


@pytest.fixture
def stores(spark, tmp_path):
    spark.conf.set(STORES_SETTING, str(tmp_path / "stores"))
    yield tmp_path / "stores"
    spark.conf.unset(STORES_SETTING)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _copied_tables(spark, source: str, target: str, **replaced):
    for name in ("ul", "queteur", "queteurs", "tronc_queteur", "point_quete", "yearly_goal", "tronc_updates"):
        table = replaced.get(name)
        (getattr(TableFolder(spark, source), name) if table is None else table).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))), ids=str)
def test_profile_jobs_keep_each_others_changes_in_any_order(spark, sf0001, stores, order):
    jobs = [P.apply_registration_approvals, P.resync_volunteer_ids, P.refresh_history_snapshots]
    for i in order:
        jobs[i](spark, sf0001)
    profiles = P.profile_store(spark).read()
    source = TableFolder(spark, sf0001).queteurs
    approved = "uid", "registration_approved", "reject_reason", "secteur", "approval_seq"
    alone = P.M.apply_approvals(source, P.decode_approvals(TableFolder(spark, sf0001).approval_messages))
    assert _rows(profiles.select(*approved)) == _rows(alone.select(*approved))
    resynced = P.M.resync_volunteer_ids(source, TableFolder(spark, sf0001).queteur)[0].join(
        P.M.eligible_volunteers(TableFolder(spark, sf0001).queteur).select(F.col("firebase_uid").alias("uid")), "uid", "left_semi"
    ).select("uid", "queteur_id")
    if order.index(1) > order.index(0):
        assert resynced.exceptAll(profiles.select("uid", "queteur_id")).count() == 0
    stamped = profiles.filter("historiqueTQLastUpdate = '2026-07-01T00:00:00.000Z'").count()
    assert stamped > source.filter("historiqueTQLastUpdate = '2026-07-01T00:00:00.000Z'").count()


def test_commands_of_two_nights_both_last(spark, sf0001, stores, tmp_path):
    t = TableFolder(spark, sf0001)
    nights = [t.tronc_updates.filter(F.col("seq") % 2 == i) for i in (0, 1)]
    late = t.tronc_queteur.orderBy(F.desc("id")).limit(20)
    folders = [
        _copied_tables(spark, sf0001, str(tmp_path / "one"), tronc_updates=nights[0], tronc_queteur=t.tronc_queteur.exceptAll(late)),
        _copied_tables(spark, sf0001, str(tmp_path / "two"), tronc_updates=nights[1]),
    ]
    outcomes = f"{stores}/command-outcomes"
    P.update_stored_statistics(spark, folders[0])
    first = spark.read.parquet(outcomes).count()
    stats = P.update_stored_statistics(spark, folders[1])
    after = P.session_store(spark).read()
    once = P.M.apply_departures_and_returns(t.tronc_queteur.exceptAll(late), nights[0], t.queteurs)[0].unionByName(late)
    both = P.M.apply_departures_and_returns(once, nights[1], t.queteurs)[0]
    assert _rows(after) == _rows(both)
    # Totals carried from the first night give the same statistics as all sessions read anew.
    units = P.R.enabled_unit_ids(t.ul)
    fresh = A.volunteer_stats_per_year(both, t.queteur, t.point_quete, t.yearly_goal, units)
    assert _rows(stats.join(units, "ul_id", "left_semi")) == _rows(fresh)
    assert spark.read.parquet(outcomes).count() == t.tronc_updates.count() > first
    P.apply_departures_and_returns(spark, folders[1])
    assert spark.read.parquet(outcomes).count() == t.tronc_updates.count()


def test_a_repeated_run_adds_no_outcome(spark, sf001, stores):
    for job, table in [(P.apply_registration_approvals, "approval-outcomes"), (P.resync_volunteer_ids, "resync-no-profile")]:
        job(spark, sf001)
        once = spark.read.parquet(f"{stores}/{table}").count()
        job(spark, sf001)
        assert spark.read.parquet(f"{stores}/{table}").count() == once > 0


def test_of_two_jobs_with_one_base_the_later_starts_again(spark, tmp_path):
    store = SnapshotStore(spark, f"{tmp_path}/t", "id BIGINT, v STRING")
    table = lambda *rows: spark.createDataFrame(rows, "id BIGINT, v STRING")
    assert store.publish(table((1, "a")), after=0) == 1
    with pytest.raises(StoreConflict):
        store.publish(table((1, "lost")), after=0)
    assert _rows(store.read()) == [(1, "a")]
    runs = []

    def change(current):
        if not runs:  # another job publishes while this one works
            store.publish(current.unionByName(table((2, "b"))))
        runs.append(_rows(current))
        return current.withColumn("v", F.upper("v")), "told"

    assert store.update(change, table((1, "source"), (3, "c")), "id") == "told"
    assert runs == [[(1, "a"), (3, "c")], [(1, "a"), (2, "b"), (3, "c")]]
    assert _rows(store.read()) == [(1, "A"), (2, "B"), (3, "C")]
    assert _rows(store.read(1)) == [(1, "a")] and store.read(9) is None


def test_only_rebuilt_units_are_written(spark, tmp_path):
    def stats(*rows):
        return spark.createDataFrame([(u, q, 2026, *[None] * 11) for u, q in rows], VOLUNTEER_STATS)

    units = lambda *ids: spark.createDataFrame([(i,) for i in ids], "ul_id BIGINT")
    pairs = lambda df: sorted(((r["ul_id"], r["queteur_id"]) for r in df.collect()), key=str)
    store = UnitStore(spark, f"{tmp_path}/u", VOLUNTEER_STATS)
    assert store.read() is None
    store.publish(stats((1, 1), (2, 2), (None, 3), (4, 4)))
    store.replace_units(stats((1, 10)), units(1, 2))
    assert pairs(spark.read.parquet(store.latest()[1])) == [(1, 10)]
    assert pairs(store.read()) == [(1, 10), (4, 4), (None, 3)]
    store.replace_units(stats(), units(1))
    store.replace_units(stats((2, 20)), units(2))
    assert pairs(store.read()) == [(2, 20), (4, 4), (None, 3)]
    assert pairs(store.read(1)) == [(1, 1), (2, 2), (4, 4), (None, 3)]


def test_changed_fields_of_rows_with_null_keys(spark):
    schema = "k BIGINT, a BIGINT, b BIGINT"
    old = spark.createDataFrame([(1, 1, None), (None, 5, 5), (3, None, None)], schema)
    new = spark.createDataFrame([(1, None, None), (None, 5, 6), (4, 7, None)], schema)
    found = _rows(changed_fields(old, new, ["k"], ["a", "b"], "bigint"))
    assert found == [(1, "a", "changed", 1, None), (4, "a", "added", None, 7), (None, "b", "changed", 5, 6)]
