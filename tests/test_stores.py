"""Snapshot stores: readers see the newest complete snapshot, never a failed one."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tirelire.context import STORES_SETTING
from tirelire.plans import changes, lookups
from tirelire.sources.schemas import QUETEUR_REGISTRATION
from tirelire.sources.stores import SnapshotStore, patch_rows, read_if_stored, replace_unit_rows


def test_failed_publish_keeps_the_previous_snapshot(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-") + "/t")
    assert store.read() is None
    first = spark.createDataFrame([(1, "a"), (2, "b")], "ul_id BIGINT, v STRING")
    assert store.publish(first, tag="one") == 1
    failing = first.withColumn("v", F.when(F.col("ul_id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        store.publish(failing, tag="two")
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, "a"), (2, "b")]
    assert store.has_tag("one") and not store.has_tag("two")
    assert store.publish(first.filter("ul_id = 1"), tag="three") == 2
    assert [tuple(r) for r in store.read().collect()] == [(1, "a")]


def test_replacing_units_removes_their_rows_even_when_empty(spark):
    stored = spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")], "ul_id BIGINT, v STRING")
    fresh = spark.createDataFrame([(1, "new")], "ul_id BIGINT, v STRING")
    units = spark.createDataFrame([(1,), (2,)], "ul_id BIGINT")
    got = sorted(tuple(r) for r in replace_unit_rows(stored, fresh, units).collect())
    assert got == [(1, "new"), (3, "old")]


def test_patches_may_set_null_and_never_insert(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id BIGINT, v STRING, w STRING")
    patches = spark.createDataFrame([(1, None), (9, "z")], "id BIGINT, _new STRING").withColumn("_patched", F.lit(True))
    got = sorted(tuple(r) for r in patch_rows(target, patches, "id", {"v": F.col("_new")}).collect())
    assert got == [(1, None, "x"), (2, "b", "y")]


def test_named_stores_last_between_runs(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stores-")
    spark.conf.set(STORES_SETTING, root)
    try:
        one = changes.register_volunteers(spark, sf0001).count()
        assert changes.register_volunteers(spark, sf0001).count() == one
        table = spark.read.schema(QUETEUR_REGISTRATION).parquet(f"{root}/registrations")
        assert table.count() == 2 * one
        store = SnapshotStore(spark, f"{root}/statistics/ul_stats_current_year")
        changes.recompute_unit_statistics(spark, sf0001)
        # A unit that is not enabled keeps its row, and lookups serve what is stored.
        old = store.read().limit(1).withColumn("ul_id", F.lit(-1).cast("bigint"))
        store.publish(store.read().withColumn("number_of_tronc_queteur", F.lit(77).cast("bigint")).unionByName(old))
        answers = lookups.unit_stats_lookup(spark, sf0001).filter("status = 'ok'")
        assert [r[0] for r in answers.select("number_of_tronc_queteur").distinct().collect()] == [77]
        changes.recompute_unit_statistics(spark, sf0001)
        assert store.read().filter("ul_id = -1").count() == 1
        assert store.read().filter("number_of_tronc_queteur = 77 AND ul_id != -1").count() == 0
    finally:
        spark.conf.unset(STORES_SETTING)


def test_only_a_missing_table_counts_as_not_stored(spark):
    folder = tempfile.mkdtemp(prefix="unreadable-")
    assert read_if_stored(spark, f"{folder}/none") is None
    with pytest.raises(Exception):
        read_if_stored(spark, f"nosuchscheme://{folder}")
