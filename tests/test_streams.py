"""Streams fed in several parts, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tirelire.context import DEFAULT_AS_OF
from tirelire.operators import changes as M
from tirelire.sources.messages import decode_approvals
from tirelire.sources.stores import KeyedLog, SnapshotStore
from tirelire.sources.tables import TableFolder
from tirelire.streaming import streams as T


def _parts(df, key: str, n: int) -> list:
    """``df`` cut into ``n`` parts by descending ``key``: newer rows arrive first."""
    bounds = df.select(F.percentile_approx(key, [i / n for i in range(1, n)], 10000)).first()[0]
    edges = [None, *sorted(bounds, reverse=True), None]
    parts = []
    for hi, lo in zip(edges, edges[1:]):
        cond = F.lit(True)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        parts.append(df.filter(cond))
    return parts


def _feed(parts, folder: str, start: int, stop: int) -> None:
    for i in range(start, stop):
        parts[i].write.parquet(f"{folder}/part-{i:03d}")


def _same(a, b) -> None:
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approval_stream_with_restart_equals_batch(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="approvals-")
    parts = _parts(t.approval_messages, "seq", 4)
    stream = T.ApprovalStream(spark, f"{work}/store", t)
    _feed(parts, f"{work}/in", 0, 2)
    stream.start(f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    _feed(parts, f"{work}/in", 2, 4)
    # a redelivered batch of old messages arrives again after the restart
    parts[0].write.parquet(f"{work}/in/part-900")
    T.ApprovalStream(spark, f"{work}/store", t).start(
        f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    cols = M.APPROVED_PROFILE_COLUMNS
    batch = M.apply_approvals(t.queteurs, decode_approvals(t.approval_messages)).select(cols)
    _same(stream.current_profiles().select(cols), batch)
    outcomes = stream.outcomes()
    assert outcomes.count() == t.approval_messages.select("seq").distinct().count()


def test_departure_stream_with_restart_equals_batch(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="departures-")
    parts = _parts(t.tronc_updates, "seq", 5)
    stream = T.DepartureStream(spark, f"{work}/store", t)
    _feed(parts, f"{work}/in", 0, 3)
    stream.start(f"{work}/in/part-*", f"{work}/ck", max_files=2).awaitTermination()
    _feed(parts, f"{work}/in", 3, 5)
    T.DepartureStream(spark, f"{work}/store", t).start(
        f"{work}/in/part-*", f"{work}/ck", max_files=2).awaitTermination()
    batch, _ = M.apply_departures_and_returns(t.tronc_queteur, t.tronc_updates, t.queteurs)
    _same(stream.sessions().select("id", "depart", "retour"), batch.select("id", "depart", "retour"))


def test_registration_stream_stores_each_request_once(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="registrations-")
    parts = _parts(t.registration_requests, "request_id", 3)
    stream = T.RegistrationStream(spark, f"{work}/table", DEFAULT_AS_OF)
    _feed(parts, f"{work}/in", 0, 2)
    stream.start(f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    _feed(parts, f"{work}/in", 2, 3)
    parts[1].write.parquet(f"{work}/in/part-900")  # the same requests sent again
    T.RegistrationStream(spark, f"{work}/table", DEFAULT_AS_OF).start(
        f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    stored = stream.stored()
    assert stored.count() == t.registration_requests.count()
    assert stored.select("request_id").distinct().count() == stored.count()
    assert stored.select("queteur_registration_token").distinct().count() == stored.count()
    expected = M.registration_rows(t.registration_requests, DEFAULT_AS_OF).drop("queteur_registration_token")
    _same(stored.drop("queteur_registration_token"), expected)


def test_unit_totals_stream_with_restart_equals_batch(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="totals-")
    parts = _parts(t.tronc_queteur, "id", 4)
    stream = T.UnitTotalsStream(spark, f"{work}/totals")
    _feed(parts, f"{work}/in", 0, 2)
    stream.start(f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    _feed(parts, f"{work}/in", 2, 4)
    T.UnitTotalsStream(spark, f"{work}/totals").start(
        f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    _same(stream.current(), T.UnitTotalsStream.aggregate(t.tronc_queteur))


def test_lookup_stream_answers_match_the_batch_lookups(spark, sf001):
    import json
    from decimal import Decimal

    from tirelire.operators import lookups as J
    from tirelire.operators import statistics as A

    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="lookups-")
    parts = _parts(t.lookup_requests, "request_id", 3)
    stats = A.unit_stats_current_year(t.tronc_queteur, t.point_quete, t.yearly_goal, DEFAULT_AS_OF)
    store = SnapshotStore(spark, f"{work}/stats")
    store.publish(stats)
    _feed(parts, f"{work}/in", 0, 3)
    stream = T.LookupResponseStream(spark, f"{work}/out", t, DEFAULT_AS_OF, store)
    stream.start(f"{work}/in/part-*", f"{work}/ck", max_files=1).awaitTermination()
    responses = {r.request_id: r for r in stream.responses().collect()}
    assert len(responses) == t.lookup_requests.count()

    def ident(endpoint):
        return J.resolve_identities(J.requests_for(t.lookup_requests, endpoint), t.queteurs)

    def plain(v):
        return float(v) if isinstance(v, Decimal) else (v.isoformat() if hasattr(v, "isoformat") else v)

    singles = {
        "volunteer_details": J.volunteer_details(ident("volunteer_details"), t.queteur, t.ul),
        "unit_by_token": J.units_by_token(J.requests_for(t.lookup_requests, "unit_by_token"), t.ul_settings, t.ul),
        "unit_prefs": J.unit_preferences(ident("unit_prefs"), t.ul_prefs),
        "unit_stats": J.unit_stats_lookup(ident("unit_stats"), stats),
    }
    for endpoint, df in singles.items():
        for row in df.collect():
            got = responses[row.request_id]
            assert (got.endpoint, got.status) == (endpoint, row.status)
            doc = json.loads(got.response)
            for k, v in row.asDict().items():
                if k in ("request_id", "status"):
                    continue
                want = plain(v)
                have = doc[k]
                if isinstance(want, float):
                    assert have is not None and abs(have - want) < 1e-9, (endpoint, k)
                elif isinstance(want, str) and "T" in want and have is not None:
                    assert have.startswith(want[:19]), (endpoint, k, have, want)
                else:
                    assert have == want, (endpoint, k, have, want)
    history = J.session_history(ident("session_history"), t.tronc_queteur, t.queteur, t.point_quete, DEFAULT_AS_OF)
    by_request: dict = {}
    for r in history.collect():
        by_request.setdefault(r.request_id, []).append(r)
    for row in ident("session_history").collect():
        got = responses[row.request_id]
        assert got.status == row.status
        if row.status == "ok":
            ids = [e["id"] for e in json.loads(got.response)]
            assert ids == [r.id for r in sorted(by_request.get(row.request_id, []), key=lambda r: r.position)]
        else:
            assert got.response is None


def test_unit_totals_stream_with_a_processing_time_trigger(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="totals-continuous-")
    _feed(_parts(t.tronc_queteur, "id", 2), f"{work}/in", 0, 2)
    stream = T.UnitTotalsStream(spark, f"{work}/totals")
    query = stream.start(f"{work}/in/part-*", f"{work}/ck", max_files=1, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _same(stream.current(), T.UnitTotalsStream.aggregate(t.tronc_queteur))


def test_a_profile_added_while_the_stream_runs_gets_its_approval(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="late-profiles-")
    decisions = M.apply_approvals(t.queteurs, decode_approvals(t.approval_messages))
    late = F.pmod(F.xxhash64("uid"), F.lit(2)) == 0
    t.queteurs.filter(~late).write.parquet(f"{work}/tables/queteurs.parquet")
    parts = _parts(t.approval_messages, "seq", 2)
    stream = T.ApprovalStream(spark, f"{work}/store", TableFolder(spark, f"{work}/tables"))
    _feed(parts, f"{work}/in", 0, 1)
    stream.start(f"{work}/in/part-*", f"{work}/ck").awaitTermination()
    t.queteurs.filter(late).write.mode("append").parquet(f"{work}/tables/queteurs.parquet")
    _feed(parts, f"{work}/in", 1, 2)
    parts[0].write.parquet(f"{work}/in/part-900")  # the first messages delivered again
    stream.start(f"{work}/in/part-*", f"{work}/ck").awaitTermination()
    cols = M.APPROVED_PROFILE_COLUMNS
    _same(stream.current_profiles().select(cols), decisions.select(cols))


def test_a_new_checkpoint_on_the_same_store_loses_no_command(spark, sf001):
    t = TableFolder(spark, sf001)
    work = tempfile.mkdtemp(prefix="second-checkpoint-")
    parts = _parts(t.tronc_updates, "seq", 2)
    stream = T.DepartureStream(spark, f"{work}/store", t)
    for i, part in enumerate(parts):
        part.write.parquet(f"{work}/in-{i}/part-0")
        stream.start(f"{work}/in-{i}/part-*", f"{work}/ck-{i}").awaitTermination()
    batch, _ = M.apply_departures_and_returns(t.tronc_queteur, t.tronc_updates, t.queteurs)
    _same(stream.sessions().select("id", "depart", "retour"), batch.select("id", "depart", "retour"))


def test_registrations_of_a_second_checkpoint_and_of_a_replayed_batch(spark, sf0001):
    requests = TableFolder(spark, sf0001).registration_requests
    work = tempfile.mkdtemp(prefix="registrations-again-")
    parts = _parts(requests, "request_id", 2)
    stream = T.RegistrationStream(spark, f"{work}/table", DEFAULT_AS_OF)
    _feed(parts, f"{work}/in", 0, 1)
    stream.start(f"{work}/in/part-*", f"{work}/ck").awaitTermination()
    tokens = {r[0] for r in stream.stored().select("queteur_registration_token").collect()}
    _feed(parts, f"{work}/in", 1, 2)
    stream.start(f"{work}/in/part-*", f"{work}/ck-2").awaitTermination()
    name = spark.read.parquet(f"{work}/table").filter(F.col("request_id") == requests.agg(F.min("request_id")).first()[0])
    run = name.select("run").first()[0]
    stream.handle(parts[1], int(run.split("-")[1]), run.split("-")[0])  # the batch of the second stream once more
    ids = [r[0] for r in stream.stored().select("request_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in requests.select("request_id").collect())
    assert tokens <= {r[0] for r in stream.stored().select("queteur_registration_token").collect()}


def test_a_log_is_merged_once_it_outgrows_what_counts(spark):
    def newest(rows):
        return rows.groupBy("k").agg(F.max("seq").alias("seq"))

    log = KeyedLog(spark, tempfile.mkdtemp(prefix="log-") + "/l", "k BIGINT, seq BIGINT", newest, least=6)
    assert log.read().count() == 0
    for batch in range(12):
        log.append(spark.range(4).selectExpr("id AS k", f"id + {batch} AS seq"))
        assert sorted(map(tuple, log.read().collect())) == [(k, k + batch) for k in range(4)]
    version = log.table.latest()[0]
    assert 3 <= version < 12 and log.table.read().count() == 4
