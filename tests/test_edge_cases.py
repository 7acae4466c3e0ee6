"""Cases that ordinary tables rarely show: clock changes, requests without a caller, broken messages."""

from __future__ import annotations

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tirelire.functions.durations import hours_between, minutes_between
from tirelire.operators.profiles import history_freshness
from tirelire.plans import lookups
from tirelire.sources.messages import decode_approvals
from tirelire.sources.tables import TableFolder


def test_times_across_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        row = spark.sql(
            "SELECT TIMESTAMP_NTZ '2020-03-29 02:30:00' AS a, TIMESTAMP_NTZ '2020-03-29 03:30:00' AS b"
        )
        age, fresh = history_freshness(F.col("a"), F.lit(1), dt.datetime(2020, 3, 29, 3, 30))
        found = row.select(minutes_between("a", "b"), minutes_between("b", "a"), hours_between("a", "b"), age, fresh).first()
        assert (found[0], found[1], float(found[2]), found[3], found[4]) == (60, -60, 1.0, 3600, False)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job, endpoint", [
    (lookups.volunteer_details, "volunteer_details"), (lookups.unit_preferences, "unit_prefs"),
    (lookups.unit_stats_lookup, "unit_stats"),
])
def test_every_request_is_answered(spark, odd, job, endpoint):
    requests = TableFolder(spark, odd).lookup_requests.filter(F.col("endpoint") == endpoint)
    nameless = {r.request_id for r in requests.filter("uid IS NULL").collect()}
    answers = job(spark, odd).collect()
    assert nameless and len(answers) == requests.count()
    assert {a.status for a in answers if a.request_id in nameless} == {"no_profile"}


def test_only_a_single_json_object_is_a_decision(spark):
    # Made-up messages, most of them deliberately broken.
    good = b'{"id": "7", "registration_approved": true, "queteur_registration_token": "t"}'
    bodies = [good, b" " + good + b"\n", good + b" x", good + good, good + b"," + good, good[:-1] + b', "n": "\xff"}', b"[" + good + b"]", b"", b"1"]
    messages = spark.createDataFrame([(i, base64.b64encode(b).decode()) for i, b in enumerate(bodies)], "seq long, data string")
    found = {r.seq: r.status for r in decode_approvals(messages).collect()}
    assert found == {i: "ok" if i < 2 else "malformed" for i in range(len(bodies))}
