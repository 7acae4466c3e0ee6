"""Streams for approvals, registrations, departures and returns, unit totals and
the app's read requests.

``foreachBatch`` runs on the driver but only builds DataFrame plans; the rows
stay on the executors. Every batch reads the other tables as they are then. A
batch may be replayed after a failure, and a stream may start over with a new
checkpoint, so what batches append is merged by key: a row that was stored twice
changes nothing. Registrations have no newest row, so their ids are kept in
Spark's own stream state and each batch is stored under its number.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tirelire.context import written_copy
from tirelire.functions import money
from tirelire.operators import changes as M
from tirelire.operators import lookups as J
from tirelire.operators import sessions
from tirelire.sources.messages import decoded_once
from tirelire.sources.schemas import QUETEUR_REGISTRATION, TABLES
from tirelire.sources.stores import (
    KeyedLog, SnapshotStore, StoreConflict, append_rows, read_if_stored, rename_new,
)
from tirelire.sources.tables import TableFolder

WINNER_SCHEMA = "tqId BIGINT, field STRING, seq BIGINT, date TIMESTAMP_NTZ"


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """``path`` (a Parquet table folder, a glob, or one file through a glob) as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ----------------------------------------------------------------- approvals


DECISION_SCHEMA = (
    "uid STRING, seq BIGINT, registration_approved BOOLEAN, reject_reason STRING, "
    "queteur_id BIGINT, ul_id BIGINT, secteur INT"
)
OUTCOME_SCHEMA = "seq BIGINT, status STRING, matched_uids ARRAY<STRING>"


def best_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per message seq: ``applied`` if any delivery of the message was."""
    # In alphabetical order "applied" comes first.
    best = outcomes.groupBy("seq").agg(F.min(F.struct("status", "matched_uids")).alias("_best"))
    return best.select("seq", "_best.status", "_best.matched_uids")


class ApprovalStream:
    """Applies approval messages to the profiles as they arrive.

    Each batch matches its messages against the profiles as they are then and
    appends its outcomes and winning decisions under ``root``. The profile
    table is the current profiles overlaid with the decision of the highest
    ``seq`` per profile. A batch writes in proportion to its messages, and only
    the newest decision of a profile is kept for long.
    """

    def __init__(self, spark: SparkSession, root: str, tables: TableFolder):
        self.spark = spark
        self.tables = tables
        self.decisions = KeyedLog(spark, f"{root.rstrip('/')}/decisions", DECISION_SCHEMA, M.merge_decisions)
        self.answers = KeyedLog(spark, f"{root.rstrip('/')}/outcomes", OUTCOME_SCHEMA, best_outcomes)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Processes one micro-batch; safe to run again."""
        profiles = self.tables.queteurs
        decisions = decoded_once(batch)
        matches = written_copy(M.token_matches(profiles, decisions), "token-matches")
        self.answers.append(M.approval_outcomes(decisions, profiles, matches))
        self.decisions.append(M.winning_decisions(profiles, decisions, matches))

    def start(self, source: str, checkpoint: str, max_files: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Starts the stream over ``source``, recording progress in ``checkpoint``."""
        stream = read_stream(self.spark, source, "approval_messages", max_files)
        return _start(stream, self.handle, checkpoint, available_now)

    def current_profiles(self) -> DataFrame:
        """The profiles as they are now with every winning decision so far applied."""
        return M.apply_decisions(self.tables.queteurs, self.decisions.read())

    def outcomes(self) -> DataFrame:
        """One outcome per message seq: ``applied`` if any delivery of the message was."""
        return self.answers.read()


# ------------------------------------------------------------- registrations


class RegistrationStream:
    """Appends registration requests to a registration table, each request once.

    Spark's stream state holds the request ids seen so far and survives
    restarts, so a request that is delivered again is dropped without a look at
    the table. Each batch becomes one folder that is put in place in one step,
    so a replayed batch stores nothing twice. Only rows that another stream,
    with a checkpoint of its own, put into the table are looked up there.
    """

    def __init__(self, spark: SparkSession, table: str, as_of: dt.datetime):
        self.spark = spark
        self.table = table.rstrip("/")
        self.as_of = as_of

    def stored(self) -> DataFrame | None:
        """The registration table as stored so far."""
        found = read_if_stored(self.spark, self.table, QUETEUR_REGISTRATION)
        return None if found is None else found.select(QUETEUR_REGISTRATION.names)

    def handle(self, batch: DataFrame, batch_id: int, stream: str) -> None:
        """Stores one micro-batch of the stream named ``stream``; safe to run again."""
        rows = M.registration_rows(batch, self.as_of)
        table = read_if_stored(self.spark, self.table, QUETEUR_REGISTRATION)
        if table is not None:
            others = table.filter(~F.col("run").cast("string").startswith(stream)).select("request_id")
            rows = rows.join(others, on="request_id", how="left_anti").select(QUETEUR_REGISTRATION.names)
        # Readers skip folders whose names start with an underscore.
        written = f"{self.table}/_new-{uuid.uuid4().hex}"
        rows.write.parquet(written)
        try:
            rename_new(self.spark, written, f"{self.table}/run={stream}-{batch_id:09d}")
        except StoreConflict:
            return  # stored by an earlier attempt

    def start(self, source: str, checkpoint: str, max_files: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Starts the stream over ``source``, recording progress in ``checkpoint``."""
        new = read_stream(self.spark, source, "registration_requests", max_files).dropDuplicates(["request_id"])
        stream = "s" + hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
        return _start(new, lambda batch, batch_id: self.handle(batch, batch_id, stream), checkpoint, available_now)


# ------------------------------------------------------- departures, returns


class DepartureStream:
    """Applies departure and return commands to a session table.

    Each batch checks its commands against the profiles and sessions as they
    are then (only the sessions that the commands name are read) and appends
    them with their status under ``root``. The session table is the current
    sessions overlaid with the applied command of the highest ``seq`` per
    session and field; only these are kept to be read again. A batch writes its
    own commands only.
    """

    def __init__(self, spark: SparkSession, root: str, tables: TableFolder):
        self.spark = spark
        self.commands = f"{root.rstrip('/')}/commands"
        self.winners = KeyedLog(
            spark, f"{root.rstrip('/')}/winners", WINNER_SCHEMA,
            lambda rows: M.winning_commands(rows.withColumn("status", F.lit("applied"))),
        )
        self.tables = tables

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Processes one micro-batch; safe to run again."""
        resolved = written_copy(
            M.resolve_commands(batch, self.tables.queteurs, self.tables.tronc_queteur), "resolved-commands"
        )
        append_rows(resolved, self.commands)
        self.winners.append(M.winning_commands(resolved))

    def start(self, source: str, checkpoint: str, max_files: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Starts the stream over ``source``, recording progress in ``checkpoint``."""
        stream = read_stream(self.spark, source, "tronc_updates", max_files)
        return _start(stream, self.handle, checkpoint, available_now)

    def sessions(self) -> DataFrame:
        """The sessions as they are now with every applied command so far."""
        return M.apply_session_patches(self.tables.tronc_queteur, M.session_patches(self.winners.read()))


# ----------------------------------------------------------------- unit totals


class UnitTotalsStream:
    """Running per-unit, per-year counted totals over a growing session table.

    Spark's streaming aggregation keeps the totals in its checkpointed state
    store, so each session row counts exactly once across restarts; each batch
    publishes the complete, small totals table (units x years).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.totals = SnapshotStore(spark, root, None)

    @staticmethod
    def aggregate(tq: DataFrame) -> DataFrame:
        """Live counted sessions and their amount per (unit, year of departure)."""
        return tq.filter(sessions.is_counted()).groupBy("ul_id", F.year("depart").alias("year")).agg(
            F.count(F.lit(1)).alias("sessions"), money.total_amount().alias("amount")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Publishes the totals as of one micro-batch; safe to run again."""
        self.totals.publish(batch)

    def start(self, source: str, checkpoint: str, max_files: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Starts the stream over ``source``, recording progress in ``checkpoint``."""
        totals = self.aggregate(read_stream(self.spark, source, "tronc_queteur", max_files))
        writer = (
            totals.writeStream.outputMode("complete").foreachBatch(self.handle)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def current(self) -> DataFrame | None:
        """The totals published by the last batch."""
        return self.totals.read()


# ------------------------------------------------------------ read requests


class LookupResponseStream:
    """Answers the app's read requests as they arrive: one JSON response per request.

    Every batch joins the tables as they are then, and the newest snapshot of the
    units' statistics, so changes show at once.

    Each batch is split by endpoint and answered by the batch lookups; list
    answers (session history, prepared sessions) are gathered per request in
    their order. Batches append their responses under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, tables: TableFolder, as_of: dt.datetime,
                 unit_stats: SnapshotStore):
        self.spark = spark
        self.root = root.rstrip("/")
        self.t = tables
        self.as_of = as_of
        self.unit_stats = unit_stats

    def answer(self, batch: DataFrame) -> DataFrame:
        """One response row per request of ``batch``: endpoint, status and JSON answer."""
        t = self.t
        callers = written_copy(J.resolve_identities(batch, t.queteurs, "endpoint"), "callers")

        def ident(endpoint: str) -> DataFrame:
            return J.requests_for(callers, endpoint).drop("endpoint")

        def as_response(df: DataFrame, endpoint: str) -> DataFrame:
            details = [c for c in df.columns if c not in ("request_id", "status")]
            return df.select(
                "request_id", F.lit(endpoint).alias("endpoint"), "status",
                F.to_json(F.struct(*details), {"ignoreNullFields": "false"}).alias("response"),
            )

        def as_list(rows: DataFrame, requests: DataFrame, endpoint: str, order: str) -> DataFrame:
            body = [c for c in rows.columns if c not in ("request_id", "uid")]
            # One caller's list: a single volunteer's sessions, a small group.
            lists = rows.groupBy("request_id").agg(
                F.sort_array(F.collect_list(F.struct(F.col(order).alias("_k"), F.struct(*body).alias("_v"))))
                .alias("_items")
            )
            return requests.join(lists, on="request_id", how="left").select(
                "request_id", F.lit(endpoint).alias("endpoint"), "status",
                F.when(
                    F.col("status") == "ok",
                    F.coalesce(
                        F.to_json(F.transform("_items", lambda x: x["_v"]), {"ignoreNullFields": "false"}),
                        F.lit("[]"),
                    ),
                ).alias("response"),
            )

        history_ids = ident("session_history")
        prepared_ids = ident("prepared_sessions")
        parts = [
            as_response(J.volunteer_details(ident("volunteer_details"), t.queteur, t.ul), "volunteer_details"),
            as_response(J.units_by_token(J.requests_for(batch, "unit_by_token"), t.ul_settings, t.ul),
                        "unit_by_token"),
            as_response(J.unit_preferences(ident("unit_prefs"), t.ul_prefs), "unit_prefs"),
            as_response(J.unit_stats_lookup(ident("unit_stats"), self.unit_stats.read()), "unit_stats"),
            as_list(J.session_history(history_ids, t.tronc_queteur, t.queteur, t.point_quete, self.as_of),
                    history_ids, "session_history", "position"),
            as_list(J.prepared_sessions(prepared_ids, t.tronc_queteur, t.queteur, t.point_quete),
                    prepared_ids, "prepared_sessions", "tronc_queteur_id"),
        ]
        answered = parts[0]
        for p in parts[1:]:
            answered = answered.unionByName(p)
        known = ["volunteer_details", "unit_by_token", "unit_prefs", "unit_stats", "session_history",
                 "prepared_sessions"]
        rest = batch.filter(F.coalesce(~F.col("endpoint").isin(known), F.lit(True))).select(
            "request_id", "endpoint", F.lit("unknown_endpoint").alias("status"),
            F.lit(None).cast("string").alias("response"),
        )
        return answered.unionByName(rest)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Processes one micro-batch; safe to run again."""
        append_rows(self.answer(batch), f"{self.root}/responses")

    def start(self, source: str, checkpoint: str, max_files: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        """Starts the stream over ``source``, recording progress in ``checkpoint``."""
        stream = read_stream(self.spark, source, "lookup_requests", max_files)
        return _start(stream, self.handle, checkpoint, available_now)

    def responses(self) -> DataFrame | None:
        """All responses written so far, one per request id."""
        stored = read_if_stored(self.spark, f"{self.root}/responses")
        return None if stored is None else stored.dropDuplicates(["request_id"])
