"""Table-changing jobs: registrations, departures and returns, approvals, id resync,
history refresh and the scheduled statistics rebuild.

Each job takes the current table and a table of commands or messages and
returns the new table (plus one outcome row per input row where the app
would answer the caller). Commands and messages carry a unique ``seq`` in
arrival order; for one target field the highest accepted ``seq`` wins, so the
result does not depend on how the input was split into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.functions.durations import wall_clock
from tirelire.functions.text import iso_utc_to_wall_clock, loose_id
from tirelire.operators.lookups import eligible_volunteers, history_rows
from tirelire.operators.profiles import history_freshness, history_size, identity_columns
from tirelire.sources.schemas import HISTORY_ENTRY, QUETEUR_REGISTRATION
from tirelire.sources.stores import patch_rows

# ---------------------------------------------------------------- registrations


def registration_rows(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Registration rows for the requests, each with a new random registration token.

    There is no validation or deduplication: a double submit gives two rows.
    ``man`` is true only for the number 1. The token is a version-4 UUID drawn
    when the rows are written, so callers must read the stored rows back.
    """
    return requests.select(
        "request_id", "first_name", "last_name", "email", "nivol", "mobile", "secteur",
        F.coalesce(F.col("man") == F.lit(1), F.lit(False)).alias("man"),
        "birthdate", "ul_registration_token", "benevole_referent",
        F.col("uid").alias("firebase_uid"),
        F.col("sign_in_provider").alias("firebase_sign_in_provider"),
        wall_clock(as_of).alias("created"),
        F.expr("uuid()").alias("queteur_registration_token"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in QUETEUR_REGISTRATION.fields])


def store_registrations(rows: DataFrame, table: str, run: str) -> DataFrame:
    """Appends ``rows`` to the registration table as run ``run`` and reads them back.

    The tokens returned are the stored ones: a retried task draws new UUIDs,
    and only what was committed counts.
    """
    rows.write.mode("errorifexists").parquet(f"{table}/run={run}")
    return rows.sparkSession.read.schema(QUETEUR_REGISTRATION).parquet(f"{table}/run={run}")


# ---------------------------------------------------------- departures, returns

def session_field() -> Column:
    """The column a command targets: ``depart`` when ``isDepart`` is true, else ``retour``."""
    return F.when(F.col("isDepart") == F.lit(True), F.lit("depart")).otherwise(F.lit("retour"))


def resolve_commands(commands: DataFrame, queteurs: DataFrame, tq: DataFrame) -> DataFrame:
    """Commands with their caller's ids, target field and whether they match a session.

    A command matches the live session with id ``tqId`` whose unit and volunteer
    are the caller's. Only the sessions named by the commands are read from the
    session table: their id range filters the scan, then a semi join on the ids.
    """
    callers = identity_columns(queteurs).withColumn("_profile", F.lit(True))
    # Stored, so that Spark knows how small the list is and joins accordingly.
    named = written_copy(commands.select(F.col("tqId").alias("id")).distinct(), "command-sessions")
    # The range of the named ids (two numbers) is pushed to the session scan:
    # session ids grow over time, so Parquet row-group statistics skip most of
    # the table when the commands name recent sessions.
    low, high = named.agg(F.min("id"), F.max("id")).first()
    in_range = F.col("id").between(low, high) if low is not None else F.lit(False)
    owners = tq.filter(in_range).join(named, on="id", how="left_semi").select(
        F.col("id").alias("tqId"), F.col("ul_id").alias("_s_ul"),
        F.col("queteur_id").alias("_s_q"), F.col("deleted").alias("_s_deleted"),
    )
    resolved = commands.join(callers, on="uid", how="left").join(owners, on="tqId", how="left")
    matched = F.coalesce(
        F.col("_profile")
        & (F.col("_s_deleted") == F.lit(False))
        & (F.col("_s_ul") == F.col("ul_id"))
        & (F.col("_s_q") == F.col("queteur_id")),
        F.lit(False),
    )
    status = (
        F.when(F.col("_profile").isNull(), F.lit("no_profile"))
        .when(matched, F.lit("applied"))
        .otherwise(F.lit("no_match"))
    )
    return resolved.select("seq", "tqId", "date", session_field().alias("field"), status.alias("status"))


def winning_commands(resolved: DataFrame) -> DataFrame:
    """Per session, the latest applied departure and return: (tqId, field, seq, date)."""
    return (
        resolved.filter(F.col("status") == "applied")
        .groupBy("tqId", "field")
        .agg(F.max("seq").alias("seq"), F.max_by("date", "seq").alias("date"))
    )


def session_patches(winners: DataFrame) -> DataFrame:
    """Winning commands pivoted to one row per session: (id, _dseq, _depart, _rseq, _retour)."""
    is_depart = F.col("field") == "depart"
    return winners.groupBy(F.col("tqId").alias("id")).agg(
        F.max(F.when(is_depart, F.col("seq"))).alias("_dseq"),
        F.max_by("date", F.when(is_depart, F.col("seq"))).alias("_depart"),
        F.max(F.when(~is_depart, F.col("seq"))).alias("_rseq"),
        F.max_by("date", F.when(~is_depart, F.col("seq"))).alias("_retour"),
    ).withColumn("_patched", F.lit(True))


def apply_session_patches(tq: DataFrame, patches: DataFrame) -> DataFrame:
    """Sets ``depart`` and ``retour`` of the patched sessions; a NULL date clears the field."""
    return patch_rows(
        tq, patches, "id",
        {
            "depart": F.when(F.col("_dseq").isNotNull(), F.col("_depart")).otherwise(F.col("depart")),
            "retour": F.when(F.col("_rseq").isNotNull(), F.col("_retour")).otherwise(F.col("retour")),
        },
    )


def sessions_and_outcomes(tq: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The session table after the ``resolved`` commands, and one outcome per command."""
    winners = winning_commands(resolved)
    finals = winners.select("seq", F.lit(True).alias("_final"))
    outcomes = resolved.join(finals, on="seq", how="left").select(
        "seq", "status", "field", F.coalesce(F.col("_final"), F.lit(False)).alias("final")
    )
    return apply_session_patches(tq, session_patches(winners)), outcomes


def changed_sessions(tq: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sessions that the ``resolved`` commands set, as they were and as they become."""
    patches = written_copy(session_patches(winning_commands(resolved)), "session-patches")
    before = written_copy(tq.join(patches.select("id"), on="id", how="left_semi"), "sessions-before")
    return before, apply_session_patches(before, patches)


def apply_departures_and_returns(
    tq: DataFrame, commands: DataFrame, queteurs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The session table after the commands, and one outcome per command.

    No check of time order or counting is made; for each session and field the
    applied command with the highest ``seq`` sets it. Outcomes: ``applied``,
    ``no_match`` or ``no_profile``, the target ``field`` and whether the
    command is the ``final`` one for its session and field.

    The resolved commands (as many rows as commands) are written once to the
    shared work area, so the new table and the outcomes both start from them
    instead of matching the commands against the sessions again.
    """
    return sessions_and_outcomes(tq, written_copy(resolve_commands(commands, queteurs, tq), "resolved-commands"))


# -------------------------------------------------------------------- approvals

APPROVAL_FIELDS = ["registration_approved", "reject_reason", "queteur_id", "ul_id", "secteur"]


def token_matches(queteurs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per token of the ``ok`` decisions: how many profiles carry it, the smallest
    uid, and all their uids in order (the list an outcome shows).

    Only the profiles carrying one of those tokens are read past the semi join;
    the table has one row per token, so jobs share it rather than redo it.
    """
    tokens = decisions.filter(F.col("status") == "ok").select("queteur_registration_token").distinct()
    carried = queteurs.select("uid", "queteur_registration_token").join(
        tokens, on="queteur_registration_token", how="left_semi"
    )
    return carried.groupBy("queteur_registration_token").agg(
        F.count(F.lit(1)).alias("_matches"),
        F.min("uid").alias("_uid"),
        F.sort_array(F.collect_list("uid")).alias("_uids"),
    )


def approval_outcomes(decisions: DataFrame, queteurs: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """One outcome per decoded message: applied, not_found, ambiguous or malformed.

    ``matched_uids`` lists the profiles carrying the message's token, in order.
    ``matches`` is ``token_matches(queteurs, decisions)`` when already computed.
    """
    if matches is None:
        matches = token_matches(queteurs, decisions)
    joined = decisions.join(matches, on="queteur_registration_token", how="left")
    malformed = F.col("status") == "malformed"
    status = (
        F.when(malformed, F.lit("malformed"))
        .when(F.col("_matches").isNull(), F.lit("not_found"))
        .when(F.col("_matches") == 1, F.lit("applied"))
        .otherwise(F.lit("ambiguous"))
    )
    uids = F.when(malformed, F.lit(None)).otherwise(
        F.coalesce(F.col("_uids"), F.array().cast("array<string>"))
    )
    return joined.select("seq", status.alias("status"), uids.alias("matched_uids"))


def winning_decisions(queteurs: DataFrame, decisions: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Per profile, the highest-seq decision among those matching it alone by token.

    Columns: ``uid``, ``seq`` and the five approval fields.
    """
    if matches is None:
        matches = token_matches(queteurs, decisions)
    single = matches.filter(F.col("_matches") == 1).select(
        "queteur_registration_token", F.col("_uid").alias("uid")
    )
    applied = decisions.filter(F.col("status") == "ok").join(single, on="queteur_registration_token", how="inner")
    return merge_decisions(applied.select("uid", "seq", *APPROVAL_FIELDS))


def merge_decisions(decisions: DataFrame) -> DataFrame:
    """Keeps, per ``uid``, the decision with the highest ``seq``."""
    best = decisions.groupBy("uid").agg(F.max_by(F.struct("seq", *APPROVAL_FIELDS), "seq").alias("_d"))
    return best.select("uid", *[F.col("_d." + c).alias(c) for c in ["seq", *APPROVAL_FIELDS]])


def apply_decisions(queteurs: DataFrame, winners: DataFrame) -> DataFrame:
    """The profiles with each winning decision applied where it is newer than the
    profile's ``approval_seq``. Ids are stored as text, as profile documents hold them."""
    patches = winners.select(
        "uid", F.col("seq").alias("_seq"), *[F.col(c).alias("_new_" + c) for c in APPROVAL_FIELDS]
    )
    joined = queteurs.join(patches, on="uid", how="left")
    hit = F.coalesce(
        F.col("_seq").isNotNull()
        & (F.col("approval_seq").isNull() | (F.col("approval_seq") < F.col("_seq"))),
        F.lit(False),
    )
    values = {
        "registration_approved": F.col("_new_registration_approved"),
        "reject_reason": F.col("_new_reject_reason"),
        "queteur_id": F.col("_new_queteur_id").cast("string"),
        "ul_id": F.col("_new_ul_id").cast("string"),
        "secteur": F.col("_new_secteur"),
        "approval_seq": F.col("_seq"),
    }
    return joined.select(
        *[(F.when(hit, values[c]).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
          for c in queteurs.columns]
    )


def apply_approvals(queteurs: DataFrame, decisions: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """The profile table after the decisions that match exactly one profile by token.

    For each profile the applied decision with the highest ``seq`` writes all
    five fields, NULLs and rejections included, and records its ``seq`` in
    ``approval_seq``; a profile already at that ``seq`` or later is unchanged,
    so replays and late, older messages change nothing.
    """
    return apply_decisions(queteurs, winning_decisions(queteurs, decisions, matches))


APPROVED_PROFILE_COLUMNS = [
    "uid", "ul_id", "queteur_id", "secteur", "registration_approved", "reject_reason",
    "queteur_registration_token", "approval_seq",
]


def approved_profile_view(queteurs: DataFrame) -> DataFrame:
    """The approval-related columns of profiles, ids parsed from text."""
    return queteurs.select(
        "uid", loose_id(F.col("ul_id")).alias("ul_id"), loose_id(F.col("queteur_id")).alias("queteur_id"),
        "secteur", "registration_approved", "reject_reason", "queteur_registration_token", "approval_seq",
    )


# ---------------------------------------------------------------- id resync


def resync_volunteer_ids(queteurs: DataFrame, q: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copies each eligible volunteer's id into the profile of its login uid.

    When several eligible volunteers share a uid, the last in (ul_id, id)
    order wins, a NULL unit sorting first. No profile is created: eligible
    volunteers whose uid has no profile are reported as ``no_profile``.
    """
    eligible = eligible_volunteers(q)
    winners = eligible.groupBy(F.col("firebase_uid").alias("uid")).agg(
        F.max_by("id", F.struct("ul_id", "id")).alias("_id")
    ).withColumn("_patched", F.lit(True))
    patched = patch_rows(queteurs, winners, "uid", {"queteur_id": F.col("_id").cast("string")})
    missing = eligible.join(
        queteurs.select(F.col("uid").alias("firebase_uid")), on="firebase_uid", how="left_anti"
    ).select("id", "ul_id", "firebase_uid", F.lit("no_profile").alias("status"))
    return patched, missing


# ------------------------------------------------------------ history refresh


def refresh_history_snapshots(
    queteurs: DataFrame, tq: DataFrame, q: DataFrame, pq: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Rebuilds the cached history and its time for stale profiles only.

    A stale profile gets this year's counted sessions of its volunteer (whose
    unit must be the profile's), newest id first, or an empty array, and the
    time ``as_of``. Fresh profiles keep their snapshot.
    """
    updated = F.col("_updated")
    ids = queteurs.select(
        "uid", loose_id(F.col("ul_id")).alias("_ulid"), loose_id(F.col("queteur_id")).alias("_qid"),
        iso_utc_to_wall_clock(F.col("historiqueTQLastUpdate")).alias("_updated"),
        history_size().alias("_size"),
    )
    _, fresh = history_freshness(updated, F.col("_size"), as_of)
    stale = ids.filter(~fresh).select("uid", "_ulid", "_qid").distinct()
    entry = F.struct(*[f.name for f in HISTORY_ENTRY.fields])
    # One volunteer's sessions of one year: a small group per profile.
    found = history_rows(stale, tq, q, pq, as_of).groupBy("uid").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("_found")
    )
    entries = f"array<{HISTORY_ENTRY.simpleString()}>"
    histories = stale.select("uid").distinct().join(found, on="uid", how="left").select(
        "uid", F.coalesce(F.col("_found").cast(entries), F.array().cast(entries)).alias("_history"),
        F.lit(True).alias("_patched"),
    )
    stamp = F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S.") + f"{as_of.microsecond // 1000:03d}Z")
    return patch_rows(
        queteurs, histories, "uid",
        {"historiqueTQ": F.col("_history"),
         "historiqueTQLastUpdate": stamp},
    )

