"""The app's read requests, answered for a whole table of requests at once.

Each lookup takes the ``lookup_requests`` rows of its endpoint and returns one
row per request with a ``status`` (or, for session lists, one row per request
and session). Where a single caller would get a value or an error, a row here
gets ``ok`` or the reason it has none: ``no_profile``, ``not_found``,
``ambiguous``, ``invalid_token`` or ``default``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelire.functions import money
from tirelire.functions.durations import hours_between
from tirelire.functions.text import loose_id, token_is_valid
from tirelire.operators import sessions
from tirelire.operators.ordering import with_position
from tirelire.operators.profiles import identity_columns

VOLUNTEER_COLUMNS = [
    "id", "email", "first_name", "last_name", "secteur", "nivol", "mobile", "created", "updated",
    "ul_id", "active", "man", "birthdate", "qr_code_printed", "referent_volunteer",
    "anonymization_token", "anonymization_date",
]
UNIT_CONTACT_COLUMNS = ["name", "latitude", "longitude", "phone", "email", "address", "postal_code", "city"]

# What a caller sees when their unit has no single preference document.
DEFAULT_PREFERENCES = {
    "rq_display_daily_stats": False,
    "rq_display_queteur_ranking": "NON",
    "rq_autonomous_depart_and_return": False,
}


def requests_for(requests: DataFrame, endpoint: str) -> DataFrame:
    """The read requests of one endpoint."""
    return requests.filter(F.col("endpoint") == F.lit(endpoint))


def _detail(status_ok, value):
    return F.when(status_ok, value)


def resolve_identities(requests: DataFrame, queteurs: DataFrame, *kept: str) -> DataFrame:
    """Each request's caller ``uid`` mapped to unit and volunteer ids through the profiles.

    A request without a ``uid`` has no profile either. ``kept`` names further
    request columns to carry along.
    """
    ids = identity_columns(queteurs).withColumn("_found", F.lit(True))
    joined = requests.join(ids, on="uid", how="left")
    return joined.select(
        "request_id", "uid",
        F.when(F.col("_found"), F.lit("ok")).otherwise(F.lit("no_profile")).alias("status"),
        "ul_id", "queteur_id", *kept,
    )


def volunteer_details(identities: DataFrame, q: DataFrame, ul: DataFrame) -> DataFrame:
    """The caller's volunteer record (matching both ids) with the unit's contact details."""
    unit = ul.select(F.col("id").alias("_unit"), *[F.col(c).alias("ul_" + c) for c in UNIT_CONTACT_COLUMNS])
    candidates = q.join(unit, q["ul_id"] == unit["_unit"], "inner").select(
        *[F.col(c).alias("_c_" + c) for c in VOLUNTEER_COLUMNS],
        *["ul_" + c for c in UNIT_CONTACT_COLUMNS],
    ).withColumn("_candidate", F.lit(True))
    joined = identities.join(
        candidates,
        (identities["queteur_id"] == candidates["_c_id"]) & (identities["ul_id"] == candidates["_c_ul_id"]),
        "left",
    )
    ok = (F.col("status") == "ok") & F.col("_candidate").isNotNull()
    status = F.when(F.col("status") != "ok", F.col("status")).when(ok, F.lit("ok")).otherwise(F.lit("not_found"))
    return joined.select(
        "request_id", status.alias("status"),
        *[_detail(ok, F.col("_c_" + c)).alias(c) for c in VOLUNTEER_COLUMNS],
        *[_detail(ok, F.col("ul_" + c)).alias("ul_" + c) for c in UNIT_CONTACT_COLUMNS],
    )


def validate_tokens(requests: DataFrame) -> DataFrame:
    """Flags each unit-token request whose token has an acceptable shape."""
    return requests.select("request_id", "token", token_is_valid(F.col("token")).alias("valid"))


def settings_tokens(ul_settings: DataFrame) -> DataFrame:
    """One row per (token, settings row); a row carrying a token in both columns gives one."""
    return ul_settings.select(
        F.col("id").alias("settings_id"), "ul_id", "token_benevole", "token_benevole_1j",
        F.explode(F.array_distinct(F.array("token_benevole", "token_benevole_1j"))).alias("token"),
    ).filter(F.col("token").isNotNull())


UNIT_BY_TOKEN_DETAILS = [
    "settings_id", "token_benevole", "token_benevole_1j", "ul_id",
    "name", "phone", "latitude", "longitude", "address", "postal_code", "city", "email",
]


def units_by_token(requests: DataFrame, ul_settings: DataFrame, ul: DataFrame) -> DataFrame:
    """The unit a registration token belongs to, matched on either of its two tokens.

    The two-column OR becomes an equi-join on an exploded token column, and the
    per-token match count tells one match from none or several.
    """
    unit = ul.select(F.col("id").alias("ul_id"), "name", "phone", "latitude", "longitude",
                     "address", "postal_code", "city", "email")
    matches = settings_tokens(ul_settings).join(unit, on="ul_id", how="inner")
    per_token = matches.groupBy("token").agg(
        F.count(F.lit(1)).alias("_matches"),
        F.any_value(F.struct(*UNIT_BY_TOKEN_DETAILS)).alias("_match"),
    )
    checked = validate_tokens(requests)
    joined = checked.join(per_token, on="token", how="left")
    status = (
        F.when(~F.col("valid"), F.lit("invalid_token"))
        .when(F.col("_matches").isNull(), F.lit("not_found"))
        .when(F.col("_matches") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return joined.select(
        "request_id", status.alias("status"),
        *[_detail(ok, F.col("_match." + c)).alias(c) for c in UNIT_BY_TOKEN_DETAILS],
    )


def _preference_documents(ul_prefs: DataFrame) -> DataFrame:
    """Per unit, how many preference documents it has and one of them."""
    fields = list(DEFAULT_PREFERENCES)
    docs = ul_prefs.select(loose_id(F.col("ul_id")).alias("ul_id"), *fields).filter(F.col("ul_id").isNotNull())
    return docs.groupBy("ul_id").agg(
        F.count(F.lit(1)).alias("_docs"), F.any_value(F.struct(*fields)).alias("_doc")
    )


def unit_preferences(identities: DataFrame, ul_prefs: DataFrame) -> DataFrame:
    """The caller's unit preference document when it has exactly one, else the defaults."""
    joined = identities.join(_preference_documents(ul_prefs), on="ul_id", how="left")
    no_profile = F.col("status") != "ok"
    one = F.col("_docs") == 1
    status = F.when(no_profile, F.col("status")).when(one, F.lit("ok")).otherwise(F.lit("default"))
    out_ul = F.when(no_profile, F.lit(None)).when(one, F.col("ul_id")).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        "request_id", status.alias("status"), out_ul.alias("ul_id"),
        *[
            F.when(F.coalesce(one & ~no_profile, F.lit(False)), F.col("_doc." + f))
            .otherwise(F.lit(v)).alias(f)
            for f, v in DEFAULT_PREFERENCES.items()
        ],
    )


def caller_standing(
    identities: DataFrame, ul_prefs: DataFrame, this_year: DataFrame, all_time: DataFrame
) -> DataFrame:
    """The caller's own place in the two leaderboards of their unit.

    ``hidden`` where the unit's preferences, or the defaults, hide rankings;
    ``not_ranked`` where the all-time leaderboard lacks the caller.
    """
    joined = identities.join(_preference_documents(ul_prefs), on="ul_id", how="left")
    for name, ranking in (("year", this_year), ("all_time", all_time)):
        places = ranking.select(
            "ul_id", "queteur_id", F.col("position").alias(f"{name}_position"), F.col("amount").alias(f"{name}_amount")
        )
        sizes = ranking.groupBy("ul_id").agg(F.count("*").alias(f"{name}_volunteers"))
        joined = joined.join(places, on=["ul_id", "queteur_id"], how="left").join(sizes, on="ul_id", how="left")
    display = F.when(F.col("_docs") == 1, F.col("_doc.rq_display_queteur_ranking")).otherwise(
        DEFAULT_PREFERENCES["rq_display_queteur_ranking"]
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(display == "NON", "hidden")
        .when(F.col("all_time_position").isNull(), "not_ranked")
        .otherwise("ok")
    )
    ok = status == "ok"
    return joined.select(
        "request_id", status.alias("status"),
        _detail(ok, F.col("year_position")).alias("year_position"),
        _detail(ok, F.col("year_amount")).alias("year_amount"),
        _detail(ok, F.coalesce("year_volunteers", F.lit(0))).alias("year_volunteers"),
        *[_detail(ok, F.col(c)).alias(c) for c in ("all_time_position", "all_time_amount", "all_time_volunteers")],
    )


def unit_stats_lookup(identities: DataFrame, unit_stats: DataFrame) -> DataFrame:
    """The caller's unit row of the stored current-year statistics."""
    stat_cols = [c for c in unit_stats.columns if c != "ul_id"]
    per_unit = unit_stats.groupBy("ul_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*stat_cols)).alias("_row")
    )
    joined = identities.join(per_unit, on="ul_id", how="left")
    ok = (F.col("status") == "ok") & (F.col("_rows") == 1)
    status = F.when(F.col("status") != "ok", F.col("status")).when(ok, F.lit("ok")).otherwise(F.lit("not_found"))
    return joined.select(
        "request_id", status.alias("status"),
        _detail(ok, F.col("ul_id")).alias("ul_id"),
        *[_detail(ok, F.col("_row." + c)).alias(c) for c in stat_cols],
    )


def _callers(identities: DataFrame) -> DataFrame:
    return identities.filter(F.col("status") == "ok").select(
        "request_id", "uid", F.col("queteur_id").alias("_qid"), F.col("ul_id").alias("_ulid")
    )


def history_rows(
    callers: DataFrame, tq: DataFrame, q: DataFrame, pq: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """What a history shows of the volunteers that ``callers`` names: this year's live
    counted sessions with a known point, beside the callers' other columns.

    ``callers`` has the volunteer's id in ``_qid`` and unit in ``_ulid``; nothing is
    found when the volunteer belongs to another unit. The joins start from the
    callers, so only their sessions meet the points.
    """
    owners = q.select(F.col("id").alias("_owner"), F.col("ul_id").alias("_owner_ul"))
    known = callers.join(
        owners, (F.col("_qid") == F.col("_owner")) & (F.col("_ulid") == F.col("_owner_ul")), "inner"
    ).drop("_owner", "_owner_ul", "_ulid")
    counted = tq.filter(sessions.is_counted() & sessions.departs_in_year(as_of.year))
    points = pq.select(F.col("id").alias("point_quete_id"), F.col("name").alias("point_quete"))
    return (
        known.join(counted, F.col("_qid") == F.col("queteur_id"), "inner")
        .join(points, on="point_quete_id", how="inner")
        .select(
            *[c for c in known.columns if c != "_qid"],
            "id", "point_quete_id", "point_quete", "tronc_id",
            "depart_theorique", "depart", "retour", "comptage",
            money.amount().alias("amount"), money.weight().alias("weight"),
            hours_between("depart", "retour").alias("time_spent_in_hours"),
            "don_creditcard", "don_cheque",
        )
    )


def session_history(
    identities: DataFrame, tq: DataFrame, q: DataFrame, pq: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Each caller's counted sessions of this year, newest id first.

    The volunteer's unit must be the caller's unit (the session's own unit does
    not matter); sessions whose point is unknown are dropped.
    """
    # A request's rows are one volunteer's sessions of one year: a small group.
    newest_first = Window.partitionBy("request_id").orderBy(F.col("id").desc())
    return history_rows(_callers(identities), tq, q, pq, as_of).withColumn(
        "position", F.row_number().over(newest_first).cast("int")
    )


PREPARED_POINT_COLUMNS = ["name", "latitude", "longitude", "address", "postal_code", "city", "advice", "localization"]


def prepared_sessions(identities: DataFrame, tq: DataFrame, q: DataFrame, pq: DataFrame) -> DataFrame:
    """Each caller's planned sessions not yet both departed and returned, with point details.

    The session's own unit must be the caller's, and the volunteer must be active.
    Only the callers' sessions meet the points, whose advice texts are long.
    """
    active = q.filter(F.col("active") == F.lit(True)).select(F.col("id").alias("_qid"))
    callers = _callers(identities).join(active, on="_qid", how="left_semi")
    planned = tq.filter(sessions.is_open()).select(
        F.col("id").alias("tronc_queteur_id"), "ul_id", "queteur_id", "point_quete_id", "tronc_id",
        "depart_theorique", "depart",
    )
    points = pq.select(F.col("id").alias("point_quete_id"), *PREPARED_POINT_COLUMNS)
    return (
        callers.join(planned, (F.col("_qid") == F.col("queteur_id")) & (F.col("_ulid") == F.col("ul_id")), "inner")
        .join(points, on="point_quete_id", how="inner")
        .select(
            "request_id", "uid", "tronc_queteur_id", "queteur_id", "point_quete_id", "tronc_id",
            "depart_theorique", "depart", *PREPARED_POINT_COLUMNS,
        )
    )


UL_COLUMNS = [
    "id", "name", "phone", "address", "postal_code", "city", "email", "latitude", "longitude",
    "external_id", "id_structure_rattachement", "date_demarrage_activite", "date_demarrage_rcq",
    "publicDashboard", "spotfire_access_token",
]


def enabled_units(ul: DataFrame) -> DataFrame:
    """Units whose statistics the scheduled job rebuilds, oldest start first.

    A start date in the future still counts. The access token column is carried
    through untouched and is never logged.
    """
    enabled = ul.filter(F.col("date_demarrage_rcq").isNotNull()).select(*UL_COLUMNS)
    # The unit table is a fixed set of a few hundred rows: one task numbers them.
    oldest_first = Window.orderBy(F.col("date_demarrage_rcq").asc(), F.col("id").asc())
    return enabled.withColumn("position", F.row_number().over(oldest_first).cast("int"))


def eligible_volunteers(q: DataFrame) -> DataFrame:
    """Volunteers whose id may be copied into their app profile: a login uid, an id above
    0, a membership number of at least one byte (a single space counts) and active."""
    return q.filter(
        F.col("firebase_uid").isNotNull()
        & (F.col("id") > 0)
        & (F.octet_length("nivol") >= 1)
        & (F.col("active") == F.lit(True))
    )


def syncable_volunteers(q: DataFrame) -> DataFrame:
    """The eligible volunteers, numbered by unit then id."""
    return with_position(
        eligible_volunteers(q).select("id", "ul_id", "nivol", "firebase_uid"),
        [], [F.col("ul_id").asc_nulls_first(), F.col("id").asc()], dtype="bigint",
    )
