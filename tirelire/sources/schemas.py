"""Declared schemas of the collection tables, documents, requests and messages."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)
HOURS = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Coin and note counts of a collection box, in counting order.
DENOMINATION_COLUMNS = [
    "cent1", "cents2", "cents5", "cents10", "cents20", "cents50", "euro1", "euro2",
    "euro5", "euro10", "euro20", "euro50", "euro100", "euro200", "euro500",
]

TRONC_QUETEUR = _schema(
    ("id", LongType()), ("ul_id", LongType()), ("queteur_id", LongType()),
    ("point_quete_id", LongType()), ("tronc_id", LongType()),
    ("depart_theorique", TimestampNTZType()), ("depart", TimestampNTZType()),
    ("retour", TimestampNTZType()), ("comptage", TimestampNTZType()),
    *[(c, IntegerType()) for c in DENOMINATION_COLUMNS],
    ("don_cheque", MONEY), ("don_creditcard", MONEY), ("deleted", BooleanType()),
)

QUETEUR = _schema(
    ("id", LongType()), ("email", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("secteur", IntegerType()), ("nivol", StringType()),
    ("mobile", StringType()), ("created", TimestampNTZType()), ("updated", TimestampNTZType()),
    ("ul_id", LongType()), ("active", BooleanType()), ("man", BooleanType()),
    ("birthdate", DateType()), ("qr_code_printed", BooleanType()),
    ("referent_volunteer", LongType()), ("anonymization_token", StringType()),
    ("anonymization_date", TimestampNTZType()), ("firebase_uid", StringType()),
)

UL = _schema(
    ("id", LongType()), ("name", StringType()), ("phone", StringType()),
    ("address", StringType()), ("postal_code", StringType()), ("city", StringType()),
    ("email", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("external_id", LongType()), ("id_structure_rattachement", LongType()),
    ("date_demarrage_activite", TimestampNTZType()), ("date_demarrage_rcq", TimestampNTZType()),
    ("publicDashboard", StringType()), ("spotfire_access_token", StringType()),
)

POINT_QUETE = _schema(
    ("id", LongType()), ("ul_id", LongType()), ("name", StringType()),
    ("address", StringType()), ("postal_code", StringType()), ("city", StringType()),
    ("advice", StringType()), ("localization", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
)

YEARLY_GOAL = _schema(
    ("id", LongType()), ("ul_id", LongType()), ("year", IntegerType()), ("amount", MONEY),
)

UL_SETTINGS = _schema(
    ("id", LongType()), ("ul_id", LongType()),
    ("token_benevole", StringType()), ("token_benevole_1j", StringType()),
)

UL_PREFS = _schema(
    ("doc_id", StringType()), ("ul_id", StringType()),
    ("rq_display_daily_stats", BooleanType()),
    ("rq_display_queteur_ranking", StringType()),
    ("rq_autonomous_depart_and_return", BooleanType()),
)

# One row of a volunteer's cached session history, as stored in the profile.
HISTORY_ENTRY = _schema(
    ("id", LongType()), ("point_quete_id", LongType()), ("point_quete", StringType()),
    ("tronc_id", LongType()), ("depart_theorique", TimestampNTZType()),
    ("depart", TimestampNTZType()), ("retour", TimestampNTZType()),
    ("comptage", TimestampNTZType()), ("amount", TOTAL), ("weight", TOTAL),
    ("time_spent_in_hours", HOURS), ("don_creditcard", MONEY), ("don_cheque", MONEY),
)

QUETEURS = _schema(
    ("uid", StringType()), ("ul_id", StringType()), ("queteur_id", StringType()),
    ("secteur", IntegerType()), ("registration_approved", BooleanType()),
    ("reject_reason", StringType()), ("queteur_registration_token", StringType()),
    ("historiqueTQ", ArrayType(HISTORY_ENTRY, True)),
    ("historiqueTQLastUpdate", StringType()), ("approval_seq", LongType()),
)

TRONC_UPDATES = _schema(
    ("seq", LongType()), ("uid", StringType()), ("tqId", LongType()),
    ("isDepart", BooleanType()), ("date", TimestampNTZType()),
)

APPROVAL_MESSAGES = _schema(
    ("seq", LongType()), ("data", StringType()), ("publish_time", TimestampNTZType()),
)

REGISTRATION_REQUESTS = _schema(
    ("request_id", LongType()), ("uid", StringType()), ("sign_in_provider", StringType()),
    ("first_name", StringType()), ("last_name", StringType()), ("email", StringType()),
    ("nivol", StringType()), ("mobile", StringType()), ("ul_registration_token", StringType()),
    ("benevole_referent", StringType()), ("man", IntegerType()), ("secteur", IntegerType()),
    ("birthdate", DateType()),
)

LOOKUP_REQUESTS = _schema(
    ("request_id", LongType()), ("endpoint", StringType()), ("uid", StringType()),
    ("token", StringType()), ("requested_at", TimestampNTZType()),
)

# The stored registration table written by the registration job.
QUETEUR_REGISTRATION = _schema(
    ("request_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("nivol", StringType()), ("mobile", StringType()),
    ("secteur", IntegerType()), ("man", BooleanType()), ("birthdate", DateType()),
    ("ul_registration_token", StringType()), ("benevole_referent", StringType()),
    ("firebase_uid", StringType()), ("firebase_sign_in_provider", StringType()),
    ("created", TimestampNTZType()), ("queteur_registration_token", StringType()),
)

# Stored statistics per unit, volunteer and year.
VOLUNTEER_STATS = _schema(
    ("ul_id", LongType()), ("queteur_id", LongType()), ("year", IntegerType()),
    ("first_name", StringType()), ("last_name", StringType()),
    ("amount", TOTAL), ("amount_cb", TOTAL), ("amount_year_objective", TOTAL), ("weight", TOTAL),
    ("time_spent_in_minutes", LongType()), ("number_of_tronc_queteur", LongType()),
    ("number_of_point_quete", LongType()), ("total_number_of_point_quete", LongType()),
    ("number_of_days_quete", LongType()),
)

TABLES: dict[str, StructType] = {
    "tronc_queteur": TRONC_QUETEUR,
    "queteur": QUETEUR,
    "ul": UL,
    "point_quete": POINT_QUETE,
    "yearly_goal": YEARLY_GOAL,
    "ul_settings": UL_SETTINGS,
    "ul_prefs": UL_PREFS,
    "queteurs": QUETEURS,
    "tronc_updates": TRONC_UPDATES,
    "approval_messages": APPROVAL_MESSAGES,
    "registration_requests": REGISTRATION_REQUESTS,
    "lookup_requests": LOOKUP_REQUESTS,
}
