"""Decoding of the approval messages into typed registration decisions.

A message body is standard base64 of a UTF-8 JSON object. The fields of a
decision are parsed into variants, so each one's JSON type can be checked: a
field of the wrong type is NULL, and a message that does not decode, is not an
object, or lacks a token, an id or an approval is ``malformed``. Other fields
may hold anything that is valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.functions.text import loose_id

DECISION_COLUMNS = [
    "id", "queteur_id", "ul_id", "secteur", "registration_approved", "reject_reason",
    "queteur_registration_token",
]

PAYLOAD_FIELDS = ["id", "ul_id", "secteur", "registration_approved", "reject_reason", "queteur_registration_token"]
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _kind(value: Column) -> Column:
    """The JSON type of a variant value: OBJECT<...>, STRING, BIGINT, DECIMAL(..), BOOLEAN, ..."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def _text(value: Column, kind: Column, numbers_too: bool) -> Column:
    ok = kind == "STRING"
    if numbers_too:
        ok = ok | _is_number(kind)
    return F.when(ok, value.cast("string"))


def decoded_once(messages: DataFrame) -> DataFrame:
    """``decode_approvals`` written once to the shared work area and read back.

    Decoding parses every message; jobs that use the decisions several times
    (the new profiles and the outcomes) parse them once this way.
    """
    return written_copy(decode_approvals(messages), "decisions")


def decode_approvals(messages: DataFrame) -> DataFrame:
    """One typed decision per distinct ``seq``, with ``status`` ``ok`` or ``malformed``.

    ``id`` is the payload's id as text (a number as its digits) and is also the
    decision's ``queteur_id``, parsed leniently; the payload's own
    ``queteur_id`` field is ignored. ``ul_id`` may be a number or text.
    """
    distinct = messages.dropDuplicates(["seq"])
    body = F.try_validate_utf8(F.try_to_binary(F.col("data"), F.lit("base64")).cast("string"))
    # Parsed as the only element of an array, so that nothing may follow the object.
    payload = f"array<struct<{', '.join(f'{name} variant' for name in PAYLOAD_FIELDS)}>>"
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), payload, STRICT_JSON)
    decoded = distinct.select("seq", F.when(F.size(listed) == 1, F.get(listed, F.lit(0))).alias("_p"))
    fields = {name: (F.col(f"_p.{name}"), _kind(F.col(f"_p.{name}"))) for name in PAYLOAD_FIELDS}
    v, k = fields["id"]
    id_text = _text(v, k, numbers_too=True)
    v, k = fields["ul_id"]
    ul_text = _text(v, k, numbers_too=True)
    v, k = fields["secteur"]
    secteur = F.when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), v.try_cast("int"))
    v, k = fields["registration_approved"]
    approved = F.when(k == "BOOLEAN", v.cast("boolean"))
    v, k = fields["reject_reason"]
    reason = _text(v, k, numbers_too=False)
    v, k = fields["queteur_registration_token"]
    token = _text(v, k, numbers_too=False)
    typed = decoded.select(
        "seq", id_text.alias("id"), loose_id(id_text).alias("queteur_id"),
        loose_id(ul_text).alias("ul_id"), secteur.alias("secteur"),
        approved.alias("registration_approved"), reason.alias("reject_reason"),
        token.alias("queteur_registration_token"),
    )
    ok = (
        F.col("id").isNotNull() & F.col("registration_approved").isNotNull()
        & F.col("queteur_registration_token").isNotNull()
    )
    return typed.select(
        "seq",
        F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in DECISION_COLUMNS],
    )
