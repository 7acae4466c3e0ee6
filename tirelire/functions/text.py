"""Loosely typed ids, token shapes and ISO date-times in document fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_id(text: Column) -> Column:
    """An id stored as text, read the way a lenient integer parser reads it.

    Leading white space is skipped, then an optional sign and the digits that
    follow are taken; ``"12"``, ``" 12"`` and ``"12abc"`` give 12, while
    ``"abc"``, ``""`` and NULL give NULL.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def token_is_valid(token: Column) -> Column:
    """A registration token of an acceptable shape: 36 characters with exactly 4 hyphens.

    The hyphens may stand anywhere; NULL is not valid. No trimming or case change.
    """
    return F.coalesce(
        (F.char_length(token) == 36) & (F.regexp_count(token, F.lit("-")) == 4),
        F.lit(False),
    )


def iso_utc_to_wall_clock(text: Column) -> Column:
    """An ISO 8601 date-time with a zone suffix, as a zone-less UTC wall-clock value.

    ``2026-06-30T23:58:59.000Z`` gives ``2026-06-30 23:58:59``; an offset such as
    ``+02:00`` is subtracted. Unreadable text gives NULL. Only zone-less
    arithmetic is used, so the session time zone plays no part.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}:?\d{2})?$"
    local = F.regexp_extract(text, pattern, 1)
    zone = F.regexp_extract(text, pattern, 4)
    wall = F.nullif(F.regexp_replace(local, "T", " "), F.lit("")).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(zone, "[^0-9]", "")
    offset_minutes = F.when(
        F.length(digits) == 4,
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")),
    ).otherwise(F.lit(0))
    shifted = wall - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    # Text that names no zone at all is taken as UTC already.
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(shifted)
