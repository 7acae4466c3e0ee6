"""Time spent between departure and return, on wall-clock timestamps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tirelire.sources.schemas import HOURS


def minutes_between(start: str, end: str) -> Column:
    """Whole minutes, truncated toward zero; a return before departure is negative.

    Subtracting zone-less timestamps gives their wall-clock distance, whatever
    the session time zone and its daylight-saving changes (``timestampdiff``
    would convert both through that zone).
    """
    return F.expr(f"CAST(CAST(`{end}` - `{start}` AS INTERVAL MINUTE) AS BIGINT)")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds, truncated toward zero, in wall-clock time."""
    return (end - start).cast("interval second").cast("bigint")


def hours_between(start: str, end: str) -> Column:
    """Whole seconds divided by 3600, rounded half up to 4 decimals."""
    seconds = seconds_between(F.col(start), F.col(end)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(Decimal(3600)), 4).cast(HOURS)


def day_bit(ts: Column) -> Column:
    """A one-bit mask of the day of the month of ``ts``.

    OR-ing these masks and counting the bits gives the number of distinct days
    of the month in a group without a distinct aggregation.
    """
    return F.pow(F.lit(2), F.dayofmonth(ts)).cast("bigint")


def days_in_mask(mask: Column) -> Column:
    """The number of days set in a day-of-month mask; 0 for no mask."""
    return F.coalesce(F.bit_count(mask).cast("bigint"), F.lit(0).cast("bigint"))


def wall_clock(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal; built from text, so no time zone shifts it."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


HOUR_MICROS = 3_600_000_000


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight on the wall clock."""
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("bigint")
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
