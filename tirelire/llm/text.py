"""Column expressions over texts, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column, between: str = WHITE_SPACE) -> Column:
    """The words of ``text`` in order, split at ``between``; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``, 0 for a NULL text."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def windows(items: Column, length: int) -> Column:
    """A hash of every run of ``length`` consecutive ``items``, in order of their starts."""
    starts = F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - (length - 1))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(F.slice(items, i, length)))
