"""Typing errors: unit tokens with a wrong character, counts that cannot be."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.functions.money import FACE_VALUES
from tirelire.operators import sessions
from tirelire.operators.lookups import settings_tokens
from tirelire.sources.schemas import DENOMINATION_COLUMNS, TOTAL

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(token: str) -> Column:
    return F.translate(F.trim(token), UPPER, LOWER)


def _halves(token: Column, length: Column) -> Column:
    """The first half of a token of ``length`` characters, and what follows it, as keys."""
    half = F.floor(length / 2).cast("int")
    start = F.char_length(token) - (length - half)
    return F.array(
        F.struct(length.alias("length"), F.lit("first").alias("half"), F.substring(token, F.lit(1), half).alias("part")),
        F.struct(length.alias("length"), F.lit("last").alias("half"), F.substring(token, start + 1, length - half).alias("part")),
    )


def mistyped_unit_tokens(requests: DataFrame, ul_settings: DataFrame) -> DataFrame:
    """``(request_id, ul_id, units)`` per registration whose token belongs to no unit.

    ``units`` counts the units with a token that equals the typed one, or is one
    character more, less or different, whatever the case of A to Z and the
    spaces around; ``ul_id`` is that unit if there is only one. One edit leaves
    the first or the last half of a token whole, so only tokens that share a half
    are compared. Each different typed token is looked up once.
    """
    known = settings_tokens(ul_settings)
    unknown = requests.select("request_id", F.col("ul_registration_token").alias("typed")).filter("typed IS NOT NULL").join(
        known.select(F.col("token").alias("typed")), "typed", "left_anti"
    )
    unknown = written_copy(unknown, "unknown-tokens")
    typed = unknown.select("typed").distinct().withColumn("t", _plain("typed"))
    length = F.char_length("t")
    lengths = F.filter(F.array(length - 1, length, length + 1), lambda n: n >= 0)
    typed = typed.withColumn("length", F.explode(lengths)).select(
        "typed", "t", F.explode(_halves(F.col("t"), F.col("length"))).alias("key")
    )
    units = known.select("ul_id", _plain("token").alias("u")).distinct()
    units = units.select("ul_id", "u", F.explode(_halves(F.col("u"), F.char_length("u"))).alias("key"))
    close = typed.join(units, "key").filter(F.levenshtein("t", "u", 1) >= 0)
    meant = written_copy(close.groupBy("typed").agg(
        F.count_distinct("ul_id").alias("units"), F.min("ul_id").alias("ul_id")
    ), "meant-units")
    return unknown.join(meant, "typed", "left").select(
        "request_id", F.when(F.col("units") == 1, F.col("ul_id")).alias("ul_id"), F.coalesce("units", F.lit(0)).alias("units")
    )


# A count is implausible beyond this many times what 99% of the sessions stay within.
USUAL_PERCENT, TIMES_USUAL = 99, 10


def usual_counts(counted: DataFrame) -> dict[str, int]:
    """Per denomination the smallest count that 99% of the sessions with a count do not exceed."""
    counts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("denomination"), F.col(c).alias("counted")) for c in DENOMINATION_COLUMNS
    ])).alias("c")
    # One row per denomination and different count, however many sessions there are.
    histogram = counted.select(counts).select("c.*").filter("counted IS NOT NULL").groupBy("denomination", "counted").agg(
        F.count("*").alias("n")
    )
    kind = Window.partitionBy("denomination")
    upto = F.sum("n").over(kind.orderBy("counted"))
    usual = histogram.withColumns({"upto": upto, "all": F.sum("n").over(kind)}).filter(
        F.col("upto") * 100 >= F.col("all") * USUAL_PERCENT
    ).groupBy("denomination").agg(F.min("counted"))
    return dict(map(tuple, usual.collect()))


def implausible_counts(tq: DataFrame) -> DataFrame:
    """``(id, denomination, ul_id, counted, usual_max, value)`` per coin or note count that is probably a typing error.

    Each denomination of the live counted sessions is judged by itself: a count
    is implausible beyond 10 times what is usual, and never at 10 or less.
    """
    counted = tq.filter(sessions.is_counted())
    usual = usual_counts(counted)
    suspects = [
        F.when(F.col(c) > TIMES_USUAL * max(usual[c], 1), F.struct(
            F.lit(c).alias("denomination"), F.col(c).alias("counted"), F.lit(usual[c]).alias("usual_max"),
            (F.col(c) * F.lit(Decimal(value))).cast(TOTAL).alias("value"),
        ))
        for c, value in zip(DENOMINATION_COLUMNS, FACE_VALUES) if c in usual
    ]
    kind = f"array<struct<denomination: string, counted: int, usual_max: int, value: {TOTAL.simpleString()}>>"
    return counted.select("id", "ul_id", F.explode(F.array(*suspects).cast(kind)).alias("s")).filter("s IS NOT NULL").select(
        "id", "s.denomination", "ul_id", "s.counted", "s.usual_max", "s.value"
    )
