"""Dealing documents into shards of nearly equal bytes.

Documents are ordered by a checksum of their text, so a shard is a mix of all
sources and equal texts lie side by side. A sample, drawn by size, shows where
to cut this order into many ranges. The ranges are then measured over all
documents, those that came out too full are cut once more, and consecutive
ranges make up a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.operators.ordering import with_position

SHARDS = 16
# Ranges are cut in two steps of this many each, so that a lookup compares a key
# with twice as many cuts and not with all of them.
STEP = 32
RANGES = STEP * STEP
# Expected number of keys drawn per range.
DRAWS_PER_RANGE = 32
# A range is overfull beyond this many times its share of all bytes or of all rows.
OVERFULL = 2
# Pieces made of a range that would overfill the shard in which it begins.
BORDER_PIECES = 32


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, text_crc32, key)``: ``size`` is the bytes of the text plus one, 1 for a NULL text.

    ``key`` orders documents by text, and equal texts by a hash of their ids.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sized.withColumn("key", F.shiftleft("text_crc32", 31) + F.xxhash64("doc_id").bitwiseAND(F.lit(0x7FFFFFFF)))


def range_cuts(sized: DataFrame, total: int) -> list[int]:
    """The ``RANGES - 1`` keys that cut the order of ``key`` into ranges, ascending.

    They are quantiles of a sample in which a row appears as often as its size
    holds the sampling step, the rest by chance. About ``RANGES *
    DRAWS_PER_RANGE`` keys are drawn, however many rows there are.
    """
    draws = F.col("size") * F.lit(RANGES * DRAWS_PER_RANGE / total)
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = sized.select("key", F.floor(draws + chance).cast("int").alias("times")).filter("times > 0")
    sample = drawn.agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat("key", F.col("times"))))).alias("keys"))
    places = F.sequence(F.lit(1), F.lit(RANGES - 1))
    return sample.select(F.transform(places, lambda i: F.get("keys", F.floor(i * F.size("keys") / RANGES).cast("int")))).first()[0]


def range_number(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` lie below ``key``, found in two steps."""

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut < key))

    groups = [cuts[i : i + STEP] for i in range(0, len(cuts), STEP)]
    group = below(F.lit([g[-1] for g in groups[:-1]]))
    return group * STEP + below(F.get(F.array(*[F.lit(g) for g in groups]), group))


def _totals(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))


def ranges_of(sized: DataFrame, total: int, rows: int, shards: int = SHARDS) -> DataFrame:
    """``sized`` with ``range`` and ``piece``: consecutive stretches of the order, none of them overfull.

    Pieces part the ranges that lie across the border of two shards, and those
    that hold more than their share. The latter are found where the sample
    missed by chance, where rows repeat as a whole, and where very many texts
    are short or empty.
    """
    ranged = stored(sized.withColumn("range", range_number(F.col("key"), range_cuts(sized, total))), "document-ranges")
    shares = F.greatest(F.col("bytes") * F.lit(RANGES / total), F.col("n") * F.lit(RANGES / rows))
    # One row per range from here on.
    end = F.sum("bytes").over(Window.orderBy("range"))
    first, last = [F.floor(at * F.lit(shards / total)) for at in (end - F.col("bytes"), end - 1)]
    full = _totals(ranged, ["range"]).withColumns({"shares": shares, "border": first != last}).filter(
        (F.col("border") | (F.col("shares") > OVERFULL)) & (F.col("n") > 1)
    )
    pieces = F.ceil("shares") * F.when(F.col("border"), BORDER_PIECES).otherwise(1)
    full = F.broadcast(stored(full.select("range", "n", pieces.alias("pieces")), "overfull-ranges"))
    parted = with_position(ranged.join(full, "range"), ["range"], [F.col("key"), F.col("doc_id")], "place", "long")
    piece = F.floor((F.col("place") - 1) * F.col("pieces") / F.col("n")).cast("int")
    whole = ranged.join(full, "range", "left_anti").withColumn("piece", F.lit(0))
    return whole.unionByName(parted.withColumn("piece", piece).select(*whole.columns))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` per row of ``docs``.

    Shards are numbered from 0 and hold nearly equal bytes, as far as whole
    documents allow. ``slot`` numbers a shard's rows from 0. A NULL text counts
    as an empty one. Rows that repeat are dealt each. With fewer rows than
    shards some shards stay empty; an empty table gives an empty one. Other
    columns are ignored.
    """
    sized = stored(measured(docs), "document-sizes")
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(1)), F.greatest(F.count("*"), F.lit(1))).first()
    pieces = stored(ranges_of(sized, total, rows, shards), "document-pieces")
    # A few thousand rows: no piece is one unless it has a share, or a range, of its own.
    order = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(order), F.lit(0)) * 2 + F.col("bytes")
    dealt = _totals(pieces, ["range", "piece"]).withColumn(
        "shard", F.least(F.floor(middle * F.lit(shards / (2 * total))), F.lit(shards - 1)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.select("range", "piece", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("range", "piece").orderBy("key", "doc_id")
    return pieces.join(F.broadcast(dealt), ["range", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot")
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """The shard of every document of ``documents``, with bytes as what is evened out."""
    return shard_documents(corpus_table(spark, location, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
