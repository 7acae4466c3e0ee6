"""Mixing text sources to target shares of words.

Sources get target word counts by weight. Entropy balancing then finds the
document rates closest to taking every document once that meet each source's
target: by convex duality a document of size ``s`` is taken ``exp(tilt * s)``
times, with one tilt per source, which Newton steps find. The rates are rounded
into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.text import word_count
from tirelire.operators.ordering import with_position

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# A document, and so a source, is taken this many times at most.
MAX_COPIES = 3
# Newton steps stop when a source's words are this near to its target, as a share of it.
TOLERANCE = 1e-3
# Times that the words still missing after rounding are handed out again.
REFINEMENTS = 6


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, documents, target)`` per source of ``(source, size)`` rows.

    All words together are shared out by weight; what a source would get above
    ``max_copies`` times its size goes to the others by weight.
    """
    # One row per source from here on: the windows below order sources, never documents.
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    weighted = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    # Sources reach their limit in this order as the words given per unit of weight rise.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shared = weighted.withColumn(
        "per_weight",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    # The level rises as long as sources before it are rightly full, and falls after that.
    level = F.max("per_weight").over(everything)
    return shared.withColumn("level", level).select(
        "source", "source_size", "documents", F.least("most", F.col("weight") * F.col("level")).alias("target")
    )


def _rate(max_copies: int):
    return F.least(F.lit(float(max_copies)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))))


def source_tilts(cells: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, mean, target, tilt)``: the tilt at which each source meets its target.

    ``cells`` has the number ``n`` of documents per source and size. Each round
    sums the words taken and their slope per source and takes a Newton step on
    the dual; a step that leaves the interval known to hold the answer is
    replaced by its middle, so every source gets there.
    """
    state = targets.filter("source_size > 0").select(
        F.col("source").alias("of"), (F.col("source_size") / F.col("documents")).alias("mean"), "target",
        F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        F.lit(False).alias("done"),
    )
    while True:
        rate, share = _rate(max_copies), F.col("size") / F.col("mean")
        sums = cells.join(state, F.col("source").eqNullSafe(F.col("of"))).groupBy(
            "of", "mean", "target", "tilt", "low", "high", "done"
        ).agg(
            (F.sum(F.col("n") * F.col("size") * rate) - F.col("target")).alias("over"),
            F.sum(F.when(rate < max_copies, F.col("n") * F.col("size") * share * rate)).alias("slope"),
        )
        met = F.col("done") | (F.abs("over") <= TOLERANCE * F.col("target"))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") >= 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide("over", "slope")
        inside = (step > F.coalesce("new_low", F.lit(float("-inf")))) & (step < F.coalesce("new_high", F.lit(float("inf"))))
        middle = F.when(F.col("new_low").isNull(), F.col("new_high") * 2 - 1).when(
            F.col("new_high").isNull(), F.col("new_low") * 2 + 1
        ).otherwise((F.col("new_low") + F.col("new_high")) / 2)
        state = stored(
            sums.withColumns({"met": met, "new_low": low, "new_high": high}).select(
                "of", "mean", "target",
                F.when(F.col("met"), F.col("tilt")).when(inside, step).otherwise(middle).alias("tilt"),
                F.col("new_low").alias("low"), F.col("new_high").alias("high"), F.col("met").alias("done"),
            ),
            "source-tilts",
        )
        if state.filter("NOT done").isEmpty():
            return state.select(F.col("of").alias("source"), "mean", "target", "tilt")


def _rounded(cells: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """``(source, size, n, copies)``: whole copies per cell that add up to the target.

    Rounding running totals from the longest size down comes within about a
    document of the target. What is still missing, or too much, then goes to the
    longest sizes that fit into it, which at least halves the rest each time.
    """
    tilts = tilts.select(F.col("source").alias("of"), "mean", "target", "tilt")
    # A source has one row per distinct text length, so these windows stay small.
    source = Window.partitionBy("source")
    down = source.orderBy(F.desc("size"))
    counted = cells.join(tilts, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "upto", F.round(F.sum(F.col("n") * _rate(max_copies)).over(down)).cast("long")
    ).withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0)))
    for _ in range(REFINEMENTS):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        room = F.when(F.col("size") > F.abs("missing"), 0).when(
            F.col("missing") > 0, F.col("n") * max_copies - F.col("copies")
        ).otherwise(F.col("copies")) * F.col("size")
        before = F.coalesce(F.sum("room").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        share = F.greatest(F.lit(0.0), F.least(F.col("room"), F.abs("missing") - F.col("before")))
        change = F.floor(share / F.col("size")) * F.signum("missing").cast("long")
        counted = counted.withColumn("missing", missing).withColumn("room", room).withColumn("before", before).withColumn(
            "copies", F.col("copies") + change
        )
    return stored(counted.select("source", "size", "n", "copies"), "rounded-copies")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` per row of ``docs``.

    ``size`` is the text's number of words, 0 for a NULL text; ``copies`` says
    how often the mix takes the document, ``max_copies`` at most, and ``taken``
    is ``copies * size``. Texts without words are taken once and count for
    nothing. A NULL source is a source of its own, the last in order. Which of
    several documents of one source and size get an additional copy depends on a
    hash of their ids, so a rerun agrees. Rows that repeat count as documents of
    their own. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _with_copies(sized, weights, max_copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def _with_copies(sized: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """The rows of ``sized`` with ``source_size``, ``target``, ``copies`` and ``taken``."""
    columns = sized.columns
    sized = stored(sized, "document-sizes")
    targets = stored(source_targets(sized, weights, max_copies), "source-targets")
    cells = stored(sized.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    copies = _rounded(cells, source_tilts(cells, targets, max_copies), max_copies).select(
        F.col("source").alias("of"), F.col("size").alias("at"), "n", F.col("copies").alias("cell_copies")
    )
    placed = with_position(sized, ["source", "size"], [F.xxhash64("doc_id"), F.col("doc_id")], "place", "long")
    spread = F.floor(F.col("cell_copies") / F.col("n")) + F.when(
        F.col("place") <= F.col("cell_copies") % F.col("n"), 1
    ).otherwise(0)
    joined = placed.join(copies, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at")), "left").drop("of")
    named = targets.select(F.col("source").alias("of"), "source_size", "target")
    return joined.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        *columns, "source_size", "target", F.coalesce(spread, F.lit(1)).alias("copies"),
        F.coalesce(spread * F.col("size"), F.lit(0)).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Sources, NULL and empty texts are handled as by ``mix_sources``. Rows that
    share a ``doc_id`` are taken each as often as their own text and source
    say; of rows equal in all three, one is repeated for all.
    """
    row = F.xxhash64(docs["doc_id"], docs["source"], docs["text"])
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row.alias("_document"))
    copies = stored(_with_copies(sized, weights, max_copies).groupBy("_document").agg(
        F.sum("copies").cast("int").alias("_copies"), F.count("*").alias("_rows")
    ), "row-copies")
    taken = docs.join(copies.filter("_rows = 1"), row == F.col("_document"))
    repeated = copies.filter("_rows > 1")
    if not repeated.isEmpty():
        taken = taken.unionByName(docs.join(repeated, row == F.col("_document")).dropDuplicates(["_document"]))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How often the mix takes each document of ``documents``."""
    return mix_sources(corpus_table(spark, location, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
