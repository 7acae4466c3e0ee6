"""Removal of repeated runs of lines.

The corpus is one long sequence of line ids. Prefix doubling sorts its suffixes:
the order by the first 2k lines follows from the order by the first k, at a
line and k lines further on. Suffixes that share a prefix form an interval of
that order; those alone in theirs cannot start a repeated run and drop out. Of
each repeated run the first copy in the corpus stays, the later ones go.

A long repeated run is the union of short ones that just reach the size at which
runs go: those that no longer do without their last line, or without their first.
Comparing these finds every line of the longest repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.text import let
from tirelire.operators.ordering import with_position

# A repeated run of lines goes if it has this many bytes: short lines such as
# "Yes." repeat by chance and only go inside longer runs.
MIN_RUN_BYTES = 50


def _line_table(docs: DataFrame, min_run_bytes: int) -> DataFrame:
    """``(document, doc_id, line, line_id, run, longest)`` per line of every text.

    ``run`` is how many lines from this one on hold ``min_run_bytes`` bytes, and
    ``longest`` how many do so only together with this one, at least ``run``;
    lines too near the end of their text for that have 0.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, doc_id, text in zip(*(c for c in batch.columns)):
                lines = text.as_py().split(b"\n")
                upto = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
                end = np.searchsorted(upto, upto[:-1] + min_run_bytes)
                n = len(lines)
                # From the end of the next line's own run on, this line is not needed to reach the size.
                last = np.maximum(end, np.append(end[1:], n + 1) - 1)
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, document.as_py())), pa.array([doc_id.as_py()] * n, pa.int64()),
                        pa.array(np.arange(n)),
                        pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, n).view(np.int64)),
                        pa.array(np.where(end <= n, end - np.arange(n), 0)),
                        pa.array(np.where(end <= n, last - np.arange(n), 0)),
                    ],
                    ["document", "doc_id", "line", "line_id", "run", "longest"],
                )

    texts = docs.filter("text IS NOT NULL").select(
        F.xxhash64("doc_id", "text").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    return texts.mapInArrow(split, "document long, doc_id long, line long, line_id long, run long, longest long")


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``suffixes`` that share their ``keys`` with another one, with ``rank``: the order of these keys."""
    shared = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    ranks = with_position(shared, [], [F.col(k) for k in keys], "place", "long")
    return suffixes.join(ranks, keys).select(
        "document", "doc_id", "line", "run", "longest", F.col("place").alias("rank")
    )


def repeated_runs(docs: DataFrame, min_run_bytes: int = MIN_RUN_BYTES) -> DataFrame:
    """``(document, line, run)``: runs of lines that together are all lines of repeated runs.

    ``document`` is the hash of a document's id and text. Doubling stops when no
    run to compare is longer than the depth reached, which depends on line lengths only.
    """
    lines = stored(_line_table(docs, min_run_bytes), "lines")
    depth, later = 1, []
    # Rows that repeat as a whole count as one document.
    suffixes = stored(_ranked(lines, ["line_id"]).distinct(), "suffixes")
    while True:
        # A run of up to twice the depth is known by the ranks of its first and last lines at this depth.
        after = suffixes.select("document", F.col("line").alias("at"), F.col("rank").alias("then"))
        now = suffixes.filter(f"longest >= {depth} AND run < {2 * depth}").withColumn("size", F.explode(
            F.sequence(F.greatest("run", F.lit(depth)), F.least("longest", F.lit(2 * depth - 1)))
        ))
        known = now.withColumn("at", F.col("line") + F.col("size") - depth).join(after, ["document", "at"])
        place = F.struct("doc_id", "document", "line")
        # Stored: Spark splits a hot run's rows in the join only if the sums have a shuffle of their own.
        first = stored(known.groupBy("rank", "then", "size").agg(F.min(place).alias("first")), "first-copies")
        later.append(stored(
            known.join(first, ["rank", "then", "size"]).filter(place != F.col("first")).select(
                "document",
                # A longer run adds its last line only: the shorter ones from the same line repeat with it.
                F.when(F.col("size") == F.col("run"), F.col("line")).otherwise(F.col("line") + F.col("size") - 1).alias("line"),
                F.when(F.col("size") == F.col("run"), F.col("run")).otherwise(1).alias("run"),
            ), "repeated-runs",
        ))
        if suffixes.filter(f"longest >= {2 * depth}").isEmpty():
            break
        further = suffixes.withColumn("at", F.col("line") + depth).join(after, ["document", "at"])
        suffixes = stored(_ranked(further, ["rank", "then"]), "suffixes")
        depth *= 2
    out = later[0]
    for more in later[1:]:
        out = out.unionByName(more)
    return out


def _with_repeated_lines(docs: DataFrame, min_run_bytes: int) -> DataFrame:
    """``docs`` with ``_gone``, the numbers (from 0) of the lines in repeated runs, NULL if none."""
    gone = repeated_runs(docs, min_run_bytes).select(
        "document", F.explode(F.sequence(F.col("line"), F.col("line") + F.col("run") - 1)).alias("line")
    ).groupBy(F.col("document").alias("_document")).agg(F.collect_set(F.col("line").cast("int")).alias("_gone"))
    return docs.join(gone, F.xxhash64(docs["doc_id"], docs["text"]) == gone["_document"], "left")


def _remaining(text: Column) -> Column:
    """``text`` without the lines numbered in ``_gone``."""
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda i: F.get(lines, i)
    ), "\n"))
    return F.when(F.col("_gone").isNull(), text).otherwise(kept)


def without_repeated_lines(docs: DataFrame, min_run_bytes: int = MIN_RUN_BYTES) -> DataFrame:
    """``docs`` with every line cut that lies in a repeated run of at least ``min_run_bytes`` bytes.

    A run is repeated if the same lines also follow each other earlier: in a
    document with a smaller ``doc_id`` or higher up in the same text. Overlapping
    runs merge, so whole passages go. A text of which no line is left becomes
    empty; NULL texts stay NULL. Rows that are equal in id and text are treated
    alike. Lines count as equal when their 64-bit hashes are.
    """
    marked = _with_repeated_lines(docs, min_run_bytes)
    return marked.select(*[_remaining(docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def line_removal(spark: SparkSession, location: str) -> DataFrame:
    """Every document of ``documents`` without repeated lines, and how many lines it lost."""
    marked = _with_repeated_lines(corpus_table(spark, location, "documents"), MIN_RUN_BYTES)
    return marked.select(
        "doc_id", F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"), _remaining(F.col("text")).alias("text")
    )
