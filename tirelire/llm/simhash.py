"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Distinct fingerprints are dealt into tiles by how many bits are set in each
quarter. Two fingerprints differ in at least as many bits as these counts do,
so tile pairs whose counts differ beyond the radius are skipped; the others
are compared exactly, fingerprint by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.words import pieces
from tirelire.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

QUARTERS = 4
QUARTER_BITS = 16
# Most fingerprints in a tile; larger tiles are cut into blocks of this size.
TILE_ROWS = 8192
# Fingerprints of one tile compared with a whole other tile at a time.
STRIP_ROWS = 256
# Pairs of fingerprints that a task compares, about: some seconds of work. Where that would
# take more tasks than the second number, each has more to do.
TASK_COMPARISONS = 1 << 30
MAX_TASKS = 20_000


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    A-Z are lower-cased. A bit is set if it is set in over half the shingle
    hashes, repeats included; a text shorter than a shingle is one shingle.
    """
    set_bits, shingles, words = np.zeros(64, np.float64), 0, []
    for piece in pieces(text):
        words = words[len(words) - shingle_words + 1 :] if len(words) >= shingle_words else words
        words += piece.lower().split()
        n = len(words) - shingle_words + 1
        if n > 0:
            grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), "<u8", n)
            set_bits += _bit_counts(hashes)
            shingles += n
    if not shingles and words:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")
        set_bits, shingles = _bit_counts(hashes), 1
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    counts = np.zeros(64, np.float64)
    for part in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.ones(len(part), np.float32) @ bits.astype(np.float32)
    return counts


def _row_hash(docs: DataFrame) -> Column:
    """The same for rows of ``docs`` that are equal in id and text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp, row)`` per row of ``docs``: the fingerprint as a signed long, and the hash of id and text."""

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [text_fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64)), batch.column(2)],
                ["doc_id", "fp", "row"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), _row_hash(docs).alias("row"))
    return texts.mapInArrow(of_batches, "doc_id long, fp long, row long")


def _tile_offsets(max_bits: int) -> list[int]:
    """Differences between the codes of a tile and those it must meet, one of each +/- pair."""
    steps = product(range(-max_bits, max_bits + 1), repeat=QUARTERS)
    near = {s for s in steps if sum(map(abs, s)) <= max_bits}
    return sorted(_tile_code(s) for s in near if s >= (0,) * QUARTERS)


def _tile_code(counts: Iterable):
    """One number for the bit counts of the quarters; differences of codes stay unique."""
    code = 0
    for c in counts:
        code = code * 64 + c
    return code


def _tiles(distinct: DataFrame) -> DataFrame:
    """``(tile, block, fps)``: distinct fingerprints gathered by bit counts, in bounded blocks."""

    def bits_set(i: int) -> Column:
        return F.bit_count(F.shiftrightunsigned("fp", QUARTER_BITS * i).bitwiseAND((1 << QUARTER_BITS) - 1))

    coded = distinct.select("fp", _tile_code([bits_set(i).cast("long") for i in range(QUARTERS)]).alias("tile"))
    # At most 17**4 tiles exist, so their sizes can be sent to every executor.
    sizes = coded.groupBy("tile").agg(F.ceil(F.count("*") / F.lit(TILE_ROWS)).alias("blocks"))
    dealt = coded.join(F.broadcast(sizes), "tile").withColumn("block", F.pmod(F.xxhash64("fp"), "blocks"))
    return dealt.groupBy("tile", "block").agg(F.collect_list("fp").alias("fps"))


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect what the links ``a[i] - b[i]`` connect: one per value at most."""
    values, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(index, 2)
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def _links_between(mine: np.ndarray, other: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all pairs of the two arrays that differ in ``max_bits`` bits or fewer."""
    found_a, found_b = [], []
    for start in range(0, len(mine), STRIP_ROWS):
        strip = mine[start : start + STRIP_ROWS]
        # Unsigned: of a negative number, numpy counts the bits of its absolute value.
        differing = (strip[:, None] ^ other[None, :]).view(np.uint64)
        i, j = np.nonzero(np.bitwise_count(differing) <= max_bits)
        a, b = strip[i], other[j]
        a, b = a[a != b], b[a != b]
        if len(a):
            a, b = _spanning(a, b)
            found_a.append(a)
            found_b.append(b)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _spanning(np.concatenate(found_a), np.concatenate(found_b))


def _block_pairs(tiles: DataFrame, max_bits: int) -> DataFrame:
    """``(tile, block, home, home_block)``: the blocks to compare, spread over tasks by both blocks.

    Only block numbers meet here, so that the fullest tile, whose blocks all
    meet each other, costs its task a few bytes per pair and no comparison.
    """
    offsets = F.array(*[F.lit(o).cast("long") for o in _tile_offsets(max_bits)])
    blocks = tiles.select("tile", "block", F.size("fps").cast("double").alias("rows"))
    visitors = blocks.select(
        F.explode(F.transform(offsets, lambda o: F.col("tile") + o)).alias("tile"),
        F.col("tile").alias("home"), F.col("block").alias("home_block"), F.col("rows").alias("visiting"),
    )
    # A tile meets itself once per pair of blocks.
    pairs = stored(blocks.join(visitors, "tile").filter("tile != home OR block <= home_block"), "block-pairs")
    work = pairs.agg(F.sum(F.col("rows") * F.col("visiting"))).first()[0] or 0
    tasks = max(tiles.sparkSession.sparkContext.defaultParallelism, int(work / TASK_COMPARISONS))
    keys = ["tile", "block", "home", "home_block"]
    return pairs.select(*keys).repartition(min(tasks, MAX_TASKS), *keys)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(u, v)`` links that connect all fingerprints within ``max_bits`` bits of each other.

    Within a pair of tiles only a spanning set of links is returned, so a large
    group of near copies gives about one link per fingerprint, not all its pairs.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _links_between(mine.values.to_numpy(), other.values.to_numpy(), max_bits)
                for mine, other in zip(batch.column(0), batch.column(1))
            ]
            if links:
                yield pa.record_batch([pa.array(np.concatenate(ends)) for ends in zip(*links)], ["u", "v"])

    tiles = stored(_tiles(distinct), "fingerprint-tiles")
    pairs = _block_pairs(tiles, max_bits)
    mine = tiles.select("tile", "block", "fps")
    other = tiles.select(F.col("tile").alias("home"), F.col("block").alias("home_block"), F.col("fps").alias("visiting"))
    met = pairs.join(mine, ["tile", "block"]).join(other, ["home", "home_block"])
    return met.select("fps", "visiting").mapInArrow(compare, "u long, v long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``fingerprints`` of ``docs`` with ``root``, unique per group, and ``component_id``, its smallest id."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    labelled = distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(labelled.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over any
    number of links. NULL and word-less texts have fingerprint zero and are
    linked like any other; rows that repeat a ``doc_id`` are judged one by one;
    rows without a ``doc_id`` are linked but never name a group. Other columns
    of ``docs`` are ignored.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with its smallest ``doc_id``.

    If several texts of a group have that id, the smallest fingerprint decides.
    Rows without a ``doc_id`` cannot be told apart and stay.
    """
    place = F.struct("doc_id", "fp", "row")
    grouped = stored(_grouped(docs, shingle_words, max_bits).filter("doc_id IS NOT NULL"), "grouped-documents")
    # Stored: Spark splits a large group's rows in the join only if the sums have a shuffle of their own.
    first = stored(grouped.groupBy("root").agg(F.min(place).alias("first")), "first-documents")
    copies = grouped.join(first, "root").filter(place != F.col("first")).select(F.col("row").alias("_row")).distinct()
    repeated = stored(
        grouped.groupBy("row").agg(F.count("*").alias("n")).filter("n > 1").join(
            first.select("first.row"), "row", "left_semi"
        ).select(F.col("row").alias("_row")), "repeated-documents",
    )
    if repeated.isEmpty():
        return docs.join(copies, _row_hash(docs) == copies["_row"], "left_anti")
    others = copies.unionByName(repeated)
    once = docs.join(repeated, _row_hash(docs) == repeated["_row"]).dropDuplicates(["_row"]).select(*docs.columns)
    return docs.join(others, _row_hash(docs) == others["_row"], "left_anti").unionByName(once)


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(corpus_table(spark, location, "documents"))
