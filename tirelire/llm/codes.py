"""Compressing vectors into short codes, with exact arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of its codebook. All numbers are integers. Distances come from
matrix products in float64, which are exact while they stay below 2**53; so
integers are split into limbs, the products of limbs are exact, and their sum
is put together in 64-bit integers. Nearest entries and ties are therefore the
same on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored
from tirelire.llm.vectors import SUM_SCHEMA, as_matrix, integer_vectors, sum_batch, with_new_means

DIMENSIONS = 64
SCALE = 256
PARTS = 16
# Entries per codebook, 256 at most: a code is one byte per part.
ENTRIES = 64
ROUNDS = 2

# Limbs lie between -2**13 and 2**13, so a product of rows of up to 2**27 limbs stays below 2**53.
LIMB_BITS = 14


def limbs(values: np.ndarray) -> list[np.ndarray]:
    """Float matrices whose sum, each times ``2**(LIMB_BITS * its place)``, is ``values``."""
    out, half = [], 1 << LIMB_BITS - 1
    while values.any():
        low = ((values + half) & (2 * half - 1)) - half
        out.append(low.astype(np.float64))
        values = (values - low) >> LIMB_BITS
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, in 64-bit integers."""
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    right = limbs(b)
    for i, x in enumerate(limbs(a)):
        for j, y in enumerate(right):
            total += (x @ y).astype(np.int64) << LIMB_BITS * (i + j)
    return total


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the number of the nearest entry, the first of equally near ones, and the squared distance."""
    scores = (entries**2).sum(axis=1) - 2 * exact_product(vectors, entries.T)
    found = scores.argmin(axis=1)
    return found, scores[np.arange(len(found)), found] + (vectors**2).sum(axis=1)


def _by_part(batch: pa.RecordBatch, parts: int, width: int) -> np.ndarray:
    """The vectors of a batch as ``[part, vector, component]``."""
    matrix = as_matrix(batch.column("v"), parts * width).astype(np.int64)
    return matrix.reshape(-1, parts, width).transpose(1, 0, 2)


def _part_sums(kept: DataFrame, books: np.ndarray) -> DataFrame:
    """Sums of the vector parts that each codebook entry is nearest to, one set of rows per task."""
    parts, size, width = books.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            for part, vectors in enumerate(_by_part(batch, parts, width)):
                entry = part * size + nearest(vectors, books[part])[0]
                np.add.at(totals, entry, vectors)
                counts += np.bincount(entry, minlength=parts * size)
        yield sum_batch(totals, counts)

    return kept.select("v").mapInArrow(add, SUM_SCHEMA)


def learn_codebooks(kept: DataFrame, dimensions: int = DIMENSIONS, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as ``[part, entry, component]``, learned from all of ``integer_vectors`` rows.

    They start as the parts of the vectors with the smallest ids (ids that
    repeat in order of the vectors; NULL last); with fewer vectors than
    ``entries`` they are that much shorter. In each round every entry becomes
    the mean of the parts nearest to it, and one without any stays.
    """
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    start = np.array([row["v"] for row in first], np.int64).reshape(len(first), parts, dimensions // parts)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = with_new_means(books.reshape(-1, books.shape[2]), _part_sums(kept, books)).reshape(books.shape)
    return books


def encoded(kept: DataFrame, books: np.ndarray) -> DataFrame:
    """``(vec_id, label, code, error)``: two hex digits per part, and the squared distance to what they stand for."""
    parts, _, width = books.shape
    columns = kept.select("vec_id", "label", "v")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(vectors, book) for vectors, book in zip(_by_part(batch, parts, width), books)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            error = sum(distance for _, distance in found)
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error, pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    kinds = dict(columns.dtypes)
    return columns.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def decoded(codes: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``codes`` with ``embedding``: the vector that each ``code`` stands for."""
    tables = [F.array(*[F.lit((entry / scale).tolist()) for entry in book]) for book in books]
    numbers = [F.conv(F.substring("code", 2 * part + 1, 2), 16, 10).cast("int") for part in range(len(books))]
    return codes.withColumn("embedding", F.concat(*[F.get(table, number) for table, number in zip(tables, numbers)]))


def compress(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` per usable row of ``vectors``.

    Components become ``floor(scale * x)``. ``integer_vectors`` tells which rows
    are left out. Rows that repeat are kept and count each; an empty table gives
    an empty one. ``label_error`` adds up ``error`` over rows with an equal
    ``label``, NULL labels together. Other columns are ignored.
    """
    kept = stored(integer_vectors(vectors, dimensions, scale), "integer-vectors")
    books = learn_codebooks(kept, dimensions, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(encoded(kept, books), "vector-codes")
    # Stored, so that Spark knows its size and can split the rows of a label that most vectors have.
    per_label = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_codes(spark: SparkSession, location: str) -> DataFrame:
    """A code of 16 bytes for every usable vector of ``embeddings``."""
    return compress(corpus_table(spark, location, "embeddings"))
