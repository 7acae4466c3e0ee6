"""Vectors of whole numbers, and centroids that are exact means of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components stay below this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``(vec_id, label, v)``: each component ``x`` of ``embedding`` as ``floor(scale * x)``.

    Rows are left out whose vector is NULL, has another number of components, or
    holds NULL, a non-finite number or one of 2**27 or more after scaling.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.filter((F.size("embedding") == dimensions) & whole).select(
        "vec_id", "label", scaled.cast("array<int>").alias("v")
    )


def as_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)


SUM_SCHEMA = "entry int, place int, total long, n long"


def sum_batch(totals: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """``SUM_SCHEMA`` rows: component sums and vector counts of the entries that have vectors."""
    used = np.flatnonzero(counts)
    width = totals.shape[1]
    columns = [np.repeat(used, width).astype(np.int32), np.tile(np.arange(width, dtype=np.int32), len(used)),
               totals[used].ravel(), np.repeat(counts[used], width)]
    return pa.record_batch([pa.array(c) for c in columns], ["entry", "place", "total", "n"])


def with_new_means(entries: np.ndarray, sums: DataFrame) -> np.ndarray:
    """``entries`` with each one that has vectors replaced by ``floor(sum / count)`` per component.

    ``sums`` holds what tasks made with ``sum_batch``. One row per component
    comes back, however many vectors there are.
    """
    added = sums.groupBy("entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = entries.copy()
    for entry, place, total, n in added.collect():
        moved[entry, place] = int(total) // n
    return moved
