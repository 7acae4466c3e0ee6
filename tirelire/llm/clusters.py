"""Clustering vectors around centroids, with exact arithmetic.

Vectors are cut into blocks of two components. Among many vectors a block holds
few different pairs, so batches of vectors are kept dictionary-encoded: each
pair once, and per vector the numbers of its pairs. A round then computes the
distance between a centroid and a pair once, and a vector's distance is the sum
of those of its pairs.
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
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1

# Components per block: two 32-bit integers are told apart as one of 64 bits.
BLOCK = 2


def dictionary_encoded(kept: DataFrame) -> DataFrame:
    """Batches of ``integer_vectors`` rows, one per row of the result.

    ``pairs`` lists the different pairs of the first block, then those of the
    second, and so on; ``starts`` says where each block's pairs begin, and
    ``codes`` holds, vector by vector, the places of its pairs in that list.
    Nothing is lost, and no batch grows with the table.
    """
    ids = dict(kept.dtypes)["vec_id"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = as_matrix(batch.column("v"), len(batch.column("v")[0])).astype(np.int32)
            pairs, codes, starts = [], [], [0]
            for block in np.ascontiguousarray(matrix).view(np.int64).T:
                different, code = np.unique(block, return_inverse=True)
                codes.append(code + starts[-1])
                pairs.append(different)
                starts.append(starts[-1] + len(different))
            lists = [batch.column("vec_id"), np.concatenate(pairs), starts[:-1], np.stack(codes, axis=1).ravel()]
            kinds = [batch.column("vec_id").type, pa.int64(), pa.int32(), pa.int32()]
            columns = [pa.ListArray.from_arrays([0, len(x)], pa.array(x, kind)) for x, kind in zip(lists, kinds)]
            yield pa.record_batch(columns, ["vec_ids", "pairs", "starts", "codes"])

    return kept.select("vec_id", "v").mapInArrow(
        encode, f"vec_ids array<{ids}>, pairs array<long>, starts array<int>, codes array<int>"
    )


class EncodedVectors:
    """One batch of dictionary-encoded vectors."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.vec_ids = row["vec_ids"].values
        self.starts = row["starts"].values.to_numpy()
        self.pairs = row["pairs"].values.to_numpy().view(np.int32).reshape(-1, BLOCK).astype(np.int64)
        self.codes = row["codes"].values.to_numpy().reshape(-1, len(self.starts))
        self.blocks = np.repeat(np.arange(len(self.starts)), np.diff(self.starts, append=len(self.pairs)))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the nearest centroid, the first of equally near ones, and the squared distance."""
        by_block = centroids.reshape(len(centroids), -1, BLOCK)
        parts = np.stack([((self.pairs - c[self.blocks]) ** 2).sum(axis=1) for c in by_block], axis=1)
        distances = np.zeros((len(self.codes), len(centroids)), np.int64)
        for code in self.codes.T:
            distances += parts[code]
        found = distances.argmin(axis=1)
        return found, distances[np.arange(len(found)), found]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Component sums per cluster, from how often its vectors have each pair."""
        places = cluster[:, None] * len(self.pairs) + self.codes
        uses = np.bincount(places.ravel(), minlength=clusters * len(self.pairs)).reshape(clusters, -1, 1)
        return np.add.reduceat(uses * self.pairs, self.starts, axis=1).reshape(clusters, -1)


def _encoded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedVectors]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield EncodedVectors({name: batch.column(name)[i] for name in batch.schema.names})


def _cluster_sums(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sums of the vectors that each centroid is nearest to, one set of rows per task."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for vectors in _encoded_batches(batches):
            cluster, _ = vectors.nearest(centroids)
            totals += vectors.sums(cluster, len(centroids))
            counts += np.bincount(cluster, minlength=len(centroids))
        yield sum_batch(totals, counts)

    return encoded.mapInArrow(add, SUM_SCHEMA)


def first_centroids(kept: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in order of these; fewer if there are fewer vectors.

    Vectors with the same id follow in their own order, and those without an id come last.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(order.asc_nulls_last(), "v").select("v").limit(clusters).collect()
    return np.array([row["v"] for row in first], np.int64)


def assigned(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` per encoded vector."""
    ids = encoded.schema["vec_ids"].dataType.elementType.simpleString()

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in _encoded_batches(batches):
            cluster, distance = vectors.nearest(centroids)
            yield pa.record_batch(
                [vectors.vec_ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"]
            )

    return encoded.mapInArrow(assign, f"vec_id {ids}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per usable row of ``vectors``.

    Components become ``floor(scale * x)``. ``integer_vectors`` tells which rows
    are left out. Rows that repeat are kept and count each; an empty table gives
    an empty one. A centroid that no vector is nearest to stays where it is.
    Other columns are ignored.
    """
    kept = stored(integer_vectors(vectors, dimensions, scale), "integer-vectors")
    encoded = stored(dictionary_encoded(kept), "encoded-vectors")
    centroids = first_centroids(kept, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = with_new_means(centroids, _cluster_sums(encoded, centroids))
    found = stored(assigned(encoded, centroids), "assigned-vectors")
    # One row per cluster.
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str):
        return F.get(F.lit(values).cast(f"array<{kind}>") if values else F.lit(None).cast(f"array<{kind}>"), F.col("cluster"))

    return found.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``."""
    return cluster_vectors(corpus_table(spark, location, "embeddings"))
