"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.context import written_copy


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges pointing from the larger to the smaller node, each once, loops dropped."""
    return edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).filter("u != v").distinct()


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to its smallest neighbour (or to itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = written_copy(
        both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")), "least-neighbours"
    )
    larger = both.filter("v > u").join(least, "u")
    return _distinct_edges(larger.select(F.col("v").alias("u"), F.col("low").alias("v")))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the smallest of them."""
    least = written_copy(edges.groupBy("u").agg(F.min("v").alias("low")), "least-neighbours")
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _distinct_edges(moved.unionByName(least.select("u", F.col("low").alias("v"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``u`` and ``v``).

    ``component`` is the smallest node reachable. Each round hooks neighbours
    to the smallest node they know of, so stars form in a logarithmic number of
    rounds whatever the shape of the component. Smallest neighbours are found
    by an aggregation, which combines before it shuffles, and stored before they
    are joined back, so that Spark can split the rows of a node with very many
    neighbours over several tasks. Edges with a
    NULL end connect nothing; nodes without an edge to another node are absent.
    """
    current = written_copy(_distinct_edges(edges), "components")
    before = None
    while True:
        current = written_copy(_hook_smaller(_hook_larger(current)), "components")
        state = current.agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("h"),
        ).first()
        if before == state:
            return current.select(
                F.col("u").alias("node"), F.col("v").alias("component")
            ).unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
