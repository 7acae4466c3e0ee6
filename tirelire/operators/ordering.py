"""Positions (1, 2, 3, ...) within groups, computed without a single-task sort.

A window ``row_number`` sorts each group inside one task, and a global one
sends every row to one task. Here the rows are range-partitioned and sorted by
(group, order) across all tasks, so a group larger than a task's share is
split over several consecutive partitions. Each partition's rows per group are
counted, those small counts give each (partition, group) its starting offset,
and a row's position is its offset plus its rank inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelire.context import written_copy


def with_position(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    name: str = "position",
    dtype: str = "int",
) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row within its ``group_by`` group.

    ``order_by`` must make the order total (end it with a unique column), so
    that a recomputed partition produces the same positions.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_by]
    # The sorted copy is written to the shared work area: partition ids and row
    # ids are then fixed, whatever later stages or retries do.
    tagged = written_copy(
        df.orderBy(*keys, *order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "ordered",
    )
    per_part = tagged.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in group_by],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    # Group keys may be NULL, and a NULL key is a group of its own.
    cond = F.col("_part") == F.col("_o_part")
    for c in group_by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return tagged.join(offsets, on=cond, how="inner").select(
        *df.columns,
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(dtype).alias(name),
    )
