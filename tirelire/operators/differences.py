"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_fields(old: DataFrame, new: DataFrame, key: list[str], fields: list[str], kind: str) -> DataFrame:
    """One row per row and field whose value differs, with ``old_value`` and ``new_value`` as ``kind``.

    ``key`` identifies a row in each version; NULL is a key like any other.
    ``change`` is ``added`` or ``removed`` when only one version has the row,
    else ``changed``. Both versions are read once and meet in one aggregation.
    """
    values = F.struct(*[F.col(c).cast(kind).alias(c) for c in fields])
    missing = F.lit(None).cast(old.select(values.alias("v")).schema["v"].dataType)
    sides = old.select(*key, values.alias("old"), missing.alias("new")).unionByName(
        new.select(*key, missing.alias("old"), values.alias("new"))
    )
    rows = sides.groupBy(*key).agg(F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new")).filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in fields
    ])
    return rows.select(*key, change.alias("change"), F.explode(pairs).alias("pair")).filter(
        "NOT (pair.old_value <=> pair.new_value)"
    ).select(*key, "pair.field", "change", "pair.old_value", "pair.new_value")
