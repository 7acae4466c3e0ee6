"""Positions computed across tasks equal a window row_number, hot groups included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tirelire.operators.ordering import with_position


def _rows(spark):
    # Made-up rows: group 1 holds half of them, some groups are NULL, scores tie often.
    return spark.range(0, 20000).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.col("id") % 50).cast("bigint").alias("grp"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 97).cast("bigint").alias("score"),
    )


def test_grouped_positions_match_row_number(spark):
    df = _rows(spark)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = with_position(df, ["grp"], order)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("int"))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_global_positions_match_row_number(spark):
    df = _rows(spark)
    order = [F.col("grp").asc_nulls_first(), F.col("id").asc()]
    got = with_position(df, [], order, dtype="bigint")
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
