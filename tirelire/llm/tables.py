"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelire.context import written_copy
from tirelire.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``name`` under ``location``, with the columns its files have."""
    return spark.read.parquet(table_path(location, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work area and read back.

    The shuffle files behind it are dropped as soon as it is written, so a job
    of several steps needs disk for its largest step, not for all of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return written_copy(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
