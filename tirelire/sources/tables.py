"""Readers for the collection tables and the app's document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.sources.schemas import TABLES


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location`` (a file or a folder of files)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Declaring the schema keeps the types fixed whatever the files say and lets
    the Parquet scan prune columns and push filters down.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def read_jdbc_table(
    spark: SparkSession, url: str, name: str, lower_bound: int, upper_bound: int,
    num_partitions: int, properties: dict[str, str] | None = None, id_column: str = "id",
) -> DataFrame:
    """Read a relational table over JDBC in ``num_partitions`` parallel id ranges.

    Each task reads one range of ``id_column`` between the bounds (rows outside
    them still land in the first or last range), and the columns are cast to
    the declared types so the jobs see the same schema as from Parquet.
    """
    df = spark.read.jdbc(
        url, name, column=id_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


def read_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a document collection exported as JSON lines.

    Fields absent from a document come back NULL; loosely typed ids stay text
    until ``tirelire.functions.text.loose_id`` converts them.
    """
    return spark.read.schema(TABLES[name]).json(path)


class TableFolder:
    """The tables under one folder, by attribute: ``TableFolder(spark, loc).tronc_queteur``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.location, name)
