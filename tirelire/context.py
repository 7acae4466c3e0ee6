"""Session-level settings shared by the jobs: the clock and the work area."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Clock used when a job is not given one: the first instant after the last
# recorded campaign day of the collection tables. Override it per session with
# the ``spark.tirelire.asOf`` setting (``yyyy-MM-dd HH:mm:ss``).
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

AS_OF_SETTING = "spark.tirelire.asOf"
STORES_SETTING = "spark.tirelire.stores"


def as_of(spark: SparkSession, value: dt.datetime | None = None) -> dt.datetime:
    """The job clock: ``value`` if given, else the session setting, else the default."""
    if value is not None:
        return value
    text = spark.conf.get(AS_OF_SETTING, None)
    if text:
        return dt.datetime.fromisoformat(text)
    return DEFAULT_AS_OF


def work_area(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh temporary folder of its own; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        folder = tempfile.mkdtemp(prefix="tirelire-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table under the work area, unique to this call."""
    return f"{work_area(spark)}/tirelire/{name}-{uuid.uuid4().hex}"


def store_folder(spark: SparkSession, name: str) -> str:
    """Where the lasting table ``name`` is kept, the same folder in every run.

    It lies below the folder that the ``spark.tirelire.stores`` setting names.
    Without that setting each call gets a new folder, so a job starts afresh.
    """
    root = spark.conf.get(STORES_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else new_folder(spark, name)


def written_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the work area and read back.

    This cuts the lineage like a checkpoint but computes ``df`` only once
    (``Dataset.checkpoint`` runs the plan a second time to write it), and the
    copy lives in the shared folder, so a lost executor does not lose it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    # The schema is known: reading it back needs no pass over the file footers.
    return df.sparkSession.read.schema(df.schema).parquet(path)
