"""Stored tables on immutable files: snapshots, unit replacement, patches, exports.

Spark cannot safely overwrite a folder it is reading, and a failed overwrite
would leave no table at all. A ``SnapshotStore`` therefore writes every new
state of a table to a folder of its own and only then records it as the next
version; readers take the newest recorded version. A failure before the record
leaves the previous version in place. A version is recorded by one rename that
fails if the version exists, so of two jobs that start from the same version
only one can publish, and the other starts again from the new one. This needs a
file system with atomic renames, as Spark's streaming checkpoints do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ``units`` lists the units whose rows a version replaces; NULL stands for the whole table.
POINTER_SCHEMA = "version BIGINT, path STRING, tag STRING, units ARRAY<BIGINT>"


Report = TypeVar("Report")


class StoreConflict(RuntimeError):
    """Another job published the version that this one was about to publish."""


def read_if_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was stored there yet.

    Any other failure to read it is raised: a table that cannot be read now
    must not be taken for an empty one and replaced.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Renames the folder ``source`` to ``target`` in one step; raises ``StoreConflict`` if ``target`` exists."""
    fs = spark._jvm.org.apache.hadoop.fs
    context = fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    try:
        context.rename(fs.Path(source), fs.Path(target), no_options)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            raise StoreConflict(target) from error
        raise


class SnapshotStore:
    """A table kept as numbered complete snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> DataFrame | None:
        return read_if_stored(self.spark, f"{self.root}/_versions/v*", POINTER_SCHEMA)

    def latest(self) -> tuple[int, str] | None:
        """(version, folder) of the newest published snapshot, if any."""
        versions = self._versions()
        if versions is None:
            return None
        row = versions.agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()
        return (row["v"]["version"], row["v"]["path"]) if row and row["v"] else None

    def has_tag(self, tag: str) -> bool:
        """Whether a snapshot was published with ``tag`` (e.g. a stream batch id)."""
        return self.tagged(tag) is not None

    def tagged(self, tag: str) -> int | None:
        """The newest version published with ``tag``, if any."""
        versions = self._versions()
        return None if versions is None else versions.filter(F.col("tag") == F.lit(tag)).agg(F.max("version")).first()[0]

    def _folder(self, path: str) -> DataFrame:
        reader = self.spark.read
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(path)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The snapshot ``version``, by default the newest; None when it was not published."""
        if version is None:
            found = self.latest()
            return None if found is None else self._folder(found[1])
        versions = self._versions()
        row = None if versions is None else versions.filter(F.col("version") == F.lit(version)).first()
        return None if row is None else self._folder(row["path"])

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)

    def publish(self, df: DataFrame, tag: str | None = None, after: int | None = None,
                units: list[int] | None = None) -> int:
        """Writes ``df`` as the next snapshot, then records it; returns its version.

        ``after`` is the version that ``df`` was made from, by default the
        newest. If there is a newer one by the time of recording,
        ``StoreConflict`` is raised and the store stays as it is.
        """
        if after is None:
            found = self.latest()
            after = 0 if found is None else found[0]
        # Each attempt writes folders of its own: a failed attempt may leave files
        # behind, and only the record decides which folder is current.
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.root}/v{after + 1:08d}-{attempt}"
        self._write(df, path)
        record = self.spark.createDataFrame([(after + 1, path, tag, units)], POINTER_SCHEMA)
        record.coalesce(1).write.parquet(f"{self.root}/_versions/new-{attempt}")
        rename_new(self.spark, f"{self.root}/_versions/new-{attempt}", f"{self.root}/_versions/v{after + 1:08d}")
        return after + 1

    def current(self, source: DataFrame, key: str) -> DataFrame:
        """The newest snapshot with the rows of ``source`` whose ``key`` it lacks; ``source`` while there is none.

        ``source`` is the table as other programs write it. Rows that the store
        has stay as stored.
        """
        stored = self.read()
        return source if stored is None else with_new_rows(stored, source, key)

    def update(self, change: Callable[[DataFrame], tuple[DataFrame, Report]], source: DataFrame, key: str) -> Report:
        """Publishes what ``change`` makes of the current table and returns its report.

        ``change`` gets ``current(source, key)`` and returns the new table and
        what else it has to tell. When another job publishes meanwhile, ``change`` runs
        again on that job's result, so no change is lost.
        """
        while True:
            found = self.latest()
            stored = None if found is None else self.read(found[0])
            table, report = change(source if stored is None else with_new_rows(stored, source, key))
            try:
                self.publish(table, after=0 if found is None else found[0])
                return report
            except StoreConflict:
                if self.latest() == found:
                    raise

    def replace_units(self, fresh: DataFrame, units: DataFrame) -> int:
        """Publishes the table with the rows of ``units`` replaced by ``fresh``; returns the version."""
        found = self.latest()
        stored = None if found is None else self.read(found[0])
        table = fresh if stored is None else replace_unit_rows(stored, fresh, units)
        return self.publish(table, after=0 if found is None else found[0])


class UnitStore(SnapshotStore):
    """A table of which a run writes only the units that it rebuilds.

    A version holds the whole table or the new rows of some units. Readers take
    each unit from the newest version that covers it; a unit that a version
    covers without rows has none. Files are ordered by unit, so a reader of one
    unit skips most of them. (A folder per unit would leave hundreds of tiny
    files in every version.)
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        super().__init__(spark, root, schema)

    def _write(self, df: DataFrame, path: str) -> None:
        # The volunteers of a very large unit are split over several files.
        ordered = df.repartitionByRange("ul_id", "queteur_id").sortWithinPartitions("ul_id", "queteur_id")
        ordered.write.mode("errorifexists").parquet(path)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version``, by default the newest."""
        versions = self._versions()
        if versions is None:
            return None
        known = versions if version is None else versions.filter(F.col("version") <= F.lit(version))
        # One short record per run, and a few hundred units.
        table, covered = None, []
        for record in known.orderBy(F.desc("version")).collect():
            rows = self._folder(record["path"])
            if covered:
                rows = rows.filter(F.col("ul_id").isNull() | ~F.col("ul_id").isin(covered))
            if record["units"] is None or set(record["units"]) - set(covered):
                table = rows if table is None else table.unionByName(rows)
            if record["units"] is None:
                break
            covered = sorted({*covered, *record["units"]})
        return None if table is None else table.select(self.schema.names)

    def replace_units(self, fresh: DataFrame, units: DataFrame) -> int:
        """Publishes ``fresh`` as all rows that ``units`` have from now on; returns the version."""
        found = self.latest()
        if found is None:
            return self.publish(fresh, after=0)
        ids = [row[0] for row in units.select("ul_id").distinct().orderBy("ul_id").collect()]
        return self.publish(fresh, after=found[0], units=ids)


class KeyedLog:
    """A growing log of which only some rows count, such as the newest per key.

    Rows are appended at the cost of the new rows. ``merged`` keeps what counts;
    once the log holds more rows than the last merged table, and more than
    ``least``, it is merged into a new one and starts over. So readers read
    little more than twice what counts, and all merging together costs a few
    times the rows appended. ``merged`` must not mind rows that were appended twice.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str,
                 merged: Callable[[DataFrame], DataFrame], least: int = 100_000):
        self.spark = spark
        self.schema = schema
        self.merged = merged
        self.least = least
        self.root = root.rstrip("/")
        self.table = SnapshotStore(spark, f"{self.root}/merged", schema)

    def _log(self, version: int) -> str:
        return f"{self.root}/after-{version:08d}"

    def append(self, rows: DataFrame) -> None:
        """Adds ``rows``; one job at a time may do so."""
        found = self.table.latest()
        version = 0 if found is None else found[0]
        append_rows(rows, self._log(version))
        added = self.spark.read.schema(self.schema).parquet(self._log(version)).count()
        if added > self.least and (found is None or added > self.table.read(version).count()):
            self.table.publish(self.read(), after=version)

    def read(self) -> DataFrame:
        """The rows that count so far."""
        found = self.table.latest()
        version = 0 if found is None else found[0]
        parts = [self.table.read(version), read_if_stored(self.spark, self._log(version), self.schema)]
        rows = self.spark.createDataFrame([], self.schema)
        for part in parts:
            rows = rows if part is None else rows.unionByName(part)
        return self.merged(rows)


def with_new_rows(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``stored`` and the rows of ``source`` whose ``key`` it lacks."""
    return stored.unionByName(source.join(stored.select(key), on=key, how="left_anti").select(*stored.columns))


def replace_unit_rows(target: DataFrame, fresh: DataFrame, units: DataFrame) -> DataFrame:
    """All rows of ``target`` outside ``units``, plus ``fresh``.

    A unit in ``units`` loses all its old rows even when ``fresh`` has none for
    it; rows of other units are kept as they were.
    """
    kept = target.join(units.select("ul_id").distinct(), on="ul_id", how="left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def patch_rows(target: DataFrame, patches: DataFrame, key: str, columns: dict[str, Column]) -> DataFrame:
    """Overwrites ``columns`` of the ``target`` rows that have a patch; never inserts.

    ``patches`` has one row per ``key`` and a ``_patched`` flag column set to
    true; ``columns`` maps each target column to its new value, an expression
    over the patch columns. A patch may set NULL, so old values are replaced by
    a match test, not by COALESCE.
    """
    joined = target.join(patches, on=key, how="left")
    hit = F.coalesce(F.col("_patched"), F.lit(False))
    return joined.select(
        *[
            (F.when(hit, columns[c]).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Appends ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Appends the rows of ``df`` whose ``key`` the Parquet table at ``path`` lacks, so a repeated run adds none."""
    stored = read_if_stored(df.sparkSession, path, df.schema)
    append_rows(df if stored is None else df.join(stored.select(key), on=key, how="left_anti"), path)


def export_documents(df: DataFrame, path: str) -> None:
    """Writes one JSON document per row, keeping NULL fields as JSON null."""
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
