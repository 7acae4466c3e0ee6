"""Streaming jobs over a table folder, run until the current input is consumed.

Each job streams one table of the folder into stores under a fresh folder of
the work area, with its checkpoint beside them, waits for the stream to drain
(``availableNow``) and returns the resulting table. The same classes in
``tirelire.streaming.streams`` run continuously when started without
``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelire.context import as_of, new_folder
from tirelire.operators import changes as M
from tirelire.operators import statistics as A
from tirelire.sources.stores import SnapshotStore
from tirelire.sources.tables import TableFolder, table_path
from tirelire.streaming import streams as T


def _source(location: str, name: str) -> str:
    # A glob matches both a single Parquet file and a folder of part files.
    return table_path(location, name) + "*"


def stream_registration_approvals(spark: SparkSession, location: str) -> DataFrame:
    """Profiles after streaming every approval message through the approval job."""
    t = TableFolder(spark, location)
    root = new_folder(spark, "approval-stream")
    stream = T.ApprovalStream(spark, root, t)
    stream.start(_source(location, "approval_messages"), f"{root}/checkpoint").awaitTermination()
    return M.approved_profile_view(stream.current_profiles())


def stream_registration_requests(spark: SparkSession, location: str) -> DataFrame:
    """The registration table after streaming every registration request once."""
    root = new_folder(spark, "registration-stream")
    stream = T.RegistrationStream(spark, f"{root}/registrations", as_of(spark))
    stream.start(_source(location, "registration_requests"), f"{root}/checkpoint").awaitTermination()
    return stream.stored()


def stream_departures_and_returns(spark: SparkSession, location: str) -> DataFrame:
    """Departure and return times of every session after streaming the app's commands."""
    t = TableFolder(spark, location)
    root = new_folder(spark, "departure-stream")
    stream = T.DepartureStream(spark, root, t)
    stream.start(_source(location, "tronc_updates"), f"{root}/checkpoint").awaitTermination()
    return stream.sessions().select("id", "depart", "retour")


def stream_unit_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per-unit, per-year counted totals kept up to date from a stream of session rows."""
    root = new_folder(spark, "unit-totals-stream")
    stream = T.UnitTotalsStream(spark, f"{root}/totals")
    stream.start(_source(location, "tronc_queteur"), f"{root}/checkpoint").awaitTermination()
    return stream.current()


def stream_lookup_responses(spark: SparkSession, location: str) -> DataFrame:
    """One JSON response per read request, answered as the requests stream in."""
    t = TableFolder(spark, location)
    root = new_folder(spark, "lookup-stream")
    stats = SnapshotStore(spark, f"{root}/unit-stats")
    stats.publish(A.unit_stats_current_year(t.tronc_queteur, t.point_quete, t.yearly_goal, as_of(spark)))
    stream = T.LookupResponseStream(spark, f"{root}/responses", t, as_of(spark), stats)
    stream.start(_source(location, "lookup_requests"), f"{root}/checkpoint").awaitTermination()
    return stream.responses()
