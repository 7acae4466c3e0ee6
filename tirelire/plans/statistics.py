"""Statistics and leaderboard jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelire.context import as_of
from tirelire.operators import sessions as S
from tirelire.operators import statistics as A
from tirelire.sources.tables import TableFolder


def session_measures(spark: SparkSession, location: str) -> DataFrame:
    """Money, weight and time spent for every collection session."""
    return S.session_measures(TableFolder(spark, location).tronc_queteur)


def volunteer_stats_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Per unit, volunteer and year: amount, gifts, weight, time, sessions, points, days, goal."""
    t = TableFolder(spark, location)
    return A.volunteer_stats_per_year(t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal)


def unit_stats_current_year(spark: SparkSession, location: str) -> DataFrame:
    """Per unit, this year's totals against the yearly goal."""
    t = TableFolder(spark, location)
    return A.unit_stats_current_year(t.tronc_queteur, t.point_quete, t.yearly_goal, as_of(spark))


def average_amount_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Average session amount per volunteer and year over live sessions."""
    return A.average_amount_per_year(TableFolder(spark, location).tronc_queteur)


def sessions_per_year(spark: SparkSession, location: str) -> DataFrame:
    """Number of live sessions per volunteer and year."""
    return A.sessions_per_year(TableFolder(spark, location).tronc_queteur)


def ranking_by_amount(spark: SparkSession, location: str) -> DataFrame:
    """All-time leaderboard of active volunteers within each unit."""
    t = TableFolder(spark, location)
    return A.ranking_by_amount(t.tronc_queteur, t.queteur)


def ranking_current_year(spark: SparkSession, location: str) -> DataFrame:
    """This year's leaderboard of active volunteers within each unit."""
    t = TableFolder(spark, location)
    return A.ranking_current_year(t.tronc_queteur, t.queteur, as_of(spark))


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """Number of sessions, deleted included, and number of app profiles."""
    t = TableFolder(spark, location)
    return A.table_counts(t.tronc_queteur, t.queteurs)
