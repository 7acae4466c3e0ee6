"""Campaign reports and data checks over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirelire.context import as_of, store_folder, written_copy
from tirelire.operators import changes as M
from tirelire.operators import checks as C
from tirelire.operators import outings
from tirelire.operators.dashboard import unit_dashboard as dashboard
from tirelire.operators import reports as Rp
from tirelire.operators.duplicates import duplicate_volunteers as duplicates
from tirelire.operators import forecast, neighbours, typing_errors
from tirelire.operators.follow_up import registration_follow_up as follow_up
from tirelire.operators.referents import referent_chain_roots as chain_roots
from tirelire.operators.unit_groups import parent_unit_totals as group_totals
from tirelire.sources.messages import decoded_once
from tirelire.sources.stores import SnapshotStore
from tirelire.sources.tables import TableFolder


def daily_unit_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and day of departure: sessions, volunteers, amount, weight and minutes."""
    return Rp.daily_unit_totals(TableFolder(spark, location).tronc_queteur)


def point_usage_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per collection point, including unused ones: sessions, volunteers, amount, last departure."""
    t = TableFolder(spark, location)
    return Rp.point_usage_stats(t.point_quete, t.tronc_queteur)


def session_state_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per unit, live sessions prepared, departed, returned or counted."""
    return Rp.session_state_counts(TableFolder(spark, location).tronc_queteur)


def denomination_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and year, coins and notes of each kind plus gifts, for bank deposits."""
    return Rp.denomination_totals(TableFolder(spark, location).tronc_queteur)


def unit_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and year, the amount beside the previous year's."""
    return Rp.unit_year_over_year(TableFolder(spark, location).tronc_queteur)


def unit_goal_progress(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and year, the amount as a share of the yearly goal."""
    t = TableFolder(spark, location)
    return Rp.unit_goal_progress(t.tronc_queteur, t.yearly_goal)


def volunteer_lifetime_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per volunteer, all-time counted sessions, amount, first and last departure, years."""
    t = TableFolder(spark, location)
    return Rp.volunteer_lifetime_totals(t.queteur, t.tronc_queteur)


def cumulative_daily_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and campaign year, the running total by day of departure."""
    return Rp.cumulative_daily_amounts(TableFolder(spark, location).tronc_queteur)


def new_and_returning_volunteers(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and year, first-time volunteers and those back from the year before."""
    return Rp.new_and_returning_volunteers(TableFolder(spark, location).tronc_queteur)


def departures_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Per unit, departures by wall-clock hour, to plan collection shifts."""
    return Rp.departures_by_hour(TableFolder(spark, location).tronc_queteur)


def approx_distinct_volunteers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct volunteers per unit and year."""
    return Rp.approx_distinct_volunteers(TableFolder(spark, location).tronc_queteur)


def approx_session_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimated median and 90th percentile of session amounts per unit and year."""
    return Rp.approx_session_amount_quantiles(TableFolder(spark, location).tronc_queteur)


def session_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Per unit, live sessions showing each kind of data problem."""
    t = TableFolder(spark, location)
    return C.session_quality_report(t.tronc_queteur, t.queteur, t.point_quete)


def quarantine_invalid_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Counted sessions that fail a check, with the reason. They are stored as
    ``quarantined-sessions``, and all other counted sessions as ``clean-sessions``."""
    t = TableFolder(spark, location)
    clean, quarantine = C.split_counted_sessions(
        written_copy(C.checked_sessions(t.tronc_queteur, t.point_quete), "checked-sessions")
    )
    SnapshotStore(spark, store_folder(spark, "clean-sessions")).publish(clean)
    store = SnapshotStore(spark, store_folder(spark, "quarantined-sessions"))
    store.publish(quarantine)
    return store.read()


def goal_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Unit-years with more than one goal row."""
    return C.goal_conflicts(TableFolder(spark, location).yearly_goal)


def unit_token_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Registration tokens carried by more than one unit-settings row."""
    return C.unit_token_conflicts(TableFolder(spark, location).ul_settings)


def registration_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Registration requests submitted more than once with identical content."""
    return C.registration_duplicates(TableFolder(spark, location).registration_requests)


def unit_setup_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Per unit: enabled, settings, preferences, this year's goal and points."""
    t = TableFolder(spark, location)
    return C.unit_setup_gaps(t.ul, t.ul_settings, t.ul_prefs, t.yearly_goal, t.point_quete, as_of(spark))


def unit_registration_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Per unit: requests received by token and profiles pending, approved, rejected."""
    t = TableFolder(spark, location)
    return C.unit_registration_funnel(t.ul, t.ul_settings, t.registration_requests, t.queteurs)


def profile_link_check(spark: SparkSession, location: str) -> DataFrame:
    """Profiles whose linked volunteer is missing or disagrees on uid or unit."""
    t = TableFolder(spark, location)
    return C.profile_link_check(t.queteurs, t.queteur)


def referent_chain_roots(spark: SparkSession, location: str) -> DataFrame:
    """For each volunteer, the top of their chain of referents and its length."""
    return chain_roots(TableFolder(spark, location).queteur)


def unit_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """One dashboard per unit: this year's totals against goal, leaderboard and preferences."""
    t = TableFolder(spark, location)
    return dashboard(t.ul, t.ul_prefs, t.tronc_queteur, t.queteur, t.point_quete, t.yearly_goal, as_of(spark))


def duplicate_volunteers(spark: SparkSession, location: str) -> DataFrame:
    """Volunteer records that belong to one person, across units."""
    return duplicates(TableFolder(spark, location).queteur)


def parent_unit_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and year, what the unit and all units below it collected together."""
    t = TableFolder(spark, location)
    return group_totals(t.ul, t.tronc_queteur)


def peak_boxes_out(spark: SparkSession, location: str) -> DataFrame:
    """Per unit and year, the most boxes out at the same time, to size the unit's stock."""
    return outings.peak_boxes_out(TableFolder(spark, location).tronc_queteur)


def point_hour_yield(spark: SparkSession, location: str) -> DataFrame:
    """Per collection point and hour of the day, what an hour of collecting brings."""
    t = TableFolder(spark, location)
    return outings.point_hour_yield(t.tronc_queteur, t.point_quete)


def registration_follow_up(spark: SparkSession, location: str) -> DataFrame:
    """Where each person who registered stands after all approvals, and which unit has to act."""
    t = TableFolder(spark, location)
    profiles = M.apply_approvals(t.queteurs, decoded_once(t.approval_messages))
    return follow_up(t.registration_requests, t.ul_settings, profiles)


def implausible_counts(spark: SparkSession, location: str) -> DataFrame:
    """Coin and note counts that are probably typing errors, to be recounted."""
    return typing_errors.implausible_counts(TableFolder(spark, location).tronc_queteur)


def overlapping_outings(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of sessions in which one volunteer, or one box, was out twice at the same time."""
    return outings.overlapping_outings(TableFolder(spark, location).tronc_queteur)


def nearby_points(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest other points of each collection point."""
    return neighbours.nearby_points(TableFolder(spark, location).point_quete)


def mistyped_unit_tokens(spark: SparkSession, location: str) -> DataFrame:
    """For registrations whose unit token belongs to no unit, the unit that was probably meant."""
    t = TableFolder(spark, location)
    return typing_errors.mistyped_unit_tokens(t.registration_requests, t.ul_settings)


def returning_volunteers_forecast(spark: SparkSession, location: str) -> DataFrame:
    """How likely each of this year's volunteers is to collect again next year, with a back test."""
    return forecast.returning_volunteers_forecast(TableFolder(spark, location).tronc_queteur, as_of(spark))
