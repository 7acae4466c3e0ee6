"""Data checks: session quality, quarantine before statistics, goal and token
conflicts, duplicate registrations, unit set-up gaps and profile links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.functions import money
from tirelire.functions.text import loose_id
from tirelire.operators import sessions
from tirelire.operators.lookups import settings_tokens


def session_quality_report(tq: DataFrame, q: DataFrame, pq: DataFrame) -> DataFrame:
    """Per unit and kind of problem, the number of live sessions showing it.

    A session may show several problems. Sessions are first counted per unit,
    volunteer and point, so that a busy or missing one is a single row in the
    joins that look for it.
    """
    points = pq.select(F.col("id").alias("point_quete_id"), F.lit(True).alias("_point"))
    owners = q.select(F.col("id").alias("queteur_id"), F.lit(True).alias("_volunteer"),
                      F.col("ul_id").alias("_volunteer_ul"))
    of_session = {
        "counted_without_depart": F.col("comptage").isNotNull() & F.col("depart").isNull(),
        "return_before_depart": F.col("retour") < F.col("depart"),
        "over_12_hours": F.col("retour") > F.col("depart") + F.make_dt_interval(hours=F.lit(12)),
        "null_amount_when_counted": F.col("comptage").isNotNull() & money.amount_cents().isNull(),
    }
    of_links = {
        "missing_point": F.col("_point").isNull(),
        "unknown_volunteer": F.col("_volunteer").isNull(),
        "unit_differs_from_volunteer": F.col("_volunteer").isNotNull()
        & ~F.col("_volunteer_ul").eqNullSafe(F.col("ul_id")),
    }
    counted = tq.filter(sessions.is_live()).groupBy("ul_id", "queteur_id", "point_quete_id").agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(found).alias(name) for name, found in of_session.items()]
    )
    checked = counted.join(points, on="point_quete_id", how="left").join(owners, on="queteur_id", how="left")
    per_unit = checked.groupBy("ul_id").agg(
        *[F.sum(name).alias(name) for name in of_session],
        *[F.sum(F.when(found, F.col("_all")).otherwise(0)).alias(name) for name, found in of_links.items()],
    )
    return per_unit.unpivot("ul_id", [*of_session, *of_links], "issue", "sessions").filter("sessions > 0")


def quarantine_reason(points_known: str = "_point"):
    """The first failed rule of a counted session, or NULL when it is clean."""
    return (
        F.when(F.col("depart").isNull(), F.lit("no_depart"))
        .when(F.col("retour").isNotNull() & (F.col("retour") < F.col("depart")), F.lit("negative_duration"))
        .when(money.amount_cents().isNull(), F.lit("null_amount"))
        .when(F.col(points_known).isNull(), F.lit("unknown_point"))
    )


def checked_sessions(tq: DataFrame, pq: DataFrame) -> DataFrame:
    """The live counted sessions with ``reason``, the first failed rule, NULL for clean ones."""
    points = pq.select(F.col("id").alias("point_quete_id"), F.lit(True).alias("_point")).distinct()
    return tq.filter(sessions.is_counted()).join(points, on="point_quete_id", how="left").select(
        *tq.columns, quarantine_reason().alias("reason")
    )


def split_counted_sessions(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of ``checked_sessions``.

    Each checked session lands in exactly one of them: the clean table keeps
    all session columns unchanged, the quarantine gives id, unit and reason.
    """
    return (
        checked.filter("reason IS NULL").drop("reason"),
        checked.filter("reason IS NOT NULL").select("id", "ul_id", "reason"),
    )


def goal_conflicts(yearly_goal: DataFrame) -> DataFrame:
    """Unit-years carried by several goal rows, with their ids and distinct amounts."""
    return (
        yearly_goal.groupBy("ul_id", "year")
        .agg(
            F.count(F.lit(1)).alias("goal_rows"),
            F.sort_array(F.collect_list("id")).alias("goal_ids"),
            F.count_distinct("amount").alias("distinct_amounts"),
        )
        .filter(F.col("goal_rows") > 1)
    )


def unit_token_conflicts(ul_settings: DataFrame) -> DataFrame:
    """Registration tokens carried by more than one settings row."""
    tokens = settings_tokens(ul_settings)
    return (
        tokens.groupBy("token")
        .agg(
            F.sort_array(F.collect_set("settings_id")).alias("settings_ids"),
            F.sort_array(F.collect_set("ul_id")).alias("ul_ids"),
        )
        .filter(F.size("settings_ids") > 1)
    )


def registration_duplicates(requests: DataFrame) -> DataFrame:
    """Groups of requests equal in every column but ``request_id`` (NULL equal to NULL)."""
    content = [c for c in requests.columns if c != "request_id"]
    return (
        requests.groupBy(*content)
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.sort_array(F.collect_list("request_id")).alias("request_ids"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_request_id", "request_ids", "copies")
    )


def unit_setup_gaps(
    ul: DataFrame, ul_settings: DataFrame, ul_prefs: DataFrame, yearly_goal: DataFrame, pq: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Per unit: enabled, and how many settings rows, preference documents, goals for
    this year and collection points it has."""
    def count_by(df: DataFrame, key, name: str) -> DataFrame:
        return df.groupBy(key.alias("ul_id")).agg(F.count(F.lit(1)).alias(name))

    parts = [
        count_by(ul_settings, F.col("ul_id"), "settings_rows"),
        count_by(ul_prefs, loose_id(F.col("ul_id")), "prefs_documents"),
        count_by(yearly_goal.filter(F.col("year") == as_of.year), F.col("ul_id"), "goal_rows_2026"),
        count_by(pq, F.col("ul_id"), "points"),
    ]
    out = ul.select(F.col("id").alias("ul_id"), F.col("date_demarrage_rcq").isNotNull().alias("enabled"))
    for part in parts:
        out = out.join(part, on="ul_id", how="left")
    return out.select(
        "ul_id", "enabled",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["settings_rows", "prefs_documents", "goal_rows_2026", "points"]],
    )


def unit_registration_funnel(
    ul: DataFrame, ul_settings: DataFrame, requests: DataFrame, queteurs: DataFrame
) -> DataFrame:
    """Per unit: registration requests received through its token, and profiles pending,
    approved and rejected. A token carried by several settings rows counts nowhere."""
    per_token = settings_tokens(ul_settings).groupBy("token").agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value("ul_id").alias("ul_id")
    ).filter(F.col("_rows") == 1).select("token", "ul_id")
    received = (
        requests.select(F.col("ul_registration_token").alias("token"))
        .groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
        .join(per_token, on="token", how="inner")
        .groupBy("ul_id").agg(F.sum("_n").alias("registrations"))
    )
    approved = F.col("registration_approved")
    profiles = queteurs.groupBy(loose_id(F.col("ul_id")).alias("ul_id")).agg(
        F.count_if(approved.isNull()).alias("pending_profiles"),
        F.count_if(approved == F.lit(True)).alias("approved_profiles"),
        F.count_if(approved == F.lit(False)).alias("rejected_profiles"),
    )
    out = ul.select(F.col("id").alias("ul_id"))
    out = out.join(received, on="ul_id", how="left").join(profiles, on="ul_id", how="left")
    return out.select(
        "ul_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["registrations", "pending_profiles", "approved_profiles", "rejected_profiles"]],
    )


def profile_link_check(queteurs: DataFrame, q: DataFrame) -> DataFrame:
    """Profiles whose linked volunteer is missing or disagrees on login uid or unit."""
    profiles = queteurs.select(
        "uid", loose_id(F.col("queteur_id")).alias("queteur_id"), loose_id(F.col("ul_id")).alias("ul_id")
    ).filter(F.col("queteur_id") > 0)
    volunteers = q.select(
        F.col("id").alias("queteur_id"), F.lit(True).alias("_found"),
        F.col("firebase_uid").alias("_uid"), F.col("ul_id").alias("_ul"),
    )
    joined = profiles.join(volunteers, on="queteur_id", how="left")
    issue = (
        F.when(F.col("_found").isNull(), F.lit("missing_volunteer"))
        .when(~F.col("_uid").eqNullSafe(F.col("uid")), F.lit("uid_mismatch"))
        .when(~F.col("_ul").eqNullSafe(F.col("ul_id")) | F.col("_ul").isNull() | F.col("ul_id").isNull(),
              F.lit("unit_mismatch"))
    )
    return joined.select("uid", "queteur_id", "ul_id", issue.alias("issue")).filter(F.col("issue").isNotNull())
