"""Where each person who registered stands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.operators.lookups import settings_tokens


def registration_follow_up(requests: DataFrame, ul_settings: DataFrame, queteurs: DataFrame) -> DataFrame:
    """Per login uid: its latest request, the unit that has to act, and the profile's state.

    The unit is the one whose settings carry the request's token, if only one
    row does. States: ``no_profile``, ``pending``, ``approved``, ``rejected``.
    """
    people = requests.groupBy("uid").agg(
        F.max("request_id").alias("request_id"),
        F.count("*").alias("requests"),
        F.max_by("ul_registration_token", "request_id").alias("token"),
    )
    units = settings_tokens(ul_settings).groupBy("token").agg(
        F.count("*").alias("rows"), F.any_value("ul_id").alias("ul_id")
    ).filter("rows = 1").select("token", "ul_id")
    profiles = queteurs.select("uid", F.lit(True).alias("found"), "registration_approved",
                               F.col("reject_reason").alias("reason"))
    state = (
        F.when(F.col("found").isNull(), "no_profile")
        .when(F.col("registration_approved").isNull(), "pending")
        .when(F.col("registration_approved"), "approved")
        .otherwise("rejected")
    )
    return people.join(units, "token", "left").join(profiles, "uid", "left").withColumn("state", state).select(
        "uid", "request_id", "requests", "ul_id", "state",
        F.when(F.col("state") == "rejected", F.col("reason")).alias("reject_reason"),
    )
