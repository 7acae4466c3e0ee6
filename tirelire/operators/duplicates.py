"""Volunteer records that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tirelire.operators.components import connected_components


def duplicate_volunteers(q: DataFrame) -> DataFrame:
    """``(queteur_id, person_id, records)`` per volunteer record, linked or not.

    Records are linked by the same login uid, or by the same membership number
    whatever its letter case and surrounding spaces; links add up. A person is
    named by the smallest id of their records. Each record is linked to the
    smallest id with its key, so a key that many records share gives one link
    per record, not all pairs.
    """
    keys = q.select("id", F.explode(F.array(
        F.struct(F.lit("uid").alias("kind"), F.col("firebase_uid").alias("key")),
        F.struct(F.lit("nivol").alias("kind"), F.upper(F.trim("nivol")).alias("key")),
    )).alias("k")).select("id", "k.kind", "k.key").filter("key != ''")
    first = keys.groupBy("kind", "key").agg(F.min("id").alias("v"))
    people = connected_components(keys.join(first, ["kind", "key"]).select(F.col("id").alias("u"), "v"))
    named = q.select(F.col("id").alias("queteur_id")).join(
        people, F.col("queteur_id") == F.col("node"), "left"
    ).select("queteur_id", F.coalesce("component", "queteur_id").alias("person_id"))
    records = named.groupBy("person_id").agg(F.count("*").alias("records"))
    return named.join(records, "person_id").select("queteur_id", "person_id", "records")
