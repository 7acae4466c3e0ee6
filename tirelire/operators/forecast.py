"""How likely volunteers are to collect again next year, learned from past years."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tirelire.context import written_copy
from tirelire.operators import sessions

FEATURES = ["sessions", "sessions_before", "years_before", "share_of_years", "year_before", "newcomer"]


def volunteer_years(tq: DataFrame) -> DataFrame:
    """Per volunteer and year with counted sessions, what was known of the volunteer at the end of that year.

    ``returned`` tells whether they collected in the year after.
    """
    used = tq.filter(sessions.is_counted() & F.col("depart").isNotNull() & F.col("queteur_id").isNotNull())
    years = used.groupBy("queteur_id", F.year("depart").alias("year")).agg(F.count("*").alias("n"))
    # At most one row per year of a volunteer.
    volunteer = Window.partitionBy("queteur_id").orderBy("year")
    before = volunteer.rowsBetween(Window.unboundedPreceding, -1)
    known = F.count("*").over(before)
    since = F.col("year") - F.coalesce(F.min("year").over(before), F.col("year")) + 1
    return years.select(
        "queteur_id", "year",
        F.log1p("n").alias("sessions"),
        F.log1p(F.coalesce(F.sum("n").over(before), F.lit(0))).alias("sessions_before"),
        F.log1p(known).alias("years_before"),
        ((known + 1) / since).alias("share_of_years"),
        (F.coalesce(F.lag("year").over(volunteer) == F.col("year") - 1, F.lit(False))).cast("double").alias("year_before"),
        (known == 0).cast("double").alias("newcomer"),
        F.coalesce(F.lead("year").over(volunteer) == F.col("year") + 1, F.lit(False)).alias("returned"),
    )


def forecast_for(years: DataFrame, year: int) -> DataFrame:
    """``(queteur_id, year, probability)`` of collecting in ``year`` for everyone who did the year before.

    The model is a logistic regression over all earlier years, so it rests on
    nothing that happened in ``year`` or later. Without earlier years everyone
    gets one half.
    """
    asked = years.filter(F.col("year") == year - 1).select("queteur_id", F.lit(year).alias("year"), *FEATURES)
    past = years.filter(F.col("year") < year - 1).select(*FEATURES, F.col("returned").cast("double").alias("label"))
    if past.isEmpty():
        return asked.select("queteur_id", "year", F.lit(0.5).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors.transform(past))
    scored = model.transform(vectors.transform(asked))
    return scored.select("queteur_id", "year", vector_to_array("probability")[1].alias("probability"))


def returning_volunteers_forecast(tq: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``(queteur_id, year, probability, returned)`` for next year, and for this year as a back test.

    ``returned`` tells whether they did collect this year; it is NULL for next year.
    """
    years = written_copy(volunteer_years(tq), "volunteer-years")
    this_year = forecast_for(years, as_of.year).join(
        years.filter(F.col("year") == as_of.year - 1).select("queteur_id", "returned"), "queteur_id"
    )
    next_year = forecast_for(years, as_of.year + 1).withColumn("returned", F.lit(None).cast("boolean"))
    return this_year.unionByName(next_year)
