"""How likely bookings are to be cancelled, learned from earlier ones."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.files import read_table

DEFAULT_YEAR = 2024
TRAITS = ("hotel", "market_segment", "country", "meal", "arrival_date_month", "agent_code")


def _features(bookings: DataFrame) -> DataFrame:
    """What is known of a booking before the stay, as a hashed vector; null
    is a value of its own, and values never seen before carry no weight.
    The cancellation code and the status are never part of it."""
    known = {c: F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in TRAITS}
    known["lead"] = F.coalesce(F.floor(F.col("lead_time") / 30).cast("string"), F.lit("none"))
    nights = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    known["nights"] = F.coalesce(F.least(nights, F.lit(14)).cast("string"), F.lit("none"))
    known["family"] = F.coalesce((F.col("children") > 0).cast("string"), F.lit("none"))
    named = bookings.select("*", *[v.alias(f"trait {k}") for k, v in known.items()])
    names = [f"trait {k}" for k in known]
    return FeatureHasher(inputCols=names, outputCol="traits", numFeatures=1 << 14).transform(named).drop(*names)


def fit_cancellation_risk(bookings: DataFrame, codes: DataFrame, path: str, year: int = DEFAULT_YEAR) -> bool:
    """Learn from bookings that arrived before ``year`` and save the model to
    the new folder ``path``.  The outcome is what ``codes`` says of a
    booking's code (yes or no); others are left out.  False, and nothing is
    saved, if no outcome is known."""
    outcomes = codes.where("is_cancelled IN ('yes', 'no')").select(
        F.col("id").alias("code"), (F.col("is_cancelled") == "yes").cast("double").alias("cancelled")
    )
    earlier = bookings.where(F.col("arrival_date_year") < year).join(outcomes, F.col("is_canceled") == F.col("code"))
    if earlier.isEmpty():
        return False
    learner = LogisticRegression(featuresCol="traits", labelCol="cancelled", regParam=0.02, maxIter=30)
    learner.fit(_features(earlier).select("traits", "cancelled")).write().save(path)
    return True


def rate_bookings(bookings: DataFrame, path: str | None) -> DataFrame:
    """``bookings`` with ``cancel_risk`` from 0 to 1 by a saved model; null
    without one."""
    if path is None:
        return bookings.withColumn("cancel_risk", F.lit(None).cast("double"))
    model = LogisticRegressionModel.load(path).setProbabilityCol("chances").setPredictionCol("").setRawPredictionCol("")
    rated = model.transform(_features(bookings))
    return rated.select(*bookings.columns, F.get(vector_to_array("chances"), F.lit(1)).alias("cancel_risk"))


def booking_cancellation_risk(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Learn from the years before ``year`` and rate all other bookings."""
    bookings = read_table(spark, folder, "hotel_bookings")
    path = work_path(spark, "models", uuid.uuid4().hex)
    learned = fit_cancellation_risk(bookings, read_table(spark, folder, "cancel_codes"), path, year)
    coming = bookings.where(~F.coalesce(F.col("arrival_date_year") < year, F.lit(False)))
    return rate_bookings(coming, path if learned else None)
