"""Every state that each vehicle has had, kept up from successive deliveries
of the fleet list.

A stored history has three folders: ``current`` (the fleet after each
delivery), ``closed`` (the states that a delivery ended) and ``applied``
(which deliveries are complete, written last).  Applying a delivery reads
the latest fleet and the delivery only, never the closed states.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLEET = "id long, price int, brand string, type string, mileage double, color string, date_of_purchase string"
COLUMNS = [x.split()[0] for x in FLEET.split(", ")]


def last_delivery(spark: SparkSession, store: str) -> str | None:
    """The date of the last delivery applied to a history, if any."""
    try:
        return spark.read.schema("day string").parquet(f"{store}/applied").agg(F.max("day")).first()[0]
    except AnalysisException:
        return None


def _current(spark: SparkSession, store: str, day: str | None) -> DataFrame:
    schema = f"{FLEET}, valid_from date"
    return spark.read.schema(schema).parquet(f"{store}/current/{day}") if day else spark.createDataFrame([], schema)


def apply_delivery(fleet: DataFrame, day: str, store: str) -> bool:
    """Bring the history in ``store`` up to date with the whole fleet list as
    delivered on ``day`` (``yyyy-MM-dd``).

    Vehicles that changed or are missing get an end date; changed and new
    ones start a state.  Repeated rows count once; each ``id`` has one state
    at a time.  A delivery that is not newer than the last one applied
    changes nothing and gives false, so that a job can be run again."""
    spark = fleet.sparkSession
    before = last_delivery(spark, store)
    if before is not None and day <= before:
        return False
    state = lambda name: F.struct(*COLUMNS).alias(name)
    old = _current(spark, store, before).select(F.col("id").alias("old_id"), "valid_from", state("old"))
    new = fleet.select(*COLUMNS).distinct().select(F.col("id").alias("new_id"), state("new"))
    both = old.join(new, F.col("old_id") == F.col("new_id"), "full")
    same = F.col("old").eqNullSafe(F.col("new"))
    today = F.lit(day).cast("date")
    closed = both.where(F.col("old").isNotNull() & ~same).select("old.*", "valid_from", today.alias("valid_to"))
    current = both.where(F.col("new").isNotNull()).select("new.*", F.when(same, F.col("valid_from")).otherwise(today).alias("valid_from"))
    closed.write.mode("overwrite").parquet(f"{store}/closed/until={day}")
    current.write.mode("overwrite").parquet(f"{store}/current/{day}")
    spark.createDataFrame([(day,)], "day string").coalesce(1).write.mode("overwrite").parquet(f"{store}/applied/delivery={day}")
    return True


def vehicle_history(spark: SparkSession, store: str) -> DataFrame:
    """All states of all vehicles: the fleet's columns, ``valid_from`` and
    ``valid_to``, which is null while a state lasts."""
    day = last_delivery(spark, store)
    current = _current(spark, store, day).withColumn("valid_to", F.lit(None).cast("date"))
    if day is None:
        return current
    closed = spark.read.schema(f"{FLEET}, valid_from date, valid_to date, until string").parquet(f"{store}/closed")
    return current.unionByName(closed.where(F.col("until") <= day).drop("until"))
