"""Orders to expect in the coming weeks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_table

DEFAULT_START = _dt.date(2024, 12, 2)
LEVEL_DAYS = 56
PATTERN_DAYS = 364


def demand_forecast(orders: DataFrame, start: _dt.date = DEFAULT_START, days: int = 28) -> DataFrame:
    """``expected_orders`` per ``day`` from ``start`` on and order type seen
    before (null is one of its own), from orders before ``start`` only.

    It is the type's daily mean over the last eight weeks times what the
    weekday had of all orders over the last year, compared with an average
    day.  Weekdays are pooled over the types because most have few orders a
    day.  Orders repeated in the table count once, and days without orders
    count as 0."""
    first = F.lit(start).cast("date")
    day = F.to_date("order_ts")
    known = orders.select("order_id", "order_type", day.alias("day")).where(F.col("day") < first).distinct()
    daily = known.groupBy("order_type", "day").agg(F.count(F.lit(1)).alias("orders"))
    recent = F.when(F.col("day") >= F.date_sub(first, LEVEL_DAYS), F.col("orders")).otherwise(0)
    levels = daily.groupBy("order_type").agg((F.sum(recent) / LEVEL_DAYS).alias("level"))
    last_year = daily.where(F.col("day") >= F.date_sub(first, PATTERN_DAYS))
    by_weekday = last_year.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("orders").alias("orders"))
    total = F.sum("orders").alias("total")
    weekdays = by_weekday.crossJoin(F.broadcast(last_year.agg(total)))  # one row
    weight = weekdays.select(F.col("weekday").alias("of"), (7 * F.col("orders") / F.col("total")).alias("weight"))
    ahead = levels.withColumn("day", F.explode(F.sequence(first, F.date_add(first, days - 1))))
    return ahead.join(F.broadcast(weight), F.weekday("day") == F.col("of"), "left").select(  # seven rows
        "day", "order_type", (F.col("level") * F.coalesce("weight", F.lit(0.0))).alias("expected_orders")
    )


def pizza_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast(read_table(spark, folder, "pizza_orders"))


PLAIN_FORECAST_SQL = """
WITH daily AS (
  SELECT order_type, CAST(order_ts AS DATE) AS day, count(DISTINCT order_id) AS orders FROM pizza_orders GROUP BY ALL
),
ahead AS (
  SELECT order_type, CAST(day AS DATE) AS day
  FROM (SELECT DISTINCT order_type FROM daily WHERE day < DATE '2024-12-02'),
       generate_series(DATE '2024-12-02', DATE '2024-12-29', INTERVAL 1 DAY) AS days(day)
)
SELECT a.day, a.order_type,
       coalesce((SELECT sum(orders) FROM daily d WHERE d.order_type IS NOT DISTINCT FROM a.order_type
                 AND d.day BETWEEN DATE '2024-10-07' AND DATE '2024-12-01'
                 AND dayofweek(d.day) = dayofweek(a.day)), 0) / 8.0 AS expected_orders,
       coalesce((SELECT sum(orders) FROM daily d WHERE d.order_type IS NOT DISTINCT FROM a.order_type
                 AND d.day = a.day), 0) AS orders
FROM ahead a
"""
