"""Weekly produce price report: region count, recent rows, busiest month,
price range and mean volume per region.

Undated rows (null or empty date text) are left out of the date-based
results but still count toward price and volume.  Volume sums are computed
in decimal arithmetic, so they do not depend on how rows are partitioned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import substring_between
from tessera.operators.aggregates import count_distinct, global_min_max, group_sum_count_mean
from tessera.operators.filters import filter_after_date, present_text
from tessera.operators.ranking import most_frequent
from tessera.sources.files import read_table

DEFAULT_CUTOFF = _dt.date(2018, 2, 11)


def dated(prices: DataFrame) -> DataFrame:
    """Rows whose date text is neither null nor empty."""
    return prices.where(present_text("date"))


def region_count(prices: DataFrame) -> DataFrame:
    """One row: distinct regions among dated rows."""
    return count_distinct(dated(prices), "region", name="regions")


def sales_after(prices: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Rows dated strictly after ``cutoff`` (unreadable dates left out)."""
    return filter_after_date(prices, "date", cutoff)


def top_month(prices: DataFrame) -> DataFrame:
    """The month text (characters 6-7 of the date) with the most dated
    rows, pooled across years; ties go to the smaller month."""
    return most_frequent(dated(prices), substring_between(F.col("date"), 5, 7), "month", "rows", 1)


def price_range(prices: DataFrame) -> DataFrame:
    """One row: lowest and highest average price over all rows."""
    return global_min_max(prices, "average_price", ("min_price", "max_price"))


def mean_volume_per_region(prices: DataFrame) -> DataFrame:
    """Per region: exact volume sum, row count and their ratio."""
    return group_sum_count_mean(prices, "region", "total_volume", ("volume_sum", "row_count", "mean_volume"))


def weekly_price_change(prices: DataFrame) -> DataFrame:
    """Per region, type and dated week: the mean average price of its rows,
    the previous dated week of the same region and type, and the change in
    mean price from it (null for a series' first week).  Rows are averaged
    per week with map-side combining first, so the look-back runs over one
    row per week of each series."""
    week = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    weekly = dated(prices).where(week.isNotNull()).groupBy("region", "type", week.alias("week")).agg(
        F.avg("average_price").alias("mean_price")
    )
    series = Window.partitionBy("region", "type").orderBy("week")
    return weekly.select(
        "region", "type", "week", "mean_price",
        F.lag("week").over(series).alias("previous_week"),
        (F.col("mean_price") - F.lag("mean_price").over(series)).alias("price_change"),
    )


def price_elasticity(prices: DataFrame) -> DataFrame:
    """Per region and type: how sales react to price.  ``elasticity`` is the
    slope of the line fitted through the logarithms of volume and price, so
    -2 means 2% less volume for a price 1% higher; ``r_squared`` says how
    well the line fits.  Repeated rows count once, and rows without a
    positive price and volume not at all.  Both are null where prices are
    all equal, and ``r_squared`` also where volumes are."""
    positive = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    counted = prices.distinct().where(positive("average_price") & positive("total_volume"))
    price, volume = F.ln("average_price"), F.ln("total_volume")
    varies = lambda c: F.min(c) < F.max(c)
    return counted.groupBy("region", "type").agg(
        F.count(F.lit(1)).alias("observations"),
        F.when(varies("average_price"), F.regr_slope(volume, price)).alias("elasticity"),
        F.when(varies("average_price") & varies("total_volume"), F.regr_r2(volume, price)).alias("r_squared"),
    )


def produce_report(prices: DataFrame, cutoff=DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """All five produce results, keyed by name."""
    return {
        "region_count": region_count(prices),
        "sales_after_cutoff": sales_after(prices, cutoff),
        "top_month": top_month(prices),
        "price_range": price_range(prices),
        "mean_volume_per_region": mean_volume_per_region(prices),
    }


def run_produce_report(spark: SparkSession, path: str, cutoff=DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """Entry point: the price table's path and the cutoff date."""
    return produce_report(spark.read.parquet(path), cutoff)


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "produce_prices")


def produce_region_count(spark: SparkSession, folder: str) -> DataFrame:
    return region_count(_prices(spark, folder))


def produce_sales_after_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return sales_after(_prices(spark, folder))


def produce_top_month(spark: SparkSession, folder: str) -> DataFrame:
    return top_month(_prices(spark, folder))


def produce_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return price_range(_prices(spark, folder))


def produce_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return price_elasticity(read_table(spark, folder, "produce_prices"))


def produce_weekly_price_change(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_price_change(_prices(spark, folder))


def produce_mean_volume_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return mean_volume_per_region(_prices(spark, folder))


# SQL (DuckDB dialect) over a view ``produce_prices``.

PRODUCE_REGION_COUNT_SQL = """
SELECT count(DISTINCT region) AS regions FROM produce_prices WHERE date IS NOT NULL AND date <> ''
"""

PRODUCE_SALES_AFTER_CUTOFF_SQL = r"""
SELECT * FROM produce_prices
WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_strptime(date, '%Y-%m-%d') > DATE '2018-02-11'
"""

PRODUCE_TOP_MONTH_SQL = """
SELECT substr(date, 6, 2) AS month, count(*) AS rows FROM produce_prices
WHERE date IS NOT NULL AND date <> '' GROUP BY 1 ORDER BY rows DESC, month LIMIT 1
"""

PRODUCE_PRICE_RANGE_SQL = "SELECT min(average_price) AS min_price, max(average_price) AS max_price FROM produce_prices"

PRODUCE_MEAN_VOLUME_PER_REGION_SQL = """
SELECT region, sum(total_volume) AS volume_sum, count(*) AS row_count, sum(total_volume) / count(*) AS mean_volume
FROM produce_prices GROUP BY region
"""

WEEKLY_PRICE_CHANGE_SQL = """
WITH weekly AS (
  SELECT region, type, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS week, avg(average_price) AS mean_price
  FROM produce_prices
  WHERE date IS NOT NULL AND date <> '' AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT region, type, week, mean_price,
       lag(week) OVER (PARTITION BY region, type ORDER BY week) AS previous_week,
       mean_price - lag(mean_price) OVER (PARTITION BY region, type ORDER BY week) AS price_change
FROM weekly
"""

PRICE_ELASTICITY_SQL = """
SELECT region, type, count(*) AS observations,
       CASE WHEN min(average_price) < max(average_price) THEN regr_slope(ln(total_volume), ln(average_price)) END AS elasticity,
       CASE WHEN min(average_price) < max(average_price) AND min(total_volume) < max(total_volume)
            THEN regr_r2(ln(total_volume), ln(average_price)) END AS r_squared
FROM (SELECT DISTINCT * FROM produce_prices)
WHERE average_price > 0 AND isfinite(average_price) AND total_volume > 0 AND isfinite(total_volume)
GROUP BY region, type
"""
