"""Fleet enrichment: mixed purchase-date text, vehicle age and mileage.

Purchase dates arrive in several text forms; they are read with the first
pattern of :data:`tessera.functions.dates.DATE_PATTERNS` that matches the
whole text.  The fleet mean mileage is a one-row aggregate broadcast to
every row, so attaching it adds no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import (
    DATE_PATTERNS,
    age_365_day_years,
    age_calendar_years,
    date_to_epoch_millis,
    parse_date_formats,
)
from tessera.functions.text import case_when
from tessera.operators.aggregates import mean_null_as_zero
from tessera.operators.cleaning import fill_constants
from tessera.operators.filters import filter_bound_not_null
from tessera.operators.joins import join_pairs, join_semi
from tessera.operators.ranking import attach_global, attach_global_avg, preview_rows, sort_descending
from tessera.operators.shaping import reshape_struct
from tessera.sources.files import read_table

VEHICLE_COLUMNS = ("id", "price", "brand", "type", "mileage", "color", "date_of_purchase")
UNKNOWN_FORM = "Unknown Format"
DEFAULT_AS_OF = _dt.date(2024, 3, 30)
CHEAP_BOUND = 25000


def fleet_mean(vehicles: DataFrame) -> DataFrame:
    """One row: mean mileage with a missing value counted as 0, and the mean
    of the known values only."""
    return vehicles.agg(
        mean_null_as_zero("mileage").alias("mean_mileage"), F.avg("mileage").alias("mean_known_mileage")
    )


def vehicle_enrichment(vehicles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each vehicle with mileage filled with 0, the fleet mean of the filled
    mileage, its parsed purchase date and whole calendar years owned."""
    parsed = parse_date_formats(F.col("date_of_purchase"))
    return attach_global_avg(fill_constants(vehicles, {"mileage": 0.0}), "mileage", "avg_mileage").select(
        "id", "price", "brand", "type", "mileage", "color", "date_of_purchase", "avg_mileage",
        parsed.alias("pre_formatted_date"),
        age_calendar_years(parsed, as_of).alias("years_since_purchase"),
    )


def vehicle_pairs(vehicles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each vehicle as a record ``_1`` paired with ``_2 = (years_sp,
    avg_mil)``: whole 365-day years since purchase and the fleet mean
    mileage counting a missing value as 0."""
    parsed = parse_date_formats(F.col("date_of_purchase"))
    return attach_global(vehicles, {"avg_mil": mean_null_as_zero("mileage")}).select(
        F.struct(*[F.col(c) for c in VEHICLE_COLUMNS]).alias("_1"),
        F.struct(age_365_day_years(parsed, as_of).alias("years_sp"), F.col("avg_mil")).alias("_2"),
    )


def purchase_dates(vehicles: DataFrame) -> DataFrame:
    """Purchase-date text normalised to a date, ISO text (the original text
    when it does not parse) and epoch milliseconds of its UTC midnight."""
    parsed = parse_date_formats(F.col("date_of_purchase"))
    return vehicles.select(
        "id", "date_of_purchase", parsed.alias("purchase_date"),
        F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), F.col("date_of_purchase")).alias("iso_text"),
        date_to_epoch_millis(parsed).alias("epoch_millis"),
    )


def unparsed_dates(vehicles: DataFrame) -> DataFrame:
    """One row: all vehicles and those whose purchase date does not parse."""
    parsed = parse_date_formats(F.col("date_of_purchase"))
    return vehicles.agg(F.count(F.lit(1)).alias("rows"), F.count_if(parsed.isNull()).alias("unparsed"))


def purchase_date_forms(vehicles: DataFrame) -> DataFrame:
    """Vehicles per purchase-date form: the first accepted pattern that reads
    the whole text, or ``Unknown Format`` for text none reads (null
    included).  Shows which forms a feed uses and how much is unreadable."""
    text = F.col("date_of_purchase")
    form = case_when([(F.try_to_date(text, p).isNotNull(), p) for p in DATE_PATTERNS], otherwise=UNKNOWN_FORM)
    return vehicles.groupBy(form.alias("date_form")).agg(F.count(F.lit(1)).alias("vehicles"))


def cheap_cars(vehicles: DataFrame, bound: int = CHEAP_BOUND) -> DataFrame:
    """Vehicles priced at most ``bound`` whose mileage is known."""
    return filter_bound_not_null(vehicles, "price", bound, "mileage")


def cheap_car_pairs(vehicles: DataFrame, bound: int = CHEAP_BOUND) -> DataFrame:
    """Right outer record join of all vehicles with the cheap ones on id."""
    return join_pairs(vehicles, cheap_cars(vehicles, bound), "id", how="right_outer")


def cheap_car_pairs_inner(vehicles: DataFrame, bound: int = CHEAP_BOUND) -> DataFrame:
    """Inner record join of all vehicles with the cheap ones on id."""
    return join_pairs(vehicles, cheap_cars(vehicles, bound), "id", how="inner")


def cheap_car_pairs_trimmed(vehicles: DataFrame, bound: int = CHEAP_BOUND) -> DataFrame:
    """The inner record pairs with the id dropped from the cheap vehicle's
    record, since it repeats the id of the record it is paired with."""
    return reshape_struct(cheap_car_pairs_inner(vehicles, bound), "_2", ["id"])


def cheap_car_semi(vehicles: DataFrame, bound: int = CHEAP_BOUND) -> DataFrame:
    """Vehicle rows whose id belongs to a cheap vehicle, each once."""
    return join_semi(vehicles, cheap_cars(vehicles, bound), "id")


def top_priced(vehicles: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most expensive vehicles, the smaller id first among equal
    prices; vehicles without a price come last.  Planned as a per-partition
    top-n and a merge, never a sort of the whole fleet."""
    return preview_rows(vehicles, n, [F.col("price").desc_nulls_last(), F.col("id").asc()])


def by_price(vehicles: DataFrame) -> DataFrame:
    """The fleet sorted by price, most expensive first, nulls last; equal
    prices by id, so that a very common price is split over tasks."""
    return sort_descending(vehicles, "price", "id")


# --------------------------------------------------------------------------
# Table-level jobs over a folder holding ``vehicles.parquet``.


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicles")


def run_vehicle_enrichment(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Entry point: fleet file and as-of date."""
    return vehicle_enrichment(spark.read.parquet(path), as_of)


def fleet_vehicle_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_enrichment(_vehicles(spark, folder))


def fleet_vehicle_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_pairs(_vehicles(spark, folder))


def fleet_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_dates(_vehicles(spark, folder))


def fleet_unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return unparsed_dates(_vehicles(spark, folder))


def fleet_purchase_date_forms(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_date_forms(_vehicles(spark, folder))


def fleet_mean_mileage(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_mean(_vehicles(spark, folder))


def fleet_cheap_cars(spark: SparkSession, folder: str) -> DataFrame:
    return cheap_cars(_vehicles(spark, folder))


def fleet_cheap_car_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return cheap_car_pairs(_vehicles(spark, folder))


def fleet_cheap_car_pairs_inner(spark: SparkSession, folder: str) -> DataFrame:
    return cheap_car_pairs_inner(_vehicles(spark, folder))


def fleet_cheap_car_pairs_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return cheap_car_pairs_trimmed(_vehicles(spark, folder))


def fleet_cheap_car_semi(spark: SparkSession, folder: str) -> DataFrame:
    return cheap_car_semi(_vehicles(spark, folder))


def fleet_top_priced(spark: SparkSession, folder: str) -> DataFrame:
    return top_priced(_vehicles(spark, folder))


def fleet_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return by_price(_vehicles(spark, folder))


# --------------------------------------------------------------------------
# SQL (DuckDB dialect) over a view ``vehicles``.  Each pattern is guarded by
# a shape test so that only whole, zero-padded text is read.

PURCHASE_DATE_SQL = r"""
coalesce(
  CASE WHEN regexp_full_match(date_of_purchase, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_of_purchase, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(date_of_purchase, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date_of_purchase, '%m/%d/%Y') END,
  CASE WHEN regexp_full_match(date_of_purchase, '\d{4} [A-Za-z]{4,} \d{2}') THEN try_strptime(date_of_purchase, '%Y %B %d') END,
  CASE WHEN regexp_full_match(date_of_purchase, '\d{4} [A-Za-z]{3} \d{2}') THEN try_strptime(date_of_purchase, '%Y %b %d') END,
  CASE WHEN regexp_full_match(date_of_purchase, '\d{4} \d{2} \d{2}') THEN try_strptime(date_of_purchase, '%Y %m %d') END
)::DATE
"""

PURCHASE_DATE_FORMS_SQL = r"""
SELECT CASE
         WHEN regexp_full_match(date_of_purchase, '\d{4}-\d{2}-\d{2}')
              AND try_strptime(date_of_purchase, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
         WHEN regexp_full_match(date_of_purchase, '\d{2}/\d{2}/\d{4}')
              AND try_strptime(date_of_purchase, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy'
         WHEN regexp_full_match(date_of_purchase, '\d{4} [A-Za-z]{3,} \d{2}')
              AND try_strptime(date_of_purchase, '%Y %B %d') IS NOT NULL THEN 'yyyy MMMM dd'
         WHEN regexp_full_match(date_of_purchase, '\d{4} [A-Za-z]{3} \d{2}')
              AND try_strptime(date_of_purchase, '%Y %b %d') IS NOT NULL THEN 'yyyy MMM dd'
         WHEN regexp_full_match(date_of_purchase, '\d{4} \d{2} \d{2}')
              AND try_strptime(date_of_purchase, '%Y %m %d') IS NOT NULL THEN 'yyyy MM dd'
         ELSE 'Unknown Format'
       END AS date_form,
       count(*) AS vehicles
FROM vehicles GROUP BY 1
"""

FLEET_MEAN_MILEAGE_SQL = """
SELECT avg(coalesce(mileage, 0.0)) AS mean_mileage, avg(mileage) AS mean_known_mileage FROM vehicles
"""

VEHICLE_ENRICHMENT_SQL = f"""
WITH p AS (SELECT *, {PURCHASE_DATE_SQL} AS d FROM vehicles),
m AS (SELECT avg(coalesce(mileage, 0.0)) AS avg_mileage FROM vehicles)
SELECT id, price, brand, type, coalesce(mileage, 0.0) AS mileage, color, date_of_purchase, avg_mileage,
       d AS pre_formatted_date,
       CAST(year(DATE '2024-03-30') - year(d)
            - CASE WHEN (month(d), day(d)) > (3, 30) THEN 1 ELSE 0 END AS INTEGER) AS years_since_purchase
FROM p, m
"""

VEHICLE_PAIRS_SQL = f"""
WITH p AS (SELECT *, {PURCHASE_DATE_SQL} AS d FROM vehicles),
m AS (SELECT avg(coalesce(mileage, 0.0)) AS avg_mil FROM vehicles)
SELECT {{'id': id, 'price': price, 'brand': brand, 'type': type, 'mileage': mileage, 'color': color,
        'date_of_purchase': date_of_purchase}} AS _1,
       {{'years_sp': CAST(floor(date_diff('day', d, DATE '2024-03-30') / 365) AS BIGINT), 'avg_mil': avg_mil}} AS _2
FROM p, m
"""

VEHICLE_PURCHASE_DATES_SQL = f"""
WITH p AS (SELECT id, date_of_purchase, {PURCHASE_DATE_SQL} AS d FROM vehicles)
SELECT id, date_of_purchase, d AS purchase_date, coalesce(strftime(d, '%Y-%m-%d'), date_of_purchase) AS iso_text,
       CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400000 AS epoch_millis
FROM p
"""

VEHICLE_UNPARSED_DATES_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE {PURCHASE_DATE_SQL} IS NULL) AS unparsed FROM vehicles
"""

CHEAP_CARS_SQL = "SELECT * FROM vehicles WHERE price <= 25000 AND mileage IS NOT NULL"

CHEAP_CAR_SEMI_SQL = """
SELECT * FROM vehicles v WHERE EXISTS (
  SELECT 1 FROM vehicles c WHERE c.id = v.id AND c.price <= 25000 AND c.mileage IS NOT NULL)
"""

CHEAP_CAR_PAIRS_SQL = """
SELECT CASE WHEN l.id IS NULL THEN NULL ELSE
         {'id': l.id, 'price': l.price, 'brand': l.brand, 'type': l.type, 'mileage': l.mileage,
          'color': l.color, 'date_of_purchase': l.date_of_purchase} END AS _1,
       {'id': r.id, 'price': r.price, 'brand': r.brand, 'type': r.type, 'mileage': r.mileage,
        'color': r.color, 'date_of_purchase': r.date_of_purchase} AS _2
FROM vehicles l RIGHT JOIN (SELECT * FROM vehicles WHERE price <= 25000 AND mileage IS NOT NULL) r ON l.id = r.id
"""

CHEAP_CAR_PAIRS_INNER_SQL = """
SELECT {'id': l.id, 'price': l.price, 'brand': l.brand, 'type': l.type, 'mileage': l.mileage,
        'color': l.color, 'date_of_purchase': l.date_of_purchase} AS _1,
       {'id': r.id, 'price': r.price, 'brand': r.brand, 'type': r.type, 'mileage': r.mileage,
        'color': r.color, 'date_of_purchase': r.date_of_purchase} AS _2
FROM vehicles l JOIN (SELECT * FROM vehicles WHERE price <= 25000 AND mileage IS NOT NULL) r ON l.id = r.id
"""

CHEAP_CAR_PAIRS_TRIMMED_SQL = """
SELECT {'id': l.id, 'price': l.price, 'brand': l.brand, 'type': l.type, 'mileage': l.mileage,
        'color': l.color, 'date_of_purchase': l.date_of_purchase} AS _1,
       {'price': r.price, 'brand': r.brand, 'type': r.type, 'mileage': r.mileage,
        'color': r.color, 'date_of_purchase': r.date_of_purchase} AS _2
FROM vehicles l JOIN (SELECT * FROM vehicles WHERE price <= 25000 AND mileage IS NOT NULL) r ON l.id = r.id
"""

VEHICLES_TOP_PRICED_SQL = "SELECT * FROM vehicles ORDER BY price DESC NULLS LAST, id LIMIT 20"

VEHICLES_BY_PRICE_SQL = "SELECT * FROM vehicles ORDER BY price DESC NULLS LAST"
