"""Hotel booking reconciliation against the cancellation-code lookup.

``is_canceled`` is a code, not a flag: it joins ``cancel_codes.id``, whose
``is_cancelled`` says ``no``, ``yes`` or ``n/a``.  The lookup is a small
dimension table, which Spark broadcasts when its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import count_rows, distinct_rows
from tessera.operators.extend import expand_rows
from tessera.operators.joins import join_lookup, join_residual, join_sort_merge
from tessera.sources.files import read_table

BOOKING_COLUMNS = (
    "hotel", "is_canceled", "lead_time", "arrival_date_year", "arrival_date_month",
    "arrival_date_week_number", "arrival_date_day_of_month", "stays_in_weekend_nights",
    "stays_in_week_nights", "adults", "children", "meal", "country", "market_segment",
    "agent_code", "adr", "reservation_status", "reservation_status_date",
)


def mismatch_condition():
    """A code saying ``no`` on a ``Canceled`` booking, or ``yes`` on a
    ``Check-Out``; strings compared exactly, so ``No-Show`` never matches."""
    return (
        ((F.col("is_cancelled") == "no") & (F.col("reservation_status") == "Canceled"))
        | ((F.col("is_cancelled") == "yes") & (F.col("reservation_status") == "Check-Out"))
    ) & (F.col("reservation_status") != "No-Show")


def _codes(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("id"), "is_cancelled", "confirmation")


def booking_mismatches(bookings: DataFrame, codes: DataFrame, broadcast_lookup: bool = True) -> DataFrame:
    """Distinct matched bookings whose code contradicts their status.

    Bookings whose code is null or missing from the lookup drop out.  Rows
    are de-duplicated over the whole joined row, so identical bookings
    appear once."""
    cols = [c for c in bookings.columns]
    lookup = _codes(codes)
    cond = F.col("is_canceled") == F.col("id")
    if broadcast_lookup:
        joined = join_lookup(bookings, lookup, cond)
    else:
        # Copies go before the join, which then feeds no further grouping and
        # lets adaptive execution split the few large codes.
        joined = join_sort_merge(bookings.distinct(), lookup.distinct(), cond)
        return joined.where(mismatch_condition()).select(*cols, "is_cancelled", "confirmation")
    return distinct_rows(joined.where(mismatch_condition()).select(*cols, "is_cancelled", "confirmation"))


def booking_mismatches_in_join(bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """The same result with the mismatch predicates placed inside the join
    condition instead of a filter after it; the optimizer pushes the
    single-side parts into the scans either way."""
    lookup = _codes(codes)
    key = F.col("is_canceled") == F.col("id")
    joined = join_residual(bookings, lookup, key, mismatch_condition())
    return joined.select(*bookings.columns, "is_cancelled", "confirmation").distinct()


def mismatch_count(mismatches: DataFrame) -> DataFrame:
    """One row: the number of mismatched bookings."""
    return count_rows(mismatches, "mismatches")


def unknown_codes(bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes used by bookings but missing from the lookup (null included),
    with the number of bookings using each."""
    missing = bookings.join(codes.select("id"), F.col("is_canceled") == F.col("id"), "left_anti")
    return missing.groupBy("is_canceled").agg(F.count(F.lit(1)).alias("bookings"))


def cancellation_by_month(bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Bookings, cancellations and cancellation rate per hotel and arrival
    month; a booking is cancelled when its code's ``is_cancelled`` is
    exactly ``yes``."""
    yes = codes.where(F.col("is_cancelled") == "yes").select(F.col("id").alias("yes_id")).distinct()
    flagged = bookings.join(yes, F.col("is_canceled") == F.col("yes_id"), "left")
    grouped = flagged.groupBy("hotel", "arrival_date_year", "arrival_date_month").agg(
        F.count(F.lit(1)).alias("bookings"), F.count("yes_id").alias("cancelled")
    )
    return grouped.withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))


def lead_time_by_segment(bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Per hotel and market segment: bookings, mean, shortest and longest
    lead time, and bookings whose code says they were cancelled."""
    yes = codes.where(F.col("is_cancelled") == "yes").select(F.col("id").alias("yes_id")).distinct()
    flagged = bookings.join(yes, F.col("is_canceled") == F.col("yes_id"), "left")
    return flagged.groupBy("hotel", "market_segment").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_time").alias("avg_lead_time"),
        F.min("lead_time").alias("min_lead_time"),
        F.max("lead_time").alias("max_lead_time"),
        F.count("yes_id").alias("cancelled"),
    )


def cancellation_by_country(bookings: DataFrame, codes: DataFrame) -> DataFrame:
    """Per guest country (null is a country of its own): bookings whose code
    says ``yes`` or ``no``, how many of them say ``yes``, and that share.
    Bookings with a null code, a code missing from the lookup or a code
    saying ``n/a`` have no known outcome and are left out."""
    decided = codes.where(F.col("is_cancelled").isin("yes", "no")).select(
        F.col("id").alias("code_id"), (F.col("is_cancelled") == "yes").alias("yes")
    )
    known = bookings.join(decided, F.col("is_canceled") == F.col("code_id"), "inner")
    grouped = known.groupBy("country").agg(F.count(F.lit(1)).alias("bookings"), F.count_if("yes").alias("cancelled"))
    return grouped.withColumn("cancel_rate", F.col("cancelled") / F.col("bookings"))


def arrival_date(bookings: DataFrame):
    """The arrival date from year, English month name and day of month;
    null when they do not form a date."""
    text = F.concat_ws(
        " ",
        F.col("arrival_date_year").cast("string"),
        F.col("arrival_date_month"),
        F.col("arrival_date_day_of_month").cast("string"),
    )
    return F.try_to_date(text, "yyyy MMMM d")


def nightly_occupancy(bookings: DataFrame, status: str = "Check-Out") -> DataFrame:
    """Per hotel and night: rooms occupied and guests staying, from the
    bookings whose reservation status is exactly ``status`` (stays that
    took place).  A stay of n nights (weekend plus week nights) occupies the
    n nights starting on its arrival date; each booking row is one room and
    brings its adults and children (missing children count as 0).  Every
    stay is expanded to one row per night and counted with a map-side
    combined aggregation, so a busy night never gathers its stays in one
    task."""
    stays = bookings.where(F.col("reservation_status") == F.lit(status)).select(
        "hotel",
        arrival_date(bookings).alias("arrival"),
        (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights") + F.lit(1)).alias("__nights_plus_one"),
        (F.col("adults") + F.coalesce(F.col("children"), F.lit(0))).alias("guests"),
    ).where(F.col("arrival").isNotNull())
    nights = expand_rows(stays, "__nights_plus_one", "__night")
    night = F.date_add(F.col("arrival"), (F.col("__night") - F.lit(1)).cast("int"))
    return nights.groupBy("hotel", night.alias("night")).agg(
        F.count(F.lit(1)).alias("rooms"), F.sum("guests").alias("guests")
    )


# --------------------------------------------------------------------------
# Job entry point and table-level jobs.


def run_booking_mismatches(spark: SparkSession, bookings_path: str, codes_path: str, fmt: str = "parquet"):
    """Mismatched bookings and their count from a booking file and a code
    file (Parquet, or CSV with a header and inferred types)."""
    reader = (lambda p: spark.read.csv(p, header=True, inferSchema=True)) if fmt == "csv" else spark.read.parquet
    mismatches = booking_mismatches(reader(bookings_path), reader(codes_path))
    return mismatches, mismatch_count(mismatches)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "hotel_bookings"), read_table(spark, folder, "cancel_codes")


def bookings_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return booking_mismatches(*_inputs(spark, folder))


def bookings_mismatches_merge(spark: SparkSession, folder: str) -> DataFrame:
    b, c = _inputs(spark, folder)
    return booking_mismatches(b, c, broadcast_lookup=False)


def bookings_mismatches_in_join(spark: SparkSession, folder: str) -> DataFrame:
    return booking_mismatches_in_join(*_inputs(spark, folder))


def bookings_mismatch_count(spark: SparkSession, folder: str) -> DataFrame:
    return mismatch_count(booking_mismatches(*_inputs(spark, folder)))


def bookings_unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_codes(*_inputs(spark, folder))


def bookings_lead_time_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return lead_time_by_segment(*_inputs(spark, folder))


def bookings_cancellation_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_by_country(*_inputs(spark, folder))


def bookings_nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_occupancy(read_table(spark, folder, "hotel_bookings"))


def bookings_cancellation_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_by_month(*_inputs(spark, folder))


# --------------------------------------------------------------------------
# SQL (DuckDB dialect) over views ``hotel_bookings`` and ``cancel_codes``.

BOOKING_MISMATCHES_SQL = """
SELECT DISTINCT b.*, c.is_cancelled, c.confirmation
FROM hotel_bookings b JOIN cancel_codes c ON b.is_canceled = c.id
WHERE (c.is_cancelled = 'no' AND b.reservation_status = 'Canceled')
   OR (c.is_cancelled = 'yes' AND b.reservation_status = 'Check-Out')
"""

BOOKING_MISMATCH_COUNT_SQL = f"SELECT count(*) AS mismatches FROM ({BOOKING_MISMATCHES_SQL})"

BOOKING_UNKNOWN_CODES_SQL = """
SELECT is_canceled, count(*) AS bookings FROM hotel_bookings b
WHERE NOT EXISTS (SELECT 1 FROM cancel_codes c WHERE c.id = b.is_canceled)
GROUP BY is_canceled
"""

BOOKING_CANCELLATION_BY_MONTH_SQL = """
SELECT hotel, arrival_date_year, arrival_date_month, count(*) AS bookings,
       count(*) FILTER (WHERE is_canceled IN (SELECT id FROM cancel_codes WHERE is_cancelled = 'yes')) AS cancelled,
       count(*) FILTER (WHERE is_canceled IN (SELECT id FROM cancel_codes WHERE is_cancelled = 'yes')) / count(*) AS cancel_rate
FROM hotel_bookings GROUP BY 1, 2, 3
"""

BOOKING_LEAD_TIME_BY_SEGMENT_SQL = """
SELECT hotel, market_segment, count(*) AS bookings, avg(lead_time) AS avg_lead_time,
       min(lead_time) AS min_lead_time, max(lead_time) AS max_lead_time,
       count(*) FILTER (WHERE is_canceled IN (SELECT id FROM cancel_codes WHERE is_cancelled = 'yes')) AS cancelled
FROM hotel_bookings GROUP BY 1, 2
"""

BOOKING_CANCELLATION_BY_COUNTRY_SQL = """
SELECT b.country, count(*) AS bookings,
       count(*) FILTER (WHERE c.is_cancelled = 'yes') AS cancelled,
       count(*) FILTER (WHERE c.is_cancelled = 'yes') / count(*) AS cancel_rate
FROM hotel_bookings b JOIN cancel_codes c ON b.is_canceled = c.id
WHERE c.is_cancelled IN ('yes', 'no')
GROUP BY b.country
"""

NIGHTLY_OCCUPANCY_SQL = """
WITH stays AS (
  SELECT hotel,
         CAST(try_strptime(arrival_date_year || ' ' || arrival_date_month || ' ' || arrival_date_day_of_month,
                           '%Y %B %d') AS DATE) AS arrival,
         stays_in_weekend_nights + stays_in_week_nights AS nights,
         adults + coalesce(children, 0) AS guests
  FROM hotel_bookings WHERE reservation_status = 'Check-Out'
),
nights AS (SELECT hotel, arrival, guests, unnest(range(nights)) AS k FROM stays WHERE arrival IS NOT NULL)
SELECT hotel, CAST(arrival + CAST(k AS INTEGER) AS DATE) AS night, count(*) AS rooms, CAST(sum(guests) AS BIGINT) AS guests
FROM nights GROUP BY 1, 2
"""
