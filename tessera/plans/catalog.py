"""Shoe catalogue cleaning: drop unnamed or uncategorised items and fill the
remaining gaps with defaults.  A pure per-row projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import digits_to_int
from tessera.operators.cleaning import drop_missing, fill_constants, fill_from_column
from tessera.sources.files import read_table

DEFAULTS = {
    "item_price": "n/a",
    "percentage_solds": -1,
    "item_rating": 0,
    "item_shipping": "n/a",
    "buyer_gender": "unknown",
}


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Listings with a name and a category, gaps filled:

    * discounted price falls back to the original price (both missing: null)
    * price, shipping: ``n/a``; buyer gender: ``unknown``
    * sold share and rating as integers; anything that is not only digits
      gives -1 and 0 respectively
    """
    kept = drop_missing(listings, ["item_name", "item_category"])
    numbers = kept.withColumns({c: digits_to_int(c) for c in ("percentage_solds", "item_rating")})
    priced = fill_from_column(numbers, "item_after_discount", "item_price")
    return fill_constants(priced, DEFAULTS).select(
        "item_category", "item_name", "item_after_discount", "item_price",
        "percentage_solds", "item_rating", "item_shipping", "buyer_gender",
    )


def run_catalog_cleaning(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Entry point: the listing file (Parquet, or CSV with a header read as
    text columns)."""
    df = spark.read.csv(path, header=True) if fmt == "csv" else spark.read.parquet(path)
    return clean_catalog(df)


def shoe_catalog_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    return clean_catalog(read_table(spark, folder, "shoe_listings"))


# SQL (DuckDB dialect) over a view ``shoe_listings``.

CATALOG_CLEANING_SQL = """
SELECT item_category, item_name,
       coalesce(item_after_discount, item_price) AS item_after_discount,
       coalesce(item_price, 'n/a') AS item_price,
       coalesce(CASE WHEN regexp_full_match(trim(percentage_solds), '[0-9]+') THEN TRY_CAST(trim(percentage_solds) AS INTEGER) END, -1) AS percentage_solds,
       coalesce(CASE WHEN regexp_full_match(trim(item_rating), '[0-9]+') THEN TRY_CAST(trim(item_rating) AS INTEGER) END, 0) AS item_rating,
       coalesce(item_shipping, 'n/a') AS item_shipping,
       coalesce(buyer_gender, 'unknown') AS buyer_gender
FROM shoe_listings WHERE item_name IS NOT NULL AND item_category IS NOT NULL
"""
