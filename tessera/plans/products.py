"""Product feed ingest: strict decoding of JSON lines into records.

A line is accepted when it is exactly one standard JSON object and every
known key present has an acceptable value (text keys need JSON strings;
``number_of_reviews`` a JSON integer or a string of digits).  Decoding runs
inside the JVM on Spark's VARIANT type; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import decode_json_lines, rows_where
from tessera.functions.text import non_blank_words, safe_cast
from tessera.operators.aggregates import exact_sum, group_sum
from tessera.sources.files import read_json_inferred, read_table

PRODUCT_FIELDS = {
    "uniq_id": "string",
    "product_name": "string",
    "manufacturer": "string",
    "price": "string",
    "number_available": "string",
    "number_of_reviews": "int",
}


def decode_products(lines: DataFrame, column: str = "line") -> DataFrame:
    """Each line with ``accepted`` and the decoded fields."""
    return decode_json_lines(lines, column, PRODUCT_FIELDS)


def product_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """One record per accepted line; failed lines are dropped."""
    return rows_where(decode_products(lines, column), "accepted", list(PRODUCT_FIELDS))


def product_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """The lines that fail to decode, unchanged."""
    decoded = decode_products(lines, column).withColumn("rejected", ~F.col("accepted"))
    return rows_where(decoded, "rejected", ["line"])


def name_word_counts(records: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word (maximal run of non-white-space
    characters, punctuation kept) over all product names."""
    words = records.select(F.explode(non_blank_words(F.col("product_name"))).alias("word"))
    return group_sum(words, "word", F.lit(1), "occurrences")


def manufacturer_stock(records: DataFrame) -> DataFrame:
    """Per manufacturer (null is one of its own): distinct products, how many
    have no readable price, the mean price, units in stock and their value.

    A price is a pound sign and a decimal number (``£3.42``); units are the
    leading digits of texts such as ``5 new`` or ``12``.  Other texts count
    as unknown."""
    price = F.regexp_extract("price", r"\A£([0-9]+(?:\.[0-9]+)?)\z", 1)
    units = F.regexp_extract("number_available", r"\A([0-9]+)(?: |\z)", 1)
    products = records.distinct().select(
        "manufacturer", safe_cast(price, "double").alias("price"), safe_cast(units, "bigint").alias("units")
    )
    return products.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
        (exact_sum("price") / F.count("price")).alias("mean_price"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(exact_sum(F.col("price") * F.col("units")), F.lit(0.0)).alias("stock_value"),
    )


def run_product_ingest(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Entry point: JSON-lines text files (or a Parquet table with a
    ``line`` column) to decoded records."""
    if fmt == "text":
        lines = spark.read.text(path).withColumnRenamed("value", "line")
    else:
        lines = spark.read.parquet(path).select("line")
    return product_records(lines)


def read_products_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files read with a schema inferred from the data; lines
    that are not JSON keep their text in ``_corrupt_record``."""
    return read_json_inferred(spark, path)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_feed").select("line")


def feed_product_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return product_records(_lines(spark, folder))


def feed_manufacturer_stock(spark: SparkSession, folder: str) -> DataFrame:
    return manufacturer_stock(product_records(_lines(spark, folder)))


def feed_name_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return name_word_counts(product_records(_lines(spark, folder)))


# SQL (DuckDB dialect) over a view ``product_feed``.

PRODUCT_INGEST_SQL = r"""
WITH j AS (
  SELECT line, CASE WHEN json_valid(line) THEN line::JSON END AS v FROM product_feed
),
t AS (
  SELECT line, v, json_type(v) AS top,
         json_type(v, '$.uniq_id') AS k1, json_type(v, '$.product_name') AS k2,
         json_type(v, '$.manufacturer') AS k3, json_type(v, '$.price') AS k4,
         json_type(v, '$.number_available') AS k5, json_type(v, '$.number_of_reviews') AS k6,
         json_extract_string(v, '$.number_of_reviews') AS reviews_text
  FROM j
)
SELECT json_extract_string(v, '$.uniq_id') AS uniq_id,
       json_extract_string(v, '$.product_name') AS product_name,
       json_extract_string(v, '$.manufacturer') AS manufacturer,
       json_extract_string(v, '$.price') AS price,
       json_extract_string(v, '$.number_available') AS number_available,
       CASE WHEN k6 IN ('BIGINT', 'UBIGINT') OR (k6 = 'VARCHAR' AND regexp_full_match(reviews_text, '[0-9]+'))
            THEN TRY_CAST(reviews_text AS INTEGER) END AS number_of_reviews
FROM t
WHERE top = 'OBJECT'
  AND coalesce(k1, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(k2, 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(k3, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(k4, 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(k5, 'NULL') IN ('VARCHAR', 'NULL')
  AND (coalesce(k6, 'NULL') = 'NULL'
       OR (k6 IN ('BIGINT', 'UBIGINT') AND TRY_CAST(reviews_text AS INTEGER) IS NOT NULL)
       OR (k6 = 'VARCHAR' AND regexp_full_match(reviews_text, '[0-9]+') AND TRY_CAST(reviews_text AS INTEGER) IS NOT NULL))
"""

PRODUCT_NAME_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(lower(product_name), '\\s+')) AS word FROM ({PRODUCT_INGEST_SQL})
) WHERE word <> '' GROUP BY word
"""

MANUFACTURER_STOCK_SQL = f"""
WITH known AS (
  SELECT manufacturer,
         CASE WHEN regexp_full_match(price, '£[0-9]+([.][0-9]+)?') THEN CAST(substr(price, 2) AS DOUBLE) END AS price,
         TRY_CAST(nullif(regexp_extract(number_available, '^([0-9]+)( |$)', 1), '') AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM ({PRODUCT_INGEST_SQL}))
)
SELECT manufacturer, count(*) AS products, count(*) FILTER (WHERE price IS NULL) AS unpriced,
       avg(price) AS mean_price, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       coalesce(sum(price * units), 0) AS stock_value
FROM known GROUP BY manufacturer
"""
