"""Restaurant site reports: sites in a state, distinct locations, the
longest location name and its sites.

The longest name is found with a top-1 (one candidate per partition, then
a merge of those candidates, never a full sort); the winning row is then
broadcast into a semi join, which is safe because it is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import distinct_values
from tessera.operators.filters import filter_predicate
from tessera.operators.ranking import global_argmax, rows_matching_argmax
from tessera.sources.files import read_table

DEFAULT_STATE = "Alabama"


def sites_in_state(sites: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Sites whose state equals ``state`` exactly."""
    return filter_predicate(sites, F.col("state") == F.lit(state))


def distinct_locations(sites: DataFrame) -> DataFrame:
    """The distinct location names (null included once if present)."""
    return distinct_values(sites, "location")


def _longest_first():
    return [F.col("length").desc(), F.col("location").asc()]


def _named(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("location").isNotNull()).select("location", F.length("location").alias("length"))


def longest_location(sites: DataFrame) -> DataFrame:
    """One row: the location with the most characters, ties to the smaller
    name in code-point order; no row when every location is null."""
    return global_argmax(_named(sites), _longest_first())


def longest_location_sites(sites: DataFrame) -> DataFrame:
    """All sites whose location is the longest name."""
    return rows_matching_argmax(sites, _named(sites), _longest_first(), "location")


def store_report(sites: DataFrame, state: str = DEFAULT_STATE) -> dict[str, DataFrame]:
    """All four store results, keyed by name."""
    return {
        "state_filter": sites_in_state(sites, state),
        "distinct_locations": distinct_locations(sites),
        "longest_location": longest_location(sites),
        "longest_location_stores": longest_location_sites(sites),
    }


def run_store_report(spark: SparkSession, path: str, state: str = DEFAULT_STATE) -> dict[str, DataFrame]:
    """Entry point: the site table and the state."""
    return store_report(spark.read.parquet(path), state)


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_sites")


def store_state_filter(spark: SparkSession, folder: str) -> DataFrame:
    return sites_in_state(_sites(spark, folder))


def store_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_locations(_sites(spark, folder))


def store_longest_location(spark: SparkSession, folder: str) -> DataFrame:
    return longest_location(_sites(spark, folder))


def store_longest_location_stores(spark: SparkSession, folder: str) -> DataFrame:
    return longest_location_sites(_sites(spark, folder))


# SQL (DuckDB dialect) over a view ``store_sites``.

STORE_STATE_FILTER_SQL = "SELECT * FROM store_sites WHERE state = 'Alabama'"

STORE_DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT location FROM store_sites"

STORE_LONGEST_LOCATION_SQL = """
SELECT location, CAST(length(location) AS INTEGER) AS length FROM store_sites
WHERE location IS NOT NULL ORDER BY length(location) DESC, location LIMIT 1
"""

STORE_LONGEST_LOCATION_STORES_SQL = f"""
SELECT * FROM store_sites WHERE location IN (SELECT location FROM ({STORE_LONGEST_LOCATION_SQL}))
"""
