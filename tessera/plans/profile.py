"""A profile of input tables: rows, nulls, empty texts and distinct values per
column, to judge a delivery before the jobs run over it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.sources.files import read_table

INPUT_TABLES = (
    "access_log",
    "pizza_orders",
    "hotel_bookings",
    "cancel_codes",
    "vehicles",
    "produce_prices",
    "shoe_listings",
    "product_feed",
    "store_sites",
    "staff",
    "user_scores",
    "stock_prices",
)


def profile_columns(table: DataFrame, name: str, precision: int = 14) -> DataFrame:
    """One row per column of ``table``, computed in one pass.

    ``empty_texts`` is null for columns that aren't text.  ``distinct_values``
    is estimated by a HyperLogLog sketch of ``2^precision`` slots.
    A table without rows still gives its columns."""
    figures = []
    for field in table.schema.fields:
        column = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, StringType)
        figures.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(column.isNull()).alias("nulls"),
                (F.count_if(column == "") if is_text else F.lit(None).cast("bigint")).alias("empty_texts"),
                F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), column.cast("string")), precision)).alias("distinct_values"),
            )
        )
    return table.agg(F.array(*figures).alias("columns")).select(F.inline("columns"))


def input_profile(spark: SparkSession, folder: str, tables: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """:func:`profile_columns` of every job input in ``folder``."""
    return reduce(DataFrame.unionByName, [profile_columns(read_table(spark, folder, t), t) for t in tables])
