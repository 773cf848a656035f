"""Pizza order reports: orders per order type and delivery address.

Counting happens once per (order_type, address_id) pair with map-side
partial aggregation, so the address that holds a large share of all orders
costs one partial row per input partition.  Per-type figures are computed
from those counts and joined back; the per-type side has one row per order
type, and adaptive execution broadcasts it once its real size is known
instead of gathering a whole order type into one window task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import distinct_rows
from tessera.operators.checks import checked_pipeline, require_columns, require_rows
from tessera.operators.ranking import attach_counts, attach_global_max
from tessera.operators.shaping import rename_columns
from tessera.session import materialize, path_token, work_path
from tessera.sources.files import read_table, write_csv

KEYS = ("order_type", "address_id")
REQUIRED = ("order_id", "order_type", "address_id")


def _same_type(left: str, right: str):
    return F.col(f"{left}.order_type").eqNullSafe(F.col(f"{right}.order_type"))


def pair_counts(orders: DataFrame) -> DataFrame:
    """``orders_cnt`` per (order_type, address_id): rows with an order id.
    Keys are compared exactly and null is a group of its own."""
    return orders.groupBy(*KEYS).agg(F.count("order_id").alias("orders_cnt"))


def type_stats(counts: DataFrame) -> DataFrame:
    """Per order type: total orders and the largest pair count."""
    return counts.groupBy("order_type").agg(
        F.sum("orders_cnt").alias("orders_total"), F.max("orders_cnt").alias("max_cnt")
    )


def address_order_counts(orders: DataFrame) -> DataFrame:
    """Every (order_type, address_id) pair with its count and the order
    type's total."""
    counts = pair_counts(orders).alias("c")
    stats = type_stats(pair_counts(orders)).alias("s")
    return counts.join(stats, _same_type("c", "s"), "inner").select(
        "c.order_type", "c.address_id", "c.orders_cnt", "s.orders_total"
    )


def top_addresses(orders: DataFrame) -> DataFrame:
    """Per order type, every address tied for the most orders, with the
    type's total."""
    counts = pair_counts(orders).alias("c")
    stats = type_stats(pair_counts(orders)).alias("s")
    cond = _same_type("c", "s") & (F.col("c.orders_cnt") == F.col("s.max_cnt"))
    return counts.join(stats, cond, "inner").select(
        "c.order_type", "c.address_id", "s.orders_total", "c.orders_cnt"
    )


def top_address_single(orders: DataFrame) -> DataFrame:
    """Per order type, exactly one address with the most orders: the
    smallest address id among the tied ones; a null address wins only when
    it alone has the largest count.  One aggregation, no join."""
    counts = pair_counts(orders)
    rank_key = F.struct(-F.col("orders_cnt"), F.col("address_id").isNull(), F.col("address_id"))
    best = F.min_by(F.struct("address_id", "orders_cnt"), rank_key)
    return counts.groupBy("order_type").agg(
        F.sum("orders_cnt").alias("orders_total"), best.alias("best")
    ).select("order_type", "orders_total", "best.address_id", "best.orders_cnt")


def orders_with_counts(orders: DataFrame) -> DataFrame:
    """Every order row with ``orders_cnt``, the orders of its (order_type,
    address_id) pair, and ``orders_total``, the orders of its order type
    (rows with an order id; null keys are groups of their own).  Lets a
    reader see each order next to how busy its address and type are."""
    return attach_counts(orders, "order_id", KEYS, ["order_type"], names=("orders_cnt", "orders_total"))


def dedup_orders(orders: DataFrame) -> DataFrame:
    """The order table without repeated rows (null equals null)."""
    return distinct_rows(orders)


def orders_daily(orders: DataFrame) -> DataFrame:
    """Distinct order ids per calendar day (as stored, no zone change) and
    order type."""
    return orders.groupBy(F.to_date("order_ts").alias("day"), "order_type").agg(
        F.count_distinct("order_id").alias("orders")
    )


def type_load(orders: DataFrame) -> DataFrame:
    """Orders per order type next to the busiest type's total, and their
    ratio.  Null is a type of its own."""
    totals = rename_columns(orders.groupBy("order_type").count(), {"count": "orders_total"})
    return attach_global_max(totals, "orders_total", "max_order_size").withColumn(
        "share_of_max", F.col("orders_total") / F.col("max_order_size")
    )


def address_retention(orders: DataFrame) -> DataFrame:
    """How many addresses order again in the months after their first order.

    ``cohort`` is the first day of the month of an address's first order,
    ``months_since`` counts calendar months from there, and ``share`` relates
    the addresses that ordered in that month to the whole cohort.  Rows
    without an address or a time are left out.  An address is reduced to the
    set of its months before it is shuffled."""
    month = (F.year("order_ts") * 12 + F.month("order_ts") - 1).alias("month")
    known = orders.where(F.col("address_id").isNotNull() & F.col("order_ts").isNotNull()).select("address_id", month)
    active = known.groupBy("address_id").agg(F.collect_set("month").alias("months"))
    steps = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = steps.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("addresses")
    )
    whole = F.max("addresses").over(Window.partitionBy("first"))  # one row per month of a cohort; all are there in month 0
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_since",
        "addresses",
        (F.col("addresses") / whole).alias("share"),
    )


# --------------------------------------------------------------------------
# Job entry points: read an order table, write CSV, return the result.


def load_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An order table from Parquet, or from CSV with a header (inferred types)."""
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.parquet(path)


def run_top_addresses(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Top addresses per order type, written as CSV with a header,
    replacing ``output_path``.  Fails naming any missing column among
    ``order_id, order_type, address_id`` and on empty input."""
    orders = require_rows(require_columns(load_orders(spark, input_path, fmt), REQUIRED), "order table")
    result = materialize(top_addresses(orders))
    write_csv(result, output_path, mode="overwrite")
    return result


def run_top_address_single(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """One top address per order type, written as CSV with a header; fails
    if ``output_path`` already exists."""
    orders = load_orders(spark, input_path, fmt)
    result = materialize(checked_pipeline(orders, [(top_address_single, REQUIRED)]))
    write_csv(result, output_path, mode="errorifexists")
    return result


# --------------------------------------------------------------------------
# Table-level jobs over a folder holding ``pizza_orders.parquet``.


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pizza_orders")


def pizza_top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    out = work_path(spark, "top_addresses", path_token(folder))
    return run_top_addresses(spark, f"{folder.rstrip('/')}/pizza_orders.parquet", out)


def pizza_top_address_single(spark: SparkSession, folder: str) -> DataFrame:
    out = work_path(spark, "top_address_single", path_token(folder), uuid.uuid4().hex)
    return run_top_address_single(spark, f"{folder.rstrip('/')}/pizza_orders.parquet", out)


def pizza_address_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return address_order_counts(_orders(spark, folder))


def pizza_orders_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    return orders_with_counts(_orders(spark, folder))


def pizza_orders_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_orders(_orders(spark, folder))


def pizza_type_load(spark: SparkSession, folder: str) -> DataFrame:
    return type_load(_orders(spark, folder))


def pizza_address_retention(spark: SparkSession, folder: str) -> DataFrame:
    return address_retention(_orders(spark, folder))


def pizza_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    return orders_daily(_orders(spark, folder))


# --------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect) over a view ``pizza_orders``.

PAIR_COUNTS_SQL = """
WITH counts AS (
  SELECT order_type, address_id, count(order_id) AS orders_cnt
  FROM pizza_orders GROUP BY order_type, address_id
),
stats AS (
  SELECT order_type, sum(orders_cnt)::BIGINT AS orders_total, max(orders_cnt) AS max_cnt
  FROM counts GROUP BY order_type
)
"""

ADDRESS_ORDER_COUNTS_SQL = PAIR_COUNTS_SQL + """
SELECT c.order_type, c.address_id, c.orders_cnt, s.orders_total
FROM counts c JOIN stats s ON c.order_type IS NOT DISTINCT FROM s.order_type
"""

TOP_ADDRESSES_SQL = PAIR_COUNTS_SQL + """
SELECT c.order_type, c.address_id, s.orders_total, c.orders_cnt
FROM counts c JOIN stats s
  ON c.order_type IS NOT DISTINCT FROM s.order_type AND c.orders_cnt = s.max_cnt
"""

TOP_ADDRESS_SINGLE_SQL = PAIR_COUNTS_SQL + """
SELECT order_type, orders_total, address_id, orders_cnt FROM (
  SELECT c.order_type, s.orders_total, c.address_id, c.orders_cnt,
         row_number() OVER (PARTITION BY c.order_type
                            ORDER BY c.orders_cnt DESC, c.address_id ASC NULLS LAST) AS rn
  FROM counts c JOIN stats s ON c.order_type IS NOT DISTINCT FROM s.order_type
) WHERE rn = 1
"""

ORDERS_WITH_COUNTS_SQL = """
SELECT *, count(order_id) OVER (PARTITION BY order_type, address_id) AS orders_cnt,
       count(order_id) OVER (PARTITION BY order_type) AS orders_total
FROM pizza_orders
"""

PIZZA_ORDERS_DEDUP_SQL = "SELECT DISTINCT order_id, order_type, address_id, order_ts FROM pizza_orders"

PIZZA_ORDERS_DAILY_SQL = """
SELECT CAST(order_ts AS DATE) AS day, order_type, count(DISTINCT order_id) AS orders
FROM pizza_orders GROUP BY 1, 2
"""

TYPE_LOAD_SQL = """
SELECT order_type, count(*) AS orders_total, max(count(*)) OVER () AS max_order_size,
       count(*) / max(count(*)) OVER () AS share_of_max
FROM pizza_orders GROUP BY order_type
"""

ADDRESS_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT address_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
  FROM pizza_orders WHERE address_id IS NOT NULL AND order_ts IS NOT NULL
),
steps AS (SELECT address_id, month, min(month) OVER (PARTITION BY address_id) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT address_id) AS size FROM steps GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS addresses, count(*) / any_value(size) AS share
FROM steps JOIN sizes USING (cohort) GROUP BY 1, 2
"""
