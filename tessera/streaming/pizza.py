"""Running order counts per order type and address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.plans.pizza import pair_counts, type_stats
from tessera.session import path_token, work_path
from tessera.sources.files import read_table
from tessera.streaming.publish import DEFAULT_SNAPSHOT_EVERY, STATE_LAYOUT, await_all, current_view, publisher, with_trigger
from tessera.streaming.sources import file_stream, table_files

PAIR_SCHEMA = StructType(
    [
        StructField("order_type", StringType()),
        StructField("address_id", LongType()),
        StructField("orders_cnt", LongType()),
    ]
)


def start_order_counts(
    orders: DataFrame,
    state_dir: str,
    target: str,
    trigger: dict | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start a query keeping ``orders_cnt`` per (order_type, address_id)
    over a stream of orders, publishing updated pairs into ``target``."""
    return with_trigger(
        pair_counts(orders)
        .writeStream.outputMode("update")
        .foreachBatch(publisher(target, keys=["order_type", "address_id"], schema=PAIR_SCHEMA, snapshot_every=snapshot_every))
        .option("checkpointLocation", f"{state_dir}/pairs"),
        trigger,
    ).start()


def order_counts_view(spark: SparkSession, target: str) -> DataFrame:
    """Current pair counts with each order type's total attached."""
    counts = current_view(spark, target, PAIR_SCHEMA, ["order_type", "address_id"])
    stats = type_stats(counts).select(F.col("order_type").alias("__t"), "orders_total")
    return counts.join(stats, F.col("order_type").eqNullSafe(F.col("__t")), "inner").select(
        "order_type", "address_id", "orders_cnt", "orders_total"
    )


def pizza_order_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", STATE_LAYOUT, "pizza_order_counts", path_token(folder))
    orders = file_stream(spark, table_files(folder, "pizza_orders"), read_table(spark, folder, "pizza_orders").schema)
    await_all([start_order_counts(orders, f"{base}/state", f"{base}/pairs")])
    return order_counts_view(spark, f"{base}/pairs")
