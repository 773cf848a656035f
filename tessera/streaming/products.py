"""Continuous product-feed ingest with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.plans.products import PRODUCT_FIELDS, decode_products
from tessera.session import path_token, work_path
from tessera.streaming.publish import STATE_LAYOUT, await_all, publisher, read_published, with_trigger
from tessera.streaming.sources import line_stream, table_files

OUTPUT = "output"


def start_product_ingest(lines: DataFrame, state_dir: str, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query decoding arriving JSON lines.  Each micro-batch is
    written once, partitioned into ``output=records`` (decoded records) and
    ``output=quarantine`` (failed lines, unchanged), below a folder named for
    the batch, so a replayed batch replaces rather than duplicates it."""
    decoded = decode_products(lines)
    staged = decoded.select(
        F.when(F.col("accepted"), F.lit("records")).otherwise(F.lit("quarantine")).alias(OUTPUT),
        *[F.when(F.col("accepted"), F.col(k)).alias(k) for k in PRODUCT_FIELDS],
        F.when(~F.col("accepted"), F.col("line")).alias("line"),
    )
    return with_trigger(
        staged.writeStream.foreachBatch(publisher(target, [OUTPUT])).option(
            "checkpointLocation", f"{state_dir}/ingest"
        ),
        trigger,
    ).start()


def _published(spark: SparkSession, target: str) -> DataFrame:
    cols = ", ".join(f"{k} {'int' if t == 'int' else 'string'}" for k, t in PRODUCT_FIELDS.items())
    return read_published(spark, target, StructType.fromDDL(f"{cols}, line string, {OUTPUT} string"))


def records_view(spark: SparkSession, target: str) -> DataFrame:
    """The records table: every decoded line written so far."""
    return _published(spark, target).where(F.col(OUTPUT) == "records").select(*PRODUCT_FIELDS)


def quarantine_view(spark: SparkSession, target: str) -> DataFrame:
    """The lines that failed to decode so far."""
    return _published(spark, target).where(F.col(OUTPUT) == "quarantine").select("line")


def product_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", STATE_LAYOUT, "product_ingest", path_token(folder))
    lines = line_stream(spark, table_files(folder, "product_feed"))
    await_all([start_product_ingest(lines, f"{base}/state", f"{base}/tables")])
    return records_view(spark, f"{base}/tables")
