"""Web log counts kept current while log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType

from tessera.functions.dates import MAX_EPOCH_SECONDS, hour_start, parse_epoch_seconds, whole_periods
from tessera.plans.access_log import classify_log_lines, is_error
from tessera.session import path_token, work_path
from tessera.streaming.publish import DEFAULT_SNAPSHOT_EVERY, STATE_LAYOUT, await_all, current_view, publisher, with_trigger
from tessera.streaming.sources import line_stream, table_files

RESPONSE_COUNT_SCHEMA = StructType(
    [StructField("response", IntegerType()), StructField("count", LongType())]
)
HOURLY_SCHEMA = StructType(
    [
        StructField("hour", TimestampNTZType()),
        StructField("requests", LongType()),
        StructField("bytes_sum", LongType()),
        StructField("errors", LongType()),
    ]
)


def start_response_counts(
    lines: DataFrame,
    state_dir: str,
    target: str,
    quarantine: str,
    trigger: dict | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> list[StreamingQuery]:
    """Start two queries over a stream of log lines: per-response counts
    (unparsed codes under -1) published into ``target``, and rejected lines
    appended to the ``quarantine`` folder.  Progress and counts are kept
    below ``state_dir``."""
    parsed = classify_log_lines(lines)
    counts = (
        parsed.where(F.col("well_formed"))
        .groupBy(F.coalesce(F.col("response"), F.lit(-1)).alias("response"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    q_counts = with_trigger(
        counts.writeStream.outputMode("update")
        .foreachBatch(publisher(target, keys=["response"], schema=RESPONSE_COUNT_SCHEMA, snapshot_every=snapshot_every))
        .option("checkpointLocation", f"{state_dir}/counts"),
        trigger,
    ).start()
    rejects = parsed.where(~F.col("well_formed")).select("line")
    q_rejects = with_trigger(
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{state_dir}/quarantine"),
        trigger,
    ).start()
    return [q_counts, q_rejects]


def start_hourly(
    lines: DataFrame,
    state_dir: str,
    target: str,
    trigger: dict | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start a query keeping requests, bytes and errors per UTC hour of each
    line's own time, published into ``target``.  No watermark: a line is
    never dropped as late."""
    parsed = classify_log_lines(lines).where(F.col("well_formed"))
    timed = parsed.select(parse_epoch_seconds(F.col("time")).alias("s"), "bytes", "response").where(
        whole_periods(F.col("s"), 3600) <= MAX_EPOCH_SECONDS // 3600
    )
    hourly = timed.groupBy(hour_start("s").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes_sum"),
        F.count_if(F.coalesce(is_error(F.col("response")), F.lit(False))).alias("errors"),
    )
    return with_trigger(
        hourly.writeStream.outputMode("update")
        .foreachBatch(publisher(target, keys=["hour"], schema=HOURLY_SCHEMA, snapshot_every=snapshot_every))
        .option("checkpointLocation", f"{state_dir}/hourly"),
        trigger,
    ).start()


def response_counts_view(spark: SparkSession, target: str) -> DataFrame:
    return current_view(spark, target, RESPONSE_COUNT_SCHEMA, ["response"])


def hourly_view(spark: SparkSession, target: str) -> DataFrame:
    return current_view(spark, target, HOURLY_SCHEMA, ["hour"])


def quarantine_view(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema("line string").parquet(quarantine)


# Table-level runs: stream the ``access_log`` table of a folder until caught
# up, with state below the session's shared checkpoint folder.


def access_log_stream_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", STATE_LAYOUT, "access_log_response_counts", path_token(folder))
    lines = line_stream(spark, table_files(folder, "access_log"))
    await_all(start_response_counts(lines, f"{base}/state", f"{base}/counts", f"{base}/quarantine"))
    return response_counts_view(spark, f"{base}/counts")


def access_log_stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    base = work_path(spark, "streams", STATE_LAYOUT, "access_log_hourly", path_token(folder))
    lines = line_stream(spark, table_files(folder, "access_log"))
    await_all([start_hourly(lines, f"{base}/state", f"{base}/hourly")])
    return hourly_view(spark, f"{base}/hourly")
