"""The visits of every host, kept current while log files arrive.

A visit is a run of lines of a host with at most half an hour between two.
Each micro-batch is reduced to such runs, which are stored under the batch's
number.  Runs of different batches unite wherever they come close enough, so
a late line can lengthen a visit or join two, and nothing is ever too late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tessera.functions.dates import epoch_seconds_to_timestamp, whole_periods
from tessera.operators.joins import join_semi
from tessera.plans.access_log import LOG_RECORDS_SQL, VISIT_GAP_SECONDS, log_records
from tessera.plans.host_activity import timed_records
from tessera.session import path_token, work_path
from tessera.streaming.publish import (
    DEFAULT_SNAPSHOT_EVERY,
    STATE_LAYOUT,
    await_all,
    latest_snapshot,
    publish_batch,
    read_updates,
    snapshot_folder,
    with_trigger,
)
from tessera.streaming.sources import line_stream, table_files

RUNS = StructType().add("host", "string").add("first", "long").add("last", "long").add("requests", "long")


def unite_runs(runs: DataFrame, gap: int = VISIT_GAP_SECONDS, counts: Sequence[str] = ("requests",)) -> DataFrame:
    """Runs (``host``, ``first``, ``last`` and ``counts``, which are added
    up) with those of a host made one that overlap or lie at most ``gap``
    seconds apart.

    What a united run holds is the difference between the running totals at
    its start and at the start of the next one.  So the runs are sorted once
    and read in that order, and no table of visits is kept in memory."""
    order = Window.partitionBy("host").orderBy("first")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = [F.max("last").over(before).alias("last_before"), F.max("last").over(whole).alias("last_of_all")]
    for c in counts:
        totals += [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before"), F.sum(c).over(whole).alias(f"{c}_of_all")]
    starts = runs.select("host", "first", *totals).where(F.coalesce(F.col("first") - F.col("last_before") > gap, F.lit(True)))
    at_next = lambda c: F.coalesce(F.lead(f"{c}_before").over(order), F.col(f"{c}_of_all"))
    return starts.select("host", "first", at_next("last").alias("last"), *[(at_next(c) - F.col(f"{c}_before")).alias(c) for c in counts])


def line_runs(lines: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """The runs of some log lines.  Lines are first counted per host and
    period of ``gap`` seconds, so the busiest host is one row per period."""
    timed = timed_records(log_records(lines))
    periods = timed.groupBy("host", whole_periods(F.col("second"), gap).alias("period")).agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count(F.lit(1)).alias("requests")
    )
    return unite_runs(periods.drop("period"), gap)


def stored_runs(spark: SparkSession, target: str, through: int | None = None) -> DataFrame:
    """All runs stored up to a batch, each with its ``batch``: the newest
    snapshot and what came after."""
    snapshot = latest_snapshot(spark, f"{target}/runs", None if through is None else through - 1)
    rows = read_updates(spark, f"{target}/runs", RUNS, after=snapshot)
    if through is not None:
        rows = rows.where(F.col("batch") <= through)
    if snapshot is None:
        return rows
    united = spark.read.schema(RUNS).parquet(snapshot_folder(f"{target}/runs", snapshot))
    return rows.unionByName(united.withColumn("batch", F.lit(snapshot).cast("long")))


def _visits(runs: DataFrame) -> DataFrame:
    time = lambda c: epoch_seconds_to_timestamp(F.col(c))
    return runs.select("host", time("first").alias("visit_start"), time("last").alias("visit_end"), "requests")


def start_visits(
    lines: DataFrame,
    state_dir: str,
    target: str,
    trigger: dict | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start a query that keeps visits in ``target``.

    After each batch, new and changed visits are published below
    ``target/changes``.  A changed visit replaces all earlier ones of its
    host that lie within it.  Files are named for the batch, so one that is
    repeated after a restart counts once.  Every ``snapshot_every`` batches
    the runs are united in a snapshot."""

    def keep(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        publish_batch(line_runs(batch), number, f"{target}/runs")
        runs = stored_runs(spark, target, number)
        new = runs.where(F.col("batch") == number).withColumn("new", F.lit(1))
        old = runs.where(F.col("batch") < number).withColumn("new", F.lit(0))
        known = new.unionByName(join_semi(old, new.select("host").distinct(), "host"))
        changed = unite_runs(known, counts=("requests", "new")).where("new > 0")
        publish_batch(_visits(changed), number, f"{target}/changes")
        if snapshot_every > 0 and (number + 1) % snapshot_every == 0:
            unite_runs(runs).write.mode("overwrite").parquet(snapshot_folder(f"{target}/runs", number))

    writer = lines.writeStream.foreachBatch(keep).option("checkpointLocation", f"{state_dir}/visits")
    return with_trigger(writer, trigger).start()


def visits_view(spark: SparkSession, target: str) -> DataFrame:
    """Every visit so far: ``host``, ``visit_start``, ``visit_end``, ``requests``."""
    return _visits(unite_runs(stored_runs(spark, target)))


def access_log_stream_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``access_log`` table of a folder until caught up."""
    base = work_path(spark, "streams", STATE_LAYOUT, "access_log_visits", path_token(folder))
    await_all([start_visits(line_stream(spark, table_files(folder, "access_log")), f"{base}/state", f"{base}/visits")])
    return visits_view(spark, f"{base}/visits")


VISITS_SQL = LOG_RECORDS_SQL + """,
ordered AS (
  SELECT host, secs, secs - lag(secs) OVER (PARTITION BY host ORDER BY secs) AS gap
  FROM records WHERE secs <= 253402300799
),
numbered AS (
  SELECT host, secs, count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY host ORDER BY secs) AS visit FROM ordered
)
SELECT host, make_timestamp(min(secs) * 1000000) AS visit_start, make_timestamp(max(secs) * 1000000) AS visit_end,
       count(*) AS requests
FROM numbered GROUP BY host, visit
"""
