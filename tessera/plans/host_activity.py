"""What hosts do on a web site: which requests lead up to a failure, which
page follows which, and how many different hosts come in a span of days."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.dates import epoch_seconds_to_timestamp, parse_epoch_seconds, whole_periods
from tessera.plans.access_log import LOG_RECORDS_SQL, VISIT_GAP_SECONDS, log_records
from tessera.session import work_path
from tessera.sources.files import read_table

LAST_SECOND = 253_402_300_799  # the end of the year 9999
SKETCH_BITS = 14


def timed_records(records: DataFrame) -> DataFrame:
    """``records`` with a readable time, which ``second`` gives."""
    return records.withColumn("second", parse_epoch_seconds(F.col("time"))).where(F.col("second") <= LAST_SECOND)


def page_of(url: Column) -> Column:
    """A url up to its first question mark."""
    return F.substring_index(url, "?", 1)


# --------------------------------------------------------------------------
# Requests before an error


def error_trails(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Each server error (500 to 599) with every request of the same host in
    the ``seconds`` before it; nulls if there was none.  Equal requests of
    one second count once.

    This is a join on a range of times.  Time is cut into periods of twice
    ``seconds``, and a request is listed under the one or two periods in
    which an error could follow it, so that the join has equal keys (host
    and period) and no host's requests meet in one place."""
    requests = timed_records(records).select("host", "second", "method", "url", "response")
    period = lambda second: whole_periods(second, 2 * seconds)
    errors = requests.where("response BETWEEN 500 AND 599").distinct().select(
        F.col("host").alias("of_host"),
        F.col("second").alias("at"),
        F.col("method").alias("error_method"),
        F.col("url").alias("error_url"),
        F.col("response").alias("error_response"),
        period(F.col("second")).alias("of_period"),
    )
    ahead = F.sequence(period(F.col("second") + 1), period(F.col("second") + seconds))
    # Dealt out once, by the keys of the join; equal requests meet there too, and the first one stays.
    listed = requests.withColumn("period", F.explode(ahead)).repartition("host", "period")
    equal = Window.partitionBy("host", "period", "second", "method", "url", "response").orderBy("second")
    single = listed.withColumn("copy_of", F.lag("second").over(equal)).where("copy_of IS NULL")
    before = F.col("at") - F.col("second")
    same = (F.col("of_host") == F.col("host")) & (F.col("of_period") == F.col("period"))
    return errors.join(single, same & before.between(1, seconds), "left").select(
        F.col("of_host").alias("host"),
        epoch_seconds_to_timestamp(F.col("at")).alias("error_time"),
        "error_method",
        "error_url",
        "error_response",
        before.cast("int").alias("seconds_before"),
        "method",
        "url",
        "response",
    )


# --------------------------------------------------------------------------
# Paths from page to page


def page_paths(records: DataFrame, gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """How often visitors go from each page to each next one, or leave
    (``next_page`` is null), and the share of all steps from that page.

    A visit ends after more than ``gap`` seconds without a request.  Lines are
    put in order within periods of twice ``gap``, so the busiest host is
    spread over many tasks.  Those in the first half of a period are also
    listed under the one before, whose last line may continue there; so one
    shuffle brings together all lines that follow each other."""
    lines = timed_records(records).select("host", "second", page_of(F.col("url")).alias("page"))
    own, reached = (whole_periods(second, 2 * gap) for second in (F.col("second"), F.col("second") - gap))
    listed = lines.withColumn("period", F.explode(F.sequence(reached, own)))
    order = Window.partitionBy("host", "period").orderBy("second", "page")
    following = {f"next_{c}": F.lead(c).over(order) for c in ("second", "page")}
    ordered = listed.withColumns(following).where(own == F.col("period"))
    # Equal lines stand next to each other, and only the last one takes a step.
    single = ordered.where("NOT (next_second <=> second AND next_page <=> page)")
    # A next line without url counts as leaving, but not within the same half of a period.
    half, next_half = (whole_periods(F.col(c), gap) for c in ("second", "next_second"))
    known = single.where(~(F.col("next_page").isNull() & half.eqNullSafe(next_half)))
    pause = F.col("next_second") - F.col("second")
    moves = known.select("page", F.when(pause <= gap, F.col("next_page")).alias("next_page"))
    steps = moves.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("steps"))
    totals = steps.groupBy(F.col("page").alias("from_page")).agg(F.sum("steps").alias("total"))
    return steps.join(totals, F.col("page") == F.col("from_page")).select(
        "page", "next_page", "steps", (F.col("steps") / F.col("total")).alias("share")
    )


# --------------------------------------------------------------------------
# Distinct hosts over spans of days


def store_daily_hosts(records: DataFrame, store: str, delivery: str) -> None:
    """Add a delivery of log records to a store of daily host sketches.

    Only the new records are read: the store holds a HyperLogLog sketch per
    day and delivery, a few KB each.  Sketches of one day unite without
    counting a host twice, and loading a delivery again replaces it."""
    days = timed_records(records).groupBy(whole_periods(F.col("second"), 86400).alias("day_number")).agg(
        F.hll_sketch_agg(F.xxhash64("host"), SKETCH_BITS).alias("hosts")  # hashed, as sketches skip empty text
    )
    days.write.mode("overwrite").parquet(f"{store}/delivery={delivery}")


def daily_hosts(spark: SparkSession, store: str) -> DataFrame:
    """One sketch per day (``day_number`` since 1970) over all deliveries."""
    stored = spark.read.schema("day_number long, hosts binary").parquet(store)
    return stored.groupBy("day_number").agg(F.hll_union_agg("hosts").alias("hosts"))


def hosts_between(spark: SparkSession, store: str, first: str, last: str) -> DataFrame:
    """One row: about how many distinct hosts came from day ``first`` to ``last``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_number").cast("int"))
    chosen = daily_hosts(spark, store).where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("hosts")), F.lit(0)).alias("hosts"))


def active_hosts(spark: SparkSession, store: str, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day with a request, about how many distinct hosts came in the
    1, 7 and 30 days that end with it.  The window holds one sketch per
    calendar day, whatever the size of the log."""
    over = lambda n: Window.orderBy("day_number").rangeBetween(1 - n, 0)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_number").cast("int"))
    return daily_hosts(spark, store).select(
        day.alias("day"), *[F.hll_sketch_estimate(F.hll_union_agg("hosts").over(over(n))).alias(f"hosts_{n}d") for n in spans]
    )


# --------------------------------------------------------------------------
# Over the ``access_log`` table of a folder


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return log_records(read_table(spark, folder, "access_log").select("line"))


def access_log_error_trails(spark: SparkSession, folder: str) -> DataFrame:
    return error_trails(_records(spark, folder))


def access_log_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    return page_paths(_records(spark, folder))


def access_log_active_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log into a new store and read the spans from it."""
    store = work_path(spark, "daily_hosts", uuid.uuid4().hex)
    store_daily_hosts(_records(spark, folder), store, "first")
    return active_hosts(spark, store)


ERROR_TRAILS_SQL = LOG_RECORDS_SQL + """,
requests AS (SELECT DISTINCT host, secs, method, url, response FROM records WHERE secs <= 253402300799)
SELECT e.host, make_timestamp(e.secs * 1000000) AS error_time, e.method AS error_method, e.url AS error_url,
       e.response AS error_response, CAST(e.secs - r.secs AS INTEGER) AS seconds_before, r.method, r.url, r.response
FROM requests e LEFT JOIN requests r ON r.host = e.host AND e.secs - r.secs BETWEEN 1 AND 60
WHERE e.response BETWEEN 500 AND 599
"""

PAGE_PATHS_SQL = LOG_RECORDS_SQL + """,
lines AS (SELECT DISTINCT host, secs, string_split(url, '?')[1] AS page FROM records WHERE secs <= 253402300799),
ordered AS (
  SELECT page, secs, lead(secs) OVER w AS next_secs, lead(page) OVER w AS following
  FROM lines WINDOW w AS (PARTITION BY host ORDER BY secs, page)
),
steps AS (
  SELECT page, CASE WHEN next_secs - secs <= 1800 THEN following END AS next_page, count(*) AS steps
  FROM ordered GROUP BY ALL
)
SELECT page, next_page, steps, steps / sum(steps) OVER (PARTITION BY page) AS share FROM steps
"""
