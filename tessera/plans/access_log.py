"""Web server log analysis.

A log line is ``index,host,time,method,url,response,bytes`` split at every
comma with no quoting.  Lines with at least seven fields are records (a comma
inside a url shifts the later fields, which is kept as is); shorter lines are
rejects.  Lines equal to the header are dropped wherever they occur.

All reports are single-pass aggregations that combine partial results on
the map side, so the hot crawler host never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import (
    MAX_EPOCH_SECONDS,
    epoch_seconds_to_timestamp,
    hour_start,
    parse_epoch_seconds,
    weekday_number,
    whole_periods,
)
from tessera.functions.text import digits_to_int, digits_to_long
from tessera.operators.aggregates import (
    approx_distinct,
    approx_percentiles,
    count_by_key,
    count_sessions,
    custom_aggregate,
    global_sum,
    numeric_summary,
    parse_outcome_counts,
    session_spans,
)
from tessera.operators.extend import map_partitions
from tessera.operators.filters import filter_unparsed
from tessera.operators.layout import partition_by_key, partition_profile, rebalance, shrink_partitions
from tessera.operators.ranking import top_k
from tessera.session import shuffle_partitions
from tessera.sources.files import read_lines, read_table

LOG_HEADER = ",host,time,method,url,response,bytes"
RECORD_COLUMNS = ("host", "time", "method", "url", "response", "bytes")
MIN_FIELDS = 7


# --------------------------------------------------------------------------
# Parsing


def classify_log_lines(lines: DataFrame, column: str = "line", header: str | None = LOG_HEADER) -> DataFrame:
    """Drop header lines and split the rest.

    Adds ``well_formed`` (at least seven fields) and the typed fields
    ``host, time, method, url, response_text, response, bytes``.  A line that
    is null counts as a reject."""
    if header is not None:
        lines = lines.where(~F.col(column).eqNullSafe(F.lit(header)))
    parts = F.split(F.col(column), ",", -1)

    def field(i: int) -> Column:
        return F.get(parts, i)

    return lines.select(
        F.col(column).alias("line"),
        F.coalesce(F.size(parts) >= MIN_FIELDS, F.lit(False)).alias("well_formed"),
        field(1).alias("host"),
        field(2).alias("time"),
        field(3).alias("method"),
        field(4).alias("url"),
        field(5).alias("response_text"),
        digits_to_int(field(5)).alias("response"),
        digits_to_long(field(6)).alias("bytes"),
    )


def log_records(lines: DataFrame, column: str = "line", header: str | None = LOG_HEADER) -> DataFrame:
    """One typed record per well-formed line:
    ``host, time, method, url`` as text, ``response int``, ``bytes bigint``."""
    if header is not None:
        lines = lines.where(~F.col(column).eqNullSafe(F.lit(header)))
    field = lambda i: F.get("parts", F.lit(i))
    record = F.struct(
        *[field(i).alias(c) for i, c in enumerate(RECORD_COLUMNS[:4], 1)],
        digits_to_int(field(5)).alias("response"),
        digits_to_long(field(6)).alias("bytes"),
    )
    # A generator instead of a filter: filters on the fields would be pushed
    # down to the text and split it once more for every field they use.
    kept = F.when(F.size("parts") >= MIN_FIELDS, F.array(record)).otherwise(F.array())
    return lines.select(F.split(F.col(column), ",", -1).alias("parts")).select(F.inline(kept))


def log_rejects(lines: DataFrame, column: str = "line", header: str | None = LOG_HEADER) -> DataFrame:
    """Lines with fewer than seven fields, text unchanged."""
    parsed = classify_log_lines(lines, column, header)
    return parsed.where(~F.col("well_formed")).select("line")


def unparsed_responses(lines: DataFrame, column: str = "line", header: str | None = LOG_HEADER) -> DataFrame:
    """Records whose response field is not a number, with its raw text."""
    parsed = classify_log_lines(lines, column, header)
    return filter_unparsed(parsed.where("well_formed"), "response").select(
        "host", "time", "method", "url", "response_text", "bytes"
    )


def parse_outcomes(lines: DataFrame, column: str = "line", header: str | None = LOG_HEADER) -> DataFrame:
    """One row: ``accepted`` records and ``rejected`` lines."""
    parsed = classify_log_lines(lines, column, header)
    return parse_outcome_counts(parsed, F.col("well_formed"))


def with_epoch_seconds(records: DataFrame, name: str = "epoch_seconds") -> DataFrame:
    """Add the record time as epoch seconds (null unless only digits)."""
    return records.withColumn(name, parse_epoch_seconds(F.col("time")))


# --------------------------------------------------------------------------
# Reports over records


def response_counts(records: DataFrame) -> DataFrame:
    """Records per response code; an unparsed code counts under -1."""
    return count_by_key(records, "response", missing=-1, name="count")


def bytes_summary(records: DataFrame) -> DataFrame:
    """One row: truncated mean, min, max and total of the known sizes."""
    return numeric_summary(records, "bytes", prefix="bytes").select(
        "avg_bytes", "min_bytes", "max_bytes", "sum_bytes"
    )


def distinct_hosts(records: DataFrame) -> DataFrame:
    """One row: the exact number of distinct hosts (an empty host counts)."""
    return records.agg(F.count_distinct("host").alias("distinct_hosts"))


def approx_distinct_hosts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct hosts."""
    return approx_distinct(records, "host", "distinct_hosts_estimate", rsd)


def bytes_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: approximate 50th, 90th and 99th percentile of the sizes."""
    return approx_percentiles(records, "bytes", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


# Per-method traffic figures: name -> aggregate over the bytes column.
METHOD_REDUCERS = {
    "requests": lambda c: F.count(F.lit(1)),
    "min_bytes": F.min,
    "max_bytes": F.max,
    "sum_bytes": F.sum,
}


def method_bytes(records: DataFrame, reducers=METHOD_REDUCERS) -> DataFrame:
    """Per request method as written (case kept): the figures given by
    ``reducers``, by default requests and the smallest, largest and total
    known response size."""
    return custom_aggregate(records, ["method"], reducers, "bytes")


def host_requests(records: DataFrame) -> DataFrame:
    """Records per host."""
    return records.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def top_hosts(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest hosts, ties to the smaller host text."""
    ranked = top_k(host_requests(records), [F.col("requests").desc(), F.col("host").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "host", "requests")


def not_found_weekdays(records: DataFrame, k: int = 3, code: int = 404) -> DataFrame:
    """The ``k`` UTC weekdays with most ``code`` responses; ties go to the
    earlier day of the week (Monday first)."""
    secs = parse_epoch_seconds(F.col("time"))
    hits = records.where((F.col("response") == code) & secs.isNotNull()).select(secs.alias("s"))
    counts = hits.groupBy(weekday_number("s").alias("day_number")).agg(
        F.count(F.lit(1)).alias("not_found")
    )
    top = counts.orderBy(F.col("not_found").desc(), F.col("day_number").asc()).limit(k)
    names = F.element_at(
        F.array(*[F.lit(n) for n in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")]),
        F.col("day_number") + 1,
    )
    return top.select(names.alias("weekday"), "not_found")


def is_error(response: Column) -> Column:
    return response.between(400, 599)


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Per UTC hour of the record's own time: requests, bytes served and
    error responses (400-599).  Late lines land in their own hour."""
    return hourly_counts(records).select(
        hour_start(F.col("hour_number") * F.lit(3600)).alias("hour"), "requests", "bytes_sum", "errors"
    )


def hourly_counts(records: DataFrame) -> DataFrame:
    """Requests, bytes and errors per UTC hour number (epoch seconds div
    3600).  Grouping on the integer keeps the per-row work to arithmetic;
    the timestamp is built once per hour afterwards."""
    secs = parse_epoch_seconds(F.col("time"))
    timed = records.select(whole_periods(secs, 3600).alias("hour_number"), "bytes", "response")
    return timed.where(F.col("hour_number") <= MAX_EPOCH_SECONDS // 3600).groupBy("hour_number").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes_sum"),
        F.count_if(F.coalesce(is_error(F.col("response")), F.lit(False))).alias("errors"),
    )


def daily_traffic(records: DataFrame) -> DataFrame:
    """Per UTC day of the record's own time: requests, distinct hosts
    (exact) and error responses (400-599)."""
    secs = parse_epoch_seconds(F.col("time"))
    timed = records.select(whole_periods(secs, 86400).alias("day_number"), "host", "response")
    # Two plain aggregations instead of one with a distinct count: the first
    # collapses each (day, host) pair, hot hosts included, before the second.
    per_host = timed.where(F.col("day_number") <= MAX_EPOCH_SECONDS // 86400).groupBy("day_number", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(is_error(F.col("response")), F.lit(False))).alias("errors"),
    )
    daily = per_host.groupBy("day_number").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("distinct_hosts"),
        F.sum("errors").alias("errors"),
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_number").cast("int"))
    return daily.select(day.alias("day"), "requests", "distinct_hosts", "errors")


def host_request_shares(records: DataFrame) -> DataFrame:
    """Requests per host and their share of all records."""
    per_host = host_requests(records)
    total = global_sum(per_host, "requests", "__total")
    return per_host.crossJoin(F.broadcast(total)).select(
        "host", "requests", (F.col("requests") / F.col("__total")).alias("share")
    )


def broken_pages(records: DataFrame, code: int = 404) -> DataFrame:
    """Pages (urls up to their first ``?``) answered with ``code`` at least
    once: all their requests, those with that answer and the distinct hosts
    that got it.  Requests are first counted per page and such host, so a
    page or crawler with much of the traffic is a few rows per task."""
    missed = F.coalesce(F.col("response") == code, F.lit(False))
    per_host = records.groupBy(
        F.substring_index("url", "?", 1).alias("page"), missed.alias("missed"), F.when(missed, F.col("host")).alias("host")
    ).agg(F.count(F.lit(1)).alias("n"))
    pages = per_host.groupBy("page").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("missed"), F.col("n"))).alias("not_found"),
        F.count_if("missed").alias("hosts"),
    )
    return pages.where("not_found > 0")


VISIT_GAP_SECONDS = 1800


def host_visits(records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Per host: timed requests and visits, a visit ending once more than
    ``gap_seconds`` (30 minutes by default) pass without a request from the
    host.  Records whose time is not epoch seconds are left out.  Sizes the
    sessions of crawler hosts; the hot crawler is reduced to one row per
    30-minute bucket before any per-host step (see :func:`count_sessions`)."""
    secs = parse_epoch_seconds(F.col("time"))
    return count_sessions(records, "host", secs, gap_seconds, names=("requests", "visits"))


def visit_lengths(records: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Per host: its visits (see :func:`host_visits`) and their mean and
    longest duration from first to last request, in seconds.  Crawlers stay
    for hours, people for minutes."""
    spans = session_spans(records, "host", parse_epoch_seconds(F.col("time")), gap_seconds)
    seconds = F.col("last") - F.col("first")
    return spans.groupBy("host").agg(
        F.count(F.lit(1)).alias("visits"), F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("longest_seconds")
    )


def partition_balance(records: DataFrame, n: int) -> DataFrame:
    """Rows per physical partition after spreading the records round-robin
    (``spread``), after hash-partitioning them by host (``by_host``; shows
    the skew a hot host causes in a keyed layout) and after merging the
    spread partitions into half as many without a shuffle (``merged``)."""
    hosts = records.select("host")
    spread = partition_profile(rebalance(hosts, n), "spread")
    keyed = partition_profile(partition_by_key(hosts, n, "host"), "by_host")
    merged = partition_profile(shrink_partitions(rebalance(hosts, n), max(n // 2, 1)), "merged")
    return spread.unionByName(keyed).unionByName(merged)


def bytes_per_partition(records: DataFrame, n: int) -> DataFrame:
    """Rows and total bytes of each partition after spreading the records
    over ``n`` partitions, computed by a per-partition Arrow function (one
    output row per partition).  The totals add up to the log's byte sum."""
    import pyarrow as pa
    import pyarrow.compute as pc

    def summarise(batches):
        rows, total = 0, 0
        for batch in batches:
            rows += batch.num_rows
            total += pc.sum(batch.column(0)).as_py() or 0
        yield pa.RecordBatch.from_pydict(
            {"rows": pa.array([rows], pa.int64()), "bytes_sum": pa.array([total], pa.int64())}
        )

    spread = rebalance(records.select("bytes"), n)
    return map_partitions(spread, summarise, "rows bigint, bytes_sum bigint")


# --------------------------------------------------------------------------
# All reports from one parse


def log_report(spark: SparkSession, lines: DataFrame, staging: str, header: str | None = LOG_HEADER) -> dict[str, DataFrame]:
    """Every log report, parsing the lines once.

    The classified lines are written as Parquet below ``staging`` (a folder
    the caller owns, e.g. below the shared checkpoint folder), keeping the
    raw text only for rejected lines.  Each report then reads just the
    columns it needs from that table, with the well-formed flag pushed into
    the scan, instead of splitting the raw text again."""
    parsed = classify_log_lines(lines, "line", header)
    parsed.withColumn("line", F.when(~F.col("well_formed"), F.col("line"))).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    records = staged.where(F.col("well_formed")).select(*RECORD_COLUMNS)
    return {
        "parse_outcomes": parse_outcome_counts(staged, F.col("well_formed")),
        "rejects": staged.where(~F.col("well_formed")).select("line"),
        "unparsed_responses": filter_unparsed(staged.where("well_formed"), "response").select(
            "host", "time", "method", "url", "response_text", "bytes"
        ),
        "response_counts": response_counts(records),
        "bytes_summary": bytes_summary(records),
        "hourly_traffic": hourly_traffic(records),
        "daily_traffic": daily_traffic(records),
        "top_hosts": top_hosts(records),
        "host_request_shares": host_request_shares(records),
        "host_visits": host_visits(records),
        "method_bytes": method_bytes(records),
    }


# --------------------------------------------------------------------------
# Ingest


def ingest_log(
    lines: DataFrame,
    target: str,
    column: str = "line",
    header: str | None = LOG_HEADER,
    cluster_by_day: bool = True,
) -> tuple[str, str]:
    """Load raw log lines into a day-partitioned table of typed records, with
    bad lines kept aside, in one pass over the input.

    Everything is written below ``target``, replacing what a previous run
    left there: records under ``target/output=records`` partitioned by
    ``day`` (UTC date of ``event_time``), rejected lines unchanged under
    ``target/output=quarantine``.  Returns the two folder paths.

    With ``cluster_by_day`` the rows are rebalanced on (output, day) before
    the write: each day ends up in a few evenly sized files whatever the
    input order, and adaptive execution splits an unusually large day.
    Input that is already in time order can skip that shuffle."""
    parsed = classify_log_lines(lines, column, header)
    secs = parse_epoch_seconds(F.col("time"))
    event_time = epoch_seconds_to_timestamp(secs)
    staged = parsed.select(
        F.when(F.col("well_formed"), F.lit("records")).otherwise(F.lit("quarantine")).alias("output"),
        *[F.when(F.col("well_formed"), F.col(c)).alias(c) for c in RECORD_COLUMNS],
        F.when(F.col("well_formed"), event_time).alias("event_time"),
        F.when(~F.col("well_formed"), F.col("line")).alias("line"),
        F.when(F.col("well_formed"), F.to_date(event_time)).alias("day"),
    )
    if cluster_by_day:
        staged = staged.hint("rebalance", "output", "day")
    staged.write.mode("overwrite").partitionBy("output", "day").parquet(target)
    return f"{target}/output=records", f"{target}/output=quarantine"


def read_ingested_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The records table written by :func:`ingest_log`; empty if no line was
    a record."""
    return _read_ingested(spark, records_path).select(*RECORD_COLUMNS, "event_time", "day")


def _read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """One output of an ingested table, read from the table's own folder,
    which exists also when that output has no rows."""
    target, _, output = path.rstrip("/").rpartition("/output=")
    schema = (
        "host string, time string, method string, url string, response int, bytes bigint, "
        "event_time timestamp_ntz, line string, output string, day date"
    )
    return spark.read.schema(schema).parquet(target).where(F.col("output") == output)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected lines written by :func:`ingest_log`, if any."""
    return _read_ingested(spark, quarantine_path).select("line")


# --------------------------------------------------------------------------
# Table-level jobs: read ``access_log`` from a folder of Parquet tables.


def load_log(spark: SparkSession, path: str, fmt: str = "parquet", has_header: bool = True) -> DataFrame:
    """Raw log lines from a Parquet table (column ``line``) or text files.
    With ``has_header`` the header line is dropped wherever it occurs."""
    if fmt == "text":
        lines = read_lines(spark, path)
    else:
        lines = spark.read.parquet(path).select("line")
    if has_header:
        lines = lines.where(~F.col("line").eqNullSafe(F.lit(LOG_HEADER)))
    return lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log").select("line")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return log_records(_lines(spark, folder))


def access_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder)


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return log_rejects(_lines(spark, folder))


def access_log_unparsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return unparsed_responses(_lines(spark, folder))


def access_log_parse_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return parse_outcomes(_lines(spark, folder))


def access_log_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    return response_counts(_records(spark, folder))


def access_log_bytes_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bytes_summary(_records(spark, folder))


def access_log_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_hosts(_records(spark, folder))


def access_log_approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_hosts(_records(spark, folder))


def access_log_bytes_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return bytes_percentiles(_records(spark, folder))


def access_log_top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return top_hosts(_records(spark, folder), 3)


def access_log_404_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    return not_found_weekdays(_records(spark, folder), 3)


def access_log_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_traffic(_records(spark, folder))


def access_log_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return daily_traffic(_records(spark, folder))


def access_log_host_request_shares(spark: SparkSession, folder: str) -> DataFrame:
    return host_request_shares(_records(spark, folder))


def access_log_method_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return method_bytes(_records(spark, folder))


def access_log_broken_pages(spark: SparkSession, folder: str) -> DataFrame:
    return broken_pages(_records(spark, folder))


def access_log_visit_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return visit_lengths(_records(spark, folder))


def access_log_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return host_visits(_records(spark, folder))


def access_log_partition_row_counts(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    return partition_balance(_records(spark, folder), n or shuffle_partitions(spark))


def access_log_bytes_per_partition(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    return bytes_per_partition(_records(spark, folder), n or shuffle_partitions(spark))


def access_log_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ingest ``access_log`` below ``target`` (default: a folder named for
    the input below the session's shared checkpoint folder) and return the
    written records."""
    from tessera.session import path_token, work_path

    if target is None:
        target = work_path(spark, "access_log_ingest", path_token(folder))
    records_path, _ = ingest_log(_lines(spark, folder), target)
    return read_ingested_records(spark, records_path)


# --------------------------------------------------------------------------
# The same results stated in SQL for a single-node engine (DuckDB dialect),
# over a view named ``access_log``.

LOG_RECORDS_SQL = """
WITH split AS (
  SELECT line, string_split(line, ',') AS f
  FROM access_log
  WHERE line IS DISTINCT FROM ',host,time,method,url,response,bytes'
),
parsed AS (
  SELECT line, len(f) >= 7 AS well_formed,
         f[2] AS host, f[3] AS time, f[4] AS method, f[5] AS url, f[6] AS response_text,
         CASE WHEN regexp_full_match(trim(f[6]), '[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS response,
         CASE WHEN regexp_full_match(trim(f[7]), '[0-9]+') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS bytes,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS secs
  FROM split
),
records AS (SELECT * FROM parsed WHERE well_formed)
"""

ACCESS_LOG_RECORDS_SQL = LOG_RECORDS_SQL + "SELECT host, time, method, url, response, bytes FROM records"

ACCESS_LOG_REJECTS_SQL = LOG_RECORDS_SQL + "SELECT line FROM parsed WHERE NOT well_formed"

ACCESS_LOG_UNPARSED_RESPONSES_SQL = (
    LOG_RECORDS_SQL + "SELECT host, time, method, url, response_text, bytes FROM records WHERE response IS NULL"
)

ACCESS_LOG_PARSE_OUTCOMES_SQL = LOG_RECORDS_SQL + """
SELECT count(*) FILTER (WHERE well_formed) AS accepted,
       count(*) FILTER (WHERE NOT well_formed) AS rejected
FROM parsed
"""

ACCESS_LOG_RESPONSE_COUNTS_SQL = LOG_RECORDS_SQL + """
SELECT coalesce(response, -1) AS response, count(*) AS count FROM records GROUP BY 1
"""

ACCESS_LOG_BYTES_SUMMARY_SQL = LOG_RECORDS_SQL + """
SELECT CAST(CASE WHEN count(bytes) > 0 THEN sum(bytes) // count(bytes) END AS BIGINT) AS avg_bytes,
       min(bytes) AS min_bytes, max(bytes) AS max_bytes, CAST(sum(bytes) AS BIGINT) AS sum_bytes
FROM records
"""

ACCESS_LOG_DISTINCT_HOSTS_SQL = LOG_RECORDS_SQL + "SELECT count(DISTINCT host) AS distinct_hosts FROM records"

ACCESS_LOG_TOP_HOSTS_SQL = LOG_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM (SELECT host, count(*) AS requests FROM records GROUP BY host)
ORDER BY requests DESC, host LIMIT 3
"""

ACCESS_LOG_404_WEEKDAYS_SQL = LOG_RECORDS_SQL + """
SELECT weekday, not_found FROM (
  SELECT strftime(make_timestamp(secs * 1000000), '%a') AS weekday,
         isodow(make_timestamp(secs * 1000000)) AS dow, count(*) AS not_found
  FROM records WHERE response = 404 AND secs IS NOT NULL
  GROUP BY 1, 2
) ORDER BY not_found DESC, dow LIMIT 3
"""

ACCESS_LOG_HOURLY_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT make_timestamp((secs - secs % 3600) * 1000000) AS hour, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes_sum,
       count(*) FILTER (WHERE response BETWEEN 400 AND 599) AS errors
FROM records WHERE secs IS NOT NULL GROUP BY 1
"""

ACCESS_LOG_DAILY_TRAFFIC_SQL = LOG_RECORDS_SQL + """
SELECT CAST(make_timestamp(secs * 1000000) AS DATE) AS day, count(*) AS requests,
       count(DISTINCT host) AS distinct_hosts,
       count(*) FILTER (WHERE response BETWEEN 400 AND 599) AS errors
FROM records WHERE secs IS NOT NULL AND secs <= 9223372036854 GROUP BY 1
"""

ACCESS_LOG_HOST_REQUEST_SHARES_SQL = LOG_RECORDS_SQL + """
SELECT host, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM records GROUP BY host
"""

ACCESS_LOG_METHOD_BYTES_SQL = LOG_RECORDS_SQL + """
SELECT method, count(*) AS requests, min(bytes) AS min_bytes, max(bytes) AS max_bytes,
       CAST(sum(bytes) AS BIGINT) AS sum_bytes
FROM records GROUP BY method
"""

ACCESS_LOG_SESSION_COUNTS_SQL = LOG_RECORDS_SQL + """,
gaps AS (
  SELECT host, secs - lag(secs) OVER (PARTITION BY host ORDER BY secs) AS gap
  FROM records WHERE secs IS NOT NULL AND secs <= 9223372036854
)
SELECT host, count(*) AS requests, count(*) FILTER (WHERE gap IS NULL OR gap > 1800) AS visits
FROM gaps GROUP BY host
"""

ACCESS_LOG_INGEST_SQL = LOG_RECORDS_SQL + """
SELECT host, time, method, url, response, bytes,
       CASE WHEN secs <= 9223372036854 THEN make_timestamp(secs * 1000000) END AS event_time,
       CASE WHEN secs <= 9223372036854 THEN CAST(make_timestamp(secs * 1000000) AS DATE) END AS day
FROM records
"""

ACCESS_LOG_BROKEN_PAGES_SQL = LOG_RECORDS_SQL + """
SELECT string_split(url, '?')[1] AS page, count(*) AS requests,
       count(*) FILTER (WHERE response = 404) AS not_found,
       count(DISTINCT host) FILTER (WHERE response = 404) AS hosts
FROM records GROUP BY 1 HAVING count(*) FILTER (WHERE response = 404) > 0
"""
