"""Values at the edge of what counts as a number, a time or a record."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions.json import decode_json_lines
from tessera.functions.text import digits_to_int
from tessera.operators.aggregates import exact_sum
from tessera.plans import access_log


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_line_breaks_are_not_digits(spark):
    rows = _lines(spark, "200", " 200 ", "200\r", "200\n", "").select(digits_to_int("line")).collect()
    assert [r[0] for r in rows] == [200, 200, None, None, None]


def test_integers_and_white_space_in_json(spark):
    lines = ['{"n": 5}', '{"n": "12"}', '{"n": 5}\t', '{"n": 5}\r', '{"n": 5.0}', '{"n": "12\\n"}', '{"n": 5} x']
    rows = decode_json_lines(_lines(spark, *lines), "line", {"n": "int"}).collect()
    assert [r.accepted for r in rows] == [True, True, True, True, False, False, False]


def test_sums_keep_small_values_and_nan(spark):
    values = [1e-7, 0.1, 0.2, 1e9, -1e9]
    total = lambda v, n: spark.createDataFrame([(x,) for x in v], "v double").repartition(n).agg(exact_sum("v")).first()[0]
    assert total(values, 1) == total(values, 7) == 0.3000001
    assert math.isnan(total([*values, math.nan], 3))
    assert total([1e25, 1.0], 2) == 1e25
    assert total([None], 1) is None


def test_distant_times_count(spark, scratch):
    # made-up lines: a time in milliseconds, one that no timestamp can hold, and one followed by a line break
    lines = _lines(
        spark, "1,a,1711756800000,GET,/,404,5", "2,a,99999999999999,GET,/,404,5", "3,a,1711756800\n,GET,/,404,5", "4,a,0,GET,/,404,5"
    )
    records = access_log.log_records(lines)
    hours = access_log.hourly_traffic(records).select(F.unix_seconds(F.col("hour").cast("timestamp")), "requests")
    assert hours.count() == 2
    assert sum(r.not_found for r in access_log.not_found_weekdays(records).collect()) == 3
    good, bad = access_log.ingest_log(lines, f"{scratch}/log")
    assert access_log.read_ingested_records(spark, good).where("event_time IS NOT NULL").count() == 2
    assert access_log.read_quarantine(spark, bad).count() == 0
    good, bad = access_log.ingest_log(_lines(spark, "cut", "off"), f"{scratch}/rejects")
    assert access_log.read_ingested_records(spark, good).count() == 0
    assert access_log.read_quarantine(spark, bad).count() == 2


def test_each_line_is_split_once(spark):
    for report in (access_log.hourly_traffic, access_log.not_found_weekdays):
        plan = report(access_log.log_records(_lines(spark, "a")))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1
