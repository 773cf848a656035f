"""Column functions on small hand-made rows, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.dates import (
    age_365_day_years,
    age_calendar_years,
    date_to_epoch_millis,
    epoch_seconds_to_timestamp,
    hour_start,
    normalize_date_text,
    parse_date_formats,
    parse_epoch_seconds,
    weekday_name,
)
from tessera.functions.json import decode_json_lines
from tessera.functions.text import array_slice, digits_to_int, lower_contains, non_blank_words, split_token, substring_between


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_}")


def test_parse_date_formats_reads_each_form_and_rejects_others(spark):
    values = [
        "2019-07-05", "07/05/2019", "2019 July 05", "2019 Jul 05", "2019 07 05",
        "2020-3-9", "05.07.2019", "unknown", "", None, "2019-07-05 ", "2019 july 05",
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_date_formats("c")).collect()]
    d = dt.date(2019, 7, 5)
    assert got == [d, d, d, d, d, None, None, None, None, None, None, d]


def test_normalize_date_text_passes_other_text_through(spark):
    got = [r[0] for r in one_col(spark, ["2008 12 02", "2018 Apr 15", "junk", None]).select(normalize_date_text("c")).collect()]
    assert got == ["2008-12-02", "2018-04-15", "junk", None]


def test_ages_and_epoch_millis(spark):
    df = spark.createDataFrame(
        [(dt.date(2011, 4, 1),), (dt.date(2011, 3, 30),), (dt.date(2020, 2, 29),), (None,)], "d date"
    )
    out = df.select(
        age_calendar_years("d", "2024-03-30").alias("cal"),
        age_365_day_years("d", "2024-03-30").alias("d365"),
        date_to_epoch_millis("d").alias("ms"),
    ).collect()
    assert [r.cal for r in out] == [12, 13, 4, None]
    assert [r.d365 for r in out] == [13, 13, 4, None]
    assert out[0].ms == int(dt.datetime(2011, 4, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_epoch_seconds_are_zone_free(spark):
    # the session runs in a non-UTC zone; results must still be UTC wall time
    df = one_col(spark, ["1672535394", "", "12a", "99999999999999999999", " 5"])
    secs = parse_epoch_seconds("c")
    out = df.select(
        secs.alias("s"), epoch_seconds_to_timestamp(secs).alias("ts"), hour_start(secs).alias("h"), weekday_name(secs).alias("wd")
    ).collect()
    assert out[0].s == 1672535394
    assert out[0].ts == dt.datetime(2023, 1, 1, 1, 9, 54)
    assert out[0].h == dt.datetime(2023, 1, 1, 1, 0, 0)
    assert out[0].wd == "Sun"
    assert all(r.s is None and r.ts is None for r in out[1:])


def test_digits_only_conversions(spark):
    vals = ["200", " 200", "20O", "x", "", None, "-5", "+5", "1.0", "99999999999"]
    got = [r[0] for r in one_col(spark, vals).select(digits_to_int("c")).collect()]
    assert got == [200, 200, None, None, None, None, None, None, None, None]


def test_split_token_and_text_helpers(spark):
    df = one_col(spark, ["3_9", "12_144", "7", "7_", "a_b", None, "2_4_8"])
    assert [r[0] for r in df.select(split_token("c", "_", 1)).collect()] == [9, 144, None, None, None, None, 4]
    df = one_col(spark, ["Sr. Data Engineer", None, "DATABASE admin"])
    assert [r[0] for r in df.select(lower_contains("c", "data")).collect()] == [True, False, True]
    df = one_col(spark, ["2017-08-13"])
    assert df.select(substring_between("c", 5, 7)).first()[0] == "08"
    df = one_col(spark, ['  Set of 2 "Deluxe"\tedition ', None, ""])
    assert [r[0] for r in df.select(non_blank_words("c")).collect()] == [["set", "of", "2", '"deluxe"', "edition"], None, []]
    arr = spark.createDataFrame([([1, 2, 3, 4],), ([1],)], "a array<int>")
    assert [r[0] for r in arr.select(array_slice("a", 1, 3)).collect()] == [[2, 3], []]


def test_json_decoding_is_strict(spark):
    # made-up product lines for the test, including deliberately broken ones
    lines = [
        '{"name": "a", "n": 12}',
        '{"name": "a", "n": "12"}',
        "{}",
        "{'name': 'a'}",
        '{"name": "a"',
        "",
        '{"name": 5}',
        '{"name": "a"} tail',
        '{"name": "a", "n": 1.5}',
        '{"name": null, "n": null, "extra": [1]}',
        '{"name": "\\u00e9\\"q", "n": " 12"}',
        "[1, 2]",
        '{"name": "a"} {"name": "b"}',
        '{"name": "a"}}',
        '{"name": "a"},{"name": "b"}',
        '  {"name": "} {"}  ',
        '{"name": "a"}] {"name": "b"}',
        '{"name": "a"},null] {"name": "b"}',
        '{"name": "a]", "n": 3}',
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    out = decode_json_lines(df, "line", {"name": "string", "n": "int"}, keep=("i",)).orderBy("i").collect()
    assert [r.accepted for r in out] == [
        True, True, True, False, False, False, False, False, False, True, False, False, False, False, False, True,
        False, False, True,
    ]
    assert out[15].name == "} {" and out[18].name == "a]" and out[18].n == 3
    assert out[0].n == 12 and out[1].n == 12 and out[2].name is None and out[9].name is None


def test_case_when_safe_cast_and_date_parts(spark):
    from tessera.functions.dates import date_parts
    from tessera.functions.text import case_when, safe_cast

    df = spark.createDataFrame([("12",), ("x",), (None,)], "s string")
    label = case_when([(F.col("s").isNull(), "missing"), (safe_cast("s", "int").isNull(), "bad")], "ok")
    assert [r[0] for r in df.select(label).collect()] == ["ok", "bad", "missing"]
    assert [r[0] for r in df.select(safe_cast("s", "int", -1)).collect()] == [12, -1, -1]
    parts = date_parts(F.lit("2017-08-13").cast("date"))
    row = spark.range(1).select(parts["year"], parts["month"], parts["iso"]).first()
    assert tuple(row) == (2017, "08", "2017-08-13")
