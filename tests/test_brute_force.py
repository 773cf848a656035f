"""Operators checked against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date_formats
from tessera.operators.aggregates import count_sessions
from tessera.plans import products

PRODUCT_KEYS = ("uniq_id", "product_name", "manufacturer", "price", "number_available")


def python_decode(line):
    """Accept exactly one JSON object whose known keys hold strings (and an
    integer or digit string for the review count)."""
    if line is None:
        return None

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        obj = json.loads(line, object_pairs_hook=no_duplicates, parse_constant=lambda c: float(c))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for k in PRODUCT_KEYS:
        v = obj.get(k)
        if v is not None and not isinstance(v, str):
            return None
        out.append(v)
    r = obj.get("number_of_reviews")
    if r is None:
        out.append(None)
    elif isinstance(r, bool):
        return None
    elif isinstance(r, int):
        if not -(2**31) <= r < 2**31:
            return None
        out.append(r)
    elif isinstance(r, str) and r.isascii() and r.isdigit() and int(r) < 2**31:
        out.append(int(r))
    else:
        return None
    return tuple(out)


def test_product_decoding_matches_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        feed = spark.read.parquet(f"{data_root}/{folder}/product_feed.parquet")
        want = sorted((r for r in (python_decode(x.line) for x in feed.collect()) if r is not None), key=repr)
        got = sorted((tuple(r) for r in products.product_records(feed).collect()), key=repr)
        assert got == want


FORMATS = [("%Y-%m-%d", "yyyy-MM-dd"), ("%m/%d/%Y", "MM/dd/yyyy"), ("%Y %B %d", "yyyy MMMM dd"),
           ("%Y %b %d", "yyyy MMM dd"), ("%Y %m %d", "yyyy MM dd")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2099, 12, 31)), st.sampled_from(FORMATS)), min_size=1, max_size=40))
def test_date_parsing_round_trips(spark, values):
    rows = [(d.strftime(fmt), d) for d, (fmt, _) in values]
    df = spark.createDataFrame(rows, "text string, want date")
    bad = df.where(~parse_date_formats(F.col("text")).eqNullSafe(F.col("want")))
    assert bad.count() == 0


def python_sessions(rows, gap):
    """Per key: rows with a time, and sessions from the sorted times of the
    key, a new one starting after a pause longer than ``gap``."""
    times = {}
    for key, t in rows:
        if t is not None:
            times.setdefault(key, []).append(t)
    out = []
    for key, ts in times.items():
        ts.sort()
        starts = 1 + sum(1 for a, b in zip(ts, ts[1:]) if b - a > gap)
        out.append((key, len(ts), starts))
    return sorted(out, key=repr)


def test_sessions_on_edge_rows(spark):
    # pauses of exactly the gap, one more than the gap, repeated times, a null
    # key, a key with no timed row and a pause spanning several empty buckets
    rows = [
        ("a", 0), ("a", 1800), ("a", 3601), ("a", 3601), ("a", 3599 + 1800),
        ("b", 100), ("b", 1899), ("b", 1901), ("b", 50_000),
        (None, 10), (None, 2000),
        ("c", None),
    ]
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = sorted((tuple(r) for r in count_sessions(df, "k", "t", 1800).collect()), key=repr)
    assert got == python_sessions(rows, 1800)
    assert ("a", 5, 2) in got and ("b", 4, 2) in got and (None, 2, 2) in got


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.one_of(st.none(), st.integers(0, 20_000))), max_size=60),
    st.sampled_from([1, 7, 300, 1800]),
)
def test_sessions_match_python(spark, rows, gap):
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = sorted((tuple(r) for r in count_sessions(df, "k", "t", gap).collect()), key=repr)
    assert got == python_sessions(rows, gap)


def test_close_ranks_count_every_copy(spark):
    # one quote copied many times, equal closes on different days, a null close
    from tessera.plans import stocks

    base = [("T", dt.date(2020, 1, d), 1.0, 1.0, 1.0, c, 1.0, 10) for d, c in ((2, 5.0), (3, 3.0), (6, 3.0), (7, 4.0))]
    rows = base + [base[2]] * 40 + [("T", dt.date(2020, 1, 8), 1.0, 1.0, 1.0, None, 1.0, 10)]
    rows += [("T", dt.date(2021, 1, 4), 1.0, 1.0, 1.0, 2.0, 1.0, 10)]
    schema = "ticker string, date date, open double, high double, low double, close double, adj_close double, volume bigint"
    quotes = spark.createDataFrame(rows, schema)
    known = [r for r in rows if r[5] is not None]

    def rank(r):
        return 1 + sum(1 for o in known if o[0] == r[0] and o[1].year == r[1].year and o[5] < r[5])

    want = sorted((r[1], r[5], rank(r)) for r in known)
    got = sorted((r.date, r.close, r.rank) for r in stocks.close_rank_by_year(quotes).collect())
    assert got == want
    dense = {(r.date, r.dense_rank) for r in stocks.close_dense_rank_by_year(quotes).collect()}
    assert dense == {(dt.date(2020, 1, 2), 1), (dt.date(2020, 1, 7), 2), (dt.date(2020, 1, 3), 3),
                     (dt.date(2020, 1, 6), 3), (dt.date(2021, 1, 4), 1)}
    ends = stocks.year_end_close(quotes).collect()
    assert len(ends) == len(known) and {r.year_end_close for r in ends if r.year == 2020} == {4.0}
    ordered = sorted((r for r in known if r[1].year == 2020), key=lambda r: (r[5], r[1]))
    want_numbers = sorted((r[1], r[5], i + 1) for i, r in enumerate(ordered))
    numbered = stocks.close_row_number_by_year(quotes).collect()
    assert sorted((r.date, r.close, r.row_number) for r in numbered if r.year == 2020) == want_numbers
    assert [(r.date, r.row_number) for r in numbered if r.year == 2021] == [(dt.date(2021, 1, 4), 1)]
