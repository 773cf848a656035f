"""Report jobs against results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import access_log, pizza, products, profile, stocks


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_broken_pages_count_all_requests_of_a_page(spark):
    seen = [("a", "/x?q=1", 404), ("a", "/x", 404), ("b", "/x?", 200), ("b", "/x", None), ("c", "?", 404), ("c", "/ok", 200)]
    records = spark.createDataFrame(seen, "host string, url string, response int")
    assert rows(access_log.broken_pages(records)) == [("", 1, 1, 1), ("/x", 4, 2, 1)]


def test_type_load_relates_each_type_to_the_busiest(spark):
    orders = spark.createDataFrame([("pickup",), ("pickup",), (None,), ("Pickup",)], "order_type string")
    assert rows(pizza.type_load(orders)) == [("Pickup", 1, 2, 0.5), ("pickup", 2, 2, 1.0), (None, 1, 2, 0.5)]


def test_retention_counts_each_address_once_a_month(spark):
    day = lambda *d: dt.datetime(*d)
    seen = [(1, day(2024, 2, 1)), (1, day(2023, 12, 31)), (1, day(2024, 2, 9)), (2, day(2023, 12, 1)), (3, day(2024, 1, 5)), (None, day(2020, 1, 1))]
    orders = spark.createDataFrame(seen, "address_id long, order_ts timestamp_ntz")
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert rows(pizza.address_retention(orders)) == [(december, 0, 2, 1.0), (december, 2, 1, 0.5), (january, 0, 1, 1.0)]


def test_manufacturer_stock_reads_prices_and_units(spark):
    feed = [
        ("1", "p", "M", "£2.50", "4 new", 1),
        ("1", "p", "M", "£2.50", "4 new", 1),
        ("2", "p", "M", "£3", "12", 1),
        ("3", "p", "M", "£1,000.00", "7 old", 1),
        ("4", "p", "M", "£1.", "7x", 1),
        ("5", "p", None, None, None, 1),
    ]
    records = spark.createDataFrame(
        feed, "uniq_id string, product_name string, manufacturer string, price string, number_available string, number_of_reviews int"
    )
    assert rows(products.manufacturer_stock(records)) == [("M", 4, 2, 2.75, 23, 46.0), (None, 1, 1, None, 0, 0.0)]


def test_drawdown_dates_belong_to_the_deepest_fall(spark):
    d = lambda n: dt.date(2024, 1, n)
    closes = {"A": [10, 8, 10, 20, 10, 15, 10, 20, 21], "B": [1, 2, 2], "C": [4, 3]}
    quotes = [(t, d(i), float(c)) for t, values in closes.items() for i, c in enumerate(values, 1)]
    quotes += [quotes[3], ("A", d(20), float("nan")), ("A", d(21), float("inf")), ("A", d(22), None), ("A", d(23), 0.0)]
    found = stocks.drawdowns(spark.createDataFrame(quotes, "ticker string, date date, close double").repartition(3))
    assert rows(found) == [("A", -0.5, d(4), d(5), d(8)), ("B", 0.0, None, None, None), ("C", -0.25, d(1), d(2), None)]


def test_profile_of_a_small_and_an_empty_table(spark):
    table = spark.createDataFrame([("", 1), ("a", 1), (None, None), (" ", 2)], "name string, `a.b` int")
    expected = [("t", "a.b", 4, 1, None, 2), ("t", "name", 4, 1, 1, 3)]
    assert rows(profile.profile_columns(table, "t")) == expected
    assert rows(profile.profile_columns(table.limit(0), "t")) == [("t", "a.b", 0, 0, None, 0), ("t", "name", 0, 0, 0, 0)]


@pytest.mark.parametrize("table", ["access_log", "staff"])
def test_profile_estimates_distinct_values_within_five_percent(spark, tables, table):
    source = spark.read.parquet(f"{tables}/{table}.parquet")
    for r in profile.input_profile(spark, tables, [table]).collect():
        exact = source.select(r.column_name).dropna().distinct().count()
        assert r.rows == source.count() and abs(r.distinct_values - exact) <= 0.05 * exact
