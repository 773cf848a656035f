"""Readers, writers and the command line, as round trips through files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera import cli
from tessera.plans import access_log, bookings, catalog, pizza, stocks
from tessera.session import remove_work_folder, work_path
from tessera.sources import files
from tests.conftest import rows_of


def test_csv_round_trips(spark, tables, scratch):
    shoes = spark.read.parquet(f"{tables}/shoe_listings.parquet")
    files.write_csv(shoes, f"{scratch}/shoes")
    back = files.read_csv_strings(spark, f"{scratch}/shoes")
    assert rows_of(catalog.clean_catalog(back).collect()) == rows_of(catalog.clean_catalog(shoes).collect())
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        files.write_csv(shoes, f"{scratch}/shoes", mode="errorifexists")
    inferred = files.read_csv_inferred(spark, f"{scratch}/shoes")
    assert inferred.count() == shoes.count()


def test_declared_schema_binds_by_position(spark, scratch):
    path = f"{scratch}/emp.csv"
    with open(path, "w") as fh:
        fh.write("department,salary,employee_id,first_name\nIT,100,1,Ann\nIT,300,2,Bo\nHR,x,3,Cy\n")
    df = files.read_csv_declared(spark, path, "department string, salary int")
    assert [tuple(r) for r in df.collect()] == [("IT", 100), ("IT", 300), ("HR", None)]


def test_text_records_and_header_lines(spark, scratch):
    path = f"{scratch}/scores.txt"
    with open(path, "w") as fh:
        fh.write("user score\n7 9.5\n8 x\n9\n")
    df = files.read_text_records(spark, path, " ", [(0, "user_id", "bigint"), (1, "score", "double")], header="user score")
    assert [tuple(r) for r in df.collect()] == [(7, 9.5), (8, None), (9, None)]


def test_json_lines_inferred(spark, scratch):
    path = f"{scratch}/p.json"
    with open(path, "w") as fh:
        fh.write('{"a": 1, "b": "x"}\n{"a": 2}\nnot json\n')
    df = files.read_json_inferred(spark, path)
    assert set(df.columns) == {"a", "b", "_corrupt_record"}
    rows = df.collect()
    assert sum(1 for r in rows if r._corrupt_record is not None) == 1


def test_inline_and_range_tables(spark):
    t = files.inline_table(spark, [(1, "a b")], "`key id` int, `long name` string")
    assert t.columns == ["key id", "long name"]
    r = files.range_table(spark, 1, 100000)
    assert r.agg(F.sum("id")).first()[0] == 5000050000


def test_parquet_table_round_trip(spark, tables, scratch):
    orders = spark.read.parquet(f"{tables}/pizza_orders.parquet")
    orders.write.parquet(f"{scratch}/orders")
    back = spark.read.parquet(f"{scratch}/orders")
    assert rows_of(pizza.orders_daily(back).collect()) == rows_of(pizza.orders_daily(orders).collect())


def test_command_line_jobs(spark, tables, scratch):
    cli.run(["top-addresses", "--input", f"{tables}/pizza_orders.parquet", "--output", f"{scratch}/top"], spark)
    assert spark.read.csv(f"{scratch}/top", header=True).count() > 0
    staged = work_path(spark, "log_report").removeprefix("file:")

    def staged_folders():
        return set(os.listdir(staged)) if os.path.isdir(staged) else set()

    before = staged_folders()
    cli.run(["log-report", "--input", f"{tables}/access_log.parquet", "--format", "parquet", "--output", f"{scratch}/log"], spark)
    assert staged_folders() <= before
    counts = spark.read.parquet(f"{scratch}/log/response_counts")
    lines = spark.read.parquet(f"{tables}/access_log.parquet")
    assert rows_of(counts.collect()) == rows_of(access_log.response_counts(access_log.log_records(lines)).collect())
    cli.run(["product-ingest", "--input", f"{tables}/product_feed.parquet", "--format", "parquet", "--output", f"{scratch}/prod"], spark)
    n = spark.read.parquet(f"{scratch}/prod/records").count() + spark.read.parquet(f"{scratch}/prod/quarantine").count()
    assert n == spark.read.parquet(f"{tables}/product_feed.parquet").count()
    cli.run(["position-search", "--input", f"{tables}/staff.parquet", "--output", f"{scratch}/pos", "--keywords", "data"], spark)
    assert spark.read.parquet(f"{scratch}/pos").count() > 0


def test_command_line_reports(spark, tables, scratch):
    cli.run(["booking-report", "--bookings", f"{tables}/hotel_bookings.parquet", "--codes",
             f"{tables}/cancel_codes.parquet", "--output", f"{scratch}/bookings"], spark)
    booked = spark.read.parquet(f"{tables}/hotel_bookings.parquet")
    occupancy = spark.read.parquet(f"{scratch}/bookings/nightly_occupancy")
    assert rows_of(occupancy.collect()) == rows_of(bookings.nightly_occupancy(booked).collect())
    cli.run(["stock-report", "--input", f"{tables}/stock_prices.parquet", "--output", f"{scratch}/stocks"], spark)
    quotes = spark.read.parquet(f"{tables}/stock_prices.parquet")
    ended = spark.read.parquet(f"{scratch}/stocks/year_end_close")
    assert rows_of(ended.collect()) == rows_of(stocks.year_end_close(quotes).collect())
    cli.run(["fleet-report", "--input", f"{tables}/vehicles.parquet", "--output", f"{scratch}/fleet", "--top", "5"], spark)
    assert spark.read.parquet(f"{scratch}/fleet/top_priced").count() == 5
    forms = spark.read.parquet(f"{scratch}/fleet/purchase_date_forms").agg(F.sum("vehicles")).first()[0]
    assert forms == spark.read.parquet(f"{tables}/vehicles.parquet").count()


def test_command_line_stream(spark, tables, scratch):
    src = f"{scratch}/incoming"
    spark.read.parquet(f"{tables}/product_feed.parquet").select("line").repartition(3).write.text(src)
    cli.run(["product-stream", "--source", src, "--state", f"{scratch}/state", "--target", f"{scratch}/out"], spark)
    from tessera.streaming.products import records_view

    feed = spark.read.parquet(f"{tables}/product_feed.parquet")
    from tessera.plans.products import product_records

    assert rows_of(records_view(spark, f"{scratch}/out/tables").collect()) == rows_of(product_records(feed).collect())


def test_work_folder_removal_stays_inside_the_work_area(spark, scratch):
    inside = work_path(spark, "staging_test")
    spark.range(3).write.parquet(inside)
    remove_work_folder(spark, inside)
    assert not os.path.exists(inside.removeprefix("file:"))
    with pytest.raises(ValueError):
        remove_work_folder(spark, scratch)
    with pytest.raises(ValueError):
        remove_work_folder(spark, work_path(spark))
