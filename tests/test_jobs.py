"""Job entry points, written outputs and the laws each report obeys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.checks import EmptyInputError, MissingColumnsError
from tessera.plans import access_log, bookings, pizza, produce, staff, stores, vehicles
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def orders_path(tables):
    return f"{tables}/pizza_orders.parquet"


def test_top_addresses_writes_csv_and_replaces(spark, orders_path, scratch):
    out = f"{scratch}/top"
    first = pizza.run_top_addresses(spark, orders_path, out)
    again = pizza.run_top_addresses(spark, orders_path, out)
    back = spark.read.csv(out, header=True, schema="order_type string, address_id bigint, orders_total bigint, orders_cnt bigint")
    assert rows_of(back.collect()) == rows_of(first.collect()) == rows_of(again.collect())
    # laws: every order type has a row; ties share counts; counts never exceed totals
    types = spark.read.parquet(orders_path).select("order_type").distinct().count()
    assert first.select("order_type").distinct().count() == types
    assert first.where(F.col("orders_cnt") > F.col("orders_total")).count() == 0


def test_top_addresses_keeps_spaces_in_csv(spark, scratch):
    df = spark.createDataFrame([(1, " delivery", 5), (2, " delivery", 5)], "order_id long, order_type string, address_id long")
    src = f"{scratch}/in"
    df.write.parquet(src)
    pizza.run_top_addresses(spark, src, f"{scratch}/out")
    text = spark.read.text(f"{scratch}/out").collect()
    assert any(r.value.startswith(" delivery,") for r in text)


def test_top_addresses_rejects_bad_input(spark, scratch):
    missing = spark.createDataFrame([(1, "x")], "order_id long, kind string")
    missing.write.parquet(f"{scratch}/missing")
    with pytest.raises(MissingColumnsError) as err:
        pizza.run_top_addresses(spark, f"{scratch}/missing", f"{scratch}/o1")
    assert "order_type" in str(err.value) and "address_id" in str(err.value)
    empty = spark.createDataFrame([], "order_id long, order_type string, address_id long")
    empty.write.parquet(f"{scratch}/empty")
    with pytest.raises(EmptyInputError):
        pizza.run_top_addresses(spark, f"{scratch}/empty", f"{scratch}/o2")


def test_top_address_single_refuses_existing_output(spark, orders_path, scratch):
    out = f"{scratch}/single"
    single = pizza.run_top_address_single(spark, orders_path, out)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        pizza.run_top_address_single(spark, orders_path, out)
    ties = pizza.top_addresses(spark.read.parquet(orders_path))
    tied = {tuple(r) for r in ties.select("order_type", "orders_total", "address_id", "orders_cnt").collect()}
    assert all(tuple(r) in tied for r in single.collect())


def test_top_address_single_null_address_rules(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", 7), (4, "a", 7), (5, "b", None), (6, "b", None), (7, "b", 9)]
    df = spark.createDataFrame(rows, "order_id long, order_type string, address_id long")
    got = {r.order_type: (r.address_id, r.orders_cnt) for r in pizza.top_address_single(df).collect()}
    assert got == {"a": (7, 2), "b": (None, 2)}


def test_address_counts_laws(spark, tables):
    orders = spark.read.parquet(f"{tables}/pizza_orders.parquet")
    counts = pizza.address_order_counts(orders)
    assert counts.agg(F.sum("orders_cnt")).first()[0] == orders.where(F.col("order_id").isNotNull()).count()
    assert counts.groupBy("order_type").agg(F.count_distinct("orders_total").alias("n")).where("n > 1").count() == 0
    dedup = pizza.dedup_orders(orders)
    assert dedup.count() == dedup.distinct().count() == pizza.dedup_orders(dedup).count()


def test_booking_join_strategies_agree(spark, tables):
    b = spark.read.parquet(f"{tables}/hotel_bookings.parquet")
    c = spark.read.parquet(f"{tables}/cancel_codes.parquet")
    broadcast = bookings.booking_mismatches(b, c, broadcast_lookup=True)
    merge = bookings.booking_mismatches(b, c, broadcast_lookup=False)
    assert rows_of(broadcast.collect()) == rows_of(merge.collect())
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    mism, count = bookings.run_booking_mismatches(spark, f"{tables}/hotel_bookings.parquet", f"{tables}/cancel_codes.parquet")
    assert count.first().mismatches == mism.count()


def test_log_laws(spark, tables):
    lines = spark.read.parquet(f"{tables}/access_log.parquet")
    non_header = lines.where(F.col("line") != access_log.LOG_HEADER).count()
    outcome = access_log.parse_outcomes(lines).first()
    records = access_log.log_records(lines)
    assert outcome.accepted + outcome.rejected == non_header
    assert outcome.accepted == records.count()
    assert outcome.rejected == access_log.log_rejects(lines).count()
    assert access_log.response_counts(records).agg(F.sum("count")).first()[0] == outcome.accepted
    hourly = access_log.hourly_traffic(records)
    timed = records.where(F.col("time").rlike("^[0-9]+$")).count()
    assert hourly.agg(F.sum("requests")).first()[0] == timed
    shares = access_log.host_request_shares(records).agg(F.sum("share"), F.sum("requests")).first()
    assert shares[0] == pytest.approx(1.0) and shares[1] == outcome.accepted


def test_log_approximations_within_bounds(spark, tables):
    records = access_log.log_records(spark.read.parquet(f"{tables}/access_log.parquet"))
    exact = access_log.distinct_hosts(records).first()[0]
    est = access_log.approx_distinct_hosts(records).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    values = sorted(r.bytes for r in records.where(F.col("bytes").isNotNull()).select("bytes").collect())
    n = len(values)
    p = access_log.bytes_percentiles(records).first()
    for q, v in ((0.5, p.p50), (0.9, p.p90), (0.99, p.p99)):
        assert v in values
        assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
        assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def test_log_entry_point_reads_text_with_header(spark, scratch):
    # made-up log lines for the test, including a cut line and a bad code
    text = [access_log.LOG_HEADER, "0,h1,1700000000,GET,/a,200,10", "1,h2,,GET,/b,x,-", "cut,line", "", access_log.LOG_HEADER]
    path = f"{scratch}/log.txt"
    with open(path, "w") as fh:
        fh.write("\n".join(text) + "\n")
    lines = access_log.load_log(spark, path, fmt="text", has_header=True)
    assert lines.count() == 4
    recs = access_log.log_records(lines).collect()
    assert [(r.host, r.response, r.bytes) for r in recs] == [("h1", 200, 10), ("h2", None, None)]
    assert sorted(r.line for r in access_log.log_rejects(lines).collect()) == ["", "cut,line"]


def test_ingest_is_replaced_on_rerun(spark, tables, scratch):
    lines = spark.read.parquet(f"{tables}/access_log.parquet").select("line")
    target = f"{scratch}/ingest"
    rec_path, quarantine = access_log.ingest_log(lines, target)
    first = access_log.read_ingested_records(spark, rec_path).count()
    access_log.ingest_log(lines, target)
    assert access_log.read_ingested_records(spark, rec_path).count() == first == access_log.log_records(lines).count()
    assert access_log.read_quarantine(spark, quarantine).count() == access_log.log_rejects(lines).count()
    days = [d for d in os.listdir(rec_path) if d.startswith("day=")]
    assert len(days) > 1


def test_high_scorer_plans_agree(spark, tables):
    scores = spark.read.parquet(f"{tables}/user_scores.parquet")
    users = spark.read.parquet(f"{tables}/staff.parquet")
    a = rows_of(staff.high_scorers(scores, users).collect())
    b = rows_of(staff.high_scorers_join_first(scores, users).collect())
    assert a == b and len(a) > 0


def test_position_search_laws(spark, tables):
    df = spark.read.parquet(f"{tables}/staff.parquet")
    one = staff.position_search(df, ["DATA"]).count()
    assert one == staff.position_search(df, ["data"]).count()
    assert staff.position_search(df, ["data", "engineer"]).count() >= one
    assert staff.position_search(df, []).count() == 0


def test_produce_report_entry_point(spark, tables):
    report = produce.run_produce_report(spark, f"{tables}/produce_prices.parquet")
    assert set(report) == {"region_count", "sales_after_cutoff", "top_month", "price_range", "mean_volume_per_region"}
    prices = spark.read.parquet(f"{tables}/produce_prices.parquet")
    one = rows_of(produce.mean_volume_per_region(prices.repartition(1)).collect())
    many = rows_of(produce.mean_volume_per_region(prices.repartition(7)).collect())
    assert one == many


def test_store_report_and_tie_break(spark):
    rows = [("Alabama", "Birmingham", "a", 1.0, 2.0), ("Alabama", "Huntsville", "b", None, None),
            ("alabama", "Birmingham", "c", 1.0, 2.0), ("Texas", None, "d", 1.0, 2.0)]
    sites = spark.createDataFrame(rows, "state string, location string, address string, latitude double, longitude double")
    rep = stores.store_report(sites)
    assert rep["state_filter"].count() == 2
    assert rep["distinct_locations"].count() == 3
    assert tuple(rep["longest_location"].first()) == ("Birmingham", 10)
    assert rep["longest_location_stores"].count() == 2


def test_vehicle_laws(spark, tables):
    v = spark.read.parquet(f"{tables}/vehicles.parquet")
    unparsed = vehicles.unparsed_dates(v).first().unparsed
    assert unparsed == vehicles.vehicle_enrichment(v).where(F.col("pre_formatted_date").isNull()).count()
    m = vehicles.fleet_mean(v).first()
    assert m.mean_mileage <= m.mean_known_mileage
    prices = [r.price for r in vehicles.by_price(v).collect()]
    known = [p for p in prices if p is not None]
    assert known == sorted(known, reverse=True) and prices[len(known):] == [None] * (len(prices) - len(known))


def test_nightly_occupancy_edge_rows(spark):
    # made-up bookings: a two-night stay, a day use (0 nights), a stay with
    # unknown children, a status with a trailing space and an impossible date
    cols = ("hotel string, arrival_date_year int, arrival_date_month string, arrival_date_day_of_month int, "
            "stays_in_weekend_nights int, stays_in_week_nights int, adults int, children int, reservation_status string")
    rows = [
        ("H", 2024, "February", 28, 1, 1, 2, 1, "Check-Out"),
        ("H", 2024, "February", 29, 0, 0, 1, 0, "Check-Out"),
        ("H", 2024, "February", 29, 0, 1, 2, None, "Check-Out"),
        ("H", 2024, "February", 29, 0, 1, 5, 0, "Check-Out "),
        ("H", 2023, "February", 29, 0, 3, 1, 0, "Check-Out"),
    ]
    out = bookings.nightly_occupancy(spark.createDataFrame(rows, cols))
    got = sorted((r.hotel, r.night.isoformat(), r.rooms, r.guests) for r in out.collect())
    assert got == [("H", "2024-02-28", 1, 3), ("H", "2024-02-29", 2, 5)]


def test_log_report_parses_once_and_matches_each_job(spark, tables, scratch):
    lines = access_log.load_log(spark, f"{tables}/access_log.parquet")
    report = access_log.log_report(spark, lines, f"{scratch}/staged")
    records = access_log.log_records(lines)
    direct = {
        "parse_outcomes": access_log.parse_outcomes(lines),
        "rejects": access_log.log_rejects(lines),
        "unparsed_responses": access_log.unparsed_responses(lines),
        "response_counts": access_log.response_counts(records),
        "daily_traffic": access_log.daily_traffic(records),
        "host_visits": access_log.host_visits(records),
    }
    for name, df in direct.items():
        assert rows_of(report[name].collect()) == rows_of(df.collect()), name
    plan = report["host_visits"]._jdf.queryExecution().executedPlan().toString()
    assert "split(" not in plan
