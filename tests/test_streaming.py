"""Streaming jobs: split a table into files, stream it in two runs with a
restart in between, and compare with the batch job over the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import access_log, pizza, products
from tessera.streaming import access_log as stream_log
from tessera.streaming import pizza as stream_pizza
from tessera.streaming import products as stream_products
from tessera.streaming import visits as stream_visits
from tessera.streaming.sources import file_stream, line_stream
from tests.conftest import duckdb_over, rows_of


def split_into_files(spark, table, folder: str, parts: int = 6):
    """Write the table as ``parts`` files under two folders: the first half
    of the files is made available now, the rest after a restart."""
    df = spark.read.parquet(table).withColumn("__part", F.floor(F.rand(7) * parts).cast("int"))
    first, second = f"{folder}/first", f"{folder}/second"
    df.where(F.col("__part") < parts // 2).drop("__part").repartition(parts // 2).write.parquet(first)
    df.where(F.col("__part") >= parts // 2).drop("__part").repartition(parts - parts // 2).write.parquet(second)
    return first, second


def move_files(src: str, dst: str):
    import os
    import shutil

    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            shutil.copy(f"{src}/{name}", f"{dst}/late-{name}")


@pytest.fixture()
def log_files(spark, tables, scratch):
    return split_into_files(spark, f"{tables}/access_log.parquet", f"{scratch}/src")


def test_log_streams_survive_restart(spark, tables, scratch, log_files):
    live, later = log_files
    state, counts, quarantine, hourly = (f"{scratch}/{n}" for n in ("state", "counts", "quarantine", "hourly"))
    for _ in range(2):
        lines = line_stream(spark, live, max_files_per_trigger=1)
        for q in stream_log.start_response_counts(lines, state, counts, quarantine, snapshot_every=2):
            q.awaitTermination()
        hourly_lines = line_stream(spark, live, max_files_per_trigger=1)
        stream_log.start_hourly(hourly_lines, state, hourly, snapshot_every=4).awaitTermination()
        move_files(later, live)  # more files arrive after the stop
    lines = spark.read.parquet(f"{tables}/access_log.parquet")
    records = access_log.log_records(lines)
    assert rows_of(stream_log.response_counts_view(spark, counts).collect()) == rows_of(access_log.response_counts(records).collect())
    assert rows_of(stream_log.hourly_view(spark, hourly).collect()) == rows_of(access_log.hourly_traffic(records).collect())
    assert rows_of(stream_log.quarantine_view(spark, quarantine).collect()) == rows_of(access_log.log_rejects(lines).collect())


def test_order_counts_stream_matches_batch(spark, tables, scratch):
    live, later = split_into_files(spark, f"{tables}/pizza_orders.parquet", f"{scratch}/src")
    schema = spark.read.parquet(f"{tables}/pizza_orders.parquet").schema
    for _ in range(2):
        orders = file_stream(spark, live, schema, max_files_per_trigger=1)
        stream_pizza.start_order_counts(orders, f"{scratch}/state", f"{scratch}/pairs", snapshot_every=2).awaitTermination()
        move_files(later, live)
    want = pizza.address_order_counts(spark.read.parquet(f"{tables}/pizza_orders.parquet"))
    assert rows_of(stream_pizza.order_counts_view(spark, f"{scratch}/pairs").collect()) == rows_of(want.collect())


def test_product_stream_matches_batch(spark, tables, scratch):
    live, later = split_into_files(spark, f"{tables}/product_feed.parquet", f"{scratch}/src")
    for _ in range(2):
        lines = line_stream(spark, live, max_files_per_trigger=1)
        stream_products.start_product_ingest(lines, f"{scratch}/state", f"{scratch}/tables").awaitTermination()
        move_files(later, live)
    feed = spark.read.parquet(f"{tables}/product_feed.parquet")
    got = stream_products.records_view(spark, f"{scratch}/tables")
    assert rows_of(got.collect()) == rows_of(products.product_records(feed).collect())
    bad = stream_products.quarantine_view(spark, f"{scratch}/tables")
    assert rows_of(bad.collect()) == rows_of(products.product_rejects(feed).collect())


def test_replayed_batch_is_not_published_twice(spark, scratch):
    from pyspark.sql.types import StructType

    from tessera.streaming.publish import current_view, latest_snapshot, publisher

    ddl = "k string, n long"
    schema = StructType.fromDDL(ddl)
    publish = publisher(f"{scratch}/t", keys=["k"], schema=schema, snapshot_every=2)
    publish(spark.createDataFrame([("a", 1), (None, 2)], ddl), 0)
    publish(spark.createDataFrame([("a", 5)], ddl), 1)
    publish(spark.createDataFrame([("a", 5)], ddl), 1)  # replay of batch 1 (also rewrites its snapshot)
    publish(spark.createDataFrame([("b", 7)], ddl), 2)
    assert latest_snapshot(spark, f"{scratch}/t") == 1
    view = current_view(spark, f"{scratch}/t", schema, ["k"])
    assert sorted(map(tuple, view.collect()), key=repr) == sorted([("a", 5), (None, 2), ("b", 7)], key=repr)
    as_of_0 = current_view(spark, f"{scratch}/t", schema, ["k"], through=0)
    assert sorted(map(tuple, as_of_0.collect()), key=repr) == sorted([("a", 1), (None, 2)], key=repr)


@pytest.mark.parametrize(
    ("table", "stream", "batch"),
    [
        ("access_log", stream_log.access_log_stream_response_counts, access_log.access_log_response_counts),
        ("access_log", stream_log.access_log_stream_hourly, access_log.access_log_hourly_traffic),
        ("pizza_orders", stream_pizza.pizza_order_counts_stream, pizza.pizza_address_order_counts),
        ("product_feed", stream_products.product_stream_ingest, products.feed_product_ingest),
    ],
)
def test_streams_read_tables_of_one_file_or_many(spark, data_root, scratch, table, stream, batch):
    single = f"{data_root}/sf0.001"
    assert rows_of(stream(spark, single).collect()) == rows_of(batch(spark, single).collect()) != []
    rows = spark.read.parquet(f"{single}/{table}.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert rows_of(stream(spark, scratch).collect()) == rows_of(batch(spark, scratch).collect()) != []
    rows.limit(50).write.mode("append").parquet(f"{scratch}/{table}.parquet")
    spark.catalog.refreshByPath(f"{scratch}/{table}.parquet")
    assert rows_of(stream(spark, scratch).collect()) == rows_of(batch(spark, scratch).collect())


def test_visits_stay_right_however_late_lines_arrive(spark, tables, scratch, log_files):
    live, later = log_files
    for _ in range(2):
        lines = line_stream(spark, live, max_files_per_trigger=1)
        stream_visits.start_visits(lines, f"{scratch}/state", f"{scratch}/v", snapshot_every=2).awaitTermination()
        move_files(later, live)  # more files arrive after the stop
    got = rows_of(stream_visits.visits_view(spark, f"{scratch}/v").collect())
    assert got == rows_of(duckdb_over(tables).sql(stream_visits.VISITS_SQL).fetchall())
    # A reader that replaces visits by the published changes ends with the same ones.
    kept = {}
    changes = spark.read.parquet(f"{scratch}/v/changes/updates").orderBy("batch").collect()
    for r in changes:
        mine = kept.setdefault(r.host, {})
        for start in [s for s in mine if r.visit_start <= s <= r.visit_end]:
            del mine[start]
        mine[r.visit_start] = (r.host, r.visit_start, r.visit_end, r.requests)
    assert rows_of(v for mine in kept.values() for v in mine.values()) == got


def test_times_beyond_the_calendar_are_left_out_of_the_hours(spark, scratch):
    lines = [("1,h,%s,GET,/,200,5" % t,) for t in ("7200", "9223372036854775", "9300000000000", "")]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/log")
    stream_log.start_hourly(line_stream(spark, f"{scratch}/log"), f"{scratch}/state", f"{scratch}/hourly").awaitTermination()
    records = access_log.log_records(spark.read.parquet(f"{scratch}/log"))
    got = rows_of(stream_log.hourly_view(spark, f"{scratch}/hourly").collect())
    assert got == rows_of(access_log.hourly_traffic(records).collect()) and len(got) == 1
