"""Tables that later jobs rely on: buckets, histories and sketches."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import access_log, host_activity, staff, vehicle_history
from tessera.sources.buckets import read_bucketed, write_bucketed
from tests.conftest import rows_of


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_join_without_moving_rows(spark, tables, scratch):
    scores, users = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("user_scores", "staff"))
    staff.store_best_scores(scores, f"{scratch}/scores", 8)
    staff.store_user_names(users, f"{scratch}/names", 8)
    later = spark.newSession()
    for limit in ("10485760", "-1"):  # a broadcast would be allowed, or not
        later.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found = staff.stored_high_scorers(later, f"{scratch}/scores", f"{scratch}/names")
        assert "Exchange" not in executed_plan(found)
        assert rows_of(found.collect()) == rows_of(staff.high_scorers(scores, users).collect())


def test_bucketed_tables_keep_rows_and_types(spark, scratch):
    rows = [(1, None, [1.5]), (1, "x y", None), (None, "z", []), (7, "", [None])]
    df = spark.createDataFrame(rows, "`the key` long, name string, n array<double>")
    write_bucketed(df, f"{scratch}/t", "the key", 3)
    back = read_bucketed(spark, f"{scratch}/t")
    assert back.dtypes == df.dtypes and rows_of(back.collect()) == rows_of(rows)
    with pytest.raises(Exception, match="exist"):
        write_bucketed(df, f"{scratch}/t", "the key", 3)


def test_vehicle_history_follows_deliveries(spark, scratch):
    fleet = lambda *rows: spark.createDataFrame([(i, p, "b", "t", None, c, None) for i, p, c in rows], vehicle_history.FLEET)
    store, day = f"{scratch}/h", lambda n: datetime.date(2024, 1, n)
    states = lambda: sorted((r.id, r.price, r.color, r.valid_from, r.valid_to) for r in vehicle_history.vehicle_history(spark, store).collect())
    assert states() == []
    first = fleet((1, 5, None), (1, 5, None), (2, 5, "red"), (3, 5, "red"))
    assert vehicle_history.apply_delivery(first, "2024-01-01", store)
    assert vehicle_history.apply_delivery(fleet((1, 5, None), (2, 6, "red"), (4, 1, "x")), "2024-01-02", store)
    want = [(1, 5, None, day(1), None), (2, 5, "red", day(1), day(2)), (2, 6, "red", day(2), None), (3, 5, "red", day(1), day(2)), (4, 1, "x", day(2), None)]
    assert states() == want
    assert not vehicle_history.apply_delivery(first, "2024-01-01", store)
    assert not vehicle_history.apply_delivery(first, "2024-01-02", store)
    assert states() == want
    assert vehicle_history.apply_delivery(fleet(), "2024-01-03", store)
    assert vehicle_history.apply_delivery(fleet((3, 5, "red")), "2024-01-04", store)
    assert [r for r in states() if r[4] is None] == [(3, 5, "red", day(4), None)] and len(states()) == 6


@pytest.fixture()
def records(spark, tables):
    return access_log.log_records(spark.read.parquet(f"{tables}/access_log.parquet"))


def test_active_hosts_are_close_in_any_number_of_deliveries(spark, records, scratch):
    timed = host_activity.timed_records(records).withColumn("day", F.floor(F.col("second") / 86400))
    seen = {}
    for r in timed.select("day", "host").distinct().collect():
        seen.setdefault(r.day, set()).add(r.host)
    parts = F.pmod(F.xxhash64("url"), F.lit(3))
    for turn in (0, 1, 2, 1):  # the last one is loaded again
        host_activity.store_daily_hosts(records.where(parts == turn), f"{scratch}/s", f"d{turn}")
    found = host_activity.active_hosts(spark, f"{scratch}/s").collect()
    assert len(found) == len(seen)
    for row in found:
        last = (row.day - datetime.date(1970, 1, 1)).days
        for span in (1, 7, 30):
            exact = len(set().union(*(seen.get(d, set()) for d in range(last - span + 1, last + 1))))
            assert row[f"hosts_{span}d"] == pytest.approx(exact, rel=0.05)
    days = sorted(r.day for r in found)
    whole = host_activity.hosts_between(spark, f"{scratch}/s", str(days[0]), str(days[-1])).first()[0]
    assert whole == pytest.approx(len(set().union(*seen.values())), rel=0.05)
    assert host_activity.hosts_between(spark, f"{scratch}/s", "1999-01-01", "1999-12-31").first()[0] == 0


def test_an_empty_host_counts(spark, scratch):
    log = spark.createDataFrame([("", "86400"), ("a", "86401"), ("", "86402"), ("b", "x")], "host string, time string")
    host_activity.store_daily_hosts(log, f"{scratch}/s", "all")
    assert [tuple(r) for r in host_activity.active_hosts(spark, f"{scratch}/s").collect()] == [(datetime.date(1970, 1, 2), 2, 2, 2)]
