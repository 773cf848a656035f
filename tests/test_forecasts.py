"""Learned and statistical results: how good they are, and what they must not depend on."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import cancellation_risk, correlations, demand, double_entries
from tests.conftest import duckdb_over, rows_of


def test_the_forecast_is_no_worse_than_weekday_means(spark, tables):
    plain = {(r[0], r[1]): r[2:] for r in duckdb_over(tables).sql(demand.PLAIN_FORECAST_SQL).fetchall()}
    got = {(r.day, r.order_type): r.expected_orders for r in demand.pizza_demand_forecast(spark, tables).collect()}
    assert got.keys() == plain.keys() and min(got.values()) >= 0
    off = sum((got[k] - real) ** 2 for k, (_, real) in plain.items())
    assert off <= 1 + 1.1 * sum((float(mean) - real) ** 2 for mean, real in plain.values())


def test_the_forecast_uses_earlier_orders_only(spark, tables):
    orders = spark.read.parquet(f"{tables}/pizza_orders.parquet")
    earlier = orders.where(F.col("order_ts") < F.lit("2024-12-02").cast("timestamp_ntz"))
    want = rows_of(demand.demand_forecast(orders).collect())
    assert rows_of(demand.demand_forecast(earlier.unionByName(earlier)).collect()) == want
    assert demand.demand_forecast(orders, datetime.date(1999, 1, 1)).count() == 0


def test_cancellation_risk_is_learned_from_what_is_known_before(spark, scratch):
    """Made-up bookings in which the segment and the lead time matter."""
    chance = np.random.default_rng(2)
    names = "hotel is_canceled lead_time arrival_date_year arrival_date_month stays_in_weekend_nights stays_in_week_nights children meal country market_segment agent_code".split()
    rows = []
    for i in range(6000):
        lead, segment = int(chance.integers(0, 300)), ["web", "group", None][i // 3 % 3]
        risk = 0.1 + 0.4 * (lead > 150) + 0.4 * (segment == "group")
        code = 9 if i % 50 == 0 else int(4 * (chance.random() < risk))
        rows.append(("h", code, lead if i % 40 else None, 2022 + i % 3, "May", 1, 2, None, "BB", "PRT", segment, i % 7))
    kinds = "string int int int string int int int string string string int".split()
    bookings = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    codes = spark.createDataFrame([(0, "no"), (4, "yes"), (9, "n/a")], "id int, is_cancelled string")
    assert cancellation_risk.fit_cancellation_risk(bookings, codes, f"{scratch}/m")
    coming = bookings.where("arrival_date_year = 2024")
    rated = cancellation_risk.rate_bookings(coming, f"{scratch}/m")
    assert rated.columns == [*names, "cancel_risk"] and rated.count() == coming.count()
    known = [(r.cancel_risk, r.is_canceled == 4, r.market_segment) for r in rated.collect() if r.is_canceled != 9]
    assert all(0 <= r <= 1 for r, _, _ in known)
    by_segment = {s: np.mean([y for _, y, t in known if t == s]) for s in ("web", "group", None)}
    assert np.mean([(r - y) ** 2 for r, y, _ in known]) < 0.9 * np.mean([(by_segment[s] - y) ** 2 for _, y, s in known])
    other = cancellation_risk.rate_bookings(coming.withColumn("is_canceled", F.lit(4)), f"{scratch}/m")
    assert rows_of(other.select("cancel_risk").collect()) == rows_of(rated.select("cancel_risk").collect())
    assert not cancellation_risk.fit_cancellation_risk(bookings, codes, f"{scratch}/none", year=2000)
    assert cancellation_risk.rate_bookings(coming, None).where("cancel_risk IS NULL").count() == coming.count()


@pytest.mark.parametrize("block_tickers", [2, 128])
def test_correlations_in_blocks(spark, block_tickers):
    chance = np.random.default_rng(8)
    closes = 50 + chance.standard_normal((7, 90)).cumsum(axis=1)
    closes[6] = 5
    start = datetime.date(2024, 1, 1)
    rows = [(f"t{i}", start + datetime.timedelta(int(d)), float(c)) for i, line in enumerate(closes) for d, c in enumerate(line) if (i, d % 9) != (3, 4)]
    found = correlations.return_correlations(spark.createDataFrame(rows + rows[:50], "ticker string, date date, close double"), 60, block_tickers)
    got = {(r.ticker_a, r.ticker_b): (r.common_days, r.correlation) for r in found.collect()}
    changes = {f"t{i}": {} for i in range(7)}
    for (a, _, before), (b, day, now) in zip(rows, rows[1:]):
        if a == b:
            changes[a][day] = now / before - 1
    assert len(got) == 21
    for (a, b), (days, correlation) in got.items():
        both = sorted(changes[a].keys() & changes[b].keys())
        assert a < b and days == len(both)
        if b == "t6":
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef([changes[a][d] for d in both], [changes[b][d] for d in both])[0, 1], abs=1e-9)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_double_entries_against_all_pairs(spark):
    """Made-up names with typing errors."""
    names = ["Ann Lee", " ann  lee", "Anne Lee", "An Lee", "Bob", "Rob", "Rib", "b\U0001f600b", "bob", "", "  ", None, "x", "y", "xy", "Åsa", "åsa"]
    rows = [(100 - i, n, str(i % 2)) for i, n in enumerate(names * 2)]
    got = sorted(map(tuple, double_entries.double_entries(spark.createDataFrame(rows + rows[:9], "user_id long, name string, position_id string")).collect()))
    plain = [(i, n, p, " ".join((n or "").lower().split(" ")).strip(" ")) for i, n, p in rows]
    plain = [(i, n, p, " ".join(x for x in q.split(" ") if x)) for i, n, p, q in plain]
    want = [(a[0], b[0], a[1], b[1], edits(a[3], b[3])) for a in plain for b in plain if a[0] < b[0] and a[2] == b[2] and a[3] and b[3]]
    assert got == sorted(w for w in want if w[4] <= 1)
