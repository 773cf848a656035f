"""Nearest sites against a comparison of all pairs in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from tessera.plans import nearby

SCHEMA = "address string, latitude double, longitude double"


def km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in site[1:]] for site in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def all_pairs(sites):
    found = {}
    for a in set(sites):
        others = [(round(km(a, b), 9), b[0]) for b in set(sites) if b != a]
        found[a] = min(others, default=(None, None))
    return found


def check(spark, sites):
    rows = nearby.nearest_sites(spark.createDataFrame(sites, SCHEMA).repartition(3)).collect()
    want = all_pairs([s for s in sites if None not in s and -90 <= s[1] <= 90 and -180 <= s[2] <= 180])
    got = {(r.address, r.latitude, r.longitude): (r.distance_km, r.nearest_address) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for site, (distance, address) in want.items():
        assert got[site][1] == address
        assert got[site][0] == (distance if distance is None else pytest.approx(distance, abs=1e-6))


def test_towns_islands_and_the_date_line(spark):
    draw = random.Random(5)
    town = [(f"t{i}", 40 + draw.gauss(0, 0.01), -75 + draw.gauss(0, 0.01)) for i in range(150)]
    world = [(f"w{i}", math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for i in range(60)]
    edges = [("e1", 10.0, 179.99), ("e2", 10.0, -179.98), ("n1", 89.9, 0.0), ("n2", 89.9, 180.0), ("s", -90.0, 12.0)]
    check(spark, town + world + edges)


def test_sites_at_one_point_and_repeated_rows(spark):
    check(spark, [("b", 1.0, 1.0), ("a", 1.0, 1.0), ("c", 1.0, 1.0), ("a", 1.0, 1.0), ("a", 2.0, 1.0), ("z", 1.5, 1.0)])


def test_only_sites_and_sites_off_the_map(spark):
    off = [("x", None, 1.0), ("y", float("nan"), 1.0), ("z", 90.5, 1.0), ("v", 1.0, -181.0)]
    check(spark, [("a", 1.0, 1.0), ("a", 1.0, 1.0), *off])
    check(spark, off)


def test_many_searches_use_a_shuffled_join_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(nearby, "BROADCAST_SITES", 0)
    draw = random.Random(9)
    check(spark, [(f"s{i % 40}", draw.uniform(30, 45), draw.uniform(-120, -70)) for i in range(120)])
