"""Aggregates with the caller's own functions, against plain Python."""

from __future__ import annotations

import itertools
import random
from functools import reduce

import pytest

from tessera.operators.reduce import reduce_groups
from tessera.plans.territory import outline, state_outlines


@pytest.fixture(scope="module")
def rows():
    """One key has half of all rows; keys and values may be null."""
    chance = random.Random(4)
    keys = ["hot"] * 500 + [None] * 20 + [f"k{i}" for i in range(480)]
    return [(k, chance.choice([None, 1, 2**40]), chance.randrange(-50, 50)) for k in keys]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "name string, part long, value long").repartition(6)


def widest_gap_state(state, rows):
    return sorted({*state, *rows["value"].tolist()})


@pytest.mark.parametrize("keys", [["name"], ["name", "part"], []])
@pytest.mark.parametrize("held", [3, 20_000])
def test_groups_are_reduced_as_in_plain_python(table, rows, keys, held):
    """Distinct values of each group, which no partial order can disturb."""
    found = reduce_groups(table.select(*keys, "value"), keys, list, widest_gap_state, lambda a, b: sorted({*a, *b}), "seen array<long>", held)
    want = {}
    for name, part, value in rows:
        key = tuple({"name": name, "part": part}[k] for k in keys)
        want.setdefault(key, set()).add(value)
    got = {tuple(r)[:-1]: r.seen for r in found.collect()}
    assert got == {k: sorted(v) for k, v in want.items()}
    assert found.columns == [*keys, "seen"]


def test_a_key_costs_one_row_per_task_before_the_shuffle(spark):
    hot = spark.range(0, 50_000, numPartitions=4).selectExpr("'x' AS name", "id AS value")
    merged = reduce_groups(hot, ["name"], lambda: 0, lambda n, rows: max(n, 1), lambda a, b: a + b, "tasks long")
    assert merged.collect() == [("x", 4)]


def test_an_empty_table_gives_no_rows(table):
    assert reduce_groups(table.limit(0), ["name"], int, lambda n, r: n, max, "n long").count() == 0
    assert reduce_groups(table.limit(0).select("value"), [], int, lambda n, r: n, max, "n long").count() == 0


def inside(shape, point):
    turns = [(bx - ax) * (point[1] - ay) - (by - ay) * (point[0] - ax) for (ax, ay), (bx, by) in zip(shape, shape[1:] + shape[:1])]
    return all(t >= -1e-9 for t in turns)


def test_outlines_hold_all_points_and_unite():
    chance = random.Random(9)
    for size in (0, 1, 2, 3, 8, 60):
        points = [[chance.randrange(9), chance.randrange(9)] for _ in range(size)]
        shape = outline(points)
        assert all(p in points for p in shape)
        if len(shape) > 2:
            assert all(inside(shape, p) for p in points)
            for corner in shape:  # no corner could be left out
                assert not inside([p for p in shape if p != corner], corner) or len(shape) == 3
        parts = [outline(points[i::3]) for i in range(3)]
        for order in itertools.permutations(parts):
            assert reduce(lambda a, b: outline(a + b), order) == shape


def test_state_outlines(spark):
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0), (0.5, 0.5), (0.5, 0.5), (None, 3.0)]
    sites = [("A", f"{x}{y}", y, x) for x, y in square] + [(None, "q", 5.0, 5.0), ("B", "r", None, None)]
    found = {r.state: r for r in state_outlines(spark.createDataFrame(sites, "state string, address string, latitude double, longitude double")).collect()}
    assert set(found) == {"A", None} and found["A"].sites == 5
    assert found["A"].outline == [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]
    assert found["A"].square_km == pytest.approx(111.195**2, rel=0.001)
    assert found[None].square_km == 0 and found[None].outline == [[5.0, 5.0]]
