"""Visit lengths against a plain reading of the log."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tessera.plans import access_log, host_activity
from tessera.streaming.visits import RUNS, unite_runs


def test_visit_lengths_match_walking_through_each_host(spark, data_root):
    folder = f"{data_root}/sf0.01"
    times = defaultdict(set)
    for (line,) in spark.read.parquet(f"{folder}/access_log.parquet").collect():
        fields = line.split(",")
        if line != access_log.LOG_HEADER and len(fields) >= 7 and re.fullmatch("[0-9]+", fields[2]):
            times[fields[1]].add(int(fields[2]))
    expected = {}
    for host, seen in times.items():
        visits = []
        for t in sorted(seen):
            if visits and t - visits[-1][1] <= 1800:
                visits[-1][1] = t
            else:
                visits.append([t, t])
        lengths = [b - a for a, b in visits]
        expected[host] = (len(lengths), round(sum(lengths) / len(lengths), 6), max(lengths))
    found = access_log.access_log_visit_lengths(spark, folder).collect()
    assert {r.host: (r.visits, round(r.mean_seconds, 6), r.longest_seconds) for r in found} == expected


def test_runs_unite_in_one_sorted_pass(spark):
    """Runs that touch, overlap, repeat or lie within others; host by host."""
    runs = [("a", 0, 50, 3), ("a", 10, 20, 1), ("a", 60, 70, 2), ("a", 60, 60, 1), ("a", 81, 90, 5), ("a", 101, 101, 1), ("b", 55, 56, 4), ("", 7, 7, 1)]
    united = unite_runs(spark.createDataFrame(runs[::-1], RUNS), gap=10)
    assert sorted(map(tuple, united.collect())) == [("", 7, 7, 1), ("a", 0, 70, 7), ("a", 81, 90, 5), ("a", 101, 101, 1), ("b", 55, 56, 4)]
    plan = united._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Aggregate" not in plan and plan.count("Sort [") == 1


def walk_pages(records, gap):
    """Steps from page to page, found by walking through each host's lines.
    A step to a line without url is left out within a period of ``gap``."""
    seen, steps = defaultdict(set), Counter()
    for host, time, url in records:
        if time is not None and time.isdigit():
            seen[host].add((int(time), url and url.split("?")[0]))
    for lines in seen.values():
        ordered = sorted(lines, key=lambda line: (line[0], line[1] is not None, line[1] or ""))
        for (at, page), (after, following) in zip(ordered, [*ordered[1:], (float("inf"), None)]):
            if page is not None and not (following is None and after // gap == at // gap):
                steps[page, following if after - at <= gap else None] += 1
    return steps


def test_page_paths_match_walking_through_each_host(spark):
    """Pauses around the limit, repeated lines, empty and missing values."""
    draw = random.Random(5)
    times = [str(base + k) for base in (0, 10, 20, 30, 40, 85) for k in (-1, 0, 1) if base + k >= 0]
    rows = [(draw.choice(["a", "b", "", None]), draw.choice([*times, "x", None]), draw.choice(["/p", "/p?q=1", "/r", "", None])) for _ in range(60)]
    rows += [("c", str(t), "/p") for t in (3, 13, 24, 34, 34, 39, 40, 50, 61)] + rows[:9]
    records = spark.createDataFrame(rows, "host string, time string, url string")
    found = host_activity.page_paths(records, gap=10).collect()
    steps = walk_pages(rows, 10)
    assert {(r.page, r.next_page): r.steps for r in found} == steps and len(found) == len(steps)
    assert all(r.share == r.steps / sum(n for (page, _), n in steps.items() if page == r.page) for r in found)
    assert host_activity.page_paths(records.limit(0)).collect() == []


def test_page_paths_shuffle_each_line_once(spark):
    records = spark.createDataFrame([("a", "1", "/p")], "host string, time string, url string")
    plan = host_activity.page_paths(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(host") == plan.count("Scan ")


REQUESTS = "host string, time string, method string, url string, response int"


def test_error_trails_match_comparing_all_requests(spark):
    """Pauses around the limit, repeated requests, missing values, and an error before another."""
    draw = random.Random(7)
    times = [str(base + k) for base in (0, 10, 20, 30, 40, 85) for k in (-1, 0, 1) if base + k >= 0]
    rows = [
        (draw.choice(["a", "b", "", None]), draw.choice([*times, "x", None]), draw.choice(["GET", None]), draw.choice(["/p", None]), draw.choice([200, 500, 599, 600, None]))
        for _ in range(120)
    ]
    rows += rows[:30]
    seen = {(host, int(time), *rest) for host, time, *rest in rows if time is not None and time.isdigit()}
    expected = Counter()
    for host, at, method, url, response in seen:
        if response in (500, 599):
            earlier = [(at - r[1], *r[2:]) for r in seen if host is not None and r[0] == host and 1 <= at - r[1] <= 10]
            expected.update((host, at, method, url, response, *r) for r in earlier or [(None,) * 4])
    found = host_activity.error_trails(spark.createDataFrame(rows, REQUESTS), seconds=10)
    second = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', error_time) AS error_time"
    assert Counter(map(tuple, found.selectExpr("host", second, *found.columns[2:]).collect())) == expected


def test_error_trails_shuffle_each_request_once(spark):
    trails = host_activity.error_trails(spark.createDataFrame([("a", "1", "GET", "/p", 500)], REQUESTS))
    plan = trails._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # the other two are for the errors alone
