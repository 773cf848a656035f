"""Physical plan checks: pushdown and pruning reach the scan, lookups are
broadcast, no Python runs in the built-in jobs, no window runs without a
partition key, and the pre-aggregated join shuffles one row per key."""

from __future__ import annotations

import pytest

from tessera.plans import access_log, bookings, double_entries, pizza, produce, products, staff, stocks, stores, vehicles


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


BUILT_IN_JOBS = [
    access_log.access_log_records, access_log.access_log_hourly_traffic, access_log.access_log_top_hosts,
    pizza.pizza_address_order_counts, bookings.bookings_mismatches, produce.produce_top_month,
    products.feed_product_ingest, staff.staff_high_scorers, stocks.stock_yearly_low,
    stores.store_longest_location_stores, vehicles.fleet_vehicle_enrichment, vehicles.fleet_cheap_car_pairs,
]


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=[j.__name__ for j in BUILT_IN_JOBS])
def test_no_python_and_no_unpartitioned_window(spark, tables, job):
    plan = optimized_plan(job(spark, tables))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and "windowspecdefinition(" in line and "partition" not in line.lower():
            # an unpartitioned window may only number the few rows of a top-k
            below = "\n".join(lines[i + 1:])
            limit_at = min(x for x in (below.find("TakeOrderedAndProject"), below.find("Limit")) if x >= 0)
            exchange_at = below.find("Exchange")
            assert exchange_at < 0 or limit_at < exchange_at


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = optimized_plan(bookings.bookings_mismatches(spark, tables))
    assert "PushedFilters: [IsNotNull(reservation_status)" in plan
    plan = optimized_plan(vehicles.fleet_cheap_cars(spark, tables))
    assert "LessThanOrEqual(price,25000)" in plan and "IsNotNull(mileage)" in plan
    plan = optimized_plan(vehicles.fleet_mean_mileage(spark, tables))
    assert "ReadSchema: struct<mileage:double>" in plan
    plan = optimized_plan(access_log.access_log_top_hosts(spark, tables))
    assert "ReadSchema: struct<line:string>" in plan


def test_lookup_and_single_rows_are_broadcast(spark, tables):
    assert "BroadcastHashJoin" in executed_plan(bookings.bookings_mismatches(spark, tables))
    plan = executed_plan(vehicles.fleet_vehicle_enrichment(spark, tables))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in executed_plan(stores.store_longest_location_stores(spark, tables))


def test_scores_are_reduced_before_the_join(spark, tables):
    plan = optimized_plan(staff.staff_high_scorers(spark, tables))
    join_at = plan.find("Join")
    assert join_at >= 0
    assert "partial_max(score" in plan[join_at:]


def test_top_k_does_not_sort_everything(spark, tables):
    for df in (access_log.access_log_top_hosts(spark, tables), produce.produce_top_month(spark, tables)):
        plan = optimized_plan(df)
        assert "TakeOrderedAndProject" in plan


MULTIPLYING_JOBS = [staff.staff_high_scorers_join_first, double_entries.staff_double_entries]


@pytest.mark.parametrize("job", MULTIPLYING_JOBS, ids=[j.__name__ for j in MULTIPLYING_JOBS])
def test_rows_multiplied_for_a_join_are_not_broadcast(spark, tables, job):
    """Their number is many times what the size of the table suggests."""
    plan = executed_plan(job(spark, tables))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
