"""Every table-level job against the SQL that states its result, evaluated
by DuckDB over the same Parquet tables (sf0.01 and the table copy with
nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tessera.plans import correlations, double_entries, host_activity
from tessera.plans import access_log, bookings, catalog, nearby, pizza, produce, products, staff, stocks, stores, vehicles
from tests.conftest import duckdb_over, rows_of

CASES = [
    (access_log.access_log_records, access_log.ACCESS_LOG_RECORDS_SQL),
    (access_log.access_log_rejects, access_log.ACCESS_LOG_REJECTS_SQL),
    (access_log.access_log_unparsed_responses, access_log.ACCESS_LOG_UNPARSED_RESPONSES_SQL),
    (access_log.access_log_parse_outcomes, access_log.ACCESS_LOG_PARSE_OUTCOMES_SQL),
    (access_log.access_log_response_counts, access_log.ACCESS_LOG_RESPONSE_COUNTS_SQL),
    (access_log.access_log_bytes_summary, access_log.ACCESS_LOG_BYTES_SUMMARY_SQL),
    (access_log.access_log_distinct_hosts, access_log.ACCESS_LOG_DISTINCT_HOSTS_SQL),
    (access_log.access_log_top_hosts, access_log.ACCESS_LOG_TOP_HOSTS_SQL),
    (access_log.access_log_404_weekdays, access_log.ACCESS_LOG_404_WEEKDAYS_SQL),
    (access_log.access_log_hourly_traffic, access_log.ACCESS_LOG_HOURLY_TRAFFIC_SQL),
    (access_log.access_log_host_request_shares, access_log.ACCESS_LOG_HOST_REQUEST_SHARES_SQL),
    (access_log.access_log_daily_traffic, access_log.ACCESS_LOG_DAILY_TRAFFIC_SQL),
    (access_log.access_log_session_counts, access_log.ACCESS_LOG_SESSION_COUNTS_SQL),
    (access_log.access_log_method_bytes, access_log.ACCESS_LOG_METHOD_BYTES_SQL),
    (access_log.access_log_broken_pages, access_log.ACCESS_LOG_BROKEN_PAGES_SQL),
    (host_activity.access_log_error_trails, host_activity.ERROR_TRAILS_SQL),
    (host_activity.access_log_page_paths, host_activity.PAGE_PATHS_SQL),
    (correlations.stock_return_correlations, correlations.RETURN_CORRELATIONS_SQL),
    (double_entries.staff_double_entries, double_entries.DOUBLE_ENTRIES_SQL),
    (produce.produce_price_elasticity, produce.PRICE_ELASTICITY_SQL),
    (pizza.pizza_top_addresses, pizza.TOP_ADDRESSES_SQL),
    (pizza.pizza_top_address_single, pizza.TOP_ADDRESS_SINGLE_SQL),
    (pizza.pizza_address_order_counts, pizza.ADDRESS_ORDER_COUNTS_SQL),
    (pizza.pizza_orders_dedup, pizza.PIZZA_ORDERS_DEDUP_SQL),
    (pizza.pizza_orders_with_counts, pizza.ORDERS_WITH_COUNTS_SQL),
    (pizza.pizza_orders_daily, pizza.PIZZA_ORDERS_DAILY_SQL),
    (pizza.pizza_type_load, pizza.TYPE_LOAD_SQL),
    (pizza.pizza_address_retention, pizza.ADDRESS_RETENTION_SQL),
    (bookings.bookings_mismatches, bookings.BOOKING_MISMATCHES_SQL),
    (bookings.bookings_mismatch_count, bookings.BOOKING_MISMATCH_COUNT_SQL),
    (bookings.bookings_unknown_codes, bookings.BOOKING_UNKNOWN_CODES_SQL),
    (bookings.bookings_cancellation_by_month, bookings.BOOKING_CANCELLATION_BY_MONTH_SQL),
    (bookings.bookings_lead_time_by_segment, bookings.BOOKING_LEAD_TIME_BY_SEGMENT_SQL),
    (bookings.bookings_cancellation_by_country, bookings.BOOKING_CANCELLATION_BY_COUNTRY_SQL),
    (bookings.bookings_nightly_occupancy, bookings.NIGHTLY_OCCUPANCY_SQL),
    (bookings.bookings_mismatches_in_join, bookings.BOOKING_MISMATCHES_SQL),
    (bookings.bookings_mismatches_merge, bookings.BOOKING_MISMATCHES_SQL),
    (produce.produce_region_count, produce.PRODUCE_REGION_COUNT_SQL),
    (produce.produce_sales_after_cutoff, produce.PRODUCE_SALES_AFTER_CUTOFF_SQL),
    (produce.produce_top_month, produce.PRODUCE_TOP_MONTH_SQL),
    (produce.produce_price_range, produce.PRODUCE_PRICE_RANGE_SQL),
    (produce.produce_mean_volume_per_region, produce.PRODUCE_MEAN_VOLUME_PER_REGION_SQL),
    (produce.produce_weekly_price_change, produce.WEEKLY_PRICE_CHANGE_SQL),
    (stocks.stock_yearly_low, stocks.YEARLY_LOW_SQL),
    (stocks.stock_close_rank_by_year, stocks.STOCK_CLOSE_RANK_BY_YEAR_SQL),
    (stocks.stock_monthly_close_range, stocks.MONTHLY_CLOSE_RANGE_SQL),
    (stocks.stock_close_row_number, stocks.CLOSE_ROW_NUMBER_SQL),
    (stocks.stock_close_dense_rank, stocks.CLOSE_DENSE_RANK_SQL),
    (stocks.stock_year_end_close, stocks.YEAR_END_CLOSE_SQL),
    (stocks.stock_daily_returns, stocks.DAILY_RETURNS_SQL),
    (stocks.stock_drawdowns, stocks.DRAWDOWNS_SQL),
    (staff.staff_high_scorers, staff.HIGH_SCORERS_SQL),
    (staff.staff_high_scorers_join_first, staff.HIGH_SCORERS_SQL),
    (staff.staff_stored_high_scorers, staff.HIGH_SCORERS_SQL),
    (staff.staff_salary_and_best_score, staff.SALARY_AND_BEST_SCORE_SQL),
    (staff.staff_salary_and_best_score_widened_first, staff.SALARY_AND_BEST_SCORE_SQL),
    (staff.staff_department_average_salary, staff.DEPARTMENT_AVERAGE_SALARY_SQL),
    (staff.staff_salary_doubled, staff.SALARY_DOUBLED_SQL),
    (staff.staff_position_search, staff.POSITION_SEARCH_SQL),
    (catalog.shoe_catalog_cleaning, catalog.CATALOG_CLEANING_SQL),
    (products.feed_product_ingest, products.PRODUCT_INGEST_SQL),
    (products.feed_name_word_counts, products.PRODUCT_NAME_WORD_COUNTS_SQL),
    (products.feed_manufacturer_stock, products.MANUFACTURER_STOCK_SQL),
    (stores.store_state_filter, stores.STORE_STATE_FILTER_SQL),
    (stores.store_distinct_locations, stores.STORE_DISTINCT_LOCATIONS_SQL),
    (stores.store_longest_location, stores.STORE_LONGEST_LOCATION_SQL),
    (stores.store_longest_location_stores, stores.STORE_LONGEST_LOCATION_STORES_SQL),
    (nearby.store_nearest_site, nearby.NEAREST_SITE_SQL),
    (vehicles.fleet_vehicle_enrichment, vehicles.VEHICLE_ENRICHMENT_SQL),
    (vehicles.fleet_vehicle_pairs, vehicles.VEHICLE_PAIRS_SQL),
    (vehicles.fleet_purchase_dates, vehicles.VEHICLE_PURCHASE_DATES_SQL),
    (vehicles.fleet_unparsed_dates, vehicles.VEHICLE_UNPARSED_DATES_SQL),
    (vehicles.fleet_purchase_date_forms, vehicles.PURCHASE_DATE_FORMS_SQL),
    (vehicles.fleet_mean_mileage, vehicles.FLEET_MEAN_MILEAGE_SQL),
    (vehicles.fleet_cheap_cars, vehicles.CHEAP_CARS_SQL),
    (vehicles.fleet_cheap_car_pairs, vehicles.CHEAP_CAR_PAIRS_SQL),
    (vehicles.fleet_cheap_car_semi, vehicles.CHEAP_CAR_SEMI_SQL),
    (vehicles.fleet_cheap_car_pairs_inner, vehicles.CHEAP_CAR_PAIRS_INNER_SQL),
    (vehicles.fleet_cheap_car_pairs_trimmed, vehicles.CHEAP_CAR_PAIRS_TRIMMED_SQL),
    (vehicles.fleet_by_price, vehicles.VEHICLES_BY_PRICE_SQL),
    (vehicles.fleet_top_priced, vehicles.VEHICLES_TOP_PRICED_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = rows_of(job(spark, folder).collect())
    want = rows_of(duckdb_over(folder).sql(sql).fetchall())
    assert got == want
