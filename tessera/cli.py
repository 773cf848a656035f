"""Command-line entry points for ``spark-submit`` (or ``python -m tessera.cli``).

Each command reads its inputs, runs one job and writes the results under
the given output folder (Parquet unless stated otherwise), replacing what
was there.  Example::

    spark-submit tessera/cli.py top-addresses --input orders.csv --format csv --output out/top
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_all(results: dict[str, DataFrame], output: str) -> None:
    for name, df in results.items():
        _write(df, f"{output.rstrip('/')}/{name}")


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=True)
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.parquet(path)


def run(argv: list[str], spark: SparkSession | None = None) -> None:
    from tessera.plans import access_log, bookings, catalog, pizza, produce, products, staff, stocks, stores, vehicles

    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)

    def cmd(name: str, *args: tuple[str, dict]):
        p = sub.add_parser(name)
        for flag, opts in args:
            p.add_argument(flag, **opts)
        return p

    req = {"required": True}
    fmt = {"default": "parquet", "choices": ["parquet", "csv", "text"]}
    cmd("top-addresses", ("--input", req), ("--output", req), ("--format", fmt))
    cmd("top-address-single", ("--input", req), ("--output", req), ("--format", fmt))
    cmd("booking-mismatches", ("--bookings", req), ("--codes", req), ("--output", req), ("--format", fmt))
    cmd("booking-report", ("--bookings", req), ("--codes", req), ("--output", req), ("--format", fmt))
    cmd("stock-report", ("--input", req), ("--output", req), ("--format", fmt))
    cmd("fleet-report", ("--input", req), ("--output", req), ("--format", fmt), ("--top", {"type": int, "default": 20}))
    cmd("log-report", ("--input", req), ("--output", req), ("--format", {"default": "text", "choices": ["text", "parquet"]}),
        ("--no-header", {"action": "store_true"}))
    cmd("log-ingest", ("--input", req), ("--target", req), ("--format", {"default": "text", "choices": ["text", "parquet"]}),
        ("--no-header", {"action": "store_true"}), ("--time-ordered", {"action": "store_true"}))
    cmd("vehicle-enrichment", ("--input", req), ("--output", req), ("--as-of", {"type": _date, "default": dt.date.today()}))
    cmd("produce-report", ("--input", req), ("--output", req), ("--cutoff", {"type": _date, "default": produce.DEFAULT_CUTOFF}))
    cmd("high-scorers", ("--scores", req), ("--users", req), ("--output", req), ("--threshold", {"type": float, "default": 9.0}))
    cmd("position-search", ("--input", req), ("--output", req), ("--keywords", {"nargs": "*", "default": []}))
    cmd("catalog-cleaning", ("--input", req), ("--output", req), ("--format", fmt))
    cmd("store-report", ("--input", req), ("--output", req), ("--state", {"default": stores.DEFAULT_STATE}))
    cmd("product-ingest", ("--input", req), ("--output", req), ("--format", {"default": "text", "choices": ["text", "parquet"]}))
    stream_args = (
        ("--source", req), ("--state", req), ("--target", req),
        ("--format", {"default": "text", "choices": ["text", "parquet"]}),
        ("--every", {"default": None, "help": "trigger interval such as '1 minute'; default: process what is there and stop"}),
    )
    cmd("log-stream", *stream_args)
    cmd("order-stream", *stream_args)
    cmd("product-stream", *stream_args)
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"tessera {args.command}").getOrCreate()
    c = args.command
    if c == "top-addresses":
        pizza.run_top_addresses(spark, args.input, args.output, args.format)
    elif c == "top-address-single":
        pizza.run_top_address_single(spark, args.input, args.output, args.format)
    elif c == "booking-mismatches":
        mismatches, count = bookings.run_booking_mismatches(spark, args.bookings, args.codes, args.format)
        _write_all({"mismatches": mismatches, "mismatch_count": count}, args.output)
    elif c == "booking-report":
        booked, codes = _read(spark, args.bookings, args.format), _read(spark, args.codes, args.format)
        _write_all(
            {
                "unknown_codes": bookings.unknown_codes(booked, codes),
                "cancellation_by_month": bookings.cancellation_by_month(booked, codes),
                "cancellation_by_country": bookings.cancellation_by_country(booked, codes),
                "lead_time_by_segment": bookings.lead_time_by_segment(booked, codes),
                "nightly_occupancy": bookings.nightly_occupancy(booked),
            },
            args.output,
        )
    elif c == "stock-report":
        quotes = _read(spark, args.input, args.format)
        _write_all(
            {
                "yearly_low": stocks.yearly_low(quotes),
                "close_rank": stocks.close_rank_by_year(quotes),
                "close_row_number": stocks.close_row_number_by_year(quotes),
                "close_dense_rank": stocks.close_dense_rank_by_year(quotes),
                "year_end_close": stocks.year_end_close(quotes),
                "monthly_close_range": stocks.monthly_close_range(quotes),
            },
            args.output,
        )
    elif c == "fleet-report":
        fleet = _read(spark, args.input, args.format)
        _write_all(
            {
                "mean_mileage": vehicles.fleet_mean(fleet),
                "purchase_date_forms": vehicles.purchase_date_forms(fleet),
                "unparsed_dates": vehicles.unparsed_dates(fleet),
                "top_priced": vehicles.top_priced(fleet, args.top),
            },
            args.output,
        )
    elif c == "log-report":
        from tessera.session import remove_work_folder, work_path

        lines = access_log.load_log(spark, args.input, args.format, has_header=False)
        staging = work_path(spark, "log_report", uuid.uuid4().hex)
        try:
            header = None if args.no_header else access_log.LOG_HEADER
            _write_all(access_log.log_report(spark, lines, staging, header), args.output)
        finally:
            remove_work_folder(spark, staging)
    elif c == "log-ingest":
        lines = access_log.load_log(spark, args.input, args.format, has_header=False)
        header = None if args.no_header else access_log.LOG_HEADER
        access_log.ingest_log(lines, args.target, header=header, cluster_by_day=not args.time_ordered)
    elif c == "vehicle-enrichment":
        _write(vehicles.run_vehicle_enrichment(spark, args.input, args.as_of), args.output)
    elif c == "produce-report":
        _write_all(produce.run_produce_report(spark, args.input, args.cutoff), args.output)
    elif c == "high-scorers":
        _write(staff.run_high_scorers(spark, args.scores, args.users, args.threshold), args.output)
    elif c == "position-search":
        _write(staff.run_position_search(spark, args.input, args.keywords), args.output)
    elif c == "catalog-cleaning":
        _write(catalog.run_catalog_cleaning(spark, args.input, args.format), args.output)
    elif c == "store-report":
        _write_all(stores.run_store_report(spark, args.input, args.state), args.output)
    elif c == "product-ingest":
        lines = _read(spark, args.input, args.format).select("line")
        _write_all({"records": products.product_records(lines), "quarantine": products.product_rejects(lines)}, args.output)
    elif c in ("log-stream", "order-stream", "product-stream"):
        _run_stream(spark, c, args)


def _run_stream(spark: SparkSession, command: str, args) -> None:
    """Start a stream over files arriving in ``--source`` and wait for it."""
    from tessera.streaming import access_log as s_log
    from tessera.streaming import pizza as s_pizza
    from tessera.streaming import products as s_products
    from tessera.streaming.publish import await_all
    from tessera.streaming.sources import file_stream, line_stream

    trigger = {"processingTime": args.every} if args.every else None
    target = args.target.rstrip("/")
    if command == "log-stream":
        lines = line_stream(spark, args.source, args.format)
        queries = s_log.start_response_counts(
            lines, f"{args.state}/log", f"{target}/response_counts", f"{target}/quarantine", trigger
        )
        queries.append(s_log.start_hourly(line_stream(spark, args.source, args.format), f"{args.state}/log", f"{target}/hourly", trigger))
    elif command == "order-stream":
        schema = "order_id bigint, order_type string, address_id bigint, order_ts timestamp_ntz"
        orders = file_stream(spark, args.source, schema, args.format if args.format != "text" else "parquet")
        queries = [s_pizza.start_order_counts(orders, f"{args.state}/orders", f"{target}/pairs", trigger)]
    else:
        lines = line_stream(spark, args.source, args.format)
        queries = [s_products.start_product_ingest(lines, f"{args.state}/products", f"{target}/tables", trigger)]
    await_all(queries)


if __name__ == "__main__":
    run(sys.argv[1:])
