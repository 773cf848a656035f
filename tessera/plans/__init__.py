"""End-to-end jobs over named tables, one module per domain.

Each module has two layers:

* operators on DataFrames (e.g. ``log_records(lines)``), the reusable core;
* table-level functions ``name(spark, folder)`` that read the Parquet tables
  of a folder and run one job, plus the SQL that states the same result for
  a single-node engine (used by the tests as an independent check).
"""
