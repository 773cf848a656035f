"""tessera: batch and streaming table jobs written as Spark DataFrame plans.

The package is organised by role:

* ``tessera.sources``   readers and writers (CSV, text, JSON lines, Parquet tables)
* ``tessera.functions`` ``Column -> Column`` building blocks (dates, text, JSON)
* ``tessera.operators`` ``DataFrame -> DataFrame`` operators (filters, joins,
  aggregates, windows, partitioning)
* ``tessera.plans``     end-to-end jobs over named tables, one module per domain
* ``tessera.streaming`` Structured Streaming versions of the incremental jobs

Every operator returns a lazy DataFrame; nothing here collects rows to the
driver or changes session settings.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
