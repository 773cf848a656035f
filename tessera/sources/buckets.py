"""Tables stored in buckets of a key, so that later jobs join them without
moving rows.

A row's bucket follows from its key alone.  Two tables with the same number
of buckets therefore hold a key in buckets of the same number, and each task
of a join reads one bucket of either table.  The rows are ordinary Parquet
files; the key and the number of buckets are stored beside them, so that a
job in another session can read them without a shared catalog.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.session import path_token


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to the new folder ``path`` in buckets of ``key``, sorted
    by it.  A bucket is read by one task, so a table in which one key fills
    much of the rows should be reduced per key first."""
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("path", f"{path}/rows").saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    layout = spark.createDataFrame([(key, buckets, df.schema.json())], "key string, buckets int, schema string")
    layout.coalesce(1).write.json(f"{path}/layout")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_bucketed` wrote to ``path``.  It is
    registered in the session's catalog, which is how Spark learns of the
    buckets."""
    layout = spark.read.schema("key string, buckets int, schema string").json(f"{path}/layout").first()
    columns = StructType.fromJson(json.loads(layout.schema)).toDDL()
    name = f"bucketed_{path_token(path)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) INTO {layout.buckets} BUCKETS LOCATION '{path}/rows'"
    )
    return spark.table(name)
