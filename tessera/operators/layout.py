"""Partitioning control and partition-level diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin shuffle)."""
    return df.repartition(n)


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share a partition."""
    return df.repartition(n, *keys)


def shrink_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions without a shuffle.  It never increases the count:
    asking for more partitions than there are keeps the current number."""
    return df.coalesce(n)


def partition_profile(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows per physical partition, to show balance and skew."""
    out = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    if label is not None:
        out = out.select(F.lit(label).alias("layout"), "partition", "rows")
    return out


def partition_sums(df: DataFrame, column: str) -> DataFrame:
    """The sum of a column within each physical partition."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.sum(column).alias("sum"))
