"""User-supplied logic: Arrow-batched Python functions, record mapping,
row expansion and per-partition batch functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def arrow_udf(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a per-value Python function as a UDF whose rows travel in Arrow
    batches (much cheaper than row-at-a-time pickling)."""
    return F.udf(fn, return_type, useArrow=True)


def square_from_token(text: str | None) -> int | None:
    """The integer after the first underscore of ``'<n>_<n squared>'`` text,
    or None when it is missing or not only decimal digits."""
    if text is None:
        return None
    parts = text.split("_")
    if len(parts) < 2:
        return None
    token = parts[1]
    if not token or not token.isascii() or not token.isdigit():
        return None
    value = int(token)
    return value if value < 2**31 else None


def map_records(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Map each record to a new record type given as named expressions."""
    return df.select(*[expr.alias(name) for name, expr in fields.items()])


def expand_rows(df: DataFrame, n: str, name: str = "value") -> DataFrame:
    """One output row per value 1 .. n-1 of each input row (none when
    ``n <= 1``)."""
    seq = F.when(F.col(n) > 1, F.sequence(F.lit(1).cast("bigint"), F.col(n).cast("bigint") - 1))
    return df.where(F.col(n) > 1).select("*", F.explode(seq).alias(name))


def repeat_rows(df: DataFrame, copies: str, name: str = "copy", chunk: int = 1_000_000) -> DataFrame:
    """Each row ``copies`` times (none when it is below 1), numbered by
    ``name`` = 0 .. copies-1.

    Rows with at most ``chunk`` copies expand where they are.  A row with
    more is first cut into chunks of ``chunk`` copies and the chunks are
    spread over tasks by hash before expanding, so no task builds an array
    longer than ``chunk`` or writes every copy of one row."""
    n = F.col(copies).cast("bigint")
    zero = F.lit(0).cast("bigint")
    size = F.lit(chunk).cast("bigint")
    small = df.where((n > 0) & (n <= size)).withColumn(name, F.explode(F.sequence(zero, n - 1)))
    big = df.where(n > size).withColumn("__chunk", F.explode(F.sequence(zero, F.floor((n - 1) / size))))
    spread = big.repartition(*[F.col(c) for c in df.columns], F.col("__chunk"))
    first = F.col("__chunk") * size
    last = F.least(first + size, n) - 1
    expanded = spread.withColumn(name, F.explode(F.sequence(first, last))).drop("__chunk")
    return small.unionByName(expanded)


def map_partitions(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema
) -> DataFrame:
    """Run ``fn`` over each partition's Arrow record batches."""
    return df.mapInArrow(fn, schema)
