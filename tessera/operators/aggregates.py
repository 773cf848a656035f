"""Aggregations.

All of them are plain ``groupBy``/``agg`` plans, so Spark combines rows on
the map side before the shuffle: a hot key costs one partial row per input
partition, never one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (null equals null)."""
    return df.distinct()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column; null is a value of its own."""
    return df.select(column).distinct()


def count_distinct(df: DataFrame, column: str, name: str | None = None, where: Column | None = None) -> DataFrame:
    """One row: the exact number of distinct non-null values, after an
    optional filter."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count_distinct(F.col(column)).alias(name or f"distinct_{column}"))


def group_average(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Mean of ``measure`` per ``key``, named ``avg_per_<key>``."""
    return df.groupBy(key).agg(F.avg(measure).alias(f"avg_per_{key}"))


def exact_sum(column: str | Column) -> Column:
    """Sum of a double column that is the same however rows are partitioned.

    Values are added as decimals with 18 places, far below what a double can
    tell apart in sums of everyday size.  NaN, infinities and values of 1e19
    or more are added as doubles."""
    c = F.col(column) if isinstance(column, str) else column
    exact = F.when(F.abs(c) < 1e19, c).try_cast("decimal(38,18)")
    small, large = F.try_sum(exact).cast("double"), F.sum(F.when(exact.isNull(), c))
    return F.when(large.isNotNull(), large + F.coalesce(small, F.lit(0.0))).otherwise(F.coalesce(small, F.sum(c)))


def group_sum_count_mean(
    df: DataFrame, key: str, measure: str, names: tuple[str, str, str] = ("sum", "count", "mean")
) -> DataFrame:
    """Per key: exact sum of the measure, number of rows, and their ratio."""
    s, n, m = names
    return (
        df.groupBy(key)
        .agg(exact_sum(measure).alias(s), F.count(F.lit(1)).alias(n))
        .withColumn(m, F.col(s) / F.col(n))
    )


def count_by_key(df: DataFrame, key: str, missing: int = -1, name: str = "count") -> DataFrame:
    """Rows per key; a null key counts under ``missing``."""
    k = F.coalesce(F.col(key), F.lit(missing).cast(dict(df.dtypes)[key])).alias(key)
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(name))


def global_sum(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: the sum of a column (``bigint`` sums do not overflow 32 bits)."""
    return df.agg(F.sum(column).alias(name or f"sum_{column}"))


def global_min_max(df: DataFrame, column: str, names: tuple[str, str] | None = None) -> DataFrame:
    """One row: the smallest and largest non-null value."""
    lo, hi = names or (f"min_{column}", f"max_{column}")
    return df.agg(F.min(column).alias(lo), F.max(column).alias(hi))


def truncated_mean(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero (integer division); null when
    ``count`` is 0 or ``total`` is null."""
    return F.when(count > 0, F.call_function("div", total.cast("bigint"), count.cast("bigint")))


def integer_mean(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: the mean of a column truncated toward zero to an integer."""
    return df.agg(truncated_mean(F.sum(column), F.count(column)).alias(name or f"avg_{column}"))


def numeric_summary(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """One row with the truncated mean, minimum, maximum and sum of a
    column, computed in a single pass."""
    p = prefix if prefix is not None else column
    total, n = F.sum(column), F.count(column)
    return df.agg(
        truncated_mean(total, n).alias(f"avg_{p}"),
        F.min(column).alias(f"min_{p}"),
        F.max(column).alias(f"max_{p}"),
        total.alias(f"sum_{p}"),
    )


def mean_null_as_zero(column: str) -> Column:
    """Mean in which a missing value counts as 0 and stays in the count."""
    return F.avg(F.coalesce(F.col(column).cast("double"), F.lit(0.0)))


def group_max_having(df: DataFrame, key: str, value: str, threshold) -> DataFrame:
    """Per key, the largest non-null value, kept when it reaches
    ``threshold`` (inclusive)."""
    return df.groupBy(key).agg(F.max(value).alias(value)).where(F.col(value) >= F.lit(threshold))


def group_argmin(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
    name: str = "best",
) -> DataFrame:
    """One whole record per group: the one with the smallest ``order``
    tuple (list tie-breaks last).  Written as an aggregate, so only one
    candidate per group and input partition crosses the shuffle."""
    cols = list(columns) if columns is not None else [c for c in df.columns]
    rec = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min_by(rec, F.struct(*order)).alias(name)).select(
        *[F.col(k) for k in keys], *[F.col(f"{name}.{c}").alias(c) for c in cols if c not in keys]
    )


def group_argmax(
    df: DataFrame, keys: Sequence[str], value: str, tiebreak: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One whole record per group with the largest ``value``; among equal
    values the smallest ``tiebreak`` wins; null values lose."""
    order = [F.col(value).isNull(), -F.col(value), F.col(tiebreak)]
    return group_argmin(df, keys, order, columns)


def parse_outcome_counts(df: DataFrame, ok: Column, names: tuple[str, str] = ("accepted", "rejected")) -> DataFrame:
    """One row: how many rows satisfy ``ok`` and how many do not."""
    good = F.coalesce(ok, F.lit(False))
    return df.agg(F.count_if(good).alias(names[0]), F.count_if(~good).alias(names[1]))


def group_sum(df: DataFrame, key: str | Column, value: Column, name: str = "total") -> DataFrame:
    """Per key, the sum of an expression (e.g. 1 per word, or a length)."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def custom_aggregate(
    df: DataFrame, keys: Sequence[str], reducers: Mapping[str, Callable[[Column], Column]], column: str
) -> DataFrame:
    """Aggregate one column with caller-supplied ``Column -> Column``
    aggregate functions (e.g. ``{"low": F.min, "high": F.max}``)."""
    aggs = [fn(F.col(column)).alias(name) for name, fn in reducers.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct count.  Memory per
    task is fixed by ``rsd`` and does not grow with the data."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_percentiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """One row: approximate percentiles (each an actual value of the column,
    rank error at most ``1 / accuracy``), computed from mergeable sketches."""
    qs = list(quantiles.values())
    arr = F.percentile_approx(F.col(column), qs, accuracy).alias("__q")
    return df.agg(arr).select(
        *[F.get(F.col("__q"), i).alias(name) for i, name in enumerate(quantiles)]
    )


def count_sessions(
    df: DataFrame,
    keys: str | Sequence[str],
    time: str | Column,
    gap: int,
    names: tuple[str, str] = ("requests", "sessions"),
) -> DataFrame:
    """Per key: rows with a known time and sessions, a session ending once
    more than ``gap`` time units pass without a row of that key.

    Exact, and no task ever holds the rows of one key.  Times are first cut
    into buckets ``gap`` wide and each (key, bucket) is reduced to its row
    count and first and last time, combined on the map side.  Two rows of a
    bucket are less than ``gap`` apart, so only the first row of a bucket can
    start a session, and it does when the last time of the key's previous
    non-empty bucket is more than ``gap`` earlier.  That look-back is a window
    over the bucket rows of a key, which number at most the key's time span
    divided by ``gap`` (about 35,000 for two years at 30 minutes) however
    many rows the key has; the final aggregation reuses its partitioning."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    t = F.col(time) if isinstance(time, str) else time
    timed = df.select(*[F.col(k) for k in keys], t.alias("__t")).where(F.col("__t").isNotNull())
    buckets = timed.groupBy(*keys, F.floor(F.col("__t") / F.lit(gap)).alias("__b")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__t").alias("__first"), F.max("__t").alias("__last")
    )
    previous_last = F.lag("__last").over(Window.partitionBy(*keys).orderBy("__b"))
    starts = buckets.select(
        *keys, "__n", (previous_last.isNull() | (F.col("__first") - previous_last > F.lit(gap))).alias("__start")
    )
    return starts.groupBy(*keys).agg(F.sum("__n").alias(names[0]), F.count_if("__start").alias(names[1]))


def session_spans(df: DataFrame, key: str, time: Column, gap: int) -> DataFrame:
    """The ``first`` and ``last`` time of every session of a key, sessions as
    in :func:`count_sessions` and found in the same way: over buckets of
    ``gap`` time units, never over the rows of a key."""
    timed = df.select(key, time.alias("__t")).where(F.col("__t").isNotNull())
    buckets = timed.groupBy(key, F.call_function("div", F.col("__t"), F.lit(gap)).alias("__b")).agg(
        F.min("__t").alias("first"), F.max("__t").alias("last")
    )
    order = Window.partitionBy(key).orderBy("__b")
    starts = buckets.withColumn("__start", F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)))
    numbered = starts.withColumn("__n", F.count_if("__start").over(order))
    return numbered.groupBy(key, "__n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("__n")
