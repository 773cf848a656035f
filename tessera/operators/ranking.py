"""Window functions, sorting and top-k.

Windows are only partitioned by keys with many distinct values; the
table-wide statistics a row needs (a global mean or maximum) are computed
as a one-row aggregate and broadcast instead of using an unpartitioned
window, which would send every row to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_composite


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def attach_counts(
    df: DataFrame, id_col: str, fine: Sequence[str], coarse: Sequence[str], names: tuple[str, str] = ("cnt_fine", "cnt_coarse")
) -> DataFrame:
    """Attach counts of non-null ids at two nested grains to every row:
    per ``fine`` keys and per ``coarse`` keys (a subset of ``fine``).  Null
    keys form groups of their own.

    Written as aggregations joined back rather than as windows: ids are
    counted once per fine group with map-side combining, the coarse counts
    are summed from those, and both are joined to the rows on the fine keys.
    A window partitioned by the coarse keys would put each coarse group, for
    example a whole order type, in one task."""
    if not set(coarse) <= set(fine):
        raise ValueError("coarse keys must be a subset of the fine keys")
    fine_counts = df.groupBy(*fine).agg(F.count(id_col).alias(names[0]))
    coarse_counts = fine_counts.groupBy(*coarse).agg(F.sum(names[0]).alias(names[1]))
    counts = join_composite(fine_counts, coarse_counts, list(coarse))
    return join_composite(df, counts, list(fine))


def attach_global(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Attach table-wide aggregates (e.g. a mean) to each row.

    The aggregate has exactly one row, so broadcasting it is always safe; the
    cross join against it is a narrow map over ``df``."""
    stats = df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return df.crossJoin(F.broadcast(stats))


def attach_global_avg(df: DataFrame, column: str, name: str) -> DataFrame:
    return attach_global(df, {name: F.avg(column)})


def attach_global_max(df: DataFrame, column: str, name: str) -> DataFrame:
    return attach_global(df, {name: F.max(column)})


def _window(partition: Sequence[str | Column], order: Sequence[Column]):
    return Window.partitionBy(*_cols(partition)).orderBy(*order)


def window_rank(
    df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Rank with gaps after ties inside each partition."""
    return df.withColumn(name, F.rank().over(_window(partition, order)))


def window_dense_rank(
    df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Rank without gaps inside each partition."""
    return df.withColumn(name, F.dense_rank().over(_window(partition, order)))


def window_row_number(
    df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], name: str = "row_number"
) -> DataFrame:
    """Number rows inside each partition; give ``order`` a tie-break so the
    numbering is deterministic."""
    return df.withColumn(name, F.row_number().over(_window(partition, order)))


def window_last_value(
    df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], value: str, name: str
) -> DataFrame:
    """Last value of ``value`` in a RANGE frame from the current row to the
    end of the partition: with a descending order, the value of the
    partition's last (smallest) row."""
    w = _window(partition, order).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return df.withColumn(name, F.last(value).over(w))


def sort_descending(df: DataFrame, column: str, *ties: str) -> DataFrame:
    """All rows, largest value first, nulls last.  ``ties`` order equal
    values; with a key there, a very common value is split over tasks."""
    return df.orderBy(F.col(column).desc_nulls_last(), *ties)


def preview_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under an explicit order."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The ``k`` first rows under ``order``, with their 1-based position.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition, never a full sort."""
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def most_frequent(df: DataFrame, key: Column, name: str, count_name: str = "count", n: int = 1) -> DataFrame:
    """The ``n`` most common values of a derived key; ties go to the
    smallest key."""
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(name).asc_nulls_last()).limit(n)


def top_per_group_ties(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the largest in its group (all ties).

    The group maxima come from an aggregate joined back on the group keys
    (null keys match), so no group is ever gathered into a single task."""
    best = df.groupBy(*group).agg(F.max(value).alias("__best"))
    l, r = df.alias("l"), best.alias("r")
    cond = F.col(f"l.{value}") == F.col("r.__best")
    for g in group:
        cond = cond & F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}"))
    return l.join(r, cond, "inner").select(*[F.col(f"l.{c}") for c in df.columns])


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_name: str | None = None) -> DataFrame:
    """Exactly one row per group: the first under ``order``.

    Uses a row number with a rank filter, which Spark plans with a
    per-partition group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    if rank_name:
        return out.withColumnRenamed("__rn", rank_name)
    return out.drop("__rn")


def global_argmax(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single top row under a custom ordering (include a tie-break)."""
    return df.orderBy(*order).limit(1)


def rows_matching_argmax(df: DataFrame, candidates: DataFrame, order: Sequence[Column], column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals the value that wins among
    ``candidates`` under ``order`` (see :func:`global_argmax`).

    The winner is a single row by construction, so broadcasting it into the
    semi join is safe whatever the size of the inputs."""
    winner = global_argmax(candidates, order).select(F.col(column).alias("__match"))
    return df.join(F.broadcast(winner), F.col(column) == F.col("__match"), "left_semi")
