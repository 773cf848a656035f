"""Joins.

Broadcasting is only asked for where the size is bounded, as for a one-row
aggregate.  Everything else is left to the planner, where
adaptive query execution turns a join into a broadcast join only after it
has measured the real size of a side, and splits skewed partitions when it
stays a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_using(left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared key names, keeping one copy of each key.
    Repeated keys multiply rows."""
    return left.join(right, on=keys, how=how)


def join_lookup(fact: DataFrame, lookup: DataFrame, condition: Column | str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a fact table to a lookup.  Spark broadcasts the lookup when its
    size is within ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both
    sides otherwise."""
    return fact.join(lookup, on=condition, how=how)


def join_sort_merge(left: DataFrame, right: DataFrame, condition, how: str = "inner") -> DataFrame:
    """The same join forced to a shuffle sort-merge join, for comparison or
    when neither side is small."""
    return left.join(right.hint("merge"), on=condition, how=how)


def join_residual(
    left: DataFrame, right: DataFrame, key_condition: Column, *extra: Column, how: str = "inner"
) -> DataFrame:
    """Equi-join with extra predicates over both sides in the condition."""
    cond = key_condition
    for c in extra:
        cond = cond & c
    return left.join(right, on=cond, how=how)


def join_composite(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_safe: bool = True
) -> DataFrame:
    """Join on several keys, null keys matching each other when
    ``null_safe``; the right side's copies of the keys are dropped."""
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        eq = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) if null_safe else F.col(f"l.{k}") == F.col(f"r.{k}")
        cond = eq if cond is None else cond & eq
    extra = [c for c in right.columns if c not in keys]
    return l.join(r, on=cond, how=how).select(
        *[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in extra]
    )


def join_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "inner",
    names: tuple[str, str] = ("_1", "_2"),
) -> DataFrame:
    """Join that keeps each side as a whole record: two struct columns.

    The structs are built before the join, so an unmatched side of an outer
    join is a null record rather than a record of nulls."""
    right_key = right_key or left_key
    lk, rk = "__left_key", "__right_key"
    l = left.select(F.col(left_key).alias(lk), F.struct(*[F.col(c) for c in left.columns]).alias(names[0]))
    r = right.select(F.col(right_key).alias(rk), F.struct(*[F.col(c) for c in right.columns]).alias(names[1]))
    return l.join(r, on=F.col(lk) == F.col(rk), how=how).select(*names)


def join_semi(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left rows that have at least one match, each once, columns unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        eq = F.col(k) == F.col(f"__r_{k}")
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, "left_semi")


def join_preaggregated(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    reduce: Callable[[str], Column] = F.max,
    having: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Reduce the fact side to one row per key (and filter it) before the
    join, so the shuffle into the join carries one row per key."""
    reduced = fact.groupBy(key).agg(reduce(value).alias(value))
    if having is not None:
        reduced = reduced.where(having(F.col(value)))
    return reduced.join(dim, on=key, how="inner")
