"""Aggregates that callers define with plain Python functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HELD_KEYS = 20_000


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    start: Callable[[], Any],
    add: Callable[[Any, pd.DataFrame], Any],
    merge: Callable[[Any, Any], Any],
    result: str,
    held_keys: int = HELD_KEYS,
) -> DataFrame:
    """One row per group with ``keys`` and ``result``, a column given as name
    and type such as ``"total long"``.

    ``start()`` makes the result of no rows, ``add(state, rows)`` takes in
    some rows of a group (without the keys), and ``merge(a, b)`` unites the
    results of two parts.  Rows arrive in any order and division, so ``merge``
    must not depend on either.  States are values of the result's type.

    Each task first reduces its own rows, so that a key costs one row per
    task in the shuffle, however often it occurs.  A task holds the states of
    about ``held_keys`` keys; beyond that, it hands on those that its latest
    batch did not touch.  Null is a group of its own; without ``keys`` the
    whole table is one group.  An empty table gives no rows."""
    values = [c for c in df.columns if c not in keys]
    source = df.select(*[F.col(f"`{c}`") for c in (*keys, *values)])
    schema = StructType([*source.schema.fields[: len(keys)], *StructType.fromDDL(result).fields])
    arrow, width = to_arrow_schema(schema), len(keys)

    def rows_of(states: dict) -> pa.RecordBatch:
        columns = [*zip(*states)] if width else []
        made = [pa.array(c, t.type) for c, t in zip([*columns, [*states.values()]], arrow)]
        return pa.RecordBatch.from_arrays(made, schema=arrow)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            touched = set()
            for key, rows in _groups(batch, width):
                states[key] = add(states[key] if key in states else start(), rows)
                touched.add(key)
            if len(states) > held_keys:
                cold = {k: states.pop(k) for k in [k for k in states if k not in touched]}
                if cold:
                    yield rows_of(cold)
        if states:
            yield rows_of(states)

    def last(parts: pa.Table) -> pa.Table:
        state = reduce(merge, parts.column(width).to_pylist())
        return pa.table([*parts.slice(0, 1).columns[:width], pa.array([state], arrow.field(width).type)], schema=arrow)

    return source.mapInArrow(first, schema).groupBy(*keys).applyInArrow(last, schema)


def _groups(batch: pa.RecordBatch, width: int) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The rows of each key in a batch; the first ``width`` columns are the key."""
    rows = pa.Table.from_batches([batch])
    if not width or not rows.num_rows:
        if rows.num_rows:
            yield (), rows.to_pandas()
        return
    names = [f"k{i}" for i in range(width)]
    keyed = pa.table([*rows.columns[:width], pa.array(range(rows.num_rows))], [*names, "row"])
    grouped = keyed.group_by(names, use_threads=False).aggregate([("row", "list")])
    places = grouped.column("row_list").combine_chunks()
    frame = rows.select(range(width, rows.num_columns)).take(places.flatten()).to_pandas()
    ends = places.value_lengths().to_numpy().cumsum()
    found = zip(*[grouped.column(n).to_pylist() for n in names])
    for key, begin, end in zip(found, [0, *ends[:-1]], ends):
        yield key, frame.iloc[begin:end]
