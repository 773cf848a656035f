"""Python functions over whole texts, run in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_ROWS = 500


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    added: str,
    compute: Callable[..., Sequence[pa.Array]],
    inputs: Sequence[str | Column] = ("text",),
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and those that ``compute`` makes.

    ``compute`` gets one array per input and returns one per column of the
    schema ``added``.  A kept column is replaced if a new one has its name."""
    new = StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.names]
    read = [F.col(x) if isinstance(x, str) else x for x in inputs]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], *[x.alias(f"input {i}") for i, x in enumerate(read)])
    schema = StructType([*source.schema.fields[: len(keep)], *new.fields])
    names, kept = schema.names, len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):  # so that a worker holds the results of a few rows only
                part = batch.slice(at, SLICE_ROWS)
                made = compute(*part.columns[kept:])
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *made], names)

    return source.mapInArrow(run, schema)
