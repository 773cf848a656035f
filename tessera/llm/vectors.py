"""Vectors as whole numbers, and sums over all vectors of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage


def whole_vectors(vectors: DataFrame, factor: int, offset: int = 0, most: int = 1 << 40) -> DataFrame:
    """``vectors`` with ``whole``, which holds ``floor(factor * x) + offset``
    for each component of ``embedding``; products are kept within ``most``
    of zero.  Vectors that are null or empty or hold null, NaN or infinite
    components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.least(x.cast("double") * factor, F.lit(float(most))), F.lit(float(-most)))
    whole = F.transform("embedding", lambda x: F.floor(held(x)).cast("long") + offset)
    return vectors.where(finite & (F.size("embedding") > 0)).withColumn("whole", whole)


def staged_vectors(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Whole vectors written once for several passes, and their length."""
    rows = stage(vectors, name)
    shortest, longest = rows.agg(F.min(F.size("whole")), F.max(F.size("whole"))).first()
    if shortest != longest:
        raise ValueError(f"vectors must have one length, not {shortest} to {longest} components")
    return rows, longest or 0


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray | None:
    """The sum, over the whole table, of what ``measure`` makes of some rows
    of ``whole``; nothing for an empty table.  Every task adds up its own
    rows, so that one row per task is shuffled."""

    def reduce(work: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    made = work(matrix(batch.column(0)))
                    total = made if total is None else total + made
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["total"])

        return run

    schema = f"total array<{kind}>"
    parts = rows.select("whole").mapInArrow(reduce(measure), schema)
    found = parts.repartition(1).mapInArrow(reduce(lambda part: part.sum(axis=0)), schema).collect()
    return np.array(found[0][0]) if found else None
