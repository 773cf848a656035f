"""Intermediate results written once and read by several later steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tessera.session import remove_work_folder, work_path

_on_the_way: ContextVar[list[str] | None] = ContextVar("_on_the_way", default=None)


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read
    back.  Later steps read the files instead of recomputing the plan, also
    after an executor is lost, and the optimizer knows their size.  The
    files stay until the checkpoint folder is cleaned, unless
    :func:`stage_last` deletes them."""
    spark = df.sparkSession
    path = work_path(spark, "staged", f"{name}-{uuid.uuid4().hex}")
    made = _on_the_way.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_last(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``make`` returns, then delete all that was staged while it
    was made.  Calls may be nested: the inner result goes once the outer one
    is written."""
    outer, made = _on_the_way.get(), []
    _on_the_way.set(made)
    try:
        result = make()
        _on_the_way.set(outer)
        return stage(result, name)
    finally:
        _on_the_way.set(outer)
        for path in made:
            remove_work_folder(spark, path)
