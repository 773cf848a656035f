"""Missing-value handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the listed columns."""
    return df.na.drop(how="any", subset=list(subset))


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """Replace a null in ``target`` with the value of ``source``."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def fill_constants(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default per column; the default is cast to the
    column's type so text columns stay text and numbers stay numbers."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(F.col(name), F.lit(value).cast(types[name]))
            for name, value in defaults.items()
        }
    )
