"""Projections and record reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def select_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Project a non-empty list of columns or expressions."""
    if not columns:
        raise ValueError("select_columns needs at least one column")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns at once; unknown names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def derive_column(df: DataFrame, name: str, source: str, factor: float = 2.0) -> DataFrame:
    """Append ``name = source * factor`` as a double; text that is not a
    number gives null instead of an error."""
    return df.withColumn(name, F.col(source).try_cast("double") * F.lit(float(factor)))


def constant_columns(df: DataFrame, n: int, value: str = "n/a", prefix: str = "col_") -> DataFrame:
    """Append ``col_1 .. col_n``, each holding ``value``, in one projection."""
    return df.withColumns({f"{prefix}{i}": F.lit(value) for i in range(1, n + 1)})


def conform_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """View a table as a typed record: keep the schema's fields, in its order,
    each cast to its declared type (text that does not fit gives null).
    ``schema`` may be a DDL string such as ``"id bigint, name string"``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def reshape_struct(df: DataFrame, column: str, drop_fields: Sequence[str]) -> DataFrame:
    """Drop fields from a struct column (e.g. a key repeated on both sides of
    a record pair)."""
    return df.withColumn(column, F.col(column).dropFields(*drop_fields))


def as_record(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> Column:
    """A struct column holding the given (default: all) columns of ``df``."""
    cols = list(columns) if columns is not None else df.columns
    return F.struct(*[F.col(c) for c in cols]).alias(name)
