"""Guards for pipelines: required columns and non-empty input."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a stage needs columns its input lacks."""

    def __init__(self, missing: list[str], available: list[str]):
        self.missing = missing
        super().__init__(
            f"missing columns: {', '.join(missing)} (available: {', '.join(available)})"
        )


class EmptyInputError(ValueError):
    """Raised when a job that needs rows receives none."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing column.

    Only inspects the schema, so it starts no Spark job."""
    available = df.columns
    missing = [c for c in columns if c not in available]
    if missing:
        raise MissingColumnsError(missing, available)
    return df


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise if it has no rows.

    Costs one small job (a limit-1 scan), so call it once at job entry."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


Stage = Callable[[DataFrame], DataFrame]


def checked_pipeline(
    df: DataFrame,
    stages: Iterable[tuple[Stage, Iterable[str]]],
    check_empty: bool = False,
) -> DataFrame:
    """Chain ``DataFrame -> DataFrame`` stages, checking before each stage that
    the columns it names are present.  The emptiness check is optional and
    runs once, on the input."""
    if check_empty:
        require_rows(df)
    for stage, needed in stages:
        df = require_columns(df, needed).transform(stage)
    return df
