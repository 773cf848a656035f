"""Reading the integer out of ``'<n>_<n squared>'`` text.

Two equivalent implementations: a built-in column expression (the fast
path, inside generated code) and an Arrow-batched Python function, kept to
check user-supplied logic against the expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_token
from tessera.operators.extend import arrow_udf, square_from_token


def token_square(df: DataFrame, column: str = "number", name: str = "square") -> DataFrame:
    """Adds ``name``: the second underscore-separated token of ``column``
    as an int (null when missing or not only digits)."""
    return df.withColumn(name, split_token(F.col(column), "_", 1))


def token_square_udf(df: DataFrame, column: str = "number", name: str = "square") -> DataFrame:
    """The same through an Arrow-batched Python function."""
    fn = arrow_udf(square_from_token, "int")
    return df.withColumn(name, fn(F.col(column)))
