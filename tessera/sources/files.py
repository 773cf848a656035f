"""File sources and sinks.

Columnar tables are read from Parquet, so filters and column selections
reach the scan.  Text formats (CSV, JSON lines, delimited text) are read
with Spark's own readers; their fields are typed with ``try_`` casts so a
dirty value becomes null rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import regex_literal


def table_path(folder: str, name: str) -> str:
    """Where the Parquet table ``name`` of a folder lies: one file or a
    folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line; column types are inferred (an extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line; every column is text."""
    return spark.read.csv(path, header=True, sep=sep)


def read_csv_declared(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True, sep: str = ","
) -> DataFrame:
    """CSV under a declared schema, bound by position; fields beyond the
    schema are ignored and values that do not fit the type are null."""
    return spark.read.csv(path, schema=schema, header=header, sep=sep, mode="PERMISSIVE")


def read_lines(spark: SparkSession, path: str, header: str | None = None, column: str = "line") -> DataFrame:
    """Text lines as one string column; every line exactly equal to
    ``header`` is dropped, wherever it occurs."""
    df = spark.read.text(path).withColumnRenamed("value", column)
    if header is not None:
        df = df.where(~F.col(column).eqNullSafe(F.lit(header)))
    return df


def read_text_records(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: Sequence[tuple[int, str, str]],
    header: str | None = None,
) -> DataFrame:
    """Split each text line on the literal ``sep`` and pick typed fields by
    0-based position: ``fields`` holds ``(index, name, type)``.  Missing or
    unreadable fields are null."""
    lines = read_lines(spark, path, header)
    return split_records(lines, "line", sep, fields)


def split_records(df: DataFrame, column: str, sep: str, fields: Iterable[tuple[int, str, str]]) -> DataFrame:
    """Typed fields picked by position from delimited text."""
    parts = F.split(F.col(column), regex_literal(sep), -1)
    return df.select(*[F.get(parts, i).try_cast(t).alias(name) for i, name, t in fields])


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with a schema inferred from the data; malformed lines are
    kept with their text in ``_corrupt_record``."""
    return spark.read.json(path, mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record")


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small table from local rows; column names may hold spaces."""
    return spark.createDataFrame(list(rows), schema)


def range_table(spark: SparkSession, start: int, end_inclusive: int, name: str = "id") -> DataFrame:
    """Integers ``start .. end_inclusive`` generated on the executors."""
    return spark.range(start, end_inclusive + 1).withColumnRenamed("id", name)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", header: bool = True) -> None:
    """Write CSV part files with a header.

    ``mode="overwrite"`` replaces the target folder; ``mode="errorifexists"``
    fails when it exists.  Leading and trailing spaces in values are kept."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
