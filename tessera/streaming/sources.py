"""Streaming file sources: folders that receive appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.sources.files import table_path


def table_files(folder: str, name: str) -> str:
    """The path of a Parquet table for a stream, whether the table is one
    file or a folder that gets more.  Spark streams a single file only if its
    path is a pattern, so this is one that matches just the table."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of a file, or of files arriving in ``folder``;
    ``glob`` restricts the file names (e.g. one table among several).  Each
    micro-batch takes all new files unless ``max_files_per_trigger`` is set."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def line_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of text lines as column ``line``: from Parquet files with a
    ``line`` column, or from plain text files."""
    if fmt == "text":
        df = file_stream(spark, folder, "value string", "text", glob, max_files_per_trigger)
        return df.withColumnRenamed("value", "line")
    return file_stream(spark, folder, "line string", fmt, glob, max_files_per_trigger)
