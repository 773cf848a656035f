"""Publishing micro-batch results and reading the current view back.

Layout below a target folder::

    updates/batch=<id>/     rows a micro-batch changed (its update-mode output)
    snapshots/upto=<id>/    the whole current view as of batch <id>

Every ``snapshot_every`` batches the publisher folds the newest snapshot and
the updates after it into a new snapshot, so reading the view touches one
snapshot and at most ``snapshot_every`` update folders however long the
stream has run.  Both writes overwrite a folder named for the batch id, so a
replayed batch rewrites the same files instead of adding rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

BATCH_COLUMN = "batch"
UPDATES = "updates"
SNAPSHOTS = "snapshots"
DEFAULT_SNAPSHOT_EVERY = 20
# Names the folder layout above; state kept under an older layout is not
# read back by this code, so stream folders include it.
STATE_LAYOUT = "v2"


def batch_folder(target: str, epoch_id: int) -> str:
    return f"{target.rstrip('/')}/{UPDATES}/{BATCH_COLUMN}={epoch_id}"


def snapshot_folder(target: str, epoch_id: int) -> str:
    return f"{target.rstrip('/')}/{SNAPSHOTS}/upto={epoch_id}"


def publish_batch(batch: DataFrame, epoch_id: int, target: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch below ``target/updates/batch=<epoch_id>``."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(target, epoch_id))


def publisher(
    target: str,
    partition_by: Sequence[str] = (),
    keys: Sequence[str] | None = None,
    schema: StructType | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing into ``target``; with ``keys``
    and ``schema`` (a keyed view) it also writes periodic snapshots."""

    def _publish(batch: DataFrame, epoch_id: int) -> None:
        publish_batch(batch, epoch_id, target, partition_by)
        if keys is not None and snapshot_every > 0 and (epoch_id + 1) % snapshot_every == 0:
            view = current_view(batch.sparkSession, target, schema, keys, through=epoch_id)
            view.write.mode("overwrite").parquet(snapshot_folder(target, epoch_id))

    return _publish


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add(BATCH_COLUMN, LongType())


def _read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, target: str, through: int | None = None) -> int | None:
    """Id of the newest snapshot (at most ``through``), from the file
    listing of the snapshot folder; ``None`` when there is none."""
    snaps = _read_or_none(spark, f"{target.rstrip('/')}/{SNAPSHOTS}")
    if snaps is None:
        return None
    ids = {int(m.group(1)) for f in snaps.inputFiles() if (m := re.search(r"/upto=(\d+)/", f))}
    ids = {i for i in ids if through is None or i <= through}
    return max(ids) if ids else None


def read_updates(spark: SparkSession, target: str, schema: StructType, after: int | None = None) -> DataFrame:
    """Published update rows with their ``batch`` id, optionally only those
    of batches after ``after`` (pruned by folder, no data read)."""
    df = _read_or_none(spark, f"{target.rstrip('/')}/{UPDATES}", _with_batch(schema))
    if df is None:
        return spark.createDataFrame([], _with_batch(schema))
    return df if after is None else df.where(F.col(BATCH_COLUMN) > F.lit(after))


def current_view(
    spark: SparkSession, target: str, schema: StructType, keys: Sequence[str], through: int | None = None
) -> DataFrame:
    """Per key, the values from the newest batch that updated it.  Keys may
    be null; a null key is a group of its own."""
    values = [f.name for f in schema.fields if f.name not in keys]
    # A replayed batch writes its snapshot again, so it must not read that one.
    snap_id = latest_snapshot(spark, target, None if through is None else through - 1)
    rows = read_updates(spark, target, schema, after=snap_id)
    if through is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= F.lit(through))
    if snap_id is not None:
        snap = spark.read.schema(schema).parquet(snapshot_folder(target, snap_id))
        rows = rows.unionByName(snap.withColumn(BATCH_COLUMN, F.lit(snap_id).cast("bigint")))
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def read_published(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All published update rows with their ``batch`` id (append-only
    outputs such as ingested records)."""
    return read_updates(spark, target, schema)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g.
    ``{"processingTime": "1 minute"}``; default: process what is available
    now and stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has stopped (for ``availableNow`` runs)."""
    for q in queries:
        q.awaitTermination()
