"""Session helpers: where durable intermediate data may be written.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or ``None`` if unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; durable job state needs a shared folder"
        )
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, e.g. for stream state."""
    return "/".join([require_checkpoint_root(spark), "tessera", *parts])


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library made below its work area (see
    :func:`work_path`) in the same run, such as staged intermediate data.
    Refuses any path outside that area."""
    root = work_path(spark) + "/"
    if not path.startswith(root) or len(path) <= len(root):
        raise ValueError(f"{path} is not below the work folder {root}")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_token(*values: str) -> str:
    """A short stable token naming state that belongs to the given inputs."""
    digest = hashlib.sha1("\x1f".join(values).encode("utf-8")).hexdigest()
    return digest[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint (written to the shared checkpoint folder) when
    the session has one, so a later executor loss re-reads the written data
    instead of recomputing the whole plan.  Without a checkpoint folder the
    frame is returned unchanged and stays lazy.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is None:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
