"""Documents with the same text, found through an extendible-hash index.

The index holds one entry per distinct text, in shared Parquet files, where
a bucket is written by one task and owns a range of hash values: the directory starts as
one bucket and doubles, adding one leading hash bit at a time, until no
bucket holds more entries than its capacity.  Entries whose hash collides
stand next to each other in their bucket and are told apart by their text.
A text is placed by the directory first and compared with others of its
bucket only.  All steps are built-in expressions; copies collapse before they are
shuffled, so a text that makes up a third of the corpus is one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MAX_DEPTH = 16


def text_keys(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """Each document's text without white space (``body``; null counts as
    empty), its hash (``key``), SHA-256 and original length in code points."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", F.char_length(text).alias("points"), F.regexp_replace(text, WHITE_SPACE, "").alias("body")
    ).select(
        "doc_id",
        "points",
        "body",
        F.xxhash64("body").bitwiseAND(F.lit(-1 << (64 - key_bits))).alias("key"),
        F.sha2("body", 256).alias("text_sha256"),
    )


def distinct_texts(placed: DataFrame) -> DataFrame:
    """One row per distinct text in the buckets of an index: how many
    documents hold it and which stays, the longest original, then the
    smallest id.

    Within a bucket, texts with one hash stand next to each other and are
    told apart by their bytes.  The document to keep is the largest
    ``points * 2^64 - doc_id``, a number that a hash aggregate can hold."""
    step = F.lit(str(2**64)).cast("decimal(20,0)")
    rank = F.col("points").cast("decimal(10,0)") * step - F.col("doc_id")
    texts = placed.groupBy("bucket", "key", "text_sha256", "body").agg(
        F.count("*").alias("group_size"), F.max("points").alias("points"), F.max(rank).alias("rank")
    )
    keep = (F.col("points").cast("decimal(10,0)") * step - F.col("rank")).cast("long")
    return texts.select("bucket", "key", "text_sha256", "group_size", keep.alias("keep_id"))


def double_directory(entries: Mapping[int, int], capacity: int, depth: int = MAX_DEPTH) -> dict[int, int]:
    """Split buckets until none holds more than ``capacity`` entries.

    ``entries`` counts them by the first ``depth`` hash bits.  Returns, for
    each of these bit strings, the number of leading bits that its bucket
    uses.  Buckets that are still too full at ``depth`` bits stay so."""
    used = dict.fromkeys(entries, 0)
    for bits in range(1, depth + 1):
        full: dict[int, int] = {}
        for cell, n in entries.items():
            bucket = cell >> (depth - bits + 1)
            full[bucket] = full.get(bucket, 0) + n
        split = [c for c in entries if used[c] == bits - 1 and full[c >> (depth - bits + 1)] > capacity]
        if not split:
            break
        used.update(dict.fromkeys(split, bits))
    return used


def build_index(docs: DataFrame, capacity: int = 50_000, key_bits: int = 64) -> DataFrame:
    """Write the index of all texts of ``docs`` and return it as a table of
    ``bucket``, ``key``, ``text_sha256``, ``group_size``, ``keep_id``.

    The directory is made first, from the hashes alone.  Buckets hold up to
    ``capacity`` hashes, or more if the corpus is so large that the directory
    would outgrow ``2^MAX_DEPTH`` entries."""
    keyed = text_keys(docs, key_bits)
    cell = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    counts = {r[0]: r[1] for r in keyed.select("key").distinct().groupBy(cell).count().collect()}  # at most 2^MAX_DEPTH rows
    capacity = max(capacity, sum(counts.values()) >> (MAX_DEPTH - 2))
    directory = _directory_table(docs.sparkSession, double_directory(counts, capacity))
    placed = keyed.withColumn("cell", cell).join(F.broadcast(directory), "cell")
    return stage(distinct_texts(placed).repartition("bucket"), "index")


def _directory_table(spark: SparkSession, used: Mapping[int, int]) -> DataFrame:
    rows = [(cell, f"{cell:0{MAX_DEPTH}b}"[:bits]) for cell, bits in used.items()]
    return spark.createDataFrame(rows, "cell long, bucket string")


def find_copies(docs: DataFrame, capacity: int = 50_000, key_bits: int = 64) -> DataFrame:
    """Every document with the one that stays for its text.

    Texts are equal when they agree without white space; null counts as
    empty.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``, one row per input row; an empty table gives none.  Rows
    that repeat a ``doc_id`` with the same text are all kept or all dropped.
    """
    keys = text_keys(docs, key_bits).select("doc_id", "key", "text_sha256")
    copied = build_index(docs, capacity, key_bits).where("group_size > 1").drop("bucket")
    found = keys.join(copied, ["key", "text_sha256"], "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
