"""Stable placement of documents into shards.

Every shard has its own order of preference over the slots of a table of
prime size, and the shards take turns claiming the first free slot they
prefer.  They end up with equally many slots, and when a shard comes or goes,
nearly all other slots keep their owner.  A document belongs to the shard
that owns the slot of its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot.  ``slots`` must be a
    prime number and should be much larger than the number of shards."""
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    marks = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(m[:8]) % slots for m in marks]
    step = [int.from_bytes(m[8:16]) % (slots - 1) + 1 for m in marks]
    owner, left = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            left -= 1
            if not left:
                return owner


def place_documents(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The rows of ``docs`` with ``slot`` and ``shard`` (its name) by the
    hash of ``doc_id``; columns of these names are replaced.  Equal ids, also
    null ones, go to the same shard."""
    rows = [(slot, shards[i]) for slot, i in enumerate(fill_slots(shards, slots))]
    table = F.broadcast(docs.sparkSession.createDataFrame(rows, "slot int, shard string"))  # as long as ``slots``
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(table, "slot")


def write_shards(docs: DataFrame, shards: Sequence[str], path: str, slots: int = SLOTS) -> None:
    """Write one folder ``shard=<name>`` for each shard, in files of even
    size; fails if ``path`` exists."""
    placed = place_documents(docs, shards, slots)
    placed.drop("slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
