"""Lines that many documents share, kept in one document only.

State is held in three tables: ``postings`` (which document holds which
long line), ``counts`` (exactly how many documents hold a line, and the
newest of them) and ``filters`` (cuckoo filters of the lines that are held
often enough to be dropped, one per shard of the hash range).  Documents can
be added and taken out again; only the lines they hold are counted anew, and
the filters are edited in place.  Lines are matched by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.cuckoo import CuckooFilter
from tessera.llm.staging import stage
from tessera.llm.texts import map_texts

WHITE_SPACE = " \t\n\x0b\x0c\r"
FILTER_BYTES = 64 << 20
SHARD_LINES = 100_000


@dataclass(frozen=True)
class LineState:
    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: str, min_length: int) -> bytes | None:
    """The hash of a line without outer white space and with A-Z in lower
    case; nothing for a line of fewer than ``min_length`` code points."""
    bare = line.strip(WHITE_SPACE)
    if len(bare) < min_length:
        return None
    return xxhash.xxh3_128_digest(bare.encode("utf-8", "surrogatepass").lower())


def _postings(docs: DataFrame, min_length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = {line_key(x, min_length) for x in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(held)
                keys += held
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["line", "doc_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "line binary, doc_id long")


def _count(postings: DataFrame) -> DataFrame:
    return postings.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("newest"))


def _hashes(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), np.uint64)[::2]


def _shard(shards: int):
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def read_lines(docs: DataFrame, min_documents: int = 5, min_length: int = 40) -> LineState:
    """The state of a corpus that holds just these documents."""
    postings = stage(_postings(docs, min_length).distinct(), "postings")
    return _with_filters(postings, stage(_count(postings), "counts"), min_documents)


def _with_filters(postings: DataFrame, counts: DataFrame, min_documents: int) -> LineState:
    """The state with filters made anew from the exact counts."""
    common = counts.where(F.col("documents") >= min_documents)
    shards = -(-common.count() // SHARD_LINES) or 1

    def build(group: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.holding(_hashes(group["line"]))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "slots": [held.to_bytes()]})

    filters = common.select(_shard(shards).alias("shard"), "line").groupBy("shard")
    return LineState(postings, counts, stage(filters.applyInPandas(build, "shard int, slots binary"), "filters"), shards)


def change_lines(
    state: LineState,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
    min_documents: int = 5,
    min_length: int = 40,
) -> LineState:
    """The state after documents came (``added``: ``doc_id``, ``text``) or
    went (``removed``: ``doc_id``).  Taking out what was added restores the
    former decisions.  When a filter has no room for new lines, all are made
    anew from the exact counts, with as many shards as are then needed."""
    postings, touched = state.postings, []
    if removed is not None:
        gone = removed.select("doc_id").distinct()
        touched.append(postings.join(gone, "doc_id", "left_semi").select("line"))
        postings = postings.join(gone, "doc_id", "left_anti").select("line", "doc_id")
    if added is not None:
        new = stage(_postings(added, min_length), "postings")
        touched.append(new.select("line"))
        postings = postings.unionByName(new).distinct()
    if not touched:
        return state
    postings = stage(postings, "postings")
    lines = stage((touched[0] if len(touched) == 1 else touched[0].unionByName(touched[1])).distinct(), "lines")
    now = stage(_count(postings.join(lines, "line", "left_semi")), "counts")
    counts = stage(state.counts.join(lines, "line", "left_anti").unionByName(now), "counts")
    often = F.coalesce(F.col("documents"), F.lit(0)) >= min_documents
    before = lines.join(state.counts, "line", "left").select("line", often.alias("was"))
    edits = before.join(now, "line", "left").select(_shard(state.shards).alias("shard"), "line", "was", often.alias("is"))

    def edit(held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        marks = CuckooFilter.from_bytes(held["slots"].iloc[0]) if len(held) else CuckooFilter.holding(np.array([], np.uint64))
        for value in _hashes(changes["line"][changes["was"]]):
            marks.remove(value)
        for value in _hashes(changes["line"][changes["is"]]):
            if not marks.add(value):
                return pd.DataFrame({"shard": changes["shard"].iloc[:1], "slots": [None]})
        shard = (held if len(held) else changes)["shard"].iloc[:1]
        return pd.DataFrame({"shard": shard, "slots": [marks.to_bytes()]})

    changed = edits.where("was != is").groupBy("shard")
    filters = state.filters.groupBy("shard").cogroup(changed).applyInPandas(edit, "shard int, slots binary")
    filters = stage(filters, "filters")
    if filters.where("slots IS NULL").isEmpty():
        return LineState(postings, counts, filters, state.shards)
    return _with_filters(postings, counts, min_documents)


def _maybe_common(state: LineState) -> DataFrame:
    """The postings that pass the filters.  Filters are sent to the tasks in
    parts of about ``FILTER_BYTES``, each part with a scan of the postings."""
    size = state.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    parts = -(-size // FILTER_BYTES) or 1
    postings = state.postings.select("line", "doc_id", _shard(state.shards).alias("shard"))
    of_part = lambda df, part: df.where(F.col("shard") % parts == part)
    return reduce(DataFrame.union, [_pass(of_part(postings, i), of_part(state.filters, i)) for i in range(parts)])


def _pass(postings: DataFrame, filters: DataFrame) -> DataFrame:
    held = postings.sparkSession.sparkContext.broadcast({r.shard: bytes(r.slots) for r in filters.collect()})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {k: CuckooFilter.from_bytes(v) for k, v in held.value.items()}
        for batch in batches:
            hashes = _hashes(batch.column(0).to_pylist())
            shards = batch.column(2).to_numpy()
            hit = np.zeros(len(hashes), bool)
            for shard, marks in filters.items():
                at = np.flatnonzero(shards == shard)
                hit[at] = marks.contains(hashes[at])
            yield batch.select([0, 1]).filter(pa.array(hit))

    return postings.mapInArrow(probe, "line binary, doc_id long")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    keep: Sequence[str] = ("doc_id",),
    state: LineState | None = None,
) -> DataFrame:
    """Each document without the lines that it shares with many others.

    A line counts without outer white space and with A-Z in lower case.  If
    it has ``min_length`` code points or more and at least ``min_documents``
    documents hold it, it stays only in the one with the largest id.  Other
    lines stay as they are.  Returns the ``keep`` columns, ``kept`` (text),
    ``n_lines`` and ``n_dropped``, one row per input row; null and empty
    texts are one empty line.  Rows that repeat a ``doc_id`` count as one
    document.  With the ``state`` of a corpus that holds the documents, kept
    up by :func:`change_lines`, lines aren't counted again.
    """
    state = state or read_lines(docs, min_documents, min_length)
    common = state.counts.where(F.col("documents") >= min_documents)
    lost = (
        _maybe_common(state)
        .join(common, "line")
        .where("doc_id < newest")
        .groupBy(F.col("doc_id").alias("loser"))
        .agg(F.collect_list("line").alias("lost"))  # one document's lines
    )
    lost = stage(lost, "lost")

    def cut(texts: pa.Array, losses: pa.Array) -> list[pa.Array]:
        kept, total = [], []
        for text, lost in zip(texts, losses):
            lines = (text.as_py() or "").split("\n")
            gone = set(lost.as_py() or ())
            kept.append([x for x in lines if line_key(x, min_length) not in gone] if gone else lines)
            total.append(len(lines))
        dropped = [n - len(x) for n, x in zip(total, kept)]
        return [pa.array(["\n".join(x) for x in kept], pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]

    # Both sides are shuffled whatever their size: the losses grow with the corpus.
    joined = docs.join(lost.hint("merge"), docs["doc_id"] == lost["loser"], "left")
    marked = joined.select(*[docs[f"`{c}`"] for c in dict.fromkeys((*keep, "text"))], lost["lost"].alias("lost lines"))
    return map_texts(marked, keep, "kept string, n_lines long, n_dropped long", cut, ["text", "lost lines"])
