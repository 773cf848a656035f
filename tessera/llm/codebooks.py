"""Vectors compressed to one codebook entry per part.

A vector is cut into equal parts, and each part is replaced by the number of
the closest entry in the codebook of its place.  The closest entry is found
by an equal-average search: entries are sorted by the sum of their
components, and the search walks outward from the part's own sum.  Two
vectors of ``d`` components whose sums differ by ``g`` are at least
``g * g / d`` apart (squared), so the walk ends once that exceeds the best
distance.  All arithmetic is on whole numbers, so that results do not depend
on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import add_up, matrix, staged_vectors, whole_vectors


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are whole numbers, ``scale`` times the components."""

    entries: np.ndarray
    scale: int


def closest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the closest entry of ``book``, the lowest
    among equals, and its squared distance."""
    width = book.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    far = np.iinfo(np.int64).max
    sums = book.sum(axis=1)[order]
    own = rows.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best, code = np.full(len(rows), far), np.full(len(rows), len(book))
    open_rows = np.arange(len(rows))
    while len(open_rows):
        at, l, r = own[open_rows], left[open_rows], right[open_rows]
        below = np.where(l >= 0, at - sums[l], far)
        above = np.where(r < len(sums), sums[np.minimum(r, len(sums) - 1)] - at, far)
        gap, down = np.minimum(below, above), below <= above
        known = best[open_rows]
        going = gap != far
        going[going] = (known[going] == far) | (gap[going] ** 2 <= np.where(known[going] == far, 0, known[going]) * width)
        open_rows, down = open_rows[going], down[going]
        entry = order[np.where(down, left[open_rows], right[open_rows])]
        left[open_rows] -= down
        right[open_rows] += ~down
        distance = ((rows[open_rows] - book[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < code[open_rows]))
        best[open_rows[better]], code[open_rows[better]] = distance[better], entry[better]
    return code, best


def _codes(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each row, one number per part, and its squared distances."""
    parts = rows.reshape(len(rows), len(entries), -1)
    found = [closest_entries(parts[:, i], book) for i, book in enumerate(entries)]
    return np.stack([c for c, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def scaled(vectors: DataFrame, scale: int, parts: int) -> tuple[DataFrame, int]:
    """Whole vectors that can be cut into ``parts``, and their length.
    Components are held to a size whose squares fit 64 bits: with parts of
    eight and a scale of 4096 they stay exact up to 32,768."""
    rows = whole_vectors(vectors, scale)
    rows, length = staged_vectors(rows, "vectors")
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    most = (1 << 30) // max(1, length // parts)
    return rows.withColumn("whole", F.transform("whole", lambda x: F.greatest(F.least(x, F.lit(most)), F.lit(-most)))), length


def fit_codebooks(rows: DataFrame, scale: int, parts: int = 8, size: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks of vectors made by :func:`scaled`.

    They start as the parts of the ``size`` vectors with the smallest
    ``vec_id`` (fewer if there are fewer vectors).  In each round every part
    goes to its closest entry, which then becomes the mean of its parts,
    rounded down; entries without parts stay."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(size).select("whole").collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    entries = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):

        def measure(block: np.ndarray, entries: np.ndarray = entries) -> np.ndarray:
            codes, _ = _codes(block, entries)
            cut = block.reshape(len(block), len(entries), -1)
            total = np.zeros((*entries.shape[:2], entries.shape[2] + 1), np.int64)
            for part in range(len(entries)):
                np.add.at(total[part, :, 1:], codes[:, part], cut[:, part])
                total[part, :, 0] = np.bincount(codes[:, part], minlength=entries.shape[1])
            return total.ravel()

        total = add_up(rows, measure, "long").reshape(*entries.shape[:2], -1)
        count, sums = total[:, :, :1], total[:, :, 1:]
        entries = np.where(count > 0, sums // np.maximum(count, 1), entries)
    return Codebooks(entries, scale)


def encode_vectors(rows: DataFrame, books: Codebooks, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns of vectors made by :func:`scaled`, ``code`` (one
    byte per part) and ``error``, the squared distance of the whole numbers
    to what the code stands for.  One row per vector, repeated ones too."""
    source = rows.select(*[F.col(f"`{c}`") for c in keep], F.col("whole").alias("whole numbers"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]), "code binary", "error long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = _codes(matrix(batch.columns[-1]), books.entries) if batch.num_rows else (np.zeros((0, 1)), np.zeros((0, 1)))
            made = [pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(distances.sum(axis=1), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*keep, "code", "error"])

    return source.mapInArrow(run, schema)


def decode_vectors(coded: DataFrame, books: Codebooks) -> DataFrame:
    """``coded`` with ``embedding``: the vector that each ``code`` stands for."""
    source = coded.select("*", F.col("code").alias("code bytes"))
    schema = coded.select("*", F.lit(None).cast("array<double>").alias("embedding")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c, np.uint8) for c in batch.columns[-1].to_pylist()]
            found = [(books.entries[np.arange(len(c)), c].ravel() / books.scale) for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))], schema.names)

    return source.mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from ``vectors`` (``vec_id``, ``embedding``,
    ``label``) and encode them: ``vec_id``, ``label``, ``code``, ``error``.

    Vectors that are null or empty or hold null, NaN or infinite components
    are left out; an empty table gives no rows.  Vectors must have one
    length, a multiple of ``parts``.  Rows that repeat a ``vec_id`` each
    count and are each returned."""
    if not 1 <= size <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    rows, _ = scaled(vectors.select("vec_id", "label", "embedding"), scale, parts)
    books = fit_codebooks(rows, scale, parts, size, rounds)
    return encode_vectors(rows, books, ["vec_id", "label"]), books
