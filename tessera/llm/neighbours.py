"""Approximate nearest neighbours by a forest of hash prefixes.

The vectors are dealt into blocks.  In each block every tree gives a vector a
long string of hash bits, the sides of random planes on which it lies, and
keeps the strings sorted.  Vectors with a long common prefix stand next to
each other there.  A search finds its longest match in every tree and then
climbs in all trees at once, a bit at a time, taking in all vectors below,
until it has seen enough of them.  Candidates are compared on the vectors.
How many are enough depends on how clustered the vectors are, and is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.staging import stage

HASH_BITS = 32
BLOCK_ROWS = 8192
SEARCH_ROWS = 8192
SAMPLE_QUERIES = 200


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * HASH_BITS)).astype(np.float32)
        self.centre = vectors.mean(axis=0)
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        sides = ((vectors - self.centre) @ self.planes > 0).reshape(len(vectors), -1, HASH_BITS)
        return (sides @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, searched: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each searched vector, the rows that share a prefix with it in
        some tree.  The prefix is the longest, the same in all trees, that
        gives ``least`` rows or more over the trees, repeats included."""
        strings = self._strings(searched)
        ranges = np.zeros((2, HASH_BITS + 1, *strings.shape), np.int32)
        for up in range(HASH_BITS + 1):
            low = strings >> up << up
            for tree, own in enumerate(self.sorted):
                ranges[0, up, tree] = np.searchsorted(own, low[tree])
                ranges[1, up, tree] = np.searchsorted(own, low[tree] + (1 << up))
        enough = (ranges[1] - ranges[0]).sum(axis=1) >= least
        climb = np.where(enough.any(axis=0), enough.argmax(axis=0), HASH_BITS)
        for i, up in enumerate(climb):
            seen = np.zeros(len(self.vectors), bool)
            for tree, order in enumerate(self.order):
                seen[order[ranges[0, up, tree, i] : ranges[1, up, tree, i]]] = True
            yield np.flatnonzero(seen)


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Without all but the ``most`` smallest ids of each distinct vector;
    the others can't be among the nearest, since ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    same = pd.Series([v.tobytes() for v in vectors])
    keep = (same.groupby(same).cumcount() < most).to_numpy()
    return ids[keep], vectors[keep]


def _enough(effort: float, rows: int, k: int, trees: int) -> int:
    """How many rows a search takes in, repeats included; more than ``k`` different ones."""
    return max(int(effort * rows), (k + 1) * trees)


def _nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, effort: float) -> pd.DataFrame:
    found: list[tuple[int, int, float]] = []
    if len(rows) and len(queries):
        ids, vectors = _distinct(rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64), k + 1)
        searched = np.stack(queries["vector"]).astype(np.float64)
        forest = PrefixForest(vectors, trees)
        for query, vector, near in zip(queries["vec_id"], searched, forest.candidates(searched, _enough(effort, len(ids), k, trees))):
            near = near[ids[near] != query]
            if len(near) > k:
                rough = vectors[near] @ vector
                least = np.partition(rough, len(near) - k)[len(near) - k]
                near = near[rough >= least - 1e-9 * np.abs(rough).max()]
            scores = (vectors[near] * vector).sum(axis=1)  # unlike a matrix product, the same for equal vectors
            best = np.lexsort((ids[near], -scores))[:k]
            found += [(query, int(ids[near[i]]), float(scores[i])) for i in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _measure(rows: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, recall: float) -> float:
    """The least effort with which searches find that part of the true neighbours."""
    if not len(rows) or not len(queries):
        return 0.0
    ids, vectors = _distinct(rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64), k + 1)
    searched = np.stack(queries["vector"]).astype(np.float64)
    forest = PrefixForest(vectors, trees)
    best = np.zeros((len(searched), len(ids)), bool)
    for query, vector, own in zip(queries["vec_id"], searched, best):
        others = np.flatnonzero(ids != query)
        own[others[np.argsort(-(vectors[others] @ vector), kind="stable")[:k]]] = True
    effort = trees / 1024
    while effort < trees:
        near = forest.candidates(searched, _enough(effort, len(ids), k, trees))
        if sum(own[seen].sum() for own, seen in zip(best, near)) >= recall * best.sum():
            return effort
        effort *= 1.2
    return float(trees)  # all rows


def search_effort(rows: DataFrame, queries: DataFrame, k: int, trees: int, recall: float) -> float:
    """How many rows, per row of a block and over all trees, searches must
    take in to find ``recall`` of the true neighbours.  Some queries are
    compared with all ``rows`` of one block (``vec_id``, ``vector``)."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES)
    one = lambda df: df.select("vec_id", "vector", F.lit(0).alias("block")).groupBy("block")
    measure = lambda a, b: pd.DataFrame({"effort": [_measure(a, b, k, trees, recall)]})
    found = one(rows).cogroup(one(some)).applyInPandas(measure, "effort double").first()
    return found["effort"] if found else 0.0


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 32, recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``.  A row is never its own
    neighbour; equal products go to the smaller ``vec_id``.  Vectors that are
    null, empty, all zero or hold null, NaN or infinite components take no
    part.  Each row of ``vectors`` can be found, also if rows share a
    ``vec_id``; queries must not.  All vectors must have one length.  Searches
    look at as many rows as it takes to find ``recall`` of the true neighbours,
    measured on one block.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``.
    """
    rows, asked = stage(_usable(vectors), "vectors"), stage(_usable(queries), "queries")
    blocks, parties = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // SEARCH_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    effort = search_effort(rows.where(deal(blocks) == 0), asked, k, trees, recall)
    left = rows.select("vec_id", "vector", deal(blocks).alias("block"), every(parties).alias("party")).groupBy("block", "party")
    right = asked.select("vec_id", "vector", deal(parties).alias("party"), every(blocks).alias("block")).groupBy("block", "party")
    found = left.cogroup(right).applyInPandas(
        lambda a, b: _nearest(a, b, k, trees, effort), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where(finite & some).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
