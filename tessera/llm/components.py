"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has two columns of node ids; direction, repeats and loops do
    not matter.  Returns ``node``, ``root`` for every node with a link to
    another one; no links give an empty result.

    Every round hangs each node's neighbours below the smallest of them,
    first the larger neighbours, then the smaller ones.  Paths shrink
    geometrically, so long chains need few rounds.  Only minima are kept per
    node, never its neighbour list.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stage(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    state = _fingerprint(edges)
    while state[0]:
        edges = stage(_hang_smaller(_hang_larger(edges)), "links")
        state, before = _fingerprint(edges), state
        if state == before:
            break
    return edges


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
    return row[0], row[1]


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("root").alias("other")).unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (
        both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "root").distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = edges.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), "lowest")
    return moved.unionByName(lowest).distinct().select("node", F.col("lowest").alias("root"))
