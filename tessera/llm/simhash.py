"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in few bits must nearly agree on some
part of their bits.  The bits are therefore split into parts, correlated bits
together, and each part gets its own number of bits that may differ there.
These allowances add up to ``max_bits - parts + 1``, which is the least that
misses no pair; a part that would yield too many candidates gets none or is
left out, and others make up for it.  Dynamic programming picks them by
the number of candidates counted in the data.

Fingerprints that meet in a part are checked on all bits.  Where very many
meet, as with thousands of copies that differ a little, they are not paired:
two fingerprints are at most two bits apart exactly if some value is at most
one bit away from both, and at most 65 fingerprints surround a value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.staging import stage
from tessera.llm.texts import map_texts

BITS = 64
CROWD = 16  # so many fingerprints in one place are paired; more are linked by the values around them
SEED = 42
_CHUNK = 50_000


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of a text's ``words``-word shingles, with A-Z in lower
    case: a bit is set if more than half of their XXH64 hashes have it set.
    Fewer words make one shingle; no words give zero."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    ends = ends[words - 1 :] or ends[-1:]
    tally = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _CHUNK):
        part = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        tally += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * tally > len(ends)).tolist())


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""

    def mark(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([simhash(x.as_py(), words) for x in texts], np.uint64).view(np.int64))]

    return map_texts(docs, ["doc_id"], "fp long", mark)


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """How strongly each two bits go together over all fingerprints."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        a, b = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (a, b, both)], ["a", "b", "n"])

    found = prints.select("fp").mapInArrow(tally, "a long, b long, n double").groupBy("a", "b").agg(F.sum("n"))
    both = np.zeros((BITS, BITS))
    for a, b, n in found.collect():  # 64 x 64 rows
        both[a, b] = n
    total = max(1, prints.count())
    share = np.diag(both) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return np.abs(both / total - np.outer(share, share)) / np.outer(spread, spread)


def split_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of even width, correlated bits together."""
    left, found = list(range(BITS)), []
    for k in range(parts):
        width = len(left) // (parts - k)
        part = [left.pop(0)]
        while len(part) < width:
            part.append(left.pop(int(np.argmax(correlation[np.ix_(left, part)].sum(axis=1)))))
        found.append(sorted(part))
    return found


def allot(costs: Sequence[Sequence[float]], max_bits: int) -> tuple[float, list[int]]:
    """The cheapest allowances: ``costs[i][e + 1]`` is the cost of letting
    part ``i`` differ in ``e`` bits, from -1 (the part is left out)."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for e, more in enumerate(part, -1):
                if spent + e not in after or cost + more < after[spent + e][0]:
                    after[spent + e] = (cost + more, [*chosen, e])
        best = after
    return best[max_bits - len(costs) + 1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << b for b in bits)


def choose_masks(prints: DataFrame, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints at most ``max_bits`` apart
    agree under one of them, with as few other agreements as possible."""
    correlation = bit_correlation(prints)
    plans = [split_bits(correlation, parts) for parts in range(1, max_bits + 2)]
    parts = [part for plan in plans for part in plan]
    masks = F.array(*[F.lit(_signed(_mask(p))) for p in parts])
    met = prints.select(F.posexplode(masks).alias("part", "mask"), "fp").groupBy("part", F.col("fp").bitwiseAND(F.col("mask")))
    crowd = F.col("count").cast("double")
    pairs = met.count().groupBy("part").agg(F.sum(F.least(crowd * (crowd - 1) / 2, crowd * (BITS + 1))), F.sum("count"))
    meetings = {r[0]: r[1] for r in pairs.collect()}
    total, cheapest, at = max(1, prints.count()), None, 0
    for plan in plans:
        costs = []
        for i, part in enumerate(plan, at):
            cost, masks_used, pairs_met = [0.0], 1, meetings.get(i, 0.0)
            for e in range(max_bits + 1):
                cost.append(total * masks_used + pairs_met * masks_used)
                masks_used = masks_used * (len(part) - e) // (e + 1)
            costs.append(cost)
        at += len(plan)
        cost, allowed = allot(costs, max_bits)
        if cheapest is None or cost < cheapest[0]:
            cheapest = (cost, [(p, e) for p, e in zip(plan, allowed) if e >= 0])
    return [_mask(set(part) - set(free)) for part, e in cheapest[1] for free in combinations(part, e)]


def _apart(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` ids of distinct fingerprints
    ``fp`` that connect all those at most ``max_bits`` bits apart."""
    masks = F.array(*[F.lit(_signed(m)) for m in choose_masks(prints, max_bits)])
    seen = prints.select("node", "fp", F.posexplode(masks).alias("mask", "bits")).select(
        "node", "fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("place")
    )
    places = stage(seen.groupBy("mask", "place").agg(F.count("*").alias("crowd")).where("crowd > 1"), "places")
    met = stage(seen.join(places, ["mask", "place"]), "met")
    few = met.where(F.col("crowd") <= CROWD)
    other = few.select("mask", "place", F.col("node").alias("b"), F.col("fp").alias("fp_b"))
    pairs = few.withColumnRenamed("node", "a").join(other, ["mask", "place"])
    near = pairs.where((F.col("a") < F.col("b")) & (_apart("fp", "fp_b") <= max_bits)).select("a", "b")
    return near.unionByName(_link_crowd(met.where(F.col("crowd") > CROWD).select("node", "fp").distinct(), max_bits))


def _link_crowd(prints: DataFrame, max_bits: int) -> DataFrame:
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(BITS)])
    around = prints.select("node", F.explode(flips).alias("flip"), "fp").select(
        "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"), (F.col("flip") == 0).alias("itself")
    )
    rings = around.groupBy("centre").agg(
        F.array_sort(F.collect_list("node")).alias("nodes"), F.max(F.when(F.col("itself"), F.col("node"))).alias("middle")
    )  # at most 65 nodes each
    first = F.element_at("nodes", 1) if max_bits == 2 else F.col("middle")
    return rings.where((F.size("nodes") > 1) & first.isNotNull()).select(first.alias("a"), F.explode("nodes").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group of near copies.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer (1 or 2); a group is all that links reach.  Returns ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the group, one row per input row.  Null and empty texts
    have fingerprint zero and form a group like others.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    marked = stage(fingerprints(docs, words), "fingerprints")
    prints = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "prints")
    roots = connected_components(link_fingerprints(prints, max_bits))
    groups = prints.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
