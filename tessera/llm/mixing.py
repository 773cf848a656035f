"""A training mix in which every source has its share of the words.

A source that should give more words than it has repeats each document a
certain number of times.  What is missing then comes from Pareto order
sampling: every document draws a number and is ranked by its odds divided by
the odds of being included, and the best-ranked documents are taken until
the words suffice.  Long documents have better odds, since they hold more
connected text.  The draw is a hash of the document's id, so reruns agree.

How often a document is taken follows from the document itself and one row
per source, so texts are never moved to find out.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
_FINE = 4096
_DRAWS = 1 << 52


def share_out(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Targets of sources (``source``, ``n`` words) that add up to all sizes, in
    proportion to the weights, but none above ``most`` times its size; what
    is cut off goes to the others.  Sources take the ``weights`` in turn, in
    the order of their names, null last.

    Returns ``name``, ``place``, ``source_size`` and ``target``.  Sources are
    sorted over many partitions, and places follow from the number of rows in
    each.  The words per unit of weight only grow while full sources are set
    aside, so this one number is all that passes from one sum over the table
    to the next."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("id", F.monotonically_increasing_id())
    ordered = stage(ordered, "sources")
    part, row = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    parts = sorted(ordered.groupBy(part.alias("part")).count().collect())  # one row per partition
    starts = list(zip((p for p, _ in parts), accumulate((n for _, n in parts), initial=0)))
    starts = sources.sparkSession.createDataFrame(starts, "part long, start long")
    placed = ordered.withColumn("part", part).join(F.broadcast(starts), "part")
    placed = placed.select(F.col("source").alias("name"), (F.col("start") + row).alias("place"), F.col("n").alias("source_size"))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    placed = stage(placed.withColumn("weight", F.get(turns, (F.col("place") % len(weights)).cast("int"))), "places")

    unit, full = 0.0, -1
    while True:
        is_full = F.lit(unit) * F.col("weight") > most * F.col("source_size")
        sums = placed.where("source_size > 0").agg(
            F.count_if(is_full),
            F.sum("source_size"),
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        )
        now_full, total, in_full, free = sums.first()
        if now_full == full or not free:
            break
        unit, full = (total - most * in_full) / free, now_full
    target = F.when(is_full, most * F.col("source_size")).otherwise(unit * F.col("weight")).cast("double")
    return placed.select("name", "place", "source_size", F.when(F.col("source_size") > 0, target).otherwise(0.0).alias("target"))


def _rank(doc_id: Column, length: Column, inclusion: Column) -> Column:
    """The rank variable of Pareto sampling: the odds of a number drawn for
    the document divided by its odds of being included.  These grow with the
    square root of its length; what they have in common within a source
    doesn't change the order, so only their proportions matter."""
    draw = (F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(_DRAWS)) + 0.5) / _DRAWS
    odds = inclusion / (1 - inclusion) * F.sqrt(length.cast("double"))
    return (draw / (1 - draw)) / F.nullif(odds, F.lit(0.0))


def _copies(doc_id: Column, length: Column, some: Column) -> Column:
    """How often a document is taken, given the row of its source; ``some``
    says whether it has words."""
    before = F.struct(_rank(doc_id, length, F.col("part")).alias("rank"), doc_id.alias("doc_id")) < F.col("cut")
    extra = some & (F.col("part") > 0) & (before | (doc_id == F.col("closing")))
    return (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int")


def source_shares(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source of ``sized`` (``doc_id``, ``source``, ``size``,
    ``length``): its ``target``, the ``whole`` copies of each document and
    where to cut the ranking of the rest (see :func:`_cuts`)."""
    table = share_out(sized.groupBy("source").agg(F.sum("size").alias("n")), weights, most)
    per_word = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(per_word + 1e-12)
    table = table.select("*", whole.alias("whole"), F.greatest(per_word - whole, F.lit(0.0)).alias("part"))
    table = stage(table, "targets")
    found = sized.join(table.where("part > 0"), F.col("source").eqNullSafe(F.col("name"))).where("size > 0")
    return stage(table.join(_cuts(found), "place", "left"), "shares")


def _cuts(found: DataFrame) -> DataFrame:
    """Where to cut the ranking of each source so that the words before the
    cut come just short of what is missing, and the document that then comes
    closest to closing the gap, if any does.

    The cut is found by sums over ever finer slices of the ranking, and only
    the last slice, a few documents, is put in order."""
    ranked = found.withColumn("rank", _rank(F.col("doc_id"), F.col("length"), F.col("part")))
    ranked = ranked.withColumn("slice", F.col("rank") / (1 + F.col("rank")))
    ranked = stage(ranked.select("place", "doc_id", "size", "rank", "slice", (F.col("part") * F.col("source_size")).alias("missing")), "ranked")
    inside, width = ranked.select("*", F.lit(0.0).alias("low"), F.lit(0).cast("long").alias("before")), 1.0
    for _ in range(2):
        width /= _FINE
        cell = F.least(F.floor((F.col("slice") - F.col("low")) / width), F.lit(_FINE - 1))
        inside = inside.withColumn("cell", cell)
        sums = inside.groupBy("place", "low", "before", "missing", "cell").agg(F.sum("size").alias("n"))
        order = Window.partitionBy("place").orderBy("cell")
        upto = F.sum("n").over(order)
        crossing = (
            sums.withColumn("upto", F.col("before") + upto)
            .where("upto > missing")
            .groupBy("place")
            .agg(F.min(F.struct("cell", (F.col("upto") - F.col("n")).alias("before"), (F.col("low") + F.col("cell") * width).alias("low"))).alias("at"))
            .select("place", F.col("at.cell").alias("cell"), F.col("at.before").alias("before"), F.col("at.low").alias("low"))
        )
        inside = stage(inside.drop("low", "before").join(crossing, ["place", "cell"]).drop("cell"), "slice")
    order = Window.partitionBy("place").orderBy("rank", "doc_id")
    cut = (
        inside.withColumn("upto", F.col("before") + F.sum("size").over(order))
        .where("upto > missing")
        .groupBy("place")
        .agg(F.min(F.struct(F.struct("rank", "doc_id").alias("cut"), (F.col("missing") - (F.col("upto") - F.col("size"))).alias("gap"))).alias("at"))
        .select("place", "at.cut", "at.gap")
    )
    cut = stage(cut, "cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (
        ranked.join(cut, "place")
        .where((F.struct("rank", "doc_id") >= F.col("cut")) & (off < F.col("gap")))
        .groupBy("place")
        .agg(F.min(F.struct(off, F.col("rank"), F.col("doc_id"))).getField("doc_id").alias("closing"))
    )
    return cut.join(closing, "place", "left").select("place", "cut", "closing")


def _sizes(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stage(docs.select("doc_id", "source", words.alias("size"), F.octet_length("text").alias("length")), "sizes")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    Targets of sources follow :func:`share_out`.  Returns ``doc_id``, ``size``
    (words), ``source_size``, ``target`` and ``copies``, one row per input
    row.  Null and empty texts have no words.  Rows that repeat a ``doc_id``
    each count as a document; equal ones are taken equally often."""
    sized = _sizes(docs)
    found = sized.join(source_shares(sized, weights, most), F.col("source").eqNullSafe(F.col("name")))
    copies = _copies(F.col("doc_id"), F.col("length"), F.col("size") > 0)
    return found.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as
    :func:`plan_mix` says.  Texts are joined to one row per source, which
    Spark broadcasts as long as that table is small."""
    shares = source_shares(_sizes(docs), weights, most)
    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    found = docs.select(held).join(shares, F.col("document.source").eqNullSafe(F.col("name")))
    text = F.col("document.text")
    some = F.coalesce(text.rlike(WORD), F.lit(False))
    copies = _copies(F.col("document.doc_id"), F.octet_length(text), some)
    return found.select("document", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("document.*")
