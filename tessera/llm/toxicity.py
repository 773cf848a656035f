"""Toxicity grades by cumulative-link ordinal regression.

The chance that a text is worse than grade ``k`` is ``logistic(w.x - t_k)``:
one weight per term, shared by all grades, and one threshold between each two
grades.  ``x`` says which telling terms a text holds; telling are those
that labelled toxic texts hold far more often than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.llm.texts import map_texts

_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, terms: set[str]) -> np.ndarray:
        """The chance of being worse than each grade but the last."""
        return _logistic(sum(self.weights[t] for t in sorted(terms)) - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(texts: list[list[int]], grades: np.ndarray, terms: int, penalty: float = 0.02, steps: int = 400):
    """Weights and ordered thresholds for texts given as lists of term
    numbers, by gradient steps with a quadratic penalty on the weights."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    col = np.array([i for t in texts for i in t], int)
    top = max(1, int(grades.max(initial=0)))
    share = np.array([np.mean(grades > k) if len(grades) else 0.5 for k in range(top)]).clip(1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(terms), np.maximum.accumulate(np.log((1 - share) / share))
    speed_w, speed_t = np.zeros(terms), np.zeros(top)
    scale = np.sqrt(np.bincount(col, minlength=terms) + 1.0)
    worse = grades[:, None] > np.arange(top)
    for _ in range(steps):
        miss = _logistic(np.bincount(row, weights[col], len(texts))[:, None] - thresholds) - worse
        pull = np.bincount(col, miss.sum(axis=1)[row], terms) + penalty * weights
        speed_w = 0.9 * speed_w - pull / scale / 4
        speed_t = 0.9 * speed_t + miss.sum(axis=0) / max(1, len(texts))
        weights = weights + speed_w / scale * 2
        thresholds = np.maximum.accumulate(thresholds + speed_t)
    return weights, thresholds


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, max_terms: int = 500) -> ToxicityModel:
    """Learn from documents labelled ``toxic`` 0 or 1.

    At most about ``sample`` labelled documents are read, chosen by a hash of
    ``doc_id``, and the ``max_terms`` most telling terms are used.  The labels
    do not say how toxic a text is, so toxic texts are graded by what they
    hold: grade 1, or 2 with three or more different telling terms.  Null
    texts hold no terms, null labels are left out, repeated rows each count,
    and without labels nothing is toxic."""
    known = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("labelled"), "toxic")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))
    terms = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    texts = docs.select("doc_id", "text")
    read = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("labelled", "toxic", terms.alias("terms"))
    read = stage(read, "labelled")
    size = {r[0]: r[1] for r in read.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    counts = read.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    odds = F.log(a / (toxic + 1) * (clean + 1) / b)
    telling = (
        counts.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .where((F.col("a") >= 3) & (odds > 2) & (F.col("a") * odds >= 3 * F.log(F.lit(toxic + 10.0))))
        .orderBy((F.col("a") * odds).desc(), "term")
        .limit(max_terms)
    )
    names = sorted(r["term"] for r in telling.collect())
    held = F.array_intersect("terms", F.array(*map(F.lit, names)).cast("array<string>"))
    rows = sorted(read.select("labelled", "toxic", held).collect())
    number = {t: i for i, t in enumerate(names)}
    texts = [[number[t] for t in r[2] or ()] for r in rows]
    grades = np.array([r[1] * (1 + (len(t) >= 3)) for r, t in zip(rows, texts)], int)
    weights, thresholds = fit_ordinal(texts, grades, len(names))
    return ToxicityModel(dict(zip(names, weights.tolist())), thresholds)


def grade_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The toxicity of every text, read in full.

    Returns the ``keep`` columns, ``severity`` (the expected grade),
    ``grade`` (how many grades it is more likely than not to be above) and
    ``toxic`` (grade 1 or more), one row per input row.  Null and empty texts
    hold no terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        terms = [known.weights.keys() & set(_WORD.findall((x.as_py() or "").lower())) for x in texts]
        above = np.array([known.above(t) for t in terms]).reshape(len(texts), len(known.thresholds))
        grades = (above >= 0.5).sum(axis=1)
        return [pa.array(above.sum(axis=1)), pa.array(grades.astype(np.int32)), pa.array(grades > 0)]

    return map_texts(docs, keep, "severity double, grade int, toxic boolean", grade)
