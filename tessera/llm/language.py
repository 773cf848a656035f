"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter n-grams (one to three bytes,
hashed).  Each language has several centroids, found by clustering labelled
texts, and a text gets the language of the centroid closest by cosine.  A
text that is farther from every centroid than almost all labelled texts of
its length is rejected: it is probably in a language that was not learned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.llm.texts import map_texts

WIDTH = 4096
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_RARE, _SLACK = 0.01, 0.8


@dataclass(frozen=True)
class LanguageModel:
    """``languages[i]`` belongs to the row ``centroids[i]``; ``floors`` has
    the least similarity accepted by the bit length of the text's size."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three bytes occurs, in lower
    case.  ASCII digits and signs only separate words."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    b = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.int32)
    two = b[:-1] * 263 + b[1:] * 7 + 1
    three = b[:-2] * 1031 + b[1:-1] * 67 + b[2:] * 3 + 2
    return sum(np.bincount(x & (WIDTH - 1), minlength=WIDTH) for x in (b * 17, two, three))


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts, dtype=np.float32) * weights
    return found / np.maximum(np.linalg.norm(found, axis=-1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids by spherical k-means, started from far-apart texts."""
    picked = [0]
    while len(picked) < min(clusters, len(vectors)):
        picked.append(int(np.argmin((vectors @ vectors[picked].T).max(axis=1))))
    centroids = vectors[picked]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-9), centroids)
    return centroids


def fit_languages(labelled: DataFrame, sample: int = 2000, clusters: int = 3) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents.

    About ``sample`` texts are used in all, evenly over the languages and
    chosen by a hash of ``doc_id``; null texts and labels are left out."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    totals = stage(rows.groupBy(F.col("lang").alias("of_lang")).count(), "languages")
    share = F.lit(sample / max(1, totals.count())) / F.col("count")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.minimum(ngram_counts(x.as_py()), 65535).astype(np.uint16).tobytes() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], ["lang", "counts"])

    chosen = rows.join(totals, F.col("lang") == F.col("of_lang")).where(chance < share)
    found = chosen.select("lang", "text").mapInArrow(read, "lang string, counts binary").collect()
    found.sort(key=lambda r: (r[0], bytes(r[1])))
    if not found:
        return LanguageModel([], np.zeros((0, WIDTH), np.float32), np.ones(WIDTH, np.float32), np.zeros(64))
    counts = np.stack([np.frombuffer(r[1], np.uint16) for r in found])
    labels = np.array([r[0] for r in found])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _vectors(counts, weights)
    groups = {lang: _cluster(vectors[labels == lang], clusters) for lang in sorted(set(labels))}
    languages = [lang for lang, c in groups.items() for _ in c]
    centroids = np.concatenate(list(groups.values()))
    return LanguageModel(languages, centroids, weights, _floors(counts, _unseen_similarity(vectors, labels, clusters)))


def _unseen_similarity(vectors: np.ndarray, labels: np.ndarray, clusters: int) -> np.ndarray:
    """How close each labelled text is to centroids made without it, from the
    other half of the texts."""
    half, found = np.arange(len(vectors)) % 2, np.zeros(len(vectors))
    for own in (0, 1):
        others = [vectors[(labels == lang) & (half != own)] for lang in sorted(set(labels))]
        centroids = [_cluster(texts, clusters) for texts in others if len(texts)]
        if centroids:
            found[half == own] = (vectors[half == own] @ np.concatenate(centroids).T).max(axis=1)
    return found


def _floors(counts: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Somewhat less than the similarity that all but a hundredth of the texts
    of about each size reach, so that single odd texts don't count.  Short texts
    say little about their language, so they may be further off.  Sizes with few
    examples take the next smaller one's."""
    sizes, floors = _size(counts), np.zeros(64)
    for k in range(64):
        same = similarity[np.abs(sizes - k) <= 1]
        floors[k] = np.quantile(same, _RARE) * _SLACK * min(1, k / 9) if len(same) >= 20 else floors[k - 1] if k else 0
    return floors


def _size(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=-1), 1)).astype(int)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of every text, read in full.

    Returns the ``keep`` columns, ``lang_pred``, ``score`` (cosine to the
    nearest centroid, 0 to 1) and ``rejected``, one row per input row.  A
    text that is null or has no letter is ``und`` with score 0 and rejected,
    and so is every text if nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        found = [_predict(shared.value, x.as_py()) for x in texts]
        langs, scores, rejected = zip(*found) if found else ((), (), ())
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]

    return map_texts(docs, keep, "lang_pred string, score double, rejected boolean", predict)


def _predict(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    if not model.languages or not text or not _LETTER.search(text):
        return UNKNOWN, 0.0, True
    counts = ngram_counts(text)
    near = model.centroids @ _vectors(counts, model.weights)
    best = int(np.argmax(near))
    return model.languages[best], min(1.0, max(0.0, float(near[best]))), bool(near[best] < model.floors[_size(counts)])
