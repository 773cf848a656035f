"""Embeddings turned to uncorrelated components of equal deviation.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the matrix
``X`` of centred vectors.  Each step takes a direction ``v``, forms ``u = Xv``
over all rows, and the next direction from ``X'u``.  ``u`` has a number per
row and is never kept: it is always ``X`` times a short vector, and its
products with earlier ones follow from short vectors too, so one pass over
the table makes a step.  Both families are kept orthogonal to all earlier
members.  The singular vectors of the small bidiagonal matrix then give the
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import add_up, matrix, staged_vectors, whole_vectors


@dataclass(frozen=True)
class Whitening:
    """``components[:, k]`` is a unit vector, ``variances[k]`` the variance
    along it, largest first.  ``rows`` and ``sums`` give the mean."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centre(self, whole: np.ndarray) -> np.ndarray:
        return (self.rows * whole - self.sums) / self.rows

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return self.centre(whole) @ self.components / np.sqrt(self.variances)


def bidiagonal_components(product, length: int, total: float, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` leading right singular vectors of ``X`` and its squared
    singular values, largest first.

    ``product(y)`` gives ``X'(Xy)``; ``total`` is the sum of all squared
    singular values.  Ends early once the wanted vectors have settled and
    what is left of ``total`` is too little to hide another one."""
    chance = np.random.default_rng(seed)
    right, left, turned = np.zeros((length, 0)), np.zeros((length, 0)), np.zeros((length, 0))
    square = np.zeros((length, length))  # the bidiagonal matrix
    tiny = 1e-14 * total

    def apart(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right @ (right.T @ vector)
        return vector

    beta, direction = 0.0, None
    for step in range(length):
        if direction is None:
            direction = apart(chance.standard_normal(length))
            direction /= np.linalg.norm(direction)
        right = np.column_stack([right, direction])
        made = direction - (beta * left[:, -1] if beta else 0.0)  # u = X made
        back = product(made)
        for _ in range(2):
            shared = left.T @ back
            made, back = made - left @ shared, back - turned @ shared
        norm = float(made @ back)
        alpha = np.sqrt(norm) if norm > tiny else 0.0
        left = np.column_stack([left, made / alpha if alpha else np.zeros(length)])
        turned = np.column_stack([turned, back / alpha if alpha else np.zeros(length)])
        square[step, step] = alpha
        following = apart(turned[:, -1] - alpha * direction)
        beta = float(np.linalg.norm(following))
        if beta * beta <= tiny:
            beta, direction = 0.0, None
        else:
            direction = following / beta
        used = step + 1
        outer, values, inner = np.linalg.svd(square[:used, :used])
        if used < length:
            square[step, step + 1] = beta
        if wanted <= used:
            unsettled = values[:wanted] * beta * np.abs(outer[-1, :wanted])
            if unsettled.max() <= 1e-14 * values[0] ** 2 and total - (values**2).sum() < 0.5 * values[wanted - 1] ** 2:
                break
    return right @ inner.T[:, :wanted], values[:wanted] ** 2


def fit_whitening(rows: DataFrame, length: int, components: int = 32) -> Whitening:
    """Up to ``components`` components of staged whole vectors.  Directions
    in which the vectors do not deviate are left out."""
    found = add_up(rows, lambda whole: np.append(whole.sum(axis=0), len(whole)), "long")
    if found is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    model = Whitening(int(found[-1]), found[:-1], np.zeros((length, 0)), np.zeros(0), 0.0)
    total = float(add_up(rows, lambda whole: np.array([(model.centre(whole) ** 2).sum()]))[0])
    if not total:
        return model

    def product(direction: np.ndarray) -> np.ndarray:
        def measure(whole: np.ndarray) -> np.ndarray:
            centred = model.centre(whole)
            return centred.T @ (centred @ direction)

        return add_up(rows, measure)

    vectors, squares = bidiagonal_components(product, length, total, min(components, length))
    some = squares > 1e-12 * total
    return Whitening(model.rows, model.sums, vectors[:, some], squares[some] / model.rows, total / model.rows)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors
    and the identity."""
    if not len(model.variances):
        return 0.0

    def measure(whole: np.ndarray) -> np.ndarray:
        made = model.apply(whole)
        return (made.T @ made).ravel()

    covariance = add_up(rows, measure).reshape(len(model.variances), -1) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one number per component) and ``deviation``,
    the exact sum of squares of ``n * x - S`` for ``n`` rows with sums ``S``;
    null where that exceeds 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            gaps = model.rows * whole - model.sums
            fits = (gaps.astype(float) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array((gaps * gaps).sum(axis=1), pa.int64(), mask=~fits)
            whitened = pa.array(list(model.apply(whole)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), whitened, deviation], ["vec_id", "whitened", "deviation"])

    return rows.select(F.col("vec_id").cast("long"), "whole").mapInArrow(run, "vec_id long, whitened array<double>, deviation long")


def whiten_embeddings(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> tuple[DataFrame, DataFrame, Whitening]:
    """Fit on ``vectors`` (``vec_id``, ``embedding``) and whiten them.

    Components are taken as ``floor(scale * c) + offset``.  Vectors that are
    null or empty or hold null, NaN or infinite components are left out; all
    others must have one length.  Repeated rows each count and are each
    returned.  Returns the whitened vectors (see :func:`whiten`), the staged
    whole vectors and the model; an empty table gives no rows."""
    whole = whole_vectors(vectors.select("vec_id", "embedding"), scale, offset).select("vec_id", "whole")
    rows, length = staged_vectors(whole, "whole-vectors")
    model = fit_whitening(rows, length, components)
    return whiten(rows, model), rows, model
