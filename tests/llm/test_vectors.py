"""Compressed and whitened vectors against plain versions of both."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import codebooks, whitening

ROWS = "vec_id long, embedding array<float>, label int, whole string, code string"


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Vectors with copies, ties, repeated ids and rows that cannot be used."""
    chance = np.random.default_rng(3)
    made = chance.standard_normal((300, 16)).round(2)
    made[50:90] = made[50]
    rows = [(i // 2 if i > 280 else i, v.tolist(), None if i % 7 == 0 else i % 3, "x", None) for i, v in enumerate(made)]
    bad = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return spark.createDataFrame(rows + [(1000 + i, v, 1, "y", "z") for i, v in enumerate(bad)], ROWS)


@pytest.fixture(scope="module", params=["odd", "few", "equal", "none"])
def vectors(request, odd_vectors):
    return odd_vectors.where({"odd": "true", "few": "vec_id < 5", "equal": "vec_id BETWEEN 50 AND 89", "none": "false"}[request.param])


def usable(vectors):
    rows = [r for r in vectors.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return sorted(rows, key=lambda r: (r.vec_id, r.embedding))


def plain_codes(rows, parts=8, size=16, rounds=6):
    """The same compression with an exhaustive search, one part at a time."""
    whole = np.array([[int(np.floor(4096 * x)) for x in r.embedding] for r in rows], object).reshape(len(rows), parts, -1)
    codes, errors, books = [], 0, []
    for part in range(parts):
        mine, book = whole[:, part], [list(x) for x in whole[:size, part]]
        for turn in range(rounds + 1):
            away = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in book] for x in mine]
            code = [d.index(min(d)) for d in away]
            for k in range(len(book)) if turn < rounds else ():
                held = [x for x, c in zip(mine, code) if c == k]
                book[k] = [sum(x[i] for x in held) // len(held) for i in range(mine.shape[1])] if held else book[k]
        codes.append(code)
        errors = errors + np.array([min(d) for d in away])
        books.append(book)
    return list(zip(*codes)), errors, books


def test_codes_equal_those_of_an_exhaustive_search(vectors):
    rows = usable(vectors)
    coded, books = codebooks.compress_vectors(vectors)
    got = sorted((r.vec_id, tuple(r.code), r.error, r.label) for r in coded.select("vec_id", "code", "error", F.coalesce("label", F.lit(-1)).alias("label")).collect())
    if not rows:
        assert got == []
        return
    codes, errors, entries = plain_codes(rows)
    assert got == sorted((r.vec_id, c, e, -1 if r.label is None else r.label) for r, c, e in zip(rows, codes, errors))
    assert books.entries.tolist() == entries


def test_decoded_vectors_are_as_far_off_as_their_error_says(odd_vectors):
    coded, books = codebooks.compress_vectors(odd_vectors)
    known = {(r.vec_id, tuple(np.floor(np.array(r.embedding) * 4096))) for r in usable(odd_vectors)}
    for row in codebooks.decode_vectors(coded, books).collect():
        off = [((np.array(x) - np.array(row.embedding) * 4096) ** 2).sum() for i, x in known if i == row.vec_id]
        assert row.error in off


def test_search_finds_the_closest_entry_and_the_lowest_of_equals():
    chance = np.random.default_rng(5)
    for width in (1, 3, 8):
        rows, book = chance.integers(-9, 9, (500, width)), chance.integers(-9, 9, (40, width))
        away = ((rows[:, None] - book) ** 2).sum(axis=2)
        code, distance = codebooks.closest_entries(rows, book)
        assert (code == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_whitened_vectors_equal_an_eigenvector_projection(vectors):
    rows = usable(vectors)
    found, staged, model = whitening.whiten_embeddings(vectors, components=8)
    got = sorted((r.vec_id, r.deviation, r.whitened) for r in found.collect())
    assert len(got) == len(rows)
    if not rows:
        return
    whole = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(int) + 1_000_000
    sums = whole.sum(axis=0)
    deviation = ((len(rows) * whole - sums) ** 2).sum(axis=1)
    assert sorted(d for _, d, _ in got) == sorted(deviation.tolist())
    centred = whole - sums / len(rows)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    some = values > 1e-9 * max(values[0], 1e-9)
    assert np.allclose(model.variances, values[some], rtol=1e-9)
    signs = np.sign((model.components * vectors[:, some]).sum(axis=0))
    assert np.allclose(model.components * signs, vectors[:, some], atol=1e-9)
    wanted = centred @ vectors[:, some] / np.sqrt(values[some])
    assert np.allclose(np.sort([w for _, _, w in got], axis=0), np.sort(wanted * signs, axis=0), atol=1e-7)
    assert whitening.identity_error(staged, model) < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 5], [9, 9, 4, 1, 0, 0], [100, 10, 1, 0.1, 0.01, 0.001]])
def test_components_with_equal_or_no_deviation_are_found(values):
    turned = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    square = turned @ np.diag(values) @ turned.T
    vectors, found = whitening.bidiagonal_components(lambda y: square @ y, 6, sum(values), 4)
    assert np.allclose(found, values[:4])
    assert np.allclose(vectors.T @ vectors, np.eye(4)) and np.allclose(square @ vectors, vectors * found)


def test_few_passes_suffice_when_deviations_fall_quickly():
    square, passes = np.diag(0.01 ** np.arange(100.0)), []
    whitening.bidiagonal_components(lambda y: passes.append(y) or square @ y, 100, square.trace(), 3)
    assert len(passes) < 15
