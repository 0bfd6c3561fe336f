"""Whitened vectors against an eigendecomposition of the whole table."""

from __future__ import annotations

import numpy as np

from cepdim.llm import whitening

SCHEMA = "id long, v array<double>, white string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "kept") for i, v in enumerate(vectors)], SCHEMA)


def test_components_far_from_the_origin(spark):
    rng = np.random.default_rng(3)
    # Spreads from 1e-4 to 1e3 around a point far away: a plain covariance loses the small ones.
    rows = rng.standard_normal((400, 6)) * np.logspace(3, -4, 6) @ np.linalg.qr(rng.standard_normal((6, 6)))[0]
    rows += 1e3
    df = table(spark, rows.tolist()).repartition(7)
    fit = whitening.fit_whitening(df, "v")
    assert fit.n == 400 and fit.identity_error < 1e-6
    centred = rows - rows.mean(axis=0)
    _, singular, axes = np.linalg.svd(centred, full_matrices=False)
    assert np.allclose(fit.explained, singular**2 / (singular**2).sum(), rtol=1e-6)
    expected = centred @ axes.T / singular * np.sqrt(400)
    got = {r.id: r.out for r in fit.transform(df, "v", "out").collect()}
    got = np.array([got[i] for i in range(400)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-5)
    assert np.allclose(got.T @ got / 400, np.eye(6), atol=1e-6)


def test_broken_vectors_and_flat_dimensions(spark):
    good = [[1.0, 5.0, 2.0], [2.0, 5.0, 1.0], [4.0, 5.0, 0.0], [4.0, 5.0, 0.0]]
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf")] * 3, [1.0]]
    df = whitening.usable_vectors(table(spark, good + odd), "v")
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3]
    fit = whitening.fit_whitening(df, "v")
    assert fit.sums == [11.0, 20.0, 3.0]
    out = [r.out for r in fit.transform(df, "v", "out").collect()]
    assert np.allclose(np.mean([np.square(o[:2]) for o in out], axis=0), 1)
    assert [o[2] for o in out] == [None] * 4  # the second dimension never changes


def test_equal_vectors_and_none(spark):
    same = table(spark, [[1.0, 2.0]] * 3)
    fit = whitening.fit_whitening(same, "v", 1)
    assert fit.transform(same, "v", "out").first().out == [None]
    empty = whitening.usable_vectors(table(spark, []), "v")
    assert whitening.fit_whitening(empty, "v") is None
