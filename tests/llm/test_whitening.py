"""Whitened vectors against a dense eigendecomposition of their covariance."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhall.llm import whitening


def frame(spark, vectors):
    rows = [(f"v{i}", v if v is None else [c if c is None else float(c) for c in v], 1, 2) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id string, embedding array<double>, x int, length int")


@pytest.mark.parametrize("partials", [1, 256])
def test_components_of_random_vectors(spark, monkeypatch, partials):
    monkeypatch.setattr(whitening, "PARTIALS_AT_DRIVER", partials)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 8)) * [9, 7, 5, 3, 1, 1, 0, 0.5] + 20
    df = frame(spark, [*vectors.tolist(), *[vectors[0].tolist()] * 50])  # a vector that occurs often counts once
    model = whitening.fit_whitening(df)
    found = {r.vec_id: r for r in whitening.whiten(df, model).collect()}
    x = np.floor(vectors * 256).astype(np.int64)
    centred = x - x.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    values, components = values[::-1][:4], components.T[::-1][:4]
    assert len(found) == 350 and model.n == 300 and model.identity_error < 1e-9
    np.testing.assert_allclose(model.explained, values / (centred ** 2).sum() * len(x), rtol=1e-12)
    wanted = centred @ components.T / np.sqrt(values)
    got = np.array([found[f"v{i}"].whitened for i in range(300)])
    np.testing.assert_allclose(got * np.sign(got[0] * wanted[0]), wanted, atol=1e-9)
    assert all(found[f"v{i}"].deviation == sum(int(300 * a - s) ** 2 for a, s in zip(x[i], x.sum(0))) for i in range(300))


def test_repeated_deviations(spark):
    """A cross has the same deviation in every direction; all directions must be found all the same."""
    cross = [[sign * (i == j) for j in range(5)] for i in range(5) for sign in (1, -1)]
    model = whitening.fit_whitening(frame(spark, cross))
    np.testing.assert_allclose(model.explained, [0.2] * 4)
    np.testing.assert_allclose(model.components @ model.components.T, np.eye(4), atol=1e-12)


def test_odd_vectors(spark):
    df = frame(spark, [[1, 2], [2, 1], [3, 3], [3, 3], [1], None, [float("nan"), 1], [float("inf"), 1], [None, 2], []])
    model = whitening.fit_whitening(df)
    assert model.n == 3 and [r.vec_id for r in whitening.whiten(df, model).orderBy("vec_id").collect()] == ["v0", "v1", "v2", "v3"]
    for same in ([[1, 2]] * 3, []):
        df = frame(spark, same)
        model = whitening.fit_whitening(df)
        assert [r.whitened for r in whitening.whiten(df, model).collect()] == [[]] * len(same) and not len(model.components)
    huge = frame(spark, [[2.0 ** 40, 0], [0, 0]])
    assert {int(r.deviation) for r in whitening.whiten(huge, whitening.fit_whitening(huge)).collect()} == {2 ** 96}
