"""Eigenvectors against numpy's, and whitened embeddings against a plain version in memory."""

import math

import numpy as np
import pytest

from stationstream.llm import spectral, whitening

SCHEMA = "vec_id long, embedding array<double>, n int, id string, whitened int, deviation string"


def symmetric(values, seed):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    [3.0], [1, -1], [5, 5, 5, 1, 1, 0, 0], [0] * 4, [1] * 6, [1e9, 1, 1e-9], list(np.geomspace(1, 1e-12, 30)), [1, 1 + 1e-13, 1 + 2e-13, 2], list(range(80))])
def test_eigenvectors(values):
    for seed in range(5):
        a = symmetric(values, seed)
        a = (a + a.T) / 2
        size = max(np.abs(values).max(), 1e-300)
        for most in (None, 3):
            found, vectors = spectral.components(a, most)
            assert len(found) == min(most or len(values), len(values))
            assert found == pytest.approx(sorted(values, reverse=True)[:len(found)], abs=1e-12 * size)
            assert np.abs(a @ vectors - vectors * found).max() < 1e-12 * size
            assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 2, "y") for i, v in rows], SCHEMA).repartition(3)


def test_whitened_vectors_match_a_plain_version(spark):
    rng = np.random.default_rng(11)
    vectors = (rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.25]).tolist()
    rows = list(enumerate([*vectors, *vectors[:7], vectors[0]] + [vectors[1]] * 30))
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [math.nan] * 5), (904, [math.inf, 0.0, 0.0, 0.0, 0.0]), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in whitening.whiten(frame(spark, rows + odd), most=3).collect()}
    assert sorted(got) == [i for i, _ in rows]
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x - fit.mean(0)) @ axes / np.sqrt(variances))[:, ::-1][:, :3]
    for i, _ in rows:
        assert got[i].n == len(fit) and got[i].identity_error < 1e-9
        assert got[i].deviation == ((len(fit) * x[i] - fit.sum(0)) ** 2).sum()
        assert np.abs(got[i].whitened) == pytest.approx(np.abs(want[i]), abs=1e-6)
        assert got[i].explained == pytest.approx(variances[::-1][:3] / variances.sum())
    # One component's sign is the same for all rows.
    signs = np.sign(np.array([got[i].whitened for i, _ in rows]) * want)
    assert (signs == signs[0]).all()


def test_vectors_without_spread(spark):
    same = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])])).collect()
    assert [(r.whitened, r.explained, r.deviation, r.n) for r in same] == [([None, None], [None, None], 0, 1)] * 3
    flat = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).collect()
    assert sorted((abs(r.whitened[0]), r.whitened[1], r.explained[0]) for r in flat) == [(pytest.approx(1), None, pytest.approx(1))] * 2
    assert whitening.whiten(frame(spark, [])).count() == 0
