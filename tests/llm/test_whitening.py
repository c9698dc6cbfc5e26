"""Whitened components against NumPy. All vectors are made up for the tests."""

import numpy as np
import pytest

from tagflow.llm import whitening


def test_whiten(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 5
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), "x", 1) for i in range(300)]
    odd = [(2000, None, "x", 1), (2001, [], "x", 1), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x", 1), (2003, [float("nan")] * 6, "x", 1),
           (2004, [float("inf")] * 6, "x", 1), (2005, [1.0], "x", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, key string, n int")
    got = whitening.whiten(table, components=4).collect()
    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v, *_ in rows}
    fitted = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        e = values[-r.component]
        want = (x[r.vec_id] - sums / n) @ axes[:, -r.component] / np.sqrt(e)
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened * sign == pytest.approx(want, abs=1e-6)
        assert int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).collect()
    assert [(r.component, r.explained) for r in flat] == [(1, 1.0), (1, 1.0)]


def test_pair_squares():
    assert whitening._pair_squares(np.array([[3, -4], [0, 1]])).tolist() == [36, 2, 68]
