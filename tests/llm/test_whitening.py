"""Whitened vectors against exact arithmetic and a dense eigendecomposition."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faxsift.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int"


def made_up(count: int, size: int, twin: bool = False) -> list:
    rng = random.Random(3)
    rows = []
    for i in range(count):
        v = [float(np.float32(rng.gauss(0, 1 / (1 + j)))) for j in range(size)]
        if twin:
            v[2], v[3] = v[1], 0.5  # a repeated and a constant dimension
        rows.append((i, v, 0))
    return rows


@pytest.mark.parametrize("twin", [False, True])
def test_whitened_components(spark, twin):
    rows = made_up(300, 10, twin)
    rows += [rows[0], rows[0]]
    odd = [(900, None, 0), (901, [math.nan] + [0.0] * 9, 0), (902, [None] + [0.0] * 9, 0), (903, [math.inf] * 10, 0),
           (904, [], 0), (905, [1.0, 2.0], 0), (None, rows[1][1], 0)]
    got = whitening.whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()

    used = rows + odd[-1:]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in used])
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n * 8
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for (i, _, _), row in zip(used, x)}
    assert all(r.deviation == exact[r.vec_id] for r in got)
    for k in range(1, 9):
        mine = {r.vec_id: r.whitened for r in got if r.component == k}
        expected = centred @ vectors[:, -k] / math.sqrt(values[-k])
        flip = np.sign(expected[5] * mine[5])
        assert np.allclose([flip * mine[i] for i, _, _ in used], expected, atol=1e-8)
        assert [r.explained for r in got if r.component == k] == [pytest.approx(values[-k] / values.sum())] * n


def test_columns_that_almost_depend_on_each_other():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(5000, 6))
    a[:, 5] = a[:, 4] * (1 + 1e-9) + 1e-8 * a[:, 5]
    q, r = a, np.eye(6)
    for number in range(whitening.PASSES):
        factor = whitening._shifted_cholesky(q.T @ q, len(a), shifted=number == 0)
        q, r = whitening.solve_upper(q, factor), factor @ r
    assert np.abs(q.T @ q - np.eye(6)).max() < 1e-12
    assert np.allclose(q @ r, a, atol=1e-12)


def test_deviation_beyond_64_bits():
    n = 10 ** 10
    x = np.array([[100_900, 99_000]])
    model = whitening.Whitening(n, np.array([100_000 * n + 7, 100_000 * n - 3]), np.eye(2), np.ones(2), 2.0)
    assert whitening._squared_deviation(x, model) == [(900 * n - 7) ** 2 + (-1000 * n + 3) ** 2]


def test_nothing_to_whiten(spark):
    same = [(i, [1.0, 2.0], 0) for i in range(4)]
    for rows in ([], same, [(1, None, 0)]):
        assert whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0
