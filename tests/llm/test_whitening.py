"""Whitened vectors against a direct eigen-decomposition, with exact sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from deskpulse.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def table(spark, vectors, parts=4):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in vectors], SCHEMA).repartition(parts)


def test_equals_direct_decomposition(spark):
    draw = np.random.default_rng(4)
    spread = np.array([3.0, 2.0, 1.5, 1.0, 0.3, 0.1])
    points = (draw.normal(size=(300, 6)) * spread @ np.linalg.qr(draw.normal(size=(6, 6)))[0]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, points[7].tolist()) for i in range(150)]
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [math.inf] + [0.0] * 5), (2004, [1.0, 2.0]), (None, points[3].tolist())]
    found = whiten(table(spark, rows + odd)).collect()
    x = np.floor(256 * points.astype(np.float64)).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * (len(rows) + 1)
    ids = {**{i: i for i in range(300)}, **{1000 + i: 7 for i in range(150)}, None: 3}
    signs = {}
    for r in found:
        at = ids[r.vec_id]
        assert r.n == n and r.deviation == int(((n * x[at] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        expected = (x[at] - sums / n) @ vectors[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, 1 if expected * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)


def test_few_directions_equal_vectors_and_empty_tables(spark):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]
    found = whiten(table(spark, line)).collect()
    assert len(found) == 20 and {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)
    assert whiten(table(spark, [(i, [1.0, 2.0]) for i in range(9)])).count() == 0
    assert whiten(table(spark, [(1, [])])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_large_entries_are_exact(spark):
    vectors = [(i, [2.0**30 + 4096 * i * i, float(-i), 2.0**40 * (i % 2)]) for i in range(6)]
    found = whiten(table(spark, vectors)).collect()
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for _, v in vectors]
    sums = [sum(c) for c in zip(*x)]
    exact = {i: sum((6 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert all(r.deviation == (exact[r.vec_id] if exact[r.vec_id] < 2**63 else None) for r in found) and len(found) == 18
    assert max(r.identity_error for r in found) < 1e-9


def test_small_components_beside_large_ones():
    big = 10**9
    mixed = np.array([[big, big + 1, 0], [big + 1, big + 3, 2], [1, -1, 5]], object)
    determinant = big * ((big + 3) * 5 + 2) - (big + 1) * ((big + 1) * 5 - 2)
    columns = orthogonal_columns(pivoted_cholesky(mixed.T @ mixed))
    # The eigenvalues span 18 orders of magnitude, yet their product is right to the last digits.
    assert float(np.prod((columns**2).sum(axis=0))) == pytest.approx(float(determinant**2), rel=1e-14)
