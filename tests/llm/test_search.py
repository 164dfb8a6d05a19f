"""Exact vector search against a brute-force ranking."""

from __future__ import annotations

import math
import random

from deskpulse.llm.search import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, k, every):
    use = [(i, v) for i, v, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    use = [(i, [math.floor(1024 * x) for x in v]) for i, v in use]
    out = []
    for n, (q, a) in enumerate(use):
        if q % every == 0:
            found = [(-sum(x * y for x, y in zip(a, b)), i) for m, (i, b) in enumerate(use) if m != n and len(a) == len(b)]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.25, 0.125, 1.5]) for _ in range(3)], i, "x") for i in range(300)]
    rows += [(7, [0.5] * 3, 0, None)] * 40 + [(100, [0.5] * 3, 0, None)] * 2
    rows += [(None, [0.1] * 3, 0, None), (500, None, 0, None), (600, [0.1, None, 0.1], 0, None), (700, [0.1, float("nan"), 0.1], 0, None), (800, [], 0, None)]
    found = top_k(spark.createDataFrame(rows, SCHEMA).repartition(3), k=5, every=50)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5, 50)


def test_fewer_rows_than_k_and_empty_table(spark):
    rows = [(0, [0.5, 1.0], 0, None), (1, [2.0, -1.0], 0, None), (2, [1.0], 0, None)]
    assert sorted(map(tuple, top_k(spark.createDataFrame(rows, SCHEMA)).collect())) == brute(rows, 10, 100)
    assert top_k(spark.createDataFrame([], SCHEMA)).count() == 0
