"""Nearest neighbours against an exhaustive search."""

from __future__ import annotations

import numpy as np
import pytest

from leadpulse.llm.neighbours import search

SCHEMA = "vec_id long, embedding array<float>"


def exhaustive(ids: np.ndarray, vectors: np.ndarray, k: int, every: int) -> dict[int, list[int]]:
    best = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[i]).sum(1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        best[int(ids[i])] = ids[order].tolist()
    return best


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_and_exact_scores(spark, scaled):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    if scaled:
        vectors *= rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    ids = rng.permutation(3000)[:1500]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], SCHEMA)
    rows = search(table, lambda key: key % 20 == 0, k=10, block_rows=600, query_rows=2).collect()
    wide, place = vectors.astype(float), {int(i): n for n, i in enumerate(ids)}
    got: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(wide[place[r.query_id]] @ wide[place[r.id]], abs=1e-12)
        got.setdefault(r.query_id, []).append((r.rank, -r.score, r.id))
    assert all(found == sorted(found) and [f[0] for f in found] == list(range(1, 11)) for found in got.values())
    want = exhaustive(ids, wide, 10, 20)
    assert set(got) == set(want)
    assert np.mean([np.isin(want[q], [f[2] for f in got[q]]).mean() for q in want]) >= 0.9


def test_few_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [1.0, 1.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (40, [0.0, 0.0]),
            (60, [float("nan"), 1.0]), (80, [None, 1.0]), (7, [float("inf"), 1.0]), (100, [1.0]), (None, [1.0, 2.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r.query_id, r.rank, r.id, r.score) for r in search(table, lambda key: key % 20 == 0).collect()}
    assert got == {(0, 1, 3, 1.0), (0, 2, 20, 1.0), (20, 1, 0, 1.0), (20, 2, 3, 1.0)}
    assert search(table.limit(0), lambda key: key % 20 == 0).count() == 0
