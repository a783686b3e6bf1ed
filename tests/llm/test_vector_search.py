"""Top-k search against all inner products."""

import math
import random

import numpy as np

from tavola.llm.vector_search import Grid, top_k, whole_vectors


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)] + [rows[5], rows[50]]
    odd = [(900, None), (950, [None] + [1.0] * 7), (1000, [float("nan")] * 8), (1050, [float("inf")] * 8), (None, [1.0] * 8), (1100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = whole_vectors(table, "vec_id", "embedding", 256)
    exact = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.collect() if (r.vec_id, r.embedding) and r.vec_id is not None and r.vec_id < 900}
    got = {(r.query_id, r.rank): (r.id, r.score) for r in top_k(vectors, vectors.where("id % 50 = 0"), 5, 64, 3).collect()}
    expected = {}
    for query in (i for i in exact if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[query], vector)), other) for other, vector in exact.items() if other != query)
        expected |= {(query, rank): (other, -score) for rank, (score, other) in enumerate(scores[:5], 1)}
    assert got == expected
    few = vectors.where("id < 3")
    assert top_k(few, few.where("id = 0"), 5).count() == 2
    assert top_k(few.limit(0), few, 5).count() == 0


def test_bounds_hold_for_any_size():
    rng = np.random.default_rng(3)
    for size in (1, 90, 10 ** 6):
        vectors, queries = rng.integers(-size, size + 1, (500, 64)), rng.integers(-size, size + 1, (20, 64)).astype(float)
        grid = Grid(vectors.min(axis=0), vectors.max(axis=0))
        lower, upper = grid.bounds(grid.cells(vectors), queries)
        exact = queries @ vectors.T
        assert (lower <= exact).all() and (exact <= upper).all()
