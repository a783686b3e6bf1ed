"""Clustering against plain rounds that measure every distance."""

import numpy as np
import pytest

from tavola.llm import pivot_clustering as clustering


def plain_rounds(vectors, centroids, rounds):
    centroids = [list(map(int, centroid)) for centroid in centroids]
    nearest = lambda vector: min((sum((a - b) ** 2 for a, b in zip(vector, centroid)), number) for number, centroid in enumerate(centroids))
    for _ in range(rounds):
        owner = [nearest(vector)[1] for vector in vectors]
        for number in range(len(centroids)):
            own = [vector for vector, cluster in zip(vectors, owner) if cluster == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    return [(number, distance) for distance, number in map(nearest, vectors)], centroids


def run(spark, vectors, start, rounds):
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(4)
    found, centroids = clustering.cluster(table, np.array(start, np.int64), rounds)
    return [tuple(row)[1:] for row in sorted(found.collect())], centroids.tolist()


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_equals_plain_rounds(spark, rounds):
    rng = np.random.default_rng(2)
    # few different values make many ties; repeated rows, and a start centroid that stays empty
    vectors = rng.integers(-2, 3, (300, 4)).tolist() + [[1, 1, 1, 1]] * 50 + [[-1000, 5, 7, 900]] * 3
    start = [*vectors[:5], vectors[0], [10 ** 6] * 4]
    assert run(spark, vectors, start, rounds) == plain_rounds(vectors, start, rounds)


def test_one_vector_and_no_vector(spark):
    assert run(spark, [[5, -3]], [[0, 0]], 3) == ([(0, 0)], [[5, -3]])
    assert run(spark, [], [[0, 0]], 2) == ([], [[0, 0]])


@pytest.mark.parametrize("size", [3, 1000, clustering.LARGEST - 1])
def test_bounds_never_exceed_the_distance(size):
    rng = np.random.default_rng(size)
    vectors, pivots, centroids = (rng.integers(-size, size, (rows, 8)) for rows in (2000, 6, 6))
    # vectors on lines through pivots and centroids, where the bound can be exact
    vectors = np.concatenate([vectors, pivots, centroids, (pivots + centroids) // 2])
    bounds = clustering.PivotBounds(pivots, centroids, partners=5).squared(clustering.squared_distances(vectors, pivots))
    exact = clustering.squared_distances(vectors, centroids)
    assert all(bound <= int(distance) for bound, distance in zip(bounds.ravel().tolist(), exact.ravel()))


def test_bounds_save_distances_on_separate_groups():
    rng = np.random.default_rng(4)
    centres = rng.integers(-5000, 5000, (8, 64))
    vectors = np.repeat(centres, 200, axis=0) + rng.integers(-200, 200, (1600, 64))
    stored = clustering.squared_distances(vectors, centres)
    moved = centres + rng.integers(-100, 100, centres.shape)
    cluster, _, measured = clustering.PivotBounds(centres, moved).nearest(vectors, stored)
    assert (cluster == np.repeat(np.arange(8), 200)).all() and measured < 1.1 * len(vectors)
