"""Clustering around centroids, with distances ruled out by Ptolemy's inequality.

For any four points, the products of opposite sides of the figure they span add up to at least the product
of its diagonals. With two fixed points (pivots) whose distances to a vector are stored, and whose distances
to a centroid are known, this bounds the distance between vector and centroid from below without reading the
vector. Only centroids whose bound does not exceed a distance already found are measured.

Vectors and centroids are whole numbers, so every distance, sum and mean is exact, and results don't depend
on how the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.texts import settled

LARGEST = 1 << 27
SLACK = 1e-14
ROWS_AT_ONCE = 8192




def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each point."""
    return np.stack([((vectors - point) ** 2).sum(axis=1) for point in points], axis=1)


class PivotBounds:
    """Lower bounds of the distances to some centroids, from stored distances to fixed pivots.

    Each centroid is paired with its nearest pivot and, in turn, the ``partners`` pivots farthest from
    that one. All roundings are allowed for: a bound is never above the true distance.
    """

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray, partners: int = 2):
        self.centroids = centroids
        between = np.sqrt(squared_distances(pivots, pivots).astype(float))
        reach = np.sqrt(squared_distances(centroids, pivots).astype(float))
        self.pairs = []
        for number in range(len(centroids)):
            near = int(reach[number].argmin())
            self.pairs.append([(near, far, reach[number, near] / between[near, far], reach[number, far] / between[near, far])
                               for far in np.argsort(-between[near], kind="stable")[:partners].tolist() if between[near, far] > 0])

    def squared(self, stored: np.ndarray) -> np.ndarray:
        """Bounds of squared distances, from squared distances to the pivots."""
        apart = np.sqrt(stored.astype(float))
        bounds = np.zeros((len(stored), len(self.centroids)))
        for number, pairs in enumerate(self.pairs):
            for near, far, to_near, to_far in pairs:
                one, other = apart[:, near] * to_far, apart[:, far] * to_near
                np.maximum(bounds[:, number], np.abs(one - other) - SLACK * (one + other), out=bounds[:, number])
        return bounds ** 2 * (1 - SLACK)

    def nearest(self, vectors: np.ndarray, stored: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid of each vector, its squared distance, and how many distances were measured.

        Of equally near centroids the first is taken.
        """
        bounds, rows = self.squared(stored), np.arange(len(vectors))
        cluster = bounds.argmin(axis=1)
        distance = ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)
        bounds[rows, cluster] = np.inf
        measured = len(rows)
        for number in range(len(self.centroids)):
            open_rows = np.flatnonzero(bounds[:, number] <= distance)
            measured += len(open_rows)
            found = ((vectors[open_rows] - self.centroids[number]) ** 2).sum(axis=1)
            closer = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < cluster[open_rows]))
            cluster[open_rows[closer]], distance[open_rows[closer]] = number, found[closer]
        return cluster, distance, measured


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, assign: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The whole mean of each cluster's vectors, rounded down; a centroid without vectors stays.

    Each task sends one row of sums for each of its clusters.
    """
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            cluster, content = assign(batch), _matrix(batch, "vector")
            for number in np.unique(cluster).tolist():
                own = content[cluster == number]
                sums[number] += np.append(own.sum(axis=0), len(own))
        filled = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(list(sums[filled]), pa.list_(pa.int64()))], ["cluster", "sums"])

    total = [F.sum(F.col("sums")[place].cast("decimal(38,0)")) for place in range(width + 1)]
    moved = centroids.copy()
    for number, *sums, count in vectors.mapInArrow(add, "cluster long, sums array<long>").groupBy("cluster").agg(*total).collect():
        moved[number] = [int(part) // int(count) for part in sums]
    return moved


def cluster(vectors: DataFrame, start: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to their nearest centroids and move those to the mean, ``rounds`` times; then assign once more.

    ``vectors`` holds ``(id, vector)`` with whole components below ``LARGEST`` in size and one dimension;
    ``start`` has a row for each centroid. Returns ``(id, cluster, distance)`` with squared distances, and the
    final centroids. Equally near centroids go to the smaller number, empty ones stay where they are, and
    repeated rows count each time. Without vectors the result is empty.

    The first round measures all distances. Where it puts the centroids, the pivots stay; distances to them
    are stored once beside the vectors, in the shared checkpoint folder, and bound all later ones.
    """
    pivots = _next_centroids(vectors, start, lambda batch: squared_distances(_matrix(batch, "vector"), start).argmin(axis=1)) if rounds else start

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                stored = squared_distances(_matrix(part, "vector"), pivots)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(stored), pa.list_(pa.int64()))], ["id", "vector", "stored"])

    kind = vectors.schema["id"].dataType.simpleString()
    known = settled(vectors.mapInArrow(measure, f"id {kind}, vector array<long>, stored array<long>"))
    centroids = pivots
    for _ in range(rounds - 1):
        bounds = PivotBounds(pivots, centroids)
        centroids = _next_centroids(known, centroids, lambda batch: bounds.nearest(_matrix(batch, "vector"), _matrix(batch, "stored"))[0])
    bounds = PivotBounds(pivots, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance, _ = bounds.nearest(_matrix(batch, "vector"), _matrix(batch, "stored"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number), pa.array(distance)], ["id", "cluster", "distance"])

    return settled(known.mapInArrow(assign, f"id {kind}, cluster long, distance long")), centroids


def first_by_hash(vectors: DataFrame, count: int, prefix: str) -> np.ndarray:
    """The vectors whose id after ``prefix`` has the smallest SHA-256 digests, in that order."""
    turn = F.sha2(F.concat(F.lit(prefix), F.col("id").cast("string")).cast("binary"), 256)
    return np.array([row.vector for row in vectors.orderBy(turn, "vector").limit(count).collect()], np.int64)
