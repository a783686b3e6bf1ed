"""Exact top-k search by inner product with vector-approximation files.

Beside each vector lies the grid cell that each of its components falls into, a byte each. A query first scans
the cells: one product in single precision bounds its scores from both sides, at half the cost of exact
scores. It then reads exact vectors in the order of their upper bounds, until no unread vector can reach the
k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.texts import settled

CELLS = 256
READ_AT_ONCE = 32
ASKED_AT_ONCE = 256


class Grid:
    """Cells of equal width between the least and the greatest value of each component."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.width = low.astype(np.float64), np.maximum(high - low, 1) / CELLS

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component. Its middle is at most half a width away, but for roundings."""
        return np.clip((vectors - self.low) / self.width, 0, CELLS - 1).astype(np.uint8)

    def bounds(self, cells: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner products of queries with vectors, from the cells alone."""
        stretched = queries * self.width
        reach = np.abs(stretched).sum(axis=1)
        # half a cell each way, and what single precision can lose in as many additions
        slack = reach * (0.5 + 1e-6 + CELLS * 2.0 ** -23 * (queries.shape[1] + 2)) + np.abs(queries * self.low).sum(axis=1) * 1e-12
        middle = (stretched.astype(np.float32) @ cells.T.astype(np.float32)).astype(np.float64)
        middle += (queries @ (self.low + self.width / 2))[:, None]
        return middle - slack[:, None], middle + slack[:, None]


class Best:
    """The k best vectors of each query so far; equal scores go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.ids, self.scores = [np.empty(0, np.int64)] * queries, [np.empty(0)] * queries

    def offer(self, number: int, query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> None:
        """Read those of the vectors that may be among the best, the most promising first."""
        found, scores = self.ids[number], self.scores[number]
        able = int((upper > -np.inf).sum())
        sure = scores[-1] if len(scores) == self.k else -np.inf
        if able >= self.k:
            sure = max(sure, np.partition(lower, len(lower) - self.k)[len(lower) - self.k])
        order = np.flatnonzero((upper >= sure) & (upper > -np.inf))
        order = order[np.argsort(-upper[order], kind="stable")]
        for start in range(0, len(order), READ_AT_ONCE):
            if len(found) == self.k and upper[order[start]] < scores[-1]:
                break
            read = order[start:start + READ_AT_ONCE]
            found, scores = np.append(found, ids[read]), np.append(scores, vectors[read].astype(np.float64) @ query)
            kept = np.lexsort((found, -scores))[:self.k]
            found, scores = found[kept], scores[kept]
        self.ids[number], self.scores[number] = found, scores


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = rows.column("vector")
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()
    return flat.reshape(rows.num_rows, -1)


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``; rows with missing or non-finite parts are left out."""
    part = lambda x: F.floor(F.lit(scale) * x.cast("double"))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (table.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & (F.size(vector_column) > 0))
            .where(F.forall(vector_column, lambda x: F.coalesce(usable(x.cast("double")), F.lit(False))))
            .select(F.col(id_column).alias("id"), F.transform(vector_column, part).alias("vector")))


def top_k(candidates: DataFrame, queries: DataFrame, k: int, block_rows: int = 4096, query_rows: int = 4096) -> DataFrame:
    """For each query, the ``k`` candidates with the highest inner product, the query's own id left out.

    Both tables hold ``(id, vector)`` with whole components of one dimension; scores are exact while
    they fit 53 bits. Returns ``query_id, rank`` (from 1), ``id, score``; equal scores rank by id.
    Repeated rows take part once; fewer than ``k`` candidates give fewer rows.

    The approximation file is written once, to the shared checkpoint folder. About ``query_rows`` queries at a
    time go to all tasks and scan it where it lies, ``block_rows`` vectors at once; candidates never move.
    Each task returns its k best for each query.
    """
    candidates, queries = candidates.distinct(), queries.distinct()
    schema = "query_id long, id long, score long"
    edges = candidates.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col")).orderBy("pos").collect()
    if not edges:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    grid = Grid(np.array([edge[1] for edge in edges]), np.array([edge[2] for edge in edges]))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.cells(_matrix(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in cells], pa.binary())], ["id", "vector", "cells"])

    file = settled(candidates.mapInArrow(approximate, "id long, vector array<long>, cells binary"))
    blocks = max(1, -(-queries.count() // query_rows))

    def nearest(asked: pa.Table) -> DataFrame:
        names, wanted = asked.column("id").to_numpy(), _matrix(asked).astype(np.float64)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(names), k)
            for batch in batches:
                for start in range(0, batch.num_rows, block_rows):
                    block = batch.slice(start, block_rows)
                    ids, vectors = block.column("id").to_numpy(), _matrix(block)
                    cells = np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(len(ids), -1)
                    for first in range(0, len(names), ASKED_AT_ONCE):
                        bounds = grid.bounds(cells, wanted[first:first + ASKED_AT_ONCE])
                        for number, lower, upper in zip(range(first, len(names)), *bounds):
                            lower[ids == names[number]] = upper[ids == names[number]] = -np.inf
                            best.offer(number, wanted[number], vectors, ids, lower, upper)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, [len(ids) for ids in best.ids])), pa.array(np.concatenate(best.ids)),
                                              pa.array(np.concatenate(best.scores).astype(np.int64))], ["query_id", "id", "score"])

        return file.mapInArrow(search, schema)

    found = None
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if asked.num_rows:
            found = nearest(asked) if found is None else found.union(nearest(asked))
    if found is None:
        return candidates.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
