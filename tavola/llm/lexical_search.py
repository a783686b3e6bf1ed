"""Ranked lexical search the other way round: documents stream past an index of the questions.

There are few items to search for and very many documents. So the inverted index is built over the terms of
the items, and every task gets it. Documents pass through once, each adds its term counts to the scores of
the items that share a term with it, and each item keeps a heap of its best documents. The heaps of all
tasks are merged at the end; no index of the documents is ever built or moved.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.texts import settled, slices

ITEM_BYTES = 4 << 20
SCORED_AT_ONCE = 1 << 22


def _letters() -> bytes:
    """What each byte of a text becomes: capitals A-Z small, other ASCII signs than letters and digits a space."""
    return bytes(ord(chr(byte).lower()) if byte < 128 and chr(byte).isalnum() else byte if byte > 127 else 32 for byte in range(256))


_LETTERS = _letters()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_LETTERS).split()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


class ItemIndex:
    """The distinct terms of some items, and for each term the items that hold it."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.ids = np.array(ids, np.int64)
        self.numbers: dict[bytes, int] = {}
        held = [[self.numbers.setdefault(term, len(self.numbers)) for term in set(terms(text))] for text in texts]
        term = np.fromiter(chain.from_iterable(held), np.int64)
        order = np.argsort(term, kind="stable")
        self.items = np.repeat(np.arange(len(held)), [len(of_item) for of_item in held])[order]
        self.starts = np.searchsorted(term[order], np.arange(len(self.numbers) + 1))


def term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """For each document ``(id, text)`` its number of terms, and the counts of those that some item holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(len(index.numbers), 1)
        for batch in slices(batches):
            found = list(map(terms, _texts(batch)))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            codes = np.fromiter(map(index.numbers.get, chain.from_iterable(found), repeat(-1)), np.int64, sizes.sum())
            owners = np.repeat(np.arange(len(found)), sizes)
            pairs, times = np.unique((owners * width + codes)[codes >= 0], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(len(found) + 1) * width), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(bounds, pa.array(pairs % width, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))], ["id", "size", "terms", "times"])

    return docs.mapInArrow(count, "id long, size long, terms array<int>, times array<int>")


@dataclass(frozen=True)
class Corpus:
    """Documents that have a term, all their terms, and the documents that hold each term of an index."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """Whole weight of each term: the rarer, the higher."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1))) for holding in self.holding.tolist()], np.int64)


def corpus_counts(counts: DataFrame, index: ItemIndex) -> Corpus:
    """Corpus-wide counts, summed in each task before they are added up."""
    width = len(index.numbers)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(width + 2, np.int64)
        for batch in batches:
            size = batch.column("size").to_numpy()
            seen[:width] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=width)
            seen[width:] += (size > 0).sum(), size.sum()
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"place": place, "total": seen[place]})

    totals = np.zeros(width + 2, np.int64)
    for place, total in counts.select("size", "terms").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    return Corpus(int(totals[width]), int(totals[width + 1]), totals[:width])


class Heaps:
    """The ``k`` best documents of each item so far; equal scores go to smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.heaps = k, [[] for _ in range(items)]
        self.least, self.last = np.ones(items, np.int64), np.full(items, np.iinfo(np.int64).max)  # what a newcomer must beat

    def push(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents, one row of scores each, to all items."""
        better = (scores > self.least) | ((scores == self.least) & (ids[:, None] < self.last))
        for row, item in np.argwhere(better).tolist():
            heap, entry = self.heaps[item], (int(scores[row, item]), -int(ids[row]))
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item], self.last[item] = heap[0][0], -heap[0][1]


def _best_of_task(index: ItemIndex, corpus: Corpus, k: int):
    weights, lengths = corpus.weights(), np.diff(index.starts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, heaps = len(index.ids), Heaps(len(index.ids), k)
        for batch in batches:
            ids, size = batch.column("id").to_numpy(), batch.column("size").to_numpy()
            bounds = np.append(0, np.cumsum(np.diff(batch.column("terms").offsets.to_numpy())))
            term, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
            norm = 10 + 90 * size * corpus.documents // corpus.length
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, np.diff(bounds))))
            step = max(1, SCORED_AT_ONCE // max(items, len(index.numbers)))
            for first in range(0, len(ids), step):
                last = min(first + step, len(ids))
                here = slice(bounds[first], bounds[last])
                owner = np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1]))
                reach = lengths[term[here]]
                # the postings of each term in a row: its start, then one further for each item
                posting = np.arange(reach.sum()) + np.repeat(index.starts[term[here]] - (np.cumsum(reach) - reach), reach)
                cell = np.repeat(owner, reach) * items + index.items[posting]
                # sums stay far below 2**53, so adding them as doubles is exact
                total = np.bincount(cell, np.repeat(gain[here], reach), (last - first) * items)
                heaps.push(ids[first:last], total.astype(np.int64).reshape(-1, items))
        rows = [(item, -neg, score) for item, heap in zip(index.ids.tolist(), heaps.heaps) for score, neg in heap]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["item_id", "id", "score"])

    return search


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id") -> DataFrame:
    """For each item, the ``k`` documents that its text finds: ``item_id, rank`` (from 1), ``id, score``.

    A term's weight grows with its rarity, and a document gains less from each repeat and from being long.
    Scores are whole numbers, so they don't depend on the order of additions. Documents that share no term
    with an item aren't listed for it; equal scores rank by id. Ids are whole numbers.

    Null and empty texts have no terms. Documents without an id count in the statistics but aren't listed;
    items without an id are left out. Repeated documents are listed each for itself. An item given several
    times is searched for with the terms of all its rows. Other columns are ignored.

    The index is sent to every task. Items are therefore taken in blocks of about ``ITEM_BYTES`` of text, dealt
    by a hash of their id, and each block has its own pass over the documents.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    wanted = (items.where(F.col(item_column).isNotNull()).groupBy(F.col(item_column).cast("long").alias("id"))
              .agg(F.array_join(F.collect_list(text_column), " ").alias("text")))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES) or 1
    found = None
    for block in range(blocks):
        asked = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        index = ItemIndex(asked.column("id").to_pylist(), [text.encode() for text in asked.column("text").to_pylist()])
        counts = settled(term_counts(rows, index))
        corpus = corpus_counts(counts, index)
        best = counts.where("id is not null and size(terms) > 0").mapInArrow(_best_of_task(index, corpus, k), "item_id long, id long, score long")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")
