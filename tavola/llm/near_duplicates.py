"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; bit ``i`` is set when more than half of its shingle hashes
have bit ``i`` set. Documents whose fingerprints differ in at most ``max_distance`` bits are
linked, and linked documents form a group.

Finding the links: if two fingerprints differ in at most ``d`` bits, then one of their halves
differs in at most ``d // 2`` bits. Each half therefore gets a vantage-point tree searched with
that smaller radius. A level of a tree measures the Hamming distance to one vantage point and
sends the near half of the fingerprints one way and the far half the other. By the triangle
inequality, two values within the radius can only part at a level if the nearer one lies within
the radius of the boundary; those boundary values are sent both ways. So every close pair meets in
at least one leaf, where whole fingerprints are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tavola.llm.components import connected_components
from tavola.llm.texts import settled, slices, strings

HASH_SEED = 42
LEAF_ROWS = 1024


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text: A-Z lower-cased, split at ASCII white space, repeated shingles counted.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array(list(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """``(id, bits)`` for every row; the 64 bits as a signed long. A null text counts as empty."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(text, shingle_words) for text in strings(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _vantage_points(levels: int) -> np.ndarray:
    """32-bit vantage points; any two of the first 32 differ in half their bits."""
    place = np.arange(32)
    rows = [int(((np.bitwise_count(place & (level % 32 + 1) % 32) & 1) << place).sum()) for level in range(levels)]
    turned = [(row << (level // 32) | row >> (32 - level // 32)) & 0xFFFFFFFF if level >= 32 else row
              for level, row in enumerate(rows)]
    return np.array([row ^ 0x9E3779B9 for row in turned], np.uint64)


def _halves(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32)


def _boundaries(prints: DataFrame, points: np.ndarray, radius: int) -> np.ndarray:
    """For each half and level, the distance that splits the fingerprints about evenly.

    Of the distances between the 30th and 70th percentile, the one with the fewest fingerprints at
    its boundary is taken, since those are sent both ways.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(points), 33), np.int64)
        for batch in batches:
            for half, values in enumerate(_halves(batch.column("bits").to_numpy().view(np.uint64))):
                for level, point in enumerate(points):
                    seen[half, level] += np.bincount(np.bitwise_count(values ^ point), minlength=33)
        half, level, distance = np.nonzero(seen)
        yield pa.RecordBatch.from_pydict({"half": half, "level": level, "distance": distance, "rows": seen[half, level, distance]})

    table = np.zeros((2, len(points), 33), np.int64)
    counts = prints.select("bits").mapInArrow(count, "half long, level long, distance long, rows long")
    for half, level, distance, rows in counts.groupBy("half", "level", "distance").agg(F.sum("rows")).collect():
        table[half, level, distance] = rows
    share = np.cumsum(table, axis=2) / np.maximum(table.sum(axis=2, keepdims=True), 1)
    crossing = sum(np.pad(table, ((0, 0), (0, 0), (k, 0)))[:, :, :33] for k in range(max(radius, 1)))
    middle = np.argmin(np.abs(share - 0.5), axis=2)
    allowed = (share >= 0.3) & (share <= 0.7)
    allowed[np.arange(2)[:, None], np.arange(len(points))[None, :], middle] = True
    return np.argmin(np.where(allowed, crossing, np.iinfo(np.int64).max), axis=2)


def _leaves(prints: DataFrame, rows: int, radius: int, leaf_rows: int) -> DataFrame:
    """``(half, leaf, bits)``: each fingerprint in its leaf of both trees and in those it borders on."""
    levels = max(0, math.ceil(math.log2(max(rows, 1) / leaf_rows)))
    points = _vantage_points(levels)
    limits = _boundaries(prints, points, radius) if levels else np.zeros((2, 0), np.int64)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("bits").to_numpy().view(np.uint64)
            for half in range(2):
                bits, path = whole, np.zeros(len(whole), np.int64)
                for point, limit in zip(points, limits[half]):
                    distance = np.bitwise_count(_halves(bits)[half] ^ point).astype(np.int64)
                    both = (distance <= limit) & (distance + radius > limit)
                    path = path * 2
                    path = np.concatenate([path + (distance > limit), path[both] + 1])
                    bits = np.concatenate([bits, bits[both]])
                yield pa.RecordBatch.from_pydict({"half": np.full(len(bits), half, np.int32), "leaf": path, "bits": bits.view(np.int64)})

    return prints.select("bits").mapInArrow(route, "half int, leaf long, bits long")


def leaf_links(bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups among distinct fingerprints, as one link from each member to its group's first.

    Rows are compared in blocks with those not yet in a group. A row with neighbours gathers its
    whole group at once, so a dense group is passed over once instead of pair by pair.
    """
    left = np.unique(bits)
    members, firsts = [], []
    while len(left) > 1:
        block = left[:64]
        near = np.bitwise_count(block[:, None] ^ left[None, :]) <= max_distance
        starts = np.flatnonzero(near.sum(axis=1) > 1)
        rest = left[64:]
        inside = block[starts]
        while len(inside):
            first, frontier = inside[0], [inside[0]]
            inside = inside[1:]
            while frontier:
                seed = frontier.pop()
                for pool in ("inside", "rest"):
                    values = inside if pool == "inside" else rest
                    hit = np.bitwise_count(values ^ seed) <= max_distance
                    if hit.any():
                        found = values[hit]
                        frontier.extend(found)
                        members.append(found)
                        firsts.append(np.full(len(found), first))
                        if pool == "inside":
                            inside = values[~hit]
                        else:
                            rest = values[~hit]
        left = rest
    if not members:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(members), np.concatenate(firsts)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = 3, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each input row: ``id``, ``bits`` (the fingerprint) and ``component``, the
    smallest id in the row's group. Null and empty texts have fingerprint 0 and are linked like any
    other; a group whose ids are all null has a null component. Repeated rows stay repeated.
    """
    prints = settled(with_fingerprints(docs, id_column, text_column, shingle_words))
    distinct = settled(prints.groupBy("bits").agg(F.min("id").alias("first")))

    def find(leaf: pa.Table) -> pa.Table:
        members, firsts = leaf_links(leaf.column("bits").to_numpy().view(np.uint64), max_distance)
        return pa.table({"a": members.view(np.int64), "b": firsts.view(np.int64)})

    leaves = _leaves(distinct, distinct.count(), max_distance // 2, leaf_rows)
    links = leaves.groupBy("half", "leaf").applyInArrow(find, "a long, b long")
    roots = connected_components(links)
    grouped = (distinct.join(roots, distinct.bits == roots.node, "left")
               .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "root").select("bits", "component")
    return prints.join(named, "bits").select("id", "bits", "component")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat both id and text count once. Rows without an id cannot be compared with their
    group's smallest id, so they are all kept.
    """
    text_column = options.get("text_column", "text")
    groups = near_duplicate_groups(docs, id_column, **options)
    kept = groups.where("id = component").select(F.col("id").alias("kept")).distinct()
    first = docs.join(kept, docs[id_column] == kept["kept"], "left_semi").dropDuplicates([id_column, text_column])
    return first.unionByName(docs.where(F.col(id_column).isNull()))
