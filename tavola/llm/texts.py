"""Helpers for work on text inside Spark tasks: bounded slices, word codes, stable storage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tavola.session import shared_root

SLICE_BYTES = 8 << 20
GATHERED_WORDS = 20_000


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces whose text takes about ``max_bytes``, one row at least.

    Only memory depends on the cut: every row is passed on, whole.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A column as Python strings; a missing text counts as an empty one."""
    return [value or "" for value in batch.column(column).to_pylist()]


def with_column_from(docs: DataFrame, source: str, into: str, kind: DataType, start: Callable[[], Callable[[list], pa.Array]],
                     keep_source: bool = True, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with a column ``into`` made from the column ``source``, slice by slice.

    ``start`` is called once in each task and returns the function from source values, nulls
    included, to new ones. An existing column ``into`` is replaced. Without ``keep_source`` the source
    isn't sent back from Python, which matters for long texts.
    """
    kept = docs if into == source else docs.drop(into)
    fields = [field for field in kept.schema.fields if field.name != source or (keep_source and into != source)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in slices(batches, source, max_bytes):
            made = make(batch.column(source).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in fields), made], [*(field.name for field in fields), into])

    return kept.mapInArrow(work, StructType([*fields, StructField(into, kind)]))


class WordIndex:
    """The distinct words of several word lists, and each list as codes into them.

    ``words[codes[bounds[i]:bounds[i + 1]]]`` spells list ``i``. Work that depends on the word
    alone is then done once for each distinct word.
    """

    def __init__(self, lists: Iterable[Sequence]):
        seen: defaultdict = defaultdict()
        seen.default_factory = seen.__len__
        parts, sizes, waiting, count = [], [0], [], 0
        for words in lists:
            waiting.append(words)
            sizes.append(len(words))
            count += len(words)
            if count >= GATHERED_WORDS:
                parts.append(np.fromiter(map(seen.__getitem__, chain.from_iterable(waiting)), np.int32, count))
                waiting, count = [], 0
        parts.append(np.fromiter(map(seen.__getitem__, chain.from_iterable(waiting)), np.int32, count))
        self.words = list(seen)
        self.codes = np.concatenate(parts)
        self.bounds = np.cumsum(sizes)

    def owners(self) -> np.ndarray:
        """For each code, the number of the list it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, out of executors' reach.

    The result survives lost executors and reads the same rows each time; Spark deletes the
    files when the DataFrame is no longer referenced and the session cleans checkpoints.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def hashed_below(turn: Column, wanted: int, total: int) -> Column:
    """Whether a row is among the about ``wanted`` of ``total`` rows with the smallest 64-bit hashes ``turn``, with so much to
    spare that hardly ever fewer pass."""
    share = (wanted + 8 * wanted ** 0.5) / max(total, 1)
    return F.lit(True) if share >= 1 else turn < int(share * 2 ** 64) - 2 ** 63


def label_sample(labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled keys, chosen by a hash of the key; one row for each key.

    Rows without key or label, and keys with contradicting labels, are left out. The bound makes
    the result small enough to broadcast whatever the size of the label table. Only about as many rows are
    put in order.
    """
    clean = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
             .where("_key is not null and _label in (0, 1)")
             .groupBy("_key").agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
             .where("_label = _most").drop("_most"))
    turn = F.xxhash64("_key")
    return clean.where(hashed_below(turn, max_rows, clean.count())).orderBy(turn, "_key").limit(max_rows)


def _term_bytes() -> np.ndarray:
    """A random number for each byte of a term; bytes that separate terms have 0."""
    numbers = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
    numbers[[byte for byte in range(128) if not chr(byte).isalnum()]] = 0
    return numbers


_TERM_BYTES = _term_bytes()
_PLACES = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased term, in order, and the number of the text it stands in.

    Terms are runs of letters and digits. The hash depends on each byte and its place (places
    beyond the 256th repeat).
    """
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    numbers = _TERM_BYTES[data]
    inside = numbers != 0
    starts = np.flatnonzero(~inside[:-1] & inside[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    letters = np.flatnonzero(inside)
    place = letters - np.repeat(starts, ends - starts)
    sizes = np.cumsum(ends - starts) - (ends - starts)
    hashes = np.add.reduceat(numbers[letters] * _PLACES[place & 255], sizes)
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])[:-1]
    return hashes ^ hashes >> np.uint64(29), np.searchsorted(text_starts, starts, side="right") - 1
