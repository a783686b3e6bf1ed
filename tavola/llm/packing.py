"""Packing of tokenised documents into fixed-length training sequences by bulk-synchronous best fit.

Pieces are placed from the longest to the shortest. One superstep places all pieces of one length:
the gaps of the open sequences are kept sorted, each piece goes to the smallest gap that holds it,
pieces that want the same gap are told apart by rank, and the gaps are updated for the next step.
Pieces of one length are interchangeable, and so are sequences with one gap. The steps thus need only
how many there are of each; these counts are no more than the sequence length, at any corpus size.
Spark tokenises, counts, ranks and places the pieces themselves.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tavola.llm.bpe import byte_letters
from tavola.llm.texts import settled, slices, strings

# The split pattern of byte-level vocabularies of this kind.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern steps back over white space before a word, which fails on runs of about a million characters.
LONG_SPACE = 100_000
_SPACE = re.compile(r"\s+")


def _has_long_space(text: str) -> bool:
    return len(text) >= LONG_SPACE and any(match.end() - match.start() >= LONG_SPACE for match in _SPACE.finditer(text))


def byte_level_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and special tokens of a byte-level tokenizers JSON file, each with its id."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in content["model"]["vocab"].items()
            if token not in special}, special


def _pieces(ids: np.ndarray, max_tokens: int) -> list[int]:
    """Where the pieces of a document start, and its end; only the first may be shorter than the rest."""
    first = len(ids) % max_tokens or max_tokens
    return [0, *range(min(first, len(ids)), len(ids) + 1, max_tokens)]


def tokenised_pieces(docs: DataFrame, vocabulary_path: str, max_tokens: int, end_id: int, id_column: str = "doc_id",
                     text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document as token ids with an end token, cut only where it is longer than a sequence.

    Returns ``id, piece, start, length, ids_crc32`` and, to tell pieces of one length apart, the
    task that made the piece and its rank there. ``keep_ids`` adds the ids as little-endian 32-bit
    integers. A null text counts as empty: it is one piece with the end token alone.
    """
    ranks, special = byte_level_ranks(vocabulary_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        library = lru_cache(lambda: Tokenizer.from_file(vocabulary_path))  # slower, but copes with white space of any length
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows = []
            for number, text in enumerate(strings(batch)):
                found = library().encode(text, add_special_tokens=False).ids if _has_long_space(text) else encoding.encode_to_numpy(text, allowed_special="all")
                ids = np.append(found, end_id).astype("<u4")
                cuts = _pieces(ids, max_tokens)
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    content = ids[start:stop].tobytes()
                    rows.append((number, piece, start, stop - start, zlib.crc32(content), made[stop - start], content if keep_ids else None))
                    made[stop - start] += 1
            number, *columns, content = zip(*rows)
            arrays = [batch.column("id").take(pa.array(number)), *(pa.array(x, pa.int64()) for x in columns), pa.array([task] * len(rows), pa.int64())]
            names = ["id", "piece", "start", "length", "ids_crc32", "rank", "task"]
            yield pa.RecordBatch.from_arrays([*arrays, *([pa.array(content, pa.binary())] if keep_ids else [])], [*names, *(["ids"] if keep_ids else [])])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, piece long, start long, length long, ids_crc32 long, rank long, task long" + (", ids binary" if keep_ids else ""))


def best_fit(counts: dict[int, int], max_tokens: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first, each into the smallest gap that holds it.

    Returns rows ``(length, first_rank, pieces, first_sequence, offset)``: the pieces of that length
    from that rank on go to as many sequences in a row, at that offset.
    """
    gaps: list[int] = []
    open_by_gap: dict[int, list[tuple[int, int]]] = {}
    placed, sequences = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if count and gap:
            if gap not in open_by_gap:
                bisect.insort(gaps, gap)
            open_by_gap.setdefault(gap, []).append((first, count))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = open_by_gap[gap].pop()
                if not open_by_gap[gap]:
                    del open_by_gap[gap], gaps[at]
            else:  # new sequences, for all that is left of this length
                gap, first, count = max_tokens, sequences, -(-left // (max_tokens // length))
                sequences += count
            # the gap a piece leaves is the next one's best fit for as long as it holds another
            each = min(gap // length, left)
            used = min(count, left // each)
            for copy in range(each):
                placed.append((length, rank, used, first, max_tokens - gap + copy * length))
                rank += used
            left -= used * each
            leave(gap - each * length, first, used)
            leave(gap, first + used, count - used)
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, vocabulary_path: str, max_tokens: int = 1024, end_id: int = 2, **options) -> DataFrame:
    """Pack all documents into as few sequences as best fit finds, of at most ``max_tokens`` tokens.

    Returns one row for each piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``
    (and ``ids`` with ``keep_ids``). The pieces of a sequence follow each other without gaps from
    offset 0. An empty table gives an empty result, and repeated rows are packed each for itself.
    """
    pieces = settled(tokenised_pieces(docs, vocabulary_path, max_tokens, end_id, **options))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    placed = best_fit(dict(by_task.groupBy("length").agg(F.sum("pieces")).collect()), max_tokens)
    placed = placed[np.lexsort((placed[:, 1], placed[:, 0]))]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "task")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = placed[:, 0] << 48 | placed[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            _, first_rank, _, first, offset = placed[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": first + rank - first_rank, "offset": offset})

    names = [name for name in pieces.columns if name not in ("task", "rank")]
    schema = ", ".join(f"{name} {pieces.schema[name].dataType.simpleString()}" for name in names)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
