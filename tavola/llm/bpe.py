"""Byte-pair encoding and decoding by a pair occurrence index.

The distinct words of a slice of text are laid out as one array of symbols. An index maps each
mergeable pair to all its positions. Merges are then applied in ascending rank, each to all its
positions at once; every merge removes and adds positions only for the pairs beside it.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tavola.llm.texts import WordIndex, with_column_from

SLICE_BYTES = 6 << 20

# White space as Unicode defines it; str.split() would also cut at the four separators U+001C-001F.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_EXTRA_SPLITS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take code points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


@dataclass(frozen=True)
class WordVocabulary:
    """A lower-casing BPE vocabulary with word ends, as read from a tokenizers JSON file."""

    tokens: list[str]
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    split: str
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> WordVocabulary:
        """Read the vocabulary, its merges in rank order, its word pattern and its special tokens."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        tokens = [""] * (max([*ids.values(), *(x["id"] for x in content["added_tokens"])]) + 1)
        for token, number in [*ids.items(), *((x["content"], x["id"]) for x in content["added_tokens"])]:
            tokens[number] = token
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        letters = byte_letters()
        return cls(tokens, keys[order], order.astype(np.int32), merged, np.array([ids[x] for x in letters], np.int32),
                   np.array([ids[x + end] for x in letters], np.int32),
                   content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
                   {x["content"]: x["id"] for x in content["added_tokens"]})

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(self.split)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or -1 where they don't merge."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], -1)


class PairIndex:
    """Where each mergeable pair occurs in an array of symbols, by rank."""

    def __init__(self) -> None:
        self.places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        known = np.flatnonzero(ranks >= 0)
        if not len(known):
            return
        known = known[np.argsort(ranks[known], kind="stable")]
        ranks, places = ranks[known], places[known]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, start, stop in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            if rank not in self.places:
                heapq.heappush(self.active, rank)
            self.places[rank].append(places[start:stop])

    def next(self) -> tuple[int, np.ndarray]:
        """The lowest active rank and its places, in order."""
        rank = heapq.heappop(self.active)
        places = self.places.pop(rank)
        ordered = np.sort(np.concatenate(places)) if len(places) > 1 else places[0]
        return rank, ordered[np.diff(ordered, prepend=-1) > 0]


def encode_words(words: list[str], vocabulary: WordVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and where each word's ids start (with the end at last)."""
    encoded = [word.encode("utf-8", "replace") for word in words]
    ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(words) + 1, np.int64)
    symbols = vocabulary.first_symbols[data]
    symbols[ends - 1] = vocabulary.last_symbols[data[ends - 1]]
    # one place more than there are symbols: the last stands for "none" on either side
    none = len(data)
    symbols = np.append(symbols, -1)
    after, before = np.arange(1, none + 2, dtype=np.int32), np.arange(-1, none, dtype=np.int32)
    after[ends - 1], before[np.append(0, ends[:-1])] = none, none
    index = PairIndex()
    places = np.flatnonzero(after[:-1] != none).astype(np.int32)
    index.add(vocabulary.rank_of(symbols[places], symbols[places + 1]), places)
    by_rank = np.empty(len(vocabulary.keys), np.int64)
    by_rank[vocabulary.ranks] = vocabulary.keys
    while index.active:
        rank, places = index.next()
        left, right = int(by_rank[rank] >> 32), int(by_rank[rank] & 0xFFFFFFFF)
        places = places[(symbols[places] == left) & (symbols[after[places]] == right)]
        if left == right and len(places) > 1:  # of "aaa", the first two merge
            chained = np.append(False, after[places[:-1]] == places[1:])
            start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
            places = places[(np.arange(len(places)) - start) % 2 == 0]
        if not len(places):
            continue
        gone = after[places]
        symbols[places], symbols[gone] = vocabulary.merged[rank], -1
        following = after[gone]
        after[places], before[following] = following, places
        previous = before[places]
        for heads in (previous[previous != none], places[following != none]):
            if len(heads):
                index.add(vocabulary.rank_of(symbols[heads], symbols[after[heads]]), heads)
    alive = symbols[:-1] >= 0
    bounds = np.append(0, np.cumsum(alive)[ends - 1])
    return symbols[:-1][alive], bounds


def _chunks(text: str) -> list[str]:
    """The text in composed form, lower-cased letter by letter, and cut at white space."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    return text.split() if not _EXTRA_SPLITS.search(text) else [x for x in _SPACES.split(text) if x]


def encode_texts(texts: list[str], vocabulary: WordVocabulary) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers."""
    special = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")
    marked = [number for number, text in enumerate(texts) if "<" in text and special.search(text)]
    plain = {number: special.split(texts[number]) for number in marked}
    lists = [*(() if number in plain else _chunks(text) for number, text in enumerate(texts)),
             *(_chunks(part) for number in marked for part in plain[number])]
    chunks = WordIndex(lists)
    pieces = WordIndex([chunk] if chunk.isalpha() else vocabulary.pattern.findall(chunk) for chunk in chunks.words)
    ids, bounds = encode_words(pieces.words, vocabulary)
    whole = ids.astype("<u4").tobytes()
    cuts = (bounds * 4).tolist()
    of_piece = [whole[a:b] for a, b in zip(cuts, cuts[1:])]
    codes, ends = pieces.codes.tolist(), pieces.bounds.tolist()
    of_chunk = [of_piece[codes[a]] if b == a + 1 else b"".join([of_piece[code] for code in codes[a:b]]) for a, b in zip(ends, ends[1:])]
    found = [b"".join(map(of_chunk.__getitem__, chunks.codes[a:b].tolist())) for a, b in zip(chunks.bounds, chunks.bounds[1:])]
    parts = iter(found[len(texts):])
    for number in marked:
        names = special.findall(texts[number])
        found[number] = next(parts) + b"".join(vocabulary.special[name].to_bytes(4, "little") + next(parts) for name in names)
    return found[:len(texts)]


def with_token_ids(docs: DataFrame, vocabulary: WordVocabulary, text_column: str = "text", into: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """``docs`` with the token ids of each whole text, as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. The strings of special tokens in a text are those tokens. A
    column of the new name in ``docs`` is replaced; ``keep_text`` tells whether the texts stay.
    """
    def start():
        return lambda texts: pa.array(encode_texts([text or "" for text in texts], vocabulary), pa.binary())

    return with_column_from(docs, text_column, into, BinaryType(), start, keep_text, SLICE_BYTES)


def decode_ids(ids: bytes | None, vocabulary: WordVocabulary) -> str:
    """The tokens' own strings, joined by spaces; null ids give an empty text."""
    return " ".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def with_decoded_text(encoded: DataFrame, vocabulary: WordVocabulary, ids_column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with its token ids spelled out; a column of the new name is replaced."""
    def start():
        return lambda rows: pa.array([decode_ids(ids, vocabulary) for ids in rows], pa.string())

    return with_column_from(encoded, ids_column, into, StringType(), start)


def with_round_trip(docs: DataFrame, vocabulary: WordVocabulary, text_column: str = "text", into: str = "coded", keep_text: bool = True) -> DataFrame:
    """``docs`` with each whole text encoded and decoded again, as a struct of ``token_ids`` and ``decoded``.

    Both are made in one pass, with one Python process for each task. Otherwise like :func:`with_token_ids`.
    """
    kind = StructType([StructField("token_ids", BinaryType()), StructField("decoded", StringType())])

    def code(texts: list) -> pa.Array:
        ids = encode_texts([text or "" for text in texts], vocabulary)
        decoded = pa.array([decode_ids(row, vocabulary) for row in ids], pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded"])

    return with_column_from(docs, text_column, into, kind, lambda: code, keep_text, SLICE_BYTES)
