"""Packed sequences against the tokenizers library, and best fit against a piece-by-piece version."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tavola.llm.packing import best_fit, pack


def slow_best_fit(lengths, size):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [gap for gap in gaps if gap >= length]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - length)
        else:
            gaps.append(size - length)
    return sorted(gaps)


def test_best_fit_equals_placing_one_by_one():
    rng = random.Random(1)
    for _ in range(60):
        size = rng.choice([5, 12, 64])
        lengths = [rng.randint(1, rng.choice([3, size])) for _ in range(rng.randrange(0, 90))]
        used = defaultdict(set)
        ranks = defaultdict(list)
        for length, rank, pieces, first, offset in best_fit(Counter(lengths), size).tolist():
            ranks[length] += range(rank, rank + pieces)
            for sequence in range(first, first + pieces):
                places = set(range(offset, offset + length))
                assert not used[sequence] & places and max(places) < size
                used[sequence] |= places
        assert {length: sorted(found) for length, found in ranks.items()} == {n: list(range(c)) for n, c in Counter(lengths).items()}
        assert sorted(size - len(places) for places in used.values()) == slow_best_fit(lengths, size)


def test_pack_keeps_every_token(spark, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [*corpus, (500, "a<|endoftext|>b"), (501, " two  spaces \n\n"), (3, corpus[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = pack(docs, path, max_tokens=64, keep_ids=True).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for row in got:
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        whole[row.id].append(row)
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        end = 0
        for row in sorted(sequence, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 64
    times = Counter(i for i, _ in rows)
    for number, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        found = sorted(whole[number], key=lambda r: r.piece)[::times[number]]
        assert [r.start for r in found] == list(np.cumsum([0, *(r.length for r in found)])[:-1])
        assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == ids
        assert len(found) == -(-len(ids) // 64) and all(r.length == 64 for r in found[1:])
    assert pack(docs.limit(0), path).count() == 0


def test_white_space_of_any_length(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 2_000_000, "a" + "\n" * 1_200_000 + " b <|endoftext|>", "x " * 60_000 + " " * 99_999 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(dict)
    for row in pack(docs, path, keep_ids=True).collect():
        found[row.id][row.piece] = row.ids
    for number, text in enumerate(texts):
        ids = b"".join(found[number][piece] for piece in sorted(found[number]))
        assert np.frombuffer(ids, "<u4").tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
