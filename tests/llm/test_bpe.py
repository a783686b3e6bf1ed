"""Encoding and decoding against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tavola.llm import bpe

ODD = ["", " ", "aaaa aaaaa aaa", "It's I'LL they've don''t", "naïve ÉCOLE Straße ΟΔΟΣ İstanbul", "é ö", "x\x1cy\x1fz\x85q w",
       "a<|endoftext|>b <|startoftext|><|endoftext|>", "12345 3.14 ½ ²", "日本語 テキスト 😀😀 ‼️", "snake_case #$%&*** !!!", "banana bandana anan",
       "<not special> a < b", "\u0000null", "hello" * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_equals_the_library(spark, corpus, path):
    library, vocabulary = Tokenizer.from_file(path), bpe.WordVocabulary.from_file(path)
    rows = [*corpus, *enumerate(ODD, 1000)]
    docs = spark.createDataFrame([(i, t, b"old") for i, t in rows], "doc_id long, text string, token_ids binary")
    got = bpe.with_decoded_text(bpe.with_token_ids(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    at_once = bpe.with_round_trip(docs, vocabulary).select("doc_id", "coded.*").collect()
    assert {tuple(row) for row in at_once} == {(row.doc_id, row.token_ids, row.decoded) for row in got}
    assert bpe.with_token_ids(docs.limit(0), vocabulary).count() == 0


def test_merges_only_make_later_pairs(path):
    vocabulary = bpe.WordVocabulary.from_file(path)
    made = {int(token): rank for rank, token in reversed(list(enumerate(vocabulary.merged)))}
    for key, rank in zip(vocabulary.keys.tolist(), vocabulary.ranks.tolist()):
        assert max(made.get(key >> 32, -1), made.get(key & 0xFFFFFFFF, -1)) < rank
