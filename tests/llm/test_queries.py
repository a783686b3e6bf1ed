"""Every corpus query over a small folder of made-up tables, against plain versions or the rules of its result."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tavola.llm import personal_data, queries


@pytest.fixture(scope="module")
def texts(corpus):
    """Invented texts; the toxic words, the contact data and the odd strings are made up too."""
    rng = random.Random(12)
    added = ["mail a.b@example.org or +44 20 7946 0958", "card 4111 1111 1111 1111 from 10.0.0.1", " " * 3000, "Ünïcode ÉÉ 日本語 " * 9]
    added += [" ".join(rng.choices(["grobnik", "walks", "talks", "reads", "writes", "sleeps"], k=30)) for _ in range(40)]
    return dict(enumerate([text for _, text in corpus] + added))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(number, text, "xx", ["a", "b", None][number % 3], len(text or ""), 0) for number, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _score int").repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(number, int(text is not None and text.upper() != text), int("grobnik" in (text or ""))) for number, text in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(1, "u", "<nav>Menu</nav><article><h1>A</h1><p>B &amp; C</article>"), (2, None, None), (3, "u", ""), (3, "u", "<p>same")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows(df, key="doc_id"):
    found = {row[key]: row for row in df.collect()}
    return found


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    found = rows(queries.near_duplicate_documents(spark, folder))
    prints = {number: plain_fingerprint(text) for number, text in texts.items()}
    assert {number: int(row.fingerprint, 16) for number, row in found.items()} == prints
    group = {number: number for number in prints}
    for _ in range(9):
        for one in prints:
            group[one] = min(group[other] for other in prints if (prints[one] ^ prints[other]).bit_count() <= 3)
    assert {number: row.component_id for number, row in found.items()} == group


def test_fingerprints(spark, folder, texts):
    found = rows(queries.document_fingerprints(spark, folder))
    order = sorted(texts, reverse=True)
    for place, number in enumerate(order):
        text, following = texts[number] or "", texts[order[(place + 1) % len(order)]] or ""
        cut, row = len(text) // 3, found[number]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(text[:len(text) - cut] + following[:cut]))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert len(found) == len(texts) and found[3].fingerprint == found[120].fingerprint


@pytest.mark.parametrize("query, parts, part", [(queries.document_quality, 3, 1), (queries.document_toxicity, 5, 0)])
def test_scores(spark, folder, texts, query, parts, part):
    found = rows(query(spark, folder))
    assert set(found) == set(texts)
    for number, row in found.items():
        assert row.held_out == (zlib.crc32(str(number).encode()) % parts == part)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_shards(spark, folder, texts):
    found = queries.document_shards(spark, folder).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in found} == {n: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for n, t in texts.items()}
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(16)) and all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packing(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, fill = defaultdict(dict), Counter()
    for row in queries.packed_documents(spark, folder).collect():
        pieces[row.doc_id][row.piece] = row
        fill[row.sequence_id] += row.length
    assert set(pieces) == set(texts) and max(fill.values()) <= 1024
    for number, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert [zlib.crc32(ids[row.start:row.start + row.length].tobytes()) for row in pieces[number].values()] == [row.ids_crc32 for row in pieces[number].values()]
        assert sum(row.length for row in pieces[number].values()) == len(ids)


def test_page_texts(spark, folder):
    found = sorted((row.page_id, row.text, row.n_chars) for row in queries.page_texts(spark, folder).collect())
    assert found == [(1, "A\n\nB & C", 8), (2, "", 0), (3, "", 0), (3, "same", 4)]


def test_personal_data(spark, folder, texts):
    for number, row in rows(queries.personal_data_spans(spark, folder)).items():
        spans = personal_data.checked_spans(texts[number] or "")[0]
        kinds = Counter(kind for _, _, kind in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[kind] for kind in ("email", "ip", "card", "phone"))
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row.base_sha256 == sha(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}


def test_token_digests(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for number, row in rows(queries.token_digests(spark, folder)).items():
        ids = library.encode(texts[number] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))
