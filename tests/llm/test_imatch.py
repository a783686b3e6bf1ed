"""Fingerprints, edited texts and the order of documents."""

import math
import re
from collections import Counter

import numpy as np

from tavola.llm import imatch


def test_lexicon_is_the_band_of_document_frequencies(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(3)
    counts = Counter(term for _, text in corpus for term in set(re.findall(r"[^\W_]+", (text or "").lower())))
    low, high = 1.5, 3.0
    kept = {term for term, n in counts.items() if n >= 2 and low <= math.log(len(corpus) / n) <= high}
    hashes = {int(imatch.term_hashes([term])[0][0]) >> 32 for term in kept}
    assert set(imatch.lexicon(docs, idf_band=(low, high)).tolist()) == hashes


def test_every_document_meets_the_next(spark, corpus, monkeypatch):
    monkeypatch.setattr(imatch, "RANGE_ROWS", 10)
    rows = [(i * 7 % 1000, text, "x") for i, text in corpus] + [(None, "no id at all", "x"), (21, corpus[3][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, guest string").repartition(4)
    terms = imatch.lexicon(docs)
    got = imatch.compare_with_edits(docs, terms).collect()
    ordered = sorted(((i, text or "") for i, text, _ in rows), key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
    expected = Counter()
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 3
        expected[i, len(text), text[:len(text) - cut] + following[:cut]] += 1
    assert Counter((r.id, r.n_chars, r.edited) for r in got) == expected
    of_text = {}
    texts = {(i, len(t)): t for i, t in ordered}
    for row in got:
        assert of_text.setdefault(texts[row.id, row.n_chars], row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and (row.near_edited == 1 or row.fingerprint != row.edited_fingerprint)
    long = [r for r in got if r.n_chars > 100]
    assert np.mean([r.near_edited for r in long]) > 0.3 > 0.15 > np.mean([r.near_next for r in long])
    assert imatch.compare_with_edits(docs.limit(0), terms).count() == 0
    assert imatch.compare_with_edits(docs.where("doc_id = 7"), terms).count() == 1


def test_ranges_grow_with_the_table(spark):
    counts = [imatch.range_count(10 ** power) for power in range(12)]
    assert counts[:4] == [1] * 4 and all(more > less for less, more in zip(counts[4:], counts[5:])) and counts[11] > 1_000_000
    for cuts in ([], [5], list(range(-3000, 9000, 3))):
        places = spark.range(-3010, 9010, 7)
        got = places.select("id", imatch._count_above(places["id"], cuts).alias("above")).collect()
        values = np.array(cuts, np.int64)
        assert all(row.above == (values > row.id).sum() for row in got)
