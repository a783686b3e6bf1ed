"""Search by items against a plain scoring of every document for every item."""

import math
import random
import re
from collections import Counter

from tavola.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def count(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")))


def plain_search(docs, items, k):
    counts = [(number, count(text)) for number, text in docs]
    filled = [terms for _, terms in counts if terms]
    total, holding = sum(sum(terms.values()) for terms in filled), Counter(term for terms in filled for term in terms)
    found = []
    for item in sorted({item for item, _ in items if item is not None}):
        wanted, scores = set().union(*(count(text) for name, text in items if name == item)), []
        for number, terms in counts:
            norm = 10 + 90 * sum(terms.values()) * len(filled) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holding[term] + 1))) * (1_000_000_000 * terms[term] // (1000 * terms[term] + 8 * norm))
                        for term in wanted if term in terms)
            if score > 0 and number is not None:
                scores.append((-score, number))
        found += [(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:k], 1)]
    return found


def search(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*row, "old") for row in docs], "doc_id long, text string, score string").repartition(5)
    items = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, rank int")
    return sorted(map(tuple, lexical_search.best_documents(docs, items, k).collect()))


def test_equals_plain_scoring(spark, corpus):
    rng = random.Random(5)
    docs = [*corpus, (None, corpus[0][1]), (4, corpus[4][1]), *((1000 + n, corpus[7][1]) for n in range(40)), (2000, "É_É 3.14 ÀB ab"), (2001, "\x85x y À")]
    items = [(n, " ".join(rng.sample(" ".join(text for _, text in corpus[:50]).split(), 12))) for n in range(15)]
    items += [(20, corpus[7][1]), (21, None), (22, ""), (23, "nowhere-found"), (24, "É 14 àb AB"), (None, "a b"), (25, "one"), (25, "é")]
    for k in (1, 10):
        assert search(spark, docs, items, k) == plain_search(docs, items, k)


def test_blocks_of_items_give_the_same_result(spark, corpus, monkeypatch):
    items = [(number, text) for number, text in corpus[:12]]
    whole = search(spark, corpus, items, 3)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", 100)
    assert search(spark, corpus, items, 3) == whole != []


def test_empty_tables(spark, corpus):
    assert search(spark, [], [(1, "a")]) == search(spark, [(1, "a")], []) == search(spark, [(1, None), (2, "!")], [(1, "a")]) == []
