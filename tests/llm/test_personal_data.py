"""Personal data against the plain patterns; all names, numbers and secrets are made up for the test."""

import random
import re

from tavola.llm import personal_data as pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            double = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
            if (kind == "email" or (kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")))
                    or (kind == "card" and 12 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in double) % 10 == 0)
                    or (kind == "phone" and 9 <= len(digits) <= 15)):
                spans.append((match.start(), match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def test_checked_spans_equal_the_patterns():
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", "+1 (375) 555-4393", "192.168.0.1", "4111 1111 1111 1111", "300.1.1.1", "1.2.3.4.5.6.7.8", ".", "-", " ", "+", "(", "é",
             "0", "12", "77", "word", "b@c.d@e.f", "00000255.1.1.1", "4111-1111-1111-1111", "\n", "_%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert pii.checked_spans(text)[0] == plain(text), text
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 200_000, "+1 " * 100_000):
        pii.checked_spans(text)


def test_learned_spans_join_the_checked_ones(spark):
    rng = random.Random(6)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = []
    for i in range(600):
        start = "some words before "
        value = [f'token = "{secret()}"', f"password={secret()[:18]}", "call +44 20 7946 0958 now", "in 2024 it was 15 km", "model x200series for 1999", "mail a@b.example"][i % 6]
        rows.append((i, start + value + " and after", "old"))
    rows += [(1000, None, "old"), (1001, "", "old"), (None, "a@b.example", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = pii.fit(docs)
    for row in pii.with_spans(docs, model).collect():
        text = dict((i, t) for i, t, _ in rows)[row.doc_id] or ""
        assert [(s.start, s.end, s.kind) for s in row.spans if s.checked] == plain(text)
        if row.doc_id is not None and row.doc_id < 600:
            assert [s.kind for s in row.spans] == [["secret"], ["secret"], ["phone"], [], [], ["email"]][row.doc_id % 6], text
    clean = {r.doc_id: r.text for r in pii.redacted(docs, model).collect()}
    assert clean[2] == "some words before call [phone] now and after" and clean[3] == rows[3][1]
    assert clean[1000] is None and clean[1001] == "" and clean[None] == "[email]"
    assert pii.with_spans(docs.limit(0), pii.fit(docs.limit(0))).count() == 0


def test_numbers_without_country_code_are_found(spark):
    """All numbers are made up for the test."""
    rng = random.Random(7)
    digits = lambda count: "".join(rng.choices("0123456789", k=count))
    make = [lambda: f"call {digits(3)}-{digits(3)}-{digits(4)} today", lambda: f"ssn {digits(3)}-{digits(2)}-{digits(4)} on file",
            lambda: f"part {digits(4)} {digits(5)} in stock", lambda: f"from 2019-{digits(2)}-{digits(2)} to now", lambda: f"tel. ({digits(3)}) {digits(3)}-{digits(4)}"]
    docs = spark.createDataFrame([(i, f"words {make[i % 5]()} and more") for i in range(2000)] + [(9000 + i, "words call 415-555-2671 today and more") for i in range(3000)],
                                 "doc_id long, text string")
    model = pii.fit(docs)
    found = {row.doc_id: row.text for row in pii.redacted(docs, model).where("doc_id between 1000 and 1999 or doc_id = 9001").collect()}
    assert found.pop(9001) == "words call [number] today and more"
    hits = {kind: sum("[number]" in text for number, text in found.items() if number % 5 == kind) / 200 for kind in range(5)}
    assert min(hits[0], hits[1], hits[4]) > 0.95 and max(hits[2], hits[3]) < 0.02, hits
