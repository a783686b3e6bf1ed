"""Personal data in text: candidate spans, judged by boosted trees, and their redaction.

Fixed formats with checks (a card's check digit, the parts of an IP address) give spans that always
count. Beside them, high-recall generators propose every run of digits with separators and every long
token with a digit; the proposals may overlap. Boosted trees judge them by format and context, and only
those above a threshold calibrated for precision become spans too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tavola.llm.boosting import BoostedTrees
from tavola.llm.texts import hashed_below, slices, strings, with_column_from

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Any card, phone or IP address lies inside one such run.
_NUMBERS = re.compile(r"[0-9+][0-9+ ().-]*")
# A run of digits that a match does not start with cannot start one further in.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN_CHARACTER = re.compile(r"[A-Za-z0-9_/+-]")
# What labels a token as a secret when the trees are trained: a name that says so before it, or the public format of access key ids.
_SECRET_NAME = re.compile(r"(?:pass(?:word|wd|phrase)?|pwd|token|secret|key|credential)s?[\"']?\s*[=:]\s*[\"']?$", re.I)
_KEY_ID = re.compile(r"A[KS]IA[0-9A-Z]{16}$")
# What labels a number as personal: the formats of national phone and identity numbers, or a word that says so before it.
_NATIONAL = re.compile(r"[0-9]{3}[).]? ?[-.]?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
_NUMBER_NAME = re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|ssn|social security)\W{0,3}(?:number|no)?\W{0,3}$", re.I)
LEAST_TOKEN = 12

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    numbers = [int(x) for x in reversed(digits)]
    return (sum(numbers[::2]) + sum(x * 2 - 9 * (x > 4) for x in numbers[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        if at > free and _LOCAL.match(text[at - 1]) and (domain := _DOMAIN.match(text, at + 1)):
            start = at - 1
            while start > free and _LOCAL.match(text[start - 1]):
                start -= 1
            yield start, domain.end(), "email"
            free = domain.end()
        at = text.find("@", at + 1)


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Checked spans inside a run of digits and separators."""
    if end - start < 7:
        return
    for match in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield match.start(), match.end(), "ip"
    for match in _CARD.finditer(text, start, end):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield match.start(), match.end(), "card"
    for match in _PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.start(), match.end(), "phone"


def checked_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the fixed formats by start and kind, and every run of digits and separators."""
    spans, runs = list(_emails(text)) if "@" in text else [], []
    for match in _NUMBERS.finditer(text):
        runs.append(match.span())
        spans += _numbers(text, *match.span())
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]))), runs


def candidates(text: str, runs: list[tuple[int, int]]) -> list[Span]:
    """Proposed spans: runs with seven digits or more, and long tokens around a digit."""
    found, reached = [], -1
    for start, end in runs:
        stop = start + len(text[start:end].rstrip(" ().-+"))
        if stop - start >= 7 and sum(map(str.isdigit, text[start:stop])) >= 7:
            found.append((start, stop, "number"))
        if start < reached:
            continue
        left, reached = start, max(stop, start + 1)
        while left and _TOKEN_CHARACTER.match(text[left - 1]):
            left -= 1
        while reached < len(text) and _TOKEN_CHARACTER.match(text[reached]):
            reached += 1
        token = text[left:reached]
        if len(token) >= LEAST_TOKEN and not token.isdigit() and " " not in token:
            found.append((left, reached, "secret"))
    return found


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate as numbers."""
    start, end, kind = span
    value, before, after = text[start:end], text[start - 1:start], text[end:end + 1]
    digits, upper = sum(map(str.isdigit, value)), sum(map(str.isupper, value))
    groups = re.findall(r"[0-9]+", value)
    letters = re.findall(r"[A-Za-z]+", value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return [kind == "secret", len(value), digits / len(value), upper / len(value), len(groups), max(map(len, groups), default=0),
            max(map(len, letters), default=0), changes / len(value), len(set(value)) / len(value), value[0] == "+", value.count("."),
            value.count("-") + value.count(" "), before in ("=", '"', "'", ":"), after in ('"', "'"), before.isspace() or not before,
            all(x in "0123456789abcdef" for x in value), sum(map(str.isalpha, text[max(0, start - 12):start])) / 12]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, and the probability from which a candidate of each kind becomes a span."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def _extra(text: str, spans: list[Span], proposed: list[Span], chances: np.ndarray, thresholds: dict[str, float]) -> list[Span]:
    """Accepted candidates, the likeliest first, that overlap no other span."""
    taken = sorted((start, end) for start, end, _ in spans)
    added = []
    for number in np.argsort(-chances, kind="stable"):
        start, end, kind = proposed[number]
        if chances[number] < thresholds.get(kind, 2.0):
            continue
        at = bisect_left(taken, (start, start))
        if (at < len(taken) and taken[at][0] < end) or any(stop > start for _, stop in taken[max(0, at - 3):at]):
            continue
        taken.insert(at, (start, end))
        added.append((start, end, kind))
    return added


def _is_personal(text: str, span: Span) -> bool:
    """The label that format and surroundings give a candidate."""
    start, end, kind = span
    value, before = text[start:end], text[max(0, start - 32):start]
    if kind == "number":
        return bool(_NATIONAL.fullmatch(value) or _NUMBER_NAME.search(before))
    return bool(_KEY_ID.match(value) or _SECRET_NAME.search(before))


def fit(docs: DataFrame, text_column: str = "text", max_documents: int = 200_000, max_candidates: int = 20_000,
        precision: float = 0.99) -> SpanModel:
    """Train on at most ``max_candidates`` different values found in about ``max_documents`` documents, both chosen by a hash.

    There are no hand-made labels. A number counts as personal when it has the format of a national phone or
    identity number, or a word before it says so; a token when the text before it names a secret, or when it has
    the public format of an access key id. Spans of the fixed formats always count, so they aren't learned.
    Every fourth value is held back to set the thresholds: the lowest from which this ``precision`` holds.
    """
    width = len(describe("1234567", (0, 7, "number")))

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in strings(batch):
                spans, runs = checked_spans(text)
                known = {span[:2] for span in spans}
                for span in candidates(text, runs):
                    if span[:2] not in known:
                        rows.append((text[span[0]:span[1]], _is_personal(text, span), describe(text, span)))
            if rows:
                value, sure, traits = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(sure), pa.array(traits, pa.list_(pa.float64()))], ["value", "sure", "traits"])

    chosen = docs.where(hashed_below(F.xxhash64(*docs.columns), max_documents, docs.count()))
    found = chosen.select(F.col(text_column).alias("text")).mapInArrow(propose, "value string, sure boolean, traits array<double>")
    # a value can be proposed as a number and as a secret
    values = found.groupBy(F.xxhash64("value", F.get("traits", 0)).alias("turn")).agg(F.min(F.struct("sure", "traits")).alias("first"))
    sample = values.orderBy("turn").limit(max_candidates).select("first.*").toArrow()
    traits = sample.column("traits").combine_chunks().flatten().to_numpy().reshape(-1, width)
    sure = sample.column("sure").to_numpy().astype(float)
    held = np.arange(len(sure)) % 4 == 3
    trees = BoostedTrees()
    if not (~held).any() or not sure[~held].any():
        return SpanModel(trees, {})
    trees.fit(traits[~held], sure[~held])
    chance, thresholds = trees.chance(traits[held]), {}
    for kind in ("number", "secret"):
        own = (traits[held][:, 0] == 1) == (kind == "secret")
        order = np.argsort(-chance[own], kind="stable")
        right = np.cumsum(sure[held][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            thresholds[kind] = max(0.5, float(chance[own][order][good[-1]]))
    return SpanModel(trees, thresholds)


def find(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans of fixed formats, and those that the trees add."""
    spans, runs = checked_spans(text)
    proposed = candidates(text, runs) if runs else []
    if not proposed:
        return spans, []
    return spans, _extra(text, spans, proposed, model.trees.chance(np.array([describe(text, span) for span in proposed], float)), model.thresholds)


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType()),
                              StructField("checked", IntegerType())]))


def with_spans(docs: DataFrame, model: SpanModel, text_column: str = "text", into: str = "spans", keep_text: bool = True) -> DataFrame:
    """``docs`` with the personal data of each whole text: ``(start, end, kind, checked)``, by start.

    Places are in characters, the end exclusive. ``checked`` is 1 for fixed formats and 0 for what the
    trees add. Null and empty texts have no spans. A column of that name is replaced; ``keep_text`` tells
    whether the texts stay.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("checked", pa.int32())]))

    def spans(text: str | None) -> list[tuple]:
        checked, added = find(text or "", model)
        return sorted([(*span, 1) for span in checked] + [(*span, 0) for span in added], key=lambda span: span[0])

    def start():
        names = ("start", "end", "kind", "checked")
        return lambda texts: pa.array([[dict(zip(names, span)) for span in spans(text)] for text in texts], kind)

    return with_column_from(docs, text_column, into, SPANS, start, keep_text)


def redacted(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets. Null texts stay null."""
    def clean(text: str | None) -> str | None:
        return redact(text, [span for found in find(text, model) for span in found]) if text else text

    def start():
        return lambda texts: pa.array(list(map(clean, texts)), pa.string())

    return with_column_from(docs, text_column, text_column, StringType(), start).select(docs.columns)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
