"""Toxicity scores that see through disguised spelling.

A disguised word (``1d10t``, ``i.d.i.o.t``, ``i d i o t``, ``idiooot``) is a noisy version of a plain
one. Its possible readings form a lattice: a digit or symbol may stand for a letter, a long run of
one letter for one or two, and single letters in a row for a word. Viterbi search picks the reading
that a character trigram model of the whole corpus finds most likely; a word without such signs has
one reading and needs no search. Signs at the edge of a word (``!diot``) are punctuation or letters, and
a letter written twice (``stuupid``) may stand for one: both readings are held against the known words.
A logistic model then scores the restored words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tavola.llm.texts import WordIndex, label_sample, settled, slices, strings, with_column_from

# Letters that digits and symbols stand for in disguised words.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
EDGES = ".,;:!?\"'()[]{}<>*#%&~_-|/\\=^`«»„“”‘’…¿¡"
SEPARATORS = ".-_*'~/,"
SYMBOLS = 64
SUBSTITUTE_COST = 1.0
BREAK_COST = 4.0
TELLING = 8
SURE = 10

_RUN = re.compile(r"(.)\1\1")
_RUNS = re.compile(r"(.)\1*")
_DRAWN = re.compile(r"(.)\1+")
_LONG_RUN = re.compile(r"(.)\1{2,}")
_LETTER = re.compile(r"[^\W\d_]")
_SIGN = re.compile(r"[@$!|+(€£]")
_SIGNS_BEFORE = re.compile(r"[@$!|+(€£]{1,3}$")
_SIGNS_AFTER = re.compile(r"[@$!|+(€£]{1,3}")
_NUMBER = re.compile(r"[$€£+(!|]*[0-9][0-9.,:/()+-]*[$€£%!|]*")
_PUNCTUATION = re.compile(r"(?<![,.;:?\"'&%#*~])[,.;:?\"'&%#*~]++(?=\s|\Z)")
_SYMBOL_TAIL = re.compile(r"([^\w\s])\1{2,}$|^([^\w\s])\2{2,}")


def _letter_classes() -> np.ndarray:
    """Class of each code point below 256: 0 no letter, 1-26 a-z, then the accented letters."""
    classes = np.zeros(256, np.int64)
    classes[97:123] = np.arange(1, 27)
    classes[0xDF:0x100] = np.arange(27, 60)
    classes[0xF7] = 0
    return classes


_CLASSES = _letter_classes()


def letter_codes(text: str) -> np.ndarray:
    """Letter class of every code point; letters beyond Latin-1 share one class."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 256, _CLASSES[np.minimum(points, 255)], 60)


@lru_cache(10_000)
def _codes(letters: str) -> list[int]:
    return letter_codes(letters).tolist()


def character_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Cost (negative log-likelihood) of each letter after two others, counted over all documents.

    The table has 64 x 64 x 64 entries at any corpus size, with one added to each count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in slices(batches):
            codes = letter_codes("  " + "  ".join(strings(batch)).lower() + "  ")
            first, second, third = codes[:-2], codes[1:-1], codes[2:]
            first = np.where(second == 0, 0, first)  # what ends the word before doesn't count
            seen += np.bincount((first * SYMBOLS + second) * SYMBOLS + third, minlength=SYMBOLS ** 3)
        gram = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"gram": gram, "times": seen[gram]})

    counts = np.ones(SYMBOLS ** 3)
    rows = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "gram long, times long")
    for gram, times in rows.groupBy("gram").agg(F.sum("times")).collect():
        counts[gram] += times
    table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def is_disguised(word: str) -> bool:
    """Whether a lower-case word has more than one reading."""
    if word.isalpha():
        return _RUN.search(word) is not None
    return _LETTER.search(word) is not None or (_SIGN.search(word) is not None and not _NUMBER.fullmatch(word))


def decode(word: str, costs: np.ndarray, spaced: bool = False) -> str:
    """The likeliest reading of a lower-case word; with ``spaced``, it may hold several words."""
    steps: list[list[tuple[str, float]]] = []
    at = 0
    while at < len(word):
        char, end = word[at], at + 1
        while end < len(word) and word[end] == char:
            end += 1
        run = end - at
        readings = [(char, 0.0)] if _LETTER.match(char) else [(x, SUBSTITUTE_COST) for x in STANDS_FOR.get(char, "")]
        if not readings or char in SEPARATORS:
            steps.append([*readings, ("", 0.0 if char in SEPARATORS else SUBSTITUTE_COST)])
        elif run > 2:
            steps.append([(x * times, cost) for x, cost in readings for times in (1, 2)])
        else:
            steps += [readings] * run
        if spaced and end < len(word):
            steps.append([("", 0.0), (" ", BREAK_COST)])
        at = end
    # state: the classes of the last two letters; value: cost and the choices made, as a linked list
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for readings in steps:
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (first, second), (cost, chosen) in paths.items():
            for letters, extra in readings:
                a, b, total = first, second, cost + extra
                for code in _codes(letters):
                    total += costs.item(a, b, code)
                    a, b = b, code
                if (a, b) not in reached or total < reached[a, b][0]:
                    reached[a, b] = (total, (chosen, letters))
        paths = reached
    _, chosen = min(((cost + float(costs[a, b, 0]), chosen) for (a, b), (cost, chosen) in paths.items()), key=lambda x: x[0])
    letters = []
    while chosen:
        chosen, last = chosen
        letters.append(last)
    return "".join(reversed(letters))


def _core(word: str) -> str:
    return _SYMBOL_TAIL.sub("", word).strip(EDGES) if not word.isalpha() else word


def _with_edges(word: str, core: str) -> list[str]:
    """``core`` with the signs beside it that may be letters, up to three on each side."""
    at = word.find(core)
    before, after = _SIGNS_BEFORE.search(word[:at]), _SIGNS_AFTER.match(word[at + len(core):])
    if not core or not (before or after):
        return []
    before, after = before[0] if before else "", after[0] if after else ""
    return [before[i:] + core + after[:j] for i in range(len(before) + 1) for j in range(len(after) + 1) if i < len(before) or j]


class Restorer:
    """Restores the words of texts, each distinct word once."""

    def __init__(self, costs: np.ndarray):
        self._word = lru_cache(100_000)(lambda word: decode(word, costs))
        self.readings = lru_cache(100_000)(self._readings)
        self._letters = lru_cache(10_000)(lambda word: decode(word, costs, spaced=True))

    def word(self, word: str) -> str:
        core = _core(word)
        return self._word(core) if is_disguised(core) else core if core.isalpha() else ""

    def _readings(self, word: str) -> list[str]:
        """The restored word, then what it may be with signs at its edges as letters and with double letters."""
        first = self.word(word)
        if not (_SIGN.search(word) or _RUN.search(word)):
            return [first]
        core = _core(word)
        others = {_LONG_RUN.sub(r"\1\1", other) for other in [core, *_with_edges(word, core)]}
        return [first, *sorted({self._word(other) if is_disguised(other) else other for other in others if is_disguised(other) or other.isalpha()} - {first})]

    def spaced_words(self, index: WordIndex) -> Iterator[tuple[int, str]]:
        """(list number, word) for each word spelled as three or more single characters in a row."""
        letter = [w if len(w) == 1 else _core(w) if len(w) < 5 and not w.isalpha() else "" for w in index.words]  # the last may end in "!"
        single = np.fromiter((len(w) == 1 and (w.isalpha() or w in STANDS_FOR) for w in letter), bool, len(letter))
        here = np.flatnonzero(single[index.codes]) if len(index.codes) else np.empty(0, np.int64)
        if len(here) < 3:
            return
        owner = np.searchsorted(index.bounds, here, side="right") - 1
        breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(owner) != 0)) + 1
        for run in np.split(here, breaks):
            if len(run) >= 3:
                letters = "".join(letter[code] for code in index.codes[run])
                if _LETTER.search(letters):
                    words = self._letters(letters).split()
                    for word in [*words, *map("".join, zip(words, words[1:]))]:  # a break may be misplaced
                        yield int(np.searchsorted(index.bounds, run[0], side="right") - 1), word


def beginnings(word: str) -> tuple[str, ...]:
    """The first four and first five letters of a restored word, marked as parts of words."""
    return (word[:4] + "*", word[:5] + "*") if len(word) > 4 else ()


def squeezed(word: str) -> str:
    """The word with each run of one letter written once."""
    return _DRAWN.sub(r"\1", word)


def draws_out(word: str, plain: str) -> bool:
    """Whether ``word`` is ``plain`` with letters repeated."""
    return squeezed(word) == squeezed(plain) and all(len(a[0]) >= len(b[0]) for a, b in zip(_RUNS.finditer(word), _RUNS.finditer(plain)))


def _look_alikes(words: Iterable[str], telling: Iterable[str], parts: set[str]) -> list[str]:
    """Those of ``words`` that could be taken for a telling one if they were not known themselves."""
    telling = list(telling)
    shapes = set(map(squeezed, telling))
    cut = {word[i:len(word) - j] for word in telling for i in range(4) for j in range(4)}
    return [word for word in words if word in cut or squeezed(word) in shapes or not parts.isdisjoint(beginnings(word))]


class Features:
    """Numbers of the features that a model knows: whole words, and beginnings that stand for rare words.

    A known word counts as itself alone, so ``worth`` says nothing about ``worthless``.
    """

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers
        self._heads = {name[:4] for name in numbers}
        self._shapes: dict[str, list[str]] = {}
        for name in numbers:
            if not name.endswith("*"):
                self._shapes.setdefault(squeezed(name), []).append(name)

    def of(self, readings: list[str]) -> tuple[int, ...]:
        """Features of a word: the first known reading, one with letters repeated, or how the word begins."""
        for word in readings:
            if word in self.numbers:
                return (self.numbers[word],)
        for word in readings:
            for plain in self._shapes.get(squeezed(word), ()):
                if draws_out(word, plain):
                    return (self.numbers[plain],)
        return tuple(self.numbers[name] for name in beginnings(readings[0]) if name in self.numbers)

    def candidates(self, words: list[str]) -> list[int]:
        """Numbers of the words that have another spelling or begin like a known feature."""
        if not self.numbers:
            return []
        points = np.frombuffer("\n".join(words).encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        runs = np.flatnonzero((points[2:] == points[1:-1]) & (points[1:-1] == points[:-2]))
        odd = ~np.fromiter(map(str.isalpha, words), bool, len(words))
        odd[np.searchsorted(ends, runs, side="right")] = True
        for number in np.unique(np.searchsorted(ends, np.flatnonzero(points[1:] == points[:-1]), side="right")).tolist():
            odd[number] = odd[number] or squeezed(words[number]) in self._shapes
        return np.flatnonzero(odd | np.fromiter((word[:4] in self._heads for word in words), bool, len(words))).tolist()


class NewWords:
    """Numbers every restored word of three letters or more as it comes."""

    def __init__(self):
        self.numbers: dict[str, int] = {}

    def of(self, readings: list[str]) -> tuple[int, ...]:
        return (self.numbers.setdefault(readings[0], len(self.numbers)),) if len(readings[0]) > 2 else ()

    def candidates(self, words: list[str]) -> range:
        return range(len(words))


def _document_features(texts: list[str], restorer: Restorer, features: Features | NewWords) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs."""
    # what ends a word and stands for no letter goes first, so that most words are plain
    index = WordIndex(_PUNCTUATION.sub("", text.lower()).split() for text in texts)
    width = 2
    of_word = np.full((len(index.words), width), -1, np.int64)
    for number in features.candidates(index.words):
        for place, found in enumerate(features.of(restorer.readings(index.words[number]))):
            of_word[number, place] = found
    owners = np.repeat(index.owners(), width)
    found = of_word[index.codes].ravel()
    more = np.array([(owner, number) for owner, word in restorer.spaced_words(index) for number in features.of([word])], np.int64).reshape(-1, 2)
    owners, found = np.concatenate([owners, more[:, 0]]), np.concatenate([found, more[:, 1]])
    size = max(len(features.numbers), 1)
    pairs = np.unique((owners * size + found)[found >= 0])
    return pairs // size, pairs % size


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, and the weight of each feature that speaks for toxicity.

    Words with weight zero are there because they look like toxic ones.
    """

    costs: np.ndarray
    weights: dict[str, float]
    cut: float

    def chance(self, total: np.ndarray) -> np.ndarray:
        """Score of texts whose feature weights add up to ``total``: a half at the cut."""
        return 1 / (1 + np.exp(np.clip(4 - 4 * total / self.cut, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", max_labelled: int = 20_000, min_documents: int = 3) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents; the character model reads all.

    Each group of near copies counts once: of the documents whose smallest hash of three words in a row is
    the same, one is taken. Words found in ``min_documents`` documents are judged by themselves, rarer ones
    by how they begin. Features found in more toxic documents than chance explains, and ``TELLING`` times as often in
    toxic ones, are weighed together by logistic regression with weights of zero or more, so words that only
    travel along with telling ones get little weight. A word that is in very many toxic documents and in no
    clean one is enough by itself. Without toxic labels every score is low.
    """
    costs = character_model(docs, text_column)
    chosen = label_sample(labels, id_column, label_column, max_labelled)
    sample = settled(docs.select(F.col(id_column).alias("_key"), F.col(text_column).alias("text"))
                     .join(F.broadcast(chosen), "_key").groupBy(_copies_of(F.col("text"))).agg(F.min(F.struct("_key", "text", "_label")).alias("first"))
                     .select("first.text", "first._label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in slices(batches):
            words = NewWords()
            owners, found = _document_features(strings(batch), restorer, words)
            toxic, size = batch.column("_label").to_numpy()[owners], len(words.numbers)
            yield pa.RecordBatch.from_pydict({
                "name": pa.array(list(words.numbers), pa.string()), "toxic": np.bincount(found, toxic, size).astype(np.int64),
                "clean": np.bincount(found, 1 - toxic, size).astype(np.int64)})

    totals = dict(sample.groupBy("_label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return ToxicityModel(costs, {}, 1.0)
    words = settled(sample.mapInArrow(count, "name string, toxic long, clean long").groupBy("name")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    rare = F.col("toxic") + F.col("clean") < min_documents
    starts = F.explode(F.array(*(F.concat(F.substring("name", 1, size), F.lit("*")) for size in (4, 5))))
    begun = (words.where(rare & (F.length("name") > 4)).select(starts.alias("name"), "toxic")
             .groupBy("name").agg(F.sum("toxic").alias("toxic")).where(F.col("toxic") >= min_documents))
    common = words.where(~rare).toArrow()
    # so many that hardly any of the words is in that many toxic documents, and no others, by chance
    least = max(min_documents, np.log(max(len(common), 1)) / -np.log(min(toxic / (toxic + clean), 0.5)))
    telling = lambda toxic_in, clean_in: (toxic_in >= least) & (toxic_in * max(clean, 1) > TELLING * clean_in * toxic)
    told = telling(common.column("toxic").to_numpy(), common.column("clean").to_numpy())
    common, parts = common.column("name").to_pylist(), {row.name for row in begun.select("name").collect()}
    known = _look_alikes(common, (word for word, tells in zip(common, told) if tells), parts)
    names = {name: number for number, name in enumerate([*known, *parts])}

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, features = Restorer(costs), Features(names)
        for batch in slices(batches):
            owners, found = _document_features(strings(batch), restorer, features)
            parts = np.split(found.astype(np.int32), np.cumsum(np.bincount(owners, minlength=batch.num_rows))[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(parts, pa.list_(pa.int32()))], ["label", "found"])

    rows = sample.mapInArrow(collect, "label int, found array<int>").toArrow()
    found = rows.column("found").combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    owners = np.repeat(np.arange(len(sizes)), sizes)
    present, label = found.flatten().to_numpy(), rows.column("label").to_numpy()
    toxic_in = np.bincount(present, label[owners], len(names))
    clean_in = np.bincount(present, minlength=len(names)) - toxic_in
    tells = telling(toxic_in, clean_in)
    owners, present = owners[tells[present]], present[tells[present]]
    weights = _logistic(owners, present, label, len(names))
    weights[weights < 0.05] = 0
    cut = _cut(np.bincount(owners, weights[present], len(label)), label)
    # As many words are tried, some would miss all clean documents by chance, if only rarely; these are beyond that.
    sure = (clean_in == 0) & (toxic_in >= SURE * np.log(20 * max(tells.sum(), 1)))
    weights[sure] = np.maximum(weights[sure], 1.25 * cut)
    weighed = {name for name, number in names.items() if weights[number]}
    kept = {*weighed, *_look_alikes(known, weighed.difference(parts), weighed & parts)}
    return ToxicityModel(costs, {name: float(weights[number]) for name, number in names.items() if name in kept}, cut)


def _copies_of(text: Column) -> Column:
    """A hash that near copies of a text most likely share, and different texts hardly ever."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    following = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))), F.slice(words, 2, F.size(words)), F.slice(words, 3, F.size(words)))
    return F.array_min(F.transform(following, lambda three: F.xxhash64(three)))


def _cut(totals: np.ndarray, labels: np.ndarray, clean_above: float = 0.001) -> float:
    """The lowest total that at most ``clean_above`` of the clean documents pass, moved halfway to the next toxic one."""
    passed = float(np.quantile(totals[labels == 0], 1 - clean_above, method="higher")) if (labels == 0).any() else 0.0
    above = totals[(labels == 1) & (totals > passed)]
    return max((passed + float(above.min())) / 2 if len(above) else passed + 1, 0.1)


def _logistic(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, width: int,
              steps: int = 300, rate: float = 0.1, shrink: float = 1e-4) -> np.ndarray:
    """Logistic regression on present features by Adam, with weights kept at zero or more."""
    values = np.zeros(width + 1)
    values[-1] = -2.0
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    balance = (balance + 1 / len(labels)) / 2
    for step in range(1, steps + 1):
        score = values[-1] + np.bincount(rows, values[columns], len(labels))
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) * balance
        slope = np.append(np.bincount(columns, error[rows], width) + shrink * values[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        values[:-1] = np.maximum(values[:-1], 0)
    return values[:-1]


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", into: str = "toxicity", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``into``: from 0 to 1, higher when toxic is likelier.

    Every text is read whole. Null and empty texts get the score of a text without telling words.
    A column of that name in ``docs`` is replaced; ``keep_text`` tells whether the texts stay.
    """
    names = {name: number for number, name in enumerate(model.weights)}
    weights = np.array([*model.weights.values(), 0.0])

    def start():
        restorer, features = Restorer(model.costs), Features(names)

        def work(texts: list[str | None]) -> pa.Array:
            owners, found = _document_features([text or "" for text in texts], restorer, features)
            return pa.array(model.chance(np.bincount(owners, weights[found], len(texts))))

        return work

    return with_column_from(docs, text_column, into, DoubleType(), start, keep_text)
