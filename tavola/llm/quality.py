"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Only the document has a label, yet one passage may decide it. Each
passage is encoded on its own; gated attention, learned from the document labels, weighs the
passages; and the weighted passage representation is scored.

What a passage is encoded from is learned too: how common its letter sequences are in good documents, and
how much more common than in poor ones. Each passage is also told by how unlike good ones it is in all, which
shows kinds of junk that no labelled document had.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tavola.llm.texts import label_sample, settled, slices, strings, with_column_from

PASSAGE_WORDS = 64
SEQUENCES = 1 << 16
STRANGE = (4.0, 12.0)
RARE_SHARES = (0.1, 0.01, 0.001)
WIDTH = 7 + len(RARE_SHARES)

_MIX = np.random.default_rng(11).integers(1, 1 << 62, 256, dtype=np.int64)
_MIX[[9, 10, 11, 12, 13, 32]] = 0
_SPACE = _MIX == 0
_BYTES = np.where(_SPACE, 32, np.arange(256)).astype(np.uint32)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts between line breaks, the numbers of texts that aren't blank, and where these start."""
    stripped = [text.strip() for text in texts]
    filled = np.flatnonzero([bool(text) for text in stripped])
    encoded = [stripped[number].encode("utf-8", "replace") for number in filled]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    return data, filled, np.cumsum([1, *(len(text) + 1 for text in encoded)])[:-1]


def letter_sequences(data: np.ndarray) -> np.ndarray:
    """For each byte but the first and last, a 16-bit hash of it with the bytes beside it; white space is all alike."""
    plain = _BYTES[data]
    return ((plain[:-2] << np.uint32(16) | plain[1:-1] << np.uint32(8) | plain[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LetterModel:
    """For each hashed letter sequence: its cost (negative log-likelihood) in good documents, and how far it speaks for them.

    ``rare`` holds the costs above which only small shares of the good documents' sequences lie.
    """

    costs: np.ndarray
    odds: np.ndarray
    rare: np.ndarray

    @classmethod
    def of(cls, good: np.ndarray, poor: np.ndarray) -> LetterModel:
        """From how often each sequence occurs in good and in poor documents."""
        costs = -np.log((good + 1) / (good + 1).sum())
        # about as many occurrences are needed before a sequence speaks for either side
        doubt = 1e-5
        odds = np.log((good / max(good.sum(), 1) + doubt) / (poor / max(poor.sum(), 1) + doubt))
        order = np.argsort(costs)
        reached = np.cumsum(good[order]) / max(good.sum(), 1)
        rare = costs[order][np.minimum(np.searchsorted(reached, 1 - np.array(RARE_SHARES)), len(order) - 1)]
        return cls(costs.astype(np.float32), odds.astype(np.float32), rare.astype(np.float32))


def passage_vectors(texts: list[str], letters: LetterModel) -> tuple[np.ndarray, np.ndarray]:
    """One row of traits for each passage of ``PASSAGE_WORDS`` words, and the text it belongs to.

    The traits are the mean cost and odds of the passage's letter sequences, the shares of rare ones, the shares of
    words that repeat a neighbour or any other word, and the length of words and passage. A text
    without words is one passage of zeros.
    """
    data, filled, text_starts = _joined(texts)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    owner = filled[np.searchsorted(text_starts, starts, side="right") - 1]
    counts = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.flatnonzero(place % PASSAGE_WORDS == 0)
    empty = np.flatnonzero(counts == 0)
    bags = np.concatenate([owner[first], empty])
    vectors = np.zeros((len(bags), WIDTH), np.float32)
    if len(first):
        words = np.diff(np.append(first, len(starts)))
        opens = starts[first] - 1  # sequences are numbered from the second byte on
        inside = ~space[1:-1]
        size = np.add.reduceat(inside, opens, dtype=np.int32).astype(np.float32)
        found = letter_sequences(data)
        costs = letters.costs[found] * inside
        columns = [np.add.reduceat(costs, opens, dtype=np.float64) / size, np.add.reduceat(letters.odds[found] * inside, opens, dtype=np.float64) / size]
        columns += [np.add.reduceat(costs > least, opens, dtype=np.int32) / size for least in letters.rare]
        spelled = np.add.reduceat(_MIX[data], starts)
        same = np.zeros((2, len(starts)), np.int32)
        for gap in (1, 2):
            same[gap - 1, gap:] = (spelled[gap:] == spelled[:-gap]) & (owner[gap:] == owner[:-gap])
        columns += [np.add.reduceat(row, first) / words for row in same]
        passage = np.repeat(np.arange(len(first)), words)
        order = np.lexsort((spelled, passage))
        again = (np.diff(spelled[order]) == 0) & (np.diff(passage[order]) == 0)
        columns += [np.bincount(passage[order][1:][again], minlength=len(first)) / words, size / words / 10, np.log1p(words) / 5]
        vectors[:len(first)] = np.column_stack(columns)
    order = np.argsort(bags, kind="stable")
    return vectors[order], bags[order]


class AttentionModel:
    """A passage encoder, gated attention over the passages of a text, and a score of their mean.

    ``usual`` are the traits of passages that others are measured against.
    """

    def __init__(self, usual: np.ndarray, encoded: int = 24, gates: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        start = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.centre, self.spread = usual.mean(axis=0), usual.std(axis=0) + 1e-3
        self.weights = {"encode": start(usual.shape[1] + 1, encoded), "shift": np.zeros(encoded, np.float32),
                        "signal": start(encoded, gates), "gate": start(encoded, gates), "attend": start(gates),
                        "judge": start(encoded), "bias": np.zeros(1, np.float32)}

    def _forward(self, vectors: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        first = np.flatnonzero(np.diff(bags, prepend=-1))
        row = np.cumsum(np.diff(bags, prepend=-1) != 0) - 1
        x = np.clip((vectors - self.centre) / self.spread, -8, 8)
        x = np.column_stack([x, np.sqrt((x ** 2).mean(axis=1))])  # the last: how unusual the passage is in all
        coded = np.tanh(x @ w["encode"] + w["shift"])
        signal, gate = np.tanh(coded @ w["signal"]), 1 / (1 + np.exp(-(coded @ w["gate"])))
        pull = np.exp(np.clip((signal * gate) @ w["attend"], -30, 30))
        share = pull / np.add.reduceat(pull, first)[row]
        pooled = np.add.reduceat(share[:, None] * coded, first)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["judge"] + w["bias"], -30, 30)))
        return {"x": x, "coded": coded, "signal": signal, "gate": gate, "share": share, "pooled": pooled,
                "score": score, "first": first, "row": row}

    def score(self, vectors: np.ndarray, bags: np.ndarray) -> np.ndarray:
        """Score of each bag; ``bags`` must be sorted and hold every number from 0 on."""
        return self._forward(vectors, bags)["score"]

    def _slopes(self, f: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        pooled = np.outer(error, w["judge"])[f["row"]]
        use = (f["coded"] * pooled).sum(axis=1)
        pull = f["share"] * (use - np.add.reduceat(f["share"] * use, f["first"])[f["row"]])
        both = np.outer(pull, w["attend"])
        signal = both * f["gate"] * (1 - f["signal"] ** 2)
        gate = both * f["signal"] * f["gate"] * (1 - f["gate"])
        coded = f["share"][:, None] * pooled + signal @ w["signal"].T + gate @ w["gate"].T
        coded *= 1 - f["coded"] ** 2
        return {"encode": f["x"].T @ coded, "shift": coded.sum(axis=0), "signal": f["coded"].T @ signal, "gate": f["coded"].T @ gate,
                "attend": (f["signal"] * f["gate"]).T @ pull, "judge": f["pooled"].T @ error, "bias": error.sum(keepdims=True)}

    def strangers(self, count: int, seed: int = 13) -> np.ndarray:
        """Traits of made-up passages that are far from usual ones in some traits, in either direction."""
        rng = np.random.default_rng(seed)
        width = len(self.centre)
        far = rng.choice([-1, 1], (count, width)) * rng.uniform(*STRANGE, (count, width))
        chosen = rng.random((count, width)) < rng.uniform(0.2, 1, (count, 1))
        return (self.centre + self.spread * np.where(chosen, far, rng.normal(0, 1, (count, width)))).astype(np.float32)

    def learn(self, vectors: np.ndarray, bags: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.02) -> None:
        """Fit all weights to the bags' labels by Adam."""
        share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1)).astype(np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            forward = self._forward(vectors, bags)
            for k, slope in self._slopes(forward, (forward["score"] - labels) * share).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
                change = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (change + 1e-3 * self.weights[k])).astype(np.float32)


def letter_model(sample: DataFrame) -> LetterModel:
    """Letter sequences of the texts labelled good (``_label`` 1) and poor (0), counted where the texts lie."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * SEQUENCES, np.int64)
        for batch in slices(batches):
            labels = batch.column("_label").to_numpy()
            for label in (0, 1):
                data, *_ = _joined([text for text, own in zip(strings(batch), labels) if own == label])
                if len(data) > 2:
                    seen[label * SEQUENCES:][:SEQUENCES] += np.bincount(letter_sequences(data)[~_SPACE[data[1:-1]]], minlength=SEQUENCES)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"place": found, "times": seen[found]})

    totals = sample.mapInArrow(count, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(2 * SEQUENCES)
    counts[totals.column("place").to_numpy()] = totals.column("times").to_numpy()
    return LetterModel.of(good=counts[SEQUENCES:], poor=counts[:SEQUENCES])


@dataclass(frozen=True)
class QualityModel:
    """What is known of letter sequences, and the model that judges passages by them."""

    letters: LetterModel
    attention: AttentionModel

    def score(self, texts: list[str]) -> np.ndarray:
        return self.attention.score(*passage_vectors(texts, self.letters))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", max_labelled: int = 4_000, strangers: float = 0.1) -> QualityModel:
    """Learn from at most ``max_labelled`` labelled documents, each read whole.

    For each document, ``strangers`` made-up passages unlike any good one are learned as poor, so that unknown
    kinds of junk are taken for poor too. With no usable label, the model is untrained and scores every text alike.
    """
    chosen = label_sample(labels, id_column, label_column, max_labelled)
    sample = settled(docs.select(F.col(id_column).alias("_key"), F.col(text_column).alias("text"))
                     .join(F.broadcast(chosen), "_key").select("text", "_label"))
    letters = letter_model(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors, bags = passage_vectors(strings(batch), letters)
            packed = np.split(vectors, np.flatnonzero(np.diff(bags)) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array([x.tobytes() for x in packed], pa.binary())], ["label", "passages"])

    rows = sample.mapInArrow(encode, "label int, passages binary").toArrow()
    parts = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in rows.column("passages").to_pylist()]
    if not parts:
        model = AttentionModel(np.zeros((1, WIDTH), np.float32))
        model.weights["judge"] *= 0
        return QualityModel(letters, model)
    vectors, judged = np.concatenate(parts), rows.column("label").to_numpy()
    bags = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    good = vectors[judged[bags] == 1]
    model = AttentionModel(good if len(good) else vectors)
    made_up = model.strangers(int(strangers * len(parts)) if len(good) else 0)
    model.learn(np.concatenate([vectors, made_up]), np.append(bags, len(parts) + np.arange(len(made_up))), np.append(judged, np.zeros(len(made_up), judged.dtype)))
    return QualityModel(letters, model)


def score(docs: DataFrame, model: QualityModel, text_column: str = "text", into: str = "quality", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``into``: from 0 to 1, higher when good quality is likelier.

    Every passage of a text is read. Null and empty texts count as one empty passage. A column of
    that name in ``docs`` is replaced; ``keep_text`` tells whether the texts stay.
    """
    def start():
        return lambda texts: pa.array(model.score([text or "" for text in texts]).astype(np.float64))

    return with_column_from(docs, text_column, into, DoubleType(), start, keep_text, max_bytes=2 << 20)
