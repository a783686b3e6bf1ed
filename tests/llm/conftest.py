"""Made-up texts for the tests of the corpus operators."""

import random

import pytest


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("aeiounrstlm", k=rng.randrange(2, 7))) for _ in range(count))


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Invented documents: plain ones, exact and near copies, null, empty and very long texts."""
    rng = random.Random(7)
    texts: list[str | None] = [words(rng, rng.randrange(1, 120)) for _ in range(120)]
    for source in (3, 3, 3, 10, 11):
        texts.append(texts[source])
    for source in (20, 21, 22, 23):
        copy = words(rng, 400).split()
        texts.append(" ".join(copy))
        copy[source] = "changed"
        texts.append(" ".join(copy))
    texts += [None, None, "", "   \n\t ", "One", "one", "é ß Ünï", words(rng, 30000)]
    return list(enumerate(texts))
