"""Quality and toxicity models on invented, labelled texts, judged on texts kept from training."""

import random

import numpy as np
import pytest

from tavola.llm import quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; the insults are made up too, and partly disguised in the held-out half."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 8))) for _ in range(900)] + ["grobnik", "fuzzlewit"] * 2
    rows = []
    for i in range(1200):
        words = rng.choices(vocabulary[:900], k=rng.randrange(20, 200))
        toxic, poor = i % 5 == 0, i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "fuzzlewit"] if i < 600 else ["gr0bnik", "g.r.o.b.n.i.k", "fuzzzlewit", "f u z z l e w i t", "grobnik"])
        if poor:
            words = [word.upper() + "!!" for word in words] if i % 8 else [word for word in words[:9] for _ in range(12)] + words[-3:]
        rows.append((i, " ".join(words), int(not poor), int(toxic)))
    rows += [(2000, None, None, None), (2001, "", 1, 0), (2002, "x" * 200_000, None, None), (None, "no id", 1, 1), (2003, "both", 1, 1), (2003, "both", 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_disguises_are_read(spark, labelled):
    costs = toxicity.character_model(labelled)
    for disguised, plain in {"gr0bnik": "grobnik", "fuzzzlewit": "fuzzlewit", "g-r-o-b-n-i-k": "grobnik", "gr08n!k": "grobnik"}.items():
        assert toxicity.decode(disguised, costs) == plain
    assert not toxicity.is_disguised("grobnik") and toxicity.Restorer(costs).word("(grobnik)...") == "grobnik"


def test_toxicity_on_held_out_texts(labelled):
    docs = labelled.select("doc_id", "text", "toxic")
    model = toxicity.fit(docs, labelled.where("doc_id < 600 or doc_id >= 2001"))
    got = [r for r in toxicity.score(docs, model, into="toxic").collect() if r.doc_id is not None and 600 <= r.doc_id < 1200]
    right = np.mean([(r.toxic >= 0.5) == (r.doc_id % 5 == 0) for r in got])
    assert right > 0.97
    blank = toxicity.fit(docs, labelled.limit(0))
    assert all(0 <= r.toxic < 0.5 for r in toxicity.score(docs, blank, into="toxic").collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labelled)).count() == 0


def test_clean_words_that_begin_like_toxic_ones(spark):
    """Invented texts: the toxic words are made up, and clean words, common and unseen ones, share five letters with them."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 8))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=40) + [["grobnik", "fuzzlewit"][i // 4 % 2] if i % 4 == 0 else "grobnal"])) for i in range(400)]
    rows += [(1000, "grobnik"), (1001, "grobnal"), (1002, "fuzzlewit"), (1003, "fuzzlorn")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 1000").collect()}
    assert [scores[i] >= 0.5 for i in range(1000, 1004)] == [True, False, True, False]


def test_copies_count_once_and_one_toxic_word_is_enough(spark):
    """Invented texts; the toxic words are made up. One toxic text has 300 near copies, whose other words are harmless."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 8))) for _ in range(400)]
    toxic = ["grobnik", "fuzzlewit", "snarfle", "blortag"]
    rows = [" ".join(rng.choices(plain, k=40) + (rng.sample(toxic, 3) if i % 4 == 0 else [])) for i in range(1200)]
    copied = "harmless neighbours travel along with grobnik fuzzlewit " + " ".join(rng.choices(plain, k=60))
    rows += [f"{copied} {rng.choice(plain)}" for _ in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i >= 1200)) for i in range(len(rows))], "doc_id long, toxic int")
    asked = [f"you are {word}" for word in toxic] + ["harmless neighbours travel along", "you are"]
    docs = spark.createDataFrame(list(enumerate(rows + asked)), "doc_id long, text string")
    scores = {r.text: r.toxicity >= 0.5 for r in toxicity.score(docs, toxicity.fit(docs, labels)).where(f"doc_id >= {len(rows)}").collect()}
    assert scores == {text: number < 4 for number, text in enumerate(asked)}


def test_signs_at_edges_and_double_letters(spark):
    """Invented texts; the toxic words are made up."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeoumnrst", k=rng.randrange(3, 8))) for _ in range(300)] + ["looker"]
    toxic = ["irbnik", "fuzzlewit", "ags", "loker"]
    rows = [(i, " ".join([*rng.choices(plain, k=40), toxic[i // 4 % 4] if i % 4 == 0 else "looker"])) for i in range(800)]
    bad = ["!rbnik", "(!rbnik!)", "irrbnik", "fuzlewwit fuzzlewwit", "@9$", "irbnik!"]
    good = ["$99", "+49", "(95)", "looker", "rbnak!", "!!!", "|", ""]
    docs = spark.createDataFrame(rows + [(1000 + i, text) for i, text in enumerate(bad + good)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scores = {r.text: r.toxicity >= 0.5 for r in toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 1000").collect()}
    assert scores == dict.fromkeys(bad, True) | dict.fromkeys(good, False)


def test_quality_on_held_out_texts(labelled):
    docs = labelled.select("doc_id", "text", "quality")
    model = quality.fit(docs, labelled.where("doc_id < 600 or doc_id >= 2001"))
    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.quality <= 1 for r in rows)
    got = [r for r in rows if r.doc_id is not None and 600 <= r.doc_id < 1200]
    assert np.mean([(r.quality >= 0.5) == (r.doc_id % 4 != 0) for r in got]) > 0.97
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labelled)).count() == 0


def test_junk_of_an_unknown_kind_is_poor(spark):
    """Invented texts: of three kinds of junk, one at a time is left out of training."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 8))) for _ in range(900)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randrange(30, 200))) for _ in range(800)]
    junk = {"shouted": lambda words: [word.upper() + "!!" for word in words], "marked": lambda words: [word + rng.choice(["###", "$$$"]) for word in words],
            "repeated": lambda words: [word for word in words[:9] for _ in range(12)]}
    rows = [(text, None) for text in plain] + [(" ".join(make(text.split())), kind) for kind, make in junk.items() for text in plain[:120]]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, kind string").cache()
    for kind in junk:
        labels = docs.where("doc_id % 2 = 0").where(f"kind is null or kind != '{kind}'").selectExpr("doc_id", "int(kind is null) as quality")
        scored = quality.score(docs, quality.fit(docs, labels)).where("doc_id % 2 = 1").collect()
        assert np.mean([r.quality < 0.5 for r in scored if r.kind == kind]) > 0.9
        assert np.mean([r.quality >= 0.5 for r in scored if r.kind is None]) > 0.97


def test_passages_do_not_depend_on_the_slice():
    rng = random.Random(3)
    counts = np.random.default_rng(3).integers(0, 50, (2, quality.SEQUENCES))
    letters = quality.LetterModel.of(*counts)
    texts = ["".join(rng.choices("ab C.!\n", k=rng.randrange(3000))) for _ in range(30)] + ["", " "]
    together, bags = quality.passage_vectors(texts, letters)
    for number, text in enumerate(texts):
        alone, _ = quality.passage_vectors([text], letters)
        assert alone.shape[0] == (bags == number).sum() == max(1, -(-len(text.split()) // quality.PASSAGE_WORDS))
        np.testing.assert_allclose(alone, together[bags == number], atol=2e-3)


def test_attention_slopes_equal_differences():
    rng = np.random.default_rng(2)
    vectors, bags, labels = rng.normal(size=(40, quality.WIDTH)).astype(np.float32), np.sort(np.append(rng.integers(0, 8, 32), np.arange(8))), np.arange(8) % 2
    model = quality.AttentionModel(vectors)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        score = model.score(vectors, bags)
        return -np.log(np.where(labels == 1, score, 1 - score)).sum()

    slopes = model._slopes(forward := model._forward(vectors, bags), forward["score"] - labels)
    for name, weights in model.weights.items():
        place = tuple(np.array(weights.shape) // 2)
        weights[place] += 1e-5
        above = loss()
        weights[place] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slopes[name][place]) < 1e-3
        weights[place] += 1e-5
