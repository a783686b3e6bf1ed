"""Shards hold the mixture of sources, equal counts and gapless slots."""

from collections import Counter, defaultdict

from tavola.llm.sharding import interleave


def test_every_shard_has_the_mixture(spark):
    sources = ["big"] * 1000 + ["mid"] * 320 + ["few"] * 5 + [None] * 160
    rows = [(i if i % 50 else None, s, 1, "x") for i, s in enumerate(sources)] + [(7, "mid", 1, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard int, slot string")
    placed = interleave(docs, 16)
    got = placed.collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, s, *_ in rows)
    shards = defaultdict(list)
    for row in got:
        shards[row.shard].append(row)
    sizes = [len(shards[shard]) for shard in range(16)]
    assert max(sizes) - min(sizes) <= 1 and len(shards) == 16
    total = Counter(s for _, s, *_ in rows)
    for found in shards.values():
        assert sorted(r.slot for r in found) == list(range(len(found)))
        mixture = Counter(r.source for r in found)
        assert all(abs(mixture[s] - n / 16) <= 2 for s, n in total.items())
    assert sorted(map(str, interleave(docs.repartition(3), 16).collect())) == sorted(map(str, got))
    assert interleave(docs.limit(0), 16).count() == 0
    assert {r.shard for r in interleave(docs.limit(3), 16).collect()} <= set(range(16))
