"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

import numpy as np
import pytest
import xxhash

from tavola.llm import near_duplicates as near
from tavola.llm.components import connected_components


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(prints, most):
    """Smallest id of each id's group, by comparing every pair."""
    root = dict.fromkeys(prints)
    for start in sorted(prints):
        if root[start] is None:
            todo = [start]
            while todo:
                node = todo.pop()
                if root[node] is None:
                    root[node] = start
                    todo += [x for x in prints if root[x] is None and (prints[x] ^ prints[node]).bit_count() <= most]
    return root


def test_groups_equal_brute_force(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    expected = {i: slow_fingerprint(t) for i, t in corpus}
    groups = slow_groups(expected, 3)
    got = {r.id: (r.bits & (1 << 64) - 1, r.component) for r in near.near_duplicate_groups(docs, leaf_rows=8).collect()}
    assert got == {i: (expected[i], groups[i]) for i in expected}


@pytest.mark.parametrize("most", [0, 3, 7])
def test_trees_lose_no_close_pair(spark, most):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near_base = base.copy()
    for _ in range(most):
        near_base ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    dense = [int(base[0]) ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12)]
    values = sorted({int(v) for v in [*base, *near_base, *dense]})
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "bits long")
    leaves = near._leaves(rows, len(values), most // 2, 16).collect()
    assert {r.bits for r in leaves} == {v - (1 << 64) if v >> 63 else v for v in values}
    met = {}
    for r in leaves:
        met.setdefault((r.half, r.leaf), set()).add(r.bits & (1 << 64) - 1)
    places = {}
    for leaf, members in met.items():
        for v in members:
            places.setdefault(v, set()).add(leaf)
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= most:
                assert places[a] & places[b]


def test_leaf_links_keep_whole_groups():
    rng = np.random.default_rng(5)
    values = np.unique(np.concatenate([rng.integers(0, 4096, 500, dtype=np.uint64), rng.integers(0, 1 << 62, 400, dtype=np.uint64)]))
    members, firsts = near.leaf_links(values, 1)
    root = slow_groups({int(v): int(v) for v in values}, 1)
    got = {int(v): int(v) for v in values} | {int(m): int(f) for m, f in zip(members, firsts)}
    grouped = lambda of: sorted(sorted(v for v in of if of[v] == r) for r in set(of.values()))
    assert grouped(got) == grouped(root)


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark, corpus):
    rows = [(i, t, "x", 1) for i, t in corpus] + [(3, corpus[3][1], "x", 1), (None, "lost id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component int")
    kept = near.without_near_duplicates(docs)
    groups = slow_groups({i: slow_fingerprint(t) for i, t in corpus}, 3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))
    assert kept.where("doc_id is null").count() == 1
    assert near.without_near_duplicates(docs.limit(0)).count() == 0
