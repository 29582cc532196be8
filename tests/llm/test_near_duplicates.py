"""SimHash groups, embedding groups and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from marquee.llm import embeddings
from marquee.llm.components import connected_components
from marquee.llm.embeddings import embedding_groups
from marquee.llm.simhash import close_fingerprints, simhash_groups
from tests.llm.rows import documents, odd_documents, prose


def lowest_reachable(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    ring = [(200 + i, 200 + (i + 1) % 15) for i in range(15)]
    links = path + star + ring + [(7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    want = lowest_reachable({x for l in path + star + ring for x in l}, path + star + ring)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints_connect_what_is_close(spark, distance):
    rnd = random.Random(distance)
    prints = set()
    for _ in range(25):
        base = rnd.getrandbits(64)
        for flips in range(5):
            base ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, flips)))
            prints.add(base)
    prints = list(prints)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = close_fingerprints(spark.createDataFrame(rows, "fp long, node long"), distance).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    assert lowest_reachable(range(len(prints)), links) == lowest_reachable(range(len(prints)), close)


def test_simhash_groups_equal_brute_force(spark):
    texts = prose(30, words=300)
    texts += [t.replace(" a", " b", 1) for t in texts[:15]] + texts[:4] + ["", None, "One", "one", "two words"]
    got = {r.doc_id: r for r in simhash_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {i: r.component_id for i, r in got.items()} == lowest_reachable(range(len(texts)), close)


def test_simhash_groups_of_odd_and_no_rows(spark):
    rows = simhash_groups(odd_documents(spark)).collect()
    assert len(rows) == 10
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash_groups(documents(spark, [])).count() == 0


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = [list(map(float, centres[i % 12] + rng.standard_normal(16) * 0.05 * (i % 7))) for i in range(300)]
    vectors += vectors[:5]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: r for r in embedding_groups(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.99 * linked.sum() <= found <= linked.sum()
    want = lowest_reachable(range(len(vectors)), np.argwhere(linked).tolist())
    assert {i: got[i].component_id for i in want} == want
    n = len(vectors)
    assert [(got[i].n_links, got[i].kept) for i in range(n, n + 5)] == [(0, True)] * 5
    assert (got[n + 5].n_links, got[n + 6].component_id, got[n + 6].kept) == (1, n + 5, False)
    assert embedding_groups(df.limit(0)).count() == 0


def test_groups_of_comparisons_stay_bounded(spark, monkeypatch):
    rng = np.random.default_rng(4)
    close = rng.standard_normal(8) + rng.standard_normal((400, 8)) * 0.01
    df = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(close)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 32)
    monkeypatch.setattr(embeddings, "GROUP_ROWS", 64)
    dealt, count = [], embeddings.comparison_groups
    monkeypatch.setattr(embeddings, "comparison_groups", lambda sizes, least: dealt.append(count(sizes, least)) or dealt[-1])
    assert {(r.n_links, r.component_id) for r in embedding_groups(df).collect()} == {(399, 0)}
    assert dealt[0] >= 400 * 400 / 32 / 64
