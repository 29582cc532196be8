"""Ranked documents against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from marquee.llm import search
from marquee.llm.search import best_documents, best_documents_job
from marquee.tables import load_table
from tests.conftest import sf_dir
from tests.llm.rows import documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, k):
    """``docs`` and ``items`` as lists of id and text."""
    terms = [(i, Counter(t.translate(LOWER) for t in TERM.findall(text or ""))) for i, text in docs if i is not None]
    terms = [(i, c) for i, c in terms if c]
    n, total, df = len(terms), sum(sum(c.values()) for _, c in terms), Counter(t for _, c in terms for t in c)
    asked, rows = {}, []
    for i, text in items:
        asked.setdefault(i, set()).update(t.translate(LOWER) for t in TERM.findall(text or ""))
    for item, query in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in query}
        scores = []
        for i, c in terms:
            m = 100 - 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in query & c.keys())
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def ranked(df):
    return sorted(map(tuple, df.collect()), key=repr)


def pairs(df, key):
    return [(r[key], r.text) for r in df.collect()]


def test_all_stored_documents(spark):
    docs, items = (load_table(spark, sf_dir("sf0.01"), t) for t in ("documents", "benchmark"))
    assert ranked(best_documents_job(spark, sf_dir("sf0.01"))) == brute_force(pairs(docs, "doc_id"), pairs(items, "item_id"), 50)


def test_small_blocks_and_several_passes(spark, monkeypatch):
    rnd = random.Random(3)
    common = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(rnd.choices(common, k=rnd.randint(0, 60))) for _ in range(700)]
    docs = documents(spark, texts + texts[:90] + ["W1, w1;w2"] * 80)
    items = documents(spark, texts[:25] + ["w1", "nothing alike", "", None]).withColumnRenamed("doc_id", "item_id")
    want = brute_force(pairs(docs, "doc_id"), pairs(items, "item_id"), 7)
    monkeypatch.setattr(search, "BLOCK_DOCS", 100)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 10)
    assert ranked(best_documents(docs.repartition(3), items, k=7)) == want


def test_skipping_over_long_lists_loses_nothing(monkeypatch):
    monkeypatch.setattr(search, "STEP", 32)
    rnd, n = random.Random(4), 3000
    lists = [sorted(rnd.sample(range(n), size)) for size in (5, 40, 90, 700, 1500, 2900)]
    counts, lengths = [[rnd.randint(1, 9) for _ in docs] for docs in lists], [rnd.randint(10, 99) for _ in range(n)]
    raw = lambda values, kind="<i4": np.array(values, kind).tobytes()
    row = {"doc_ids": raw(range(n), "<i8"), "n_terms": raw(lengths, "<i8"), "terms": raw(range(6)),
           "ends": raw(np.cumsum([len(docs) for docs in lists])), "docs": raw(sum(lists, [])), "counts": raw(sum(counts, []))}
    block = search.Block(row, search.Corpus(n, sum(lengths), np.array([9000, 6000, 5000, 1500, 700, 30])))
    scores = np.zeros(n, np.int64)
    for start, end, _ in block.lists.values():
        scores[block.docs[start:end]] += block.scores[start:end]
    best = search.Best(20)
    block.search(list(range(6)), best)
    want = sorted(range(n), key=lambda d: (-scores[d], d))[:20]
    assert best.ids.tolist() == want and best.scores.tolist() == scores[want].tolist()


def test_odd_rows_repeats_and_empty_tables(spark):
    docs = odd_documents(spark).unionByName(documents(spark, prose(20), first_id=50))
    items = spark.createDataFrame([(1, "same words, AGAIN"), (1, "é 日本"), (2, None), (None, "words ein"), (3, "x" * 30_000)],
                                  "item_id long, text string")
    assert ranked(best_documents(docs, items)) == brute_force(pairs(docs, "doc_id"), pairs(items, "item_id"), 50)
    assert best_documents(docs, items.limit(0)).count() == 0
    assert best_documents(documents(spark, []), items).count() == 0
