"""The best-matching documents of many queries, from posting lists built for those queries.

Documents are indexed in blocks, each with the posting lists of the queries'
terms.  A block is searched for one query at a time: the short lists are summed
into accumulators, which then count as one more list with a highest score.  All
lists are walked together in document order, and a long list is only looked up
for documents that could still enter the query's best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.staging import staged
from marquee.tables import load_table

#: Makes a text lower-case and leaves blanks between its terms: ASCII letters, digits and all other characters.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Queries searched in one pass over the documents; more take more passes.
QUERIES_AT_ONCE = 5000
#: Postings and documents of a block, and documents looked at between two updates of the entry score.
BLOCK_POSTINGS, BLOCK_DOCS, STEP = 1 << 20, 1 << 16, 4096
#: A list that holds fewer than this share of a block's documents is short.
SHORT = 1 / 32
BLOCK_SCHEMA = "doc_ids binary, n_terms binary, terms binary, ends binary, docs binary, counts binary"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()


@dataclass(frozen=True)
class Corpus:
    """What the scores need to know of all documents: their number, their terms and the weight of each query term."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def damping(self, n_terms: np.ndarray) -> np.ndarray:
        """How much a document's length holds back its scores: 100 at the mean length."""
        return 50 + 50 * n_terms * self.n_docs // max(1, self.n_terms)


def _posting_blocks(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Posting lists of the vocabulary's terms, as rows of up to ``BLOCK_DOCS`` documents."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, terms, places, counts = [], [], [], [], []

        def block() -> pa.RecordBatch:
            term = np.array(terms, "<i4")
            order = np.argsort(term, kind="stable")
            found, sizes = np.unique(term, return_counts=True)
            columns = (np.array(ids, "<i8"), np.array(lengths, "<i8"), found, np.cumsum(sizes).astype("<i4"),
                       np.array(places, "<i4")[order], np.array(counts, "<i4")[order])
            for column in (ids, lengths, terms, places, counts):
                column.clear()
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                              [f.split()[0] for f in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                if not words:
                    continue
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                terms += found.keys()
                counts += found.values()
                places += [len(ids)] * len(found)
                ids.append(doc_id)
                lengths.append(len(words))
                if len(terms) >= BLOCK_POSTINGS or len(ids) >= BLOCK_DOCS:
                    yield block()
        if ids:
            yield block()

    return docs.mapInArrow(index, BLOCK_SCHEMA)


def _statistics(blocks: DataFrame, n_vocabulary: int) -> Corpus:
    """Sums over all blocks; only one number for each query term reaches the driver."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(n_vocabulary, np.int64), 0, 0
        for batch in batches:
            for lengths, terms, ends in zip(*(batch.column(c).to_pylist() for c in ("n_terms", "terms", "ends"))):
                lengths = np.frombuffer(lengths, "<i8")
                n_docs, n_terms = n_docs + len(lengths), n_terms + int(lengths.sum())
                holding[np.frombuffer(terms, "<i4")] += np.diff(np.frombuffer(ends, "<i4"), prepend=0)
        sums = np.concatenate([holding, [n_docs, n_terms]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["what", "n"])

    sums = blocks.select("n_terms", "terms", "ends").mapInArrow(add_up, "what long, n long").groupBy("what").sum("n")
    total = np.zeros(n_vocabulary + 2, np.int64)
    for what, n in sums.collect():
        total[what] = n
    *holding, n_docs, n_terms = total.tolist()
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding]
    return Corpus(n_docs, n_terms, np.array(weights, np.int64))


class Best:
    """The ``k`` best documents that one query has met."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)
        self.entry = 1  # a document needs this score to get in

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.entry
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            first = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.k:
                self.entry = int(self.scores[-1])


class Block:
    """The posting lists of one block; each posting's score is known from the start."""

    def __init__(self, row: dict[str, bytes], corpus: Corpus):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.docs = np.frombuffer(row["docs"], "<i4")
        terms, ends = np.frombuffer(row["terms"], "<i4"), np.frombuffer(row["ends"], "<i4")
        tf = np.frombuffer(row["counts"], "<i4").astype(np.int64)
        damping = corpus.damping(np.frombuffer(row["n_terms"], "<i8"))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        weights = np.repeat(corpus.weights[terms], ends - starts)
        self.scores = weights * (1_000_000_000 * tf // (1000 * tf + 20 * damping[self.docs]))
        highest = np.maximum.reduceat(self.scores, starts) if len(terms) else self.scores
        self.lists = {t: (s, e, h) for t, s, e, h in zip(terms.tolist(), starts.tolist(), ends.tolist(), highest.tolist())}

    def search(self, query: list[int], best: Best) -> None:
        """Bring ``best`` up to date with this block's documents."""
        found = [self.lists[t] for t in query if t in self.lists]
        short = [(s, e) for s, e, _ in found if e - s < SHORT * len(self.doc_ids)]
        lists = [(h, self.docs[s:e], self.scores[s:e]) for s, e, h in found if e - s >= SHORT * len(self.doc_ids)]
        if short:
            docs = np.concatenate([self.docs[s:e] for s, e in short])
            docs, at = np.unique(docs, return_inverse=True)
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, at, np.concatenate([self.scores[s:e] for s, e in short]))
            lists.append((int(sums.max()), docs, sums))
        lists.sort(key=lambda x: x[0])
        within = np.cumsum([h for h, *_ in lists])  # the most that a list and all before it can add up to
        for start in range(0, len(self.doc_ids), STEP):
            # Lists that cannot lift a document to the entry score by themselves bring no document of their own.
            leading = int(np.searchsorted(within, best.entry))
            if leading == len(lists):
                return
            parts = []
            for _, docs, scores in lists[leading:]:
                a, b = np.searchsorted(docs, (start, start + STEP))
                parts.append((docs[a:b] - start, scores[a:b]))
            sums = np.zeros(STEP, np.int64)
            for docs, scores in parts:
                sums[docs] += scores
            docs = np.flatnonzero(sums)
            sums = sums[docs]
            for k in range(leading - 1, -1, -1):
                hopeful = sums + within[k] >= best.entry
                docs, sums = docs[hopeful], sums[hopeful]
                if not len(docs):
                    break
                _, holding, scores = lists[k]
                at = np.minimum(np.searchsorted(holding, docs + start), len(holding) - 1)
                sums = sums + np.where(holding[at] == docs + start, scores[at], 0)
            best.add(self.doc_ids[docs + start], sums)


def _search_blocks(blocks: DataFrame, queries: dict, corpus: Corpus, k: int) -> DataFrame:
    """The ``k`` best documents of each query among those that one task sees."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for row in range(len(batch)):
                block = Block(batch.slice(row, 1).to_pylist()[0], corpus)
                for terms, so_far in zip(queries.values(), best):
                    block.search(terms, so_far)
        for item, so_far in zip(queries, best):
            n = len(so_far.ids)
            yield pa.RecordBatch.from_arrays([pa.array([item] * n, pa.int64()), pa.array(so_far.ids), pa.array(so_far.scores)],
                                             ["item_id", "doc_id", "score"])

    return blocks.mapInArrow(search, "item_id long, doc_id long, score long")


def _first(scored: DataFrame, k: int, *keys: str) -> DataFrame:
    ranked = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Rank all documents for each item by the terms they share.

    A term is a run of letters, digits and characters outside ASCII, with A-Z
    lower-cased.  Rare terms count more, repeats within a document count less
    and less, and long documents are held back.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each
    item's ``k`` best documents with a score above 0; equal scores come in order
    of ``doc_id``.  Null and empty texts have no terms: such documents are not
    counted and such items get no rows.  Documents without a ``doc_id`` are left
    out of everything.  Repeated documents are ranked and counted one by one;
    rows with one ``item_id`` are one item with all their terms.  Other columns
    are ignored, and texts may have any length.
    """
    spark, passes = docs.sparkSession, max(1, math.ceil(items.count() / QUERIES_AT_ONCE))
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    results = []
    for n in range(passes):
        some = items.select(F.col("item_id").cast("long"), "text")
        some = some.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n) if passes > 1 else some
        vocabulary: dict[bytes, int] = {}
        queries: dict[int | None, dict[int, None]] = {}
        for item_id, text in some.toLocalIterator():
            found = (vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(text))
            queries.setdefault(item_id, {}).update(dict.fromkeys(found))
        blocks = staged(_posting_blocks(docs, vocabulary), "posting-blocks")
        corpus = _statistics(blocks, len(vocabulary))
        results.append(_search_blocks(blocks, {i: list(terms) for i, terms in queries.items()}, corpus, k))
    # Each task gives up to k documents for an item, so they are ranked in groups before they meet.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scored = reduce(DataFrame.unionByName, results).withColumn("of", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    return _first(_first(scored, k, "of"), k).select("item_id", "rank", "doc_id", "score")


def best_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"), k=50)
