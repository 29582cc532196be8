"""Removing long passages that a corpus has had before, byte for byte.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

Sorting every suffix of a corpus would move many times its size.  Most suffixes
begin with text that occurs once, so those are found first and stay where they
are.  Every string of ``min_bytes`` bytes names one short gram inside itself,
the one with the smallest hash, and equal strings name equal grams.  Only around
grams that occur twice can a string repeat.  The passages around those are dealt
into buckets by gram, so strings that are equal meet in one bucket, and there
:mod:`marquee.llm.suffixes` sorts the suffixes that begin with them.  A gram that
very many documents share, as that of a license line, would fill its bucket with
passages that differ only at their edges.  Around such grams each string is dealt
on its own, by its digest, and compared by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.staging import staged
from marquee.llm.suffixes import PADDING, first_alike
from marquee.tables import load_table

GRAM_BYTES = 36
#: Places of one gram whose passages are sorted together, at about 5 KB each; around more, strings are dealt one by one.
MOST_TOGETHER = 10_000
#: Positions whose hashes are computed at a time; their arrays fit a processor's cache.
CHUNK = 1 << 15
PLACE = np.uint64((1 << 24) - 1)
FACTOR = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
NO_ID = -(1 << 63)

ANCHORS = "bucket int, keys binary, docs binary, places binary"
FLAGS = "doc long, places binary, common binary"
PASSAGES = "bucket int, text binary, sizes binary, docs binary, prints binary, starts binary"
REMOVALS = "doc long, print long, spans binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM_BYTES bytes from each position on."""
    power, width, part = BYTE_CODES[data], 1, None
    covered = 0
    for bit in range(GRAM_BYTES.bit_length()):
        if GRAM_BYTES >> bit & 1:
            if part is None:
                part, covered = power, width
            else:  # the part so far, then the next ``width`` bytes
                n = len(power) - covered
                part, covered = part[:n] * np.uint64(pow(FACTOR, width, 1 << 64)) + power[covered:], covered + width
        n = len(power) - width
        if 2 * width <= GRAM_BYTES:
            power, width = power[:n] * np.uint64(pow(FACTOR, width, 1 << 64)) + power[width:], 2 * width
    part ^= part >> np.uint64(32)
    part *= np.uint64(0xD6E8FEB86659FD93)
    part ^= part >> np.uint64(29)
    return part


def anchored_runs(data: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that name the same gram.

    ``data`` holds documents one after the other, ``ends`` where each ends.
    Returns for each run its document, the start of its first string, the number
    of strings, the gram's position and the gram's hash.  No string leaves its
    document, and what a run is depends on its document alone.
    """
    grams = min_bytes - GRAM_BYTES + 1
    total = len(data) - min_bytes + 1
    starts, owners, hashes = [], [], []
    for begin in range(0, max(0, total), CHUNK):
        size = min(CHUNK, total - begin)
        whole = gram_hashes(data[begin:begin + size + min_bytes - 1])
        least, width = whole & ~PLACE | np.arange(len(whole), dtype=np.uint64), 1
        while 2 * width <= grams:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < grams:
            least = np.minimum(least[:len(least) - (grams - width)], least[grams - width:])
        owner = (least[:size] & PLACE).astype(np.int64)
        change = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        starts.append(change + begin)
        owners.append(owner[change] + begin)
        hashes.append(whole[owner[change]])
    if not starts:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    start, owner, key = map(np.concatenate, (starts, owners, hashes))
    first = np.r_[True, owner[1:] != owner[:-1]]
    start, owner, key = start[first], owner[first], key[first]
    stop = np.r_[start[1:], total]
    doc = np.searchsorted(ends, owner, "right")  # the strings inside one document name a gram of it
    begins = np.r_[0, ends[:-1]]
    start, stop = np.maximum(start, begins[doc]), np.minimum(stop, ends[doc] - min_bytes + 1)
    real = start < stop
    return doc[real], start[real], (stop - start)[real], owner[real], key[real]


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts without nulls, one after the other, and where each ends."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def _ids(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def _by(key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each value of ``key`` with the rows of ``columns`` that have it, in order."""
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.diff(key[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield (key[rows[0]].item(), *(c[rows] for c in columns))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array([v.tobytes() if isinstance(v, np.ndarray) else v for v in c], kinds[k])
                                       for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) % buckets


def _names(keys: np.ndarray, buckets: int) -> np.ndarray:
    """What tells grams apart: their bucket, and the half of the hash that is compared there."""
    return _bucket(keys, buckets).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _runs(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring positions with one owner."""
    breaks = np.r_[True, (np.diff(at) != 1) | (np.diff(owner) != 0)][:len(at)]
    return np.flatnonzero(breaks), np.flatnonzero(np.r_[breaks[1:], True][:len(at)])


def _removals(doc: np.ndarray, prints: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    out, pairs = [], np.stack([left, right], 1).astype("<i8")
    for one, own_prints, own_pairs in _by(doc, prints, pairs):
        out += [(one, p, own) for p, own in _by(own_prints, own_pairs)]
    return pa.Table.from_batches([_batch(out, REMOVALS)])


def repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Where the repeated strings lie, for ``docs`` with ``doc``, ``print`` and ``text`` (binary), none null.

    No two rows may have both ``doc`` and ``print`` in common.

    Returns ``doc``, ``print`` and ``spans``: starts and ends of what goes, as
    pairs of 64-bit numbers, in no order; a document can have several rows.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most_together = MOST_TOGETHER

    def name_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _texts(batch.column("text"))
            doc, _, _, gram, key = anchored_runs(data, ends, min_bytes)
            place = (gram - np.r_[0, ends][doc]).astype("<u4")
            yield _batch(list(_by(_bucket(key, buckets), key.astype("<u4"), _ids(batch.column("doc"))[doc], place)), ANCHORS)

    def find_repeated(anchors: pa.Table) -> pa.Table:
        key, doc, place = (_joined(anchors.column(c), t) for c, t in (("keys", "<u4"), ("docs", "<i8"), ("places", "<u4")))
        order = np.argsort(key, kind="stable")
        begins = np.flatnonzero(np.r_[True, np.diff(key[order].astype(np.int64)) != 0][:len(order)])
        times = np.diff(np.r_[begins, len(order)])
        times = np.repeat(times, times)
        repeated, common = order[times > 1], times[times > 1] > most_together
        name = np.uint64(anchors.column("bucket")[0].as_py() << 32) | key[repeated].astype(np.uint64)
        return pa.Table.from_batches([_batch([(d, at, np.unique(names[often])) for d, at, names, often in
                                              _by(doc[repeated], place[repeated], name, common)], FLAGS)])

    def single_strings(raw: bytes, begins: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray,
                       ids: np.ndarray, prints: np.ndarray) -> list[tuple]:
        """Rows of PASSAGES for runs around common grams: a digest for each string that is new in this batch."""
        order = np.lexsort((start, prints[doc], ids[doc]))
        doc, start, count = doc[order], start[order], count[order]
        run = np.repeat(np.arange(len(doc)), count)
        at = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        seen, new, digests = set(), np.zeros(len(at), bool), []
        for i, a in enumerate(at.tolist()):
            digest = blake2b(raw[a:a + min_bytes], digest_size=16).digest()
            if digest not in seen:
                seen.add(digest)
                digests.append(digest)
                new[i] = True
        digest = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        own, place = doc[run], at - begins[doc[run]]
        rows = [(buckets + b, d, np.full(len(d), min_bytes, "<u4"), i, p, a.astype("<u4")) for b, d, i, p, a in
                _by(_bucket(digest[:, 0], buckets), digest, ids[own[new]], prints[own[new]], place[new])]
        old = np.flatnonzero(~new)
        left, right = _runs(at[old], run[old])
        first, last = old[left], old[right]
        return rows + [(b, b"", n.astype("<u4"), i, p, a.astype("<u4")) for b, n, i, p, a in
                       _by(_bucket(ids[own[first]].astype(np.uint64) * np.uint64(FACTOR), buckets),
                           at[last] - at[first] + min_bytes, ids[own[first]], prints[own[first]], place[first])]

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _texts(batch.column("text"))
            begins = np.r_[0, ends]
            doc, start, count, gram, key = anchored_runs(data, ends, min_bytes)
            flags = [np.frombuffer(b"".join(f), "<u4") + begins[i] for i, f in enumerate(batch.column("flags").to_pylist())]
            kept = np.isin(gram, np.concatenate(flags)) if flags else np.zeros(0, bool)
            ids, prints = _ids(batch.column("doc")), _ids(batch.column("print"))
            names = np.unique(np.frombuffer(b"".join(n for own in batch.column("common").to_pylist() for n in own), "<u8"))
            common = kept & np.isin(_names(key, buckets), names)
            singles = single_strings(data.tobytes(), begins, doc[common], start[common], count[common], ids, prints) if common.any() else []
            kept &= ~common
            doc, start, size, key = doc[kept], start[kept], count[kept] + min_bytes - 1, key[kept]
            order = np.lexsort((start, prints[doc], ids[doc]))
            raw, seen, new = data.tobytes(), set(), np.zeros(len(order), bool)
            for i, a, b in zip(order.tolist(), start[order].tolist(), (start + size)[order].tolist()):
                passage = raw[a:b]
                if passage not in seen:
                    seen.add(passage)
                    new[i] = True
            at = (start - begins[doc]).astype("<u4")
            rows = [(b, b"".join([raw[s:s + n] for s, n in zip(own.tolist(), sizes.tolist())]), sizes.astype("<u4"), d, p, a)
                    for b, own, sizes, d, p, a in _by(_bucket(key[new], buckets), start[new], size[new], ids[doc][new],
                                                      prints[doc][new], at[new])]
            old = ~new  # the whole passage was in this batch before: it needs no comparison any more
            rows += [(b, b"", sizes.astype("<u4"), d, p, a) for b, sizes, d, p, a in
                     _by(_bucket(ids[doc][old].astype(np.uint64) * np.uint64(FACTOR), buckets), size[old], ids[doc][old],
                         prints[doc][old], at[old])]
            yield _batch(rows + singles, PASSAGES)

    def match_digests(passages: pa.Table) -> pa.Table:
        digest = _joined(passages.column("text"), "<u8").reshape(-1, 2)
        doc, prints, start = (_joined(passages.column(c), t) for c, t in (("docs", "<i8"), ("prints", "<i8"), ("starts", "<u4")))
        order = np.lexsort((start, prints, doc, digest[:, 1], digest[:, 0]))
        again = order[1:][(digest[order[1:]] == digest[order[:-1]]).all(1)]
        left = start[again].astype(np.int64)
        return _removals(doc[again], prints[again], left, left + min_bytes)

    def sort_bucket(passages: pa.Table) -> pa.Table:
        if passages.column("bucket")[0].as_py() >= buckets:
            return match_digests(passages)
        size, doc, prints, start = (_joined(passages.column(c), t) for c, t in
                                    (("sizes", "<u4"), ("docs", "<i8"), ("prints", "<i8"), ("starts", "<u4")))
        size, start = size.astype(np.int64), start.astype(np.int64)
        texts = passages.column("text").to_pylist()
        has_text = np.repeat([len(t) > 0 for t in texts], [len(s) // 4 for s in passages.column("sizes").to_pylist()]).astype(bool)
        gone = [(np.flatnonzero(~has_text), start[~has_text], (start + size)[~has_text])]
        raw = b"".join(texts)
        offset = np.cumsum(np.where(has_text, size, 0)) - np.where(has_text, size, 0)
        order = np.lexsort((start, prints, doc))
        order = order[has_text[order]]
        first: dict[bytes, int] = {}
        new = np.array([first.setdefault(raw[a:a + n], i) == i for i, a, n in
                        zip(order.tolist(), offset[order].tolist(), size[order].tolist())], bool)
        copies, order = order[~new], order[new]
        gone.append((copies, start[copies], (start + size)[copies]))
        if len(order):
            pool = np.frombuffer(b"".join(first) + bytes(PADDING), np.uint8)
            begins = np.cumsum(size[order]) - size[order]
            strings = size[order] - min_bytes + 1
            owner = np.repeat(np.arange(len(order)), strings)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
            at = begins[owner] + inside
            repeated = np.flatnonzero(first_alike(pool, at, min_bytes) != at)
            if len(repeated):  # neighbouring strings go as one span
                breaks = np.r_[True, (np.diff(repeated) > 1) | (np.diff(owner[repeated]) > 0)]
                left, right = repeated[breaks], repeated[np.r_[breaks[1:], True]]
                rows = order[owner[left]]
                gone.append((rows, start[rows] + inside[left], start[rows] + inside[right] + min_bytes))
        rows, left, right = map(np.concatenate, zip(*gone))
        return _removals(doc[rows], prints[rows], left, right)

    flags = (docs.select("doc", "text").mapInArrow(name_grams, ANCHORS).groupBy("bucket").applyInArrow(find_repeated, FLAGS)
             .groupBy("doc").agg(F.collect_list("places").alias("flags"), F.collect_list("common").alias("common")).withColumnRenamed("doc", "flagged"))
    passages = (docs.join(flags, F.col("doc") == F.col("flagged"))
                .select("doc", "print", "text", "flags", "common").mapInArrow(cut_passages, PASSAGES))
    return passages.groupBy("bucket").applyInArrow(sort_bucket, REMOVALS)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted spans without overlap; spans that touch become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[new, 0], reach[np.r_[new[1:], True]]], 1)


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that cuts no UTF-8 character in two."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    while start < end and inside(start):
        start += 1
    while end > start and inside(end):
        end -= 1
    return start, end


def without_spans(text: bytes, spans: np.ndarray, keep_characters: bool) -> bytes:
    """``text`` without the bytes of ``spans``, which are sorted and apart."""
    kept, at = [], 0
    for start, end in spans.tolist():
        if keep_characters:
            start, end = _whole_characters(text, start, end)
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def _cut(docs: DataFrame, min_bytes: int, keep_characters: bool) -> DataFrame:
    """``doc`` (the id, or NO_ID for null), ``n_bytes``, ``n_spans`` and ``kept``, dealt by ``doc``."""
    if not GRAM_BYTES + 32 <= min_bytes <= 125:
        raise ValueError("min_bytes must lie between 68 and 125")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("print", F.xxhash64("text"))
    same = staged(texts.select("doc", "print", F.sha2("text", 256).alias("sha")), "text-sums")
    # Written apart, so that the join deals its rows anew and can split a text with very many copies.
    firsts = staged(same.groupBy("sha").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").withColumnRenamed("sha", "of"), "copied-texts")
    copies = staged(same.join(firsts, F.col("sha") == F.col("of")).where("first < doc")
                    .groupBy(F.col("doc").alias("copied")).agg(F.collect_set("print").alias("prints")), "copies")
    # One shuffle of the texts serves all three places that read them.
    dealt = texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc")
    marked = dealt.join(copies, F.col("doc") == F.col("copied"), "left").select(
        "doc", "print", "text", F.coalesce(F.array_contains("prints", F.col("print")), F.lit(False)).alias("is_copy"), F.lit(1).alias("nth"))
    if not same.groupBy("doc", "print").count().where("count > 1").isEmpty():  # only then are texts sorted to number equal rows
        marked = (marked.withColumn("nth", F.row_number().over(Window.partitionBy("doc", "print").orderBy("is_copy")))
                  .withColumn("is_copy", F.col("is_copy") | (F.col("doc") == NO_ID) & (F.col("nth") > 1)))
    spans = (repeated_spans(marked.where("not is_copy and nth = 1"), min_bytes).groupBy(F.col("doc").alias("cut"))
             .agg(F.collect_list(F.struct("print", "spans")).alias("found")))

    @F.pandas_udf("kept binary, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, own in zip(texts, found):
                if text is None:
                    rows.append((None, None))
                    continue
                merged = merged_spans(np.frombuffer(b"".join(own), "<i8").reshape(-1, 2))
                rows.append((without_spans(text, merged, keep_characters), len(merged)))
            yield pd.DataFrame(rows, columns=["kept", "n_spans"])

    own = F.transform(F.filter("found", lambda f: f["print"] == F.col("print")), lambda f: f["spans"])
    whole = F.col("is_copy") & (F.octet_length("text") >= min_bytes)
    return (marked.join(spans, F.col("doc") == F.col("cut"), "left")
            .withColumn("own", F.when(~F.col("is_copy") & (F.size(own) > 0), own))
            .withColumn("left", cut(F.when(F.col("own").isNotNull(), F.col("text")), F.col("own")))
            .select("doc", F.octet_length("text").cast("long").alias("n_bytes"),
                    F.when(whole, 1).otherwise(F.coalesce("left.n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(whole, F.lit(b"")).otherwise(F.coalesce("left.kept", "text")).alias("kept")))


def remove_repeats(docs: DataFrame, min_bytes: int = 100, keep_characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``min_bytes`` bytes which also starts earlier.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes`` (before),
    ``n_spans`` (runs of bytes found) and ``kept`` (the bytes left, joined).
    With ``keep_characters`` a run's cut-off characters stay, so ``kept`` is
    valid UTF-8.  Strings are judged on the texts as given, not on what is left.

    A null text counts as empty.  A null ``doc_id`` comes before all others.
    Rows with equal id and text are one document and get the same result; texts
    that share only the id count in the order of a hash.  Rows without an id are
    documents of their own: of several with equal texts, one stays.  Other
    columns are ignored.
    """
    return _cut(docs, min_bytes, keep_characters).select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_spans", "kept")


def with_repeats_cut(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``, characters left whole.

    ``n_chars``, where there is such a column, follows the text.  A document
    that was a repeat as a whole stays, with an empty text.  Rows that share an
    id get their other columns from one of them.
    """
    rest = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("of"), F.struct(
        *(c for c in docs.columns if c != "text")).alias("rest")).groupBy("of").agg(F.first("rest").alias("rest"))
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return _cut(docs, min_bytes, keep_characters=True).join(rest, F.col("doc") == F.col("of")).select(
        *(new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats of 100 bytes and more take from each document."""
    return remove_repeats(load_table(spark, folder, "documents"), min_bytes=100).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
