"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from marquee.llm.components import connected_components
from marquee.llm.staging import staged
from marquee.tables import load_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; 0 when it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set when it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of_batch(text)


def fingerprint_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << bit for m in masks for bit in range(64)}
    return sorted(m - (1 << 64) if m >> 63 else m for m in masks)


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at ``max_distance`` bits or fewer.

    ``fingerprints`` holds distinct values in ``fp`` and their ``node``.  Every
    fingerprint is sent to all values within half the distance of it, so two
    close ones meet at a value between them.  All that meet there are close to
    the smallest one that came the shorter way, and a link to that one joins
    them as well as all their pairs would.  At most ``1 + 64`` (for distances
    up to 3) fingerprints can come to a value the shorter way, so no group grows
    with the data.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    short = len(_ball(near))
    masks = sorted(_ball(far), key=lambda m: (m & (1 << 64) - 1).bit_count())
    moved = fingerprints.select("node", "fp", F.posexplode(F.array(*(F.lit(m) for m in masks))).alias("step", "mask"))
    met = moved.select("node", "fp", (F.col("step") < short).alias("is_near"),
                       F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))
    around = Window.partitionBy("value")
    first = F.min(F.when(F.col("is_near"), F.struct("node", "fp"))).over(around)
    return (met.withColumn("first", first).where("first.node != node")
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("first.fp"))) <= max_distance)
            .select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_distance`` bits or fewer.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of its
    group.  A null text counts as empty; all texts without a word share the
    fingerprint zero.  Rows with equal texts stay together as one node, so
    large groups of copies cost no more than one document.  A null ``doc_id``
    names no group; its row still gets the group of its fingerprint if another
    row has that fingerprint.  Other columns are ignored.
    """
    prints = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    links = close_fingerprints(nodes.where("node is not null"), max_distance)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "at")
    named = nodes.join(groups, F.col("node") == F.col("at"), "left").select(
        F.col("fp").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("fp") == F.col("of")).select(
        "doc_id", fingerprint_digits(F.col("fp")).alias("fingerprint"), "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return simhash_groups(load_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
