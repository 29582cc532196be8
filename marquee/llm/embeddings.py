"""Near-duplicate embeddings by random-hyperplane signs, with every reported link checked exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.components import connected_components
from marquee.llm.staging import staged
from marquee.tables import load_table

#: Vectors of one bucket that are compared with each other at a time.
BLOCK_ROWS = 1024
#: Vectors that one group of comparisons holds in memory, on average.
GROUP_ROWS = 8 * BLOCK_ROWS


def tables_needed(min_cosine: float, bits: int, recall: float) -> int:
    """Tables after which a pair at ``min_cosine`` has met in one with probability ``recall``."""
    meets = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def sign_keys(vectors: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """Bucket numbers, one column for each table: the signs of ``bits`` random projections."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes >= 0).reshape(len(vectors), tables, bits)
    return (signs * (1 << np.arange(bits))).sum(2).astype(np.int32)


def _unit(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and those at length one."""
    usable = np.array([v is not None and len(v) > 0 and None not in v and bool(np.isfinite(np.asarray(v, float)).all())
                       and any(v) for v in vectors], bool)
    rows = [np.asarray(v, float) for v, ok in zip(vectors, usable) if ok]
    rows = [r / np.abs(r).max() for r in rows]
    return usable, np.array([r / np.linalg.norm(r) for r in rows]) if rows else np.empty((0, 1))


def _links_in(left: pd.DataFrame, right: pd.DataFrame | None, table: int, min_cosine: float) -> pd.DataFrame:
    """Compare the vectors of one or two blocks of a bucket.

    Returns for each vector the rows it links with that share no earlier table
    with it (those were counted there), and the smallest node it is joined with.
    """
    rows = left if right is None else pd.concat([left, right])
    unit, keys = np.stack(rows["unit"]), np.stack(rows["keys"])
    weight, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
    cosines = unit @ unit.T
    for a, b in np.argwhere(np.triu(np.abs(cosines - min_cosine) < 1e-12, 1)):  # decide ties by exactly rounded sums
        cosines[a, b] = cosines[b, a] = math.fsum(unit[a] * unit[b])
    linked = cosines >= min_cosine
    np.fill_diagonal(linked, False)
    if right is not None:  # pairs within a block are compared where the block stands alone
        linked[:len(left), :len(left)] = False
        linked[len(left):, len(left):] = False
    new = linked.copy()
    for t in range(table):
        new &= keys[:, None, t] != keys[None, :, t]
    low = node.copy()
    while True:
        lower = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == low).all():
            break
        low = lower
    return pd.DataFrame({"node": node, "links": new @ weight, "low": low})


def comparison_groups(sizes: DataFrame, least: int) -> int:
    """Groups to deal comparisons into, so that none grows with the data: ``least``, or more if buckets are large.

    A vector takes part in as many comparisons as its bucket has ``blocks``.
    """
    copies = sizes.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0
    return max(least, math.ceil(copies / GROUP_ROWS))


def embedding_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     min_cosine: float = 0.9, bits: int = 10, recall: float = 0.995, seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is ``min_cosine`` or more, and group what links connect.

    Vectors fall into the same bucket of a table when they lie on the same side
    of ``bits`` random planes.  The number of tables follows from ``recall``,
    the share of pairs just at ``min_cosine`` that meet at least once (closer
    pairs meet more surely).  Whatever meets is checked by its exact cosine.
    Equal vectors are one node with a number of copies.  Large buckets are split
    into blocks that are compared two at a time in different tasks, and only
    counts and one link for each vector leave a task, never all pairs.

    Returns one row for each row of ``vectors``: ``vec_id``, ``n_links`` (other
    rows it links with), ``component_id`` (the smallest id reachable) and
    ``kept`` (it is that smallest one).  Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, not even with equal
    ones.  Vectors of different length link with nothing of another length.
    Repeated rows link with each other; a row with a null id has a null
    component if nothing with an id is equal to it.  Other columns are ignored.
    """
    tables = tables_needed(min_cosine, bits, recall)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("v").to_pylist()
            by_length: dict[int, list[int]] = {}
            for i, v in enumerate(values):
                by_length.setdefault(len(v or ()), []).append(i)
            for length, at in by_length.items():
                usable, unit = _unit([values[i] for i in at])
                units, keys = [None] * len(at), [None] * len(at)
                if length and usable.any():
                    for i, u, k in zip(np.flatnonzero(usable), unit, sign_keys(unit, tables, bits, seed)):
                        units[i], keys[i] = u, k
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)), pa.array([length] * len(at), pa.int32()),
                     pa.array(units, pa.list_(pa.float64())), pa.array(keys, pa.list_(pa.int32()))],
                    ["id", "dims", "unit", "keys"])

    rows = staged(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).mapInArrow(
        prepare, "id long, dims int, unit array<double>, keys array<int>"), "vectors")
    named = F.md5(F.concat_ws(",", F.col("unit").cast("array<string>")))
    nodes = staged(rows.where("unit is not null").withColumn("same", named).groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("dims").alias("dims"),
        F.first("unit").alias("unit"), F.first("keys").alias("keys")), "distinct-vectors")

    placed = nodes.where("node is not null").select(
        "node", "copies", "unit", "keys", "dims", F.posexplode("keys").alias("table", "key"))
    sizes = staged(placed.groupBy("dims", "table", "key").count().where("count > 1").select(
        F.col("dims").alias("d"), F.col("table").alias("t"), F.col("key").alias("k"), "count",
        F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "bucket-sizes")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    compared = (placed.join(sizes, (F.col("dims") == F.col("d")) & (F.col("table") == F.col("t")) & (F.col("key") == F.col("k")))
                .withColumn("block", block).withColumn("other", F.explode(others))
                .select("node", "copies", "unit", "keys", "table", "block",
                        F.struct("dims", "table", "key", F.least("block", "other").alias("a"),
                                 F.greatest("block", "other").alias("b")).alias("meeting")))
    tasks = comparison_groups(sizes, 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(meetings: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"node": [], "links": [], "low": []}, dtype="int64")]
        for _, rows in meetings.groupby("pair", sort=False):
            first, second = rows["a"].iat[0], rows["b"].iat[0]
            left, right = rows[rows["block"] == first], rows[rows["block"] == second] if second != first else None
            if len(left) + (0 if right is None else len(right)) > 1 and len(left):
                out.append(_links_in(left, right, int(rows["table"].iat[0]), min_cosine))
        return pd.concat(out)

    found = staged(compared.select("node", "copies", "unit", "keys", "table", "block", F.col("meeting.a"), F.col("meeting.b"),
                                   F.xxhash64("meeting").alias("pair"))
                   .withColumn("task", F.pmod("pair", F.lit(tasks))).groupBy("task")
                   .applyInPandas(compare, "node long, links long, low long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "n")
    groups = connected_components(found.where("low != node"), "node", "low").withColumnRenamed("node", "g")
    known = (nodes.join(links, F.col("node") == F.col("n"), "left").join(groups, F.col("node") == F.col("g"), "left")
             .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")).withColumnRenamed("same", "of"))
    return (rows.withColumn("same", named).join(known, (F.col("same") == F.col("of")) & F.col("unit").isNotNull(), "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return embedding_groups(load_table(spark, folder, "embeddings"))
