"""Connected components of a link table, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.llm.staging import staged


def _hook(links: DataFrame, keep: str) -> DataFrame:
    """Link the chosen neighbours of every node to the smallest node around it.

    The smallest neighbour comes from an aggregate that combines before the
    shuffle, and returns to the links by a join that adaptive execution can
    split, so a node with very many links is no task of its own.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("at"), F.least("node", "low").alias("low"))
    return (links.join(lowest, F.col("node") == F.col("at")).where(keep)
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .where("node != other"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)``: the smallest node reachable from every linked node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  After a
    number of rounds that grows with the logarithm of the longest path, each
    component is a star around its smallest node.  Links with a null end and
    links of a node to itself are ignored; nodes without links are not listed.
    """
    now = staged(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
                 .where(f"{left} is not null and {right} is not null and {left} != {right}").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("other", "node"))
        large = _hook(both, "other > node").distinct()
        own = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        lowest = own.groupBy("node").agg(F.min("other").alias("low"))
        small = own.join(lowest, "node").where("other != low").select(F.col("other").alias("node"),
                                                                      F.col("low").alias("other"))
        now = staged(small.union(lowest).distinct(), "links")
    return (now.groupBy("node").agg(F.min("other").alias("component"))
            .union(now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
