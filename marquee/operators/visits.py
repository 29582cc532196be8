"""Visits: a visitor's requests up to the first pause of half an hour or more.

Two requests within the same half hour of the clock are never that far apart,
so they belong to one visit.  Requests are therefore first counted per visitor
and half hour, and only these few rows are put in order to find the pauses.  A
crawler with a large share of all requests is no more work than anyone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PAUSE_S = 1800
VISITOR = ("host", "agent")


def half_hour_hits(hits: DataFrame) -> DataFrame:
    """``host, agent, half_hour, url, first_at, last_at, hits`` from rows with ``host, agent, received_at, url``."""
    half_hour = F.floor(F.unix_micros("received_at") / F.lit(PAUSE_S * 1_000_000)).alias("half_hour")
    return hits.groupBy(*VISITOR, half_hour, "url").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count("*").alias("hits"))


def visits(half_hours: DataFrame) -> DataFrame:
    """One row per visit: ``host, agent, session_start, last_hit, hits, urls``.

    ``half_hours`` is as :func:`half_hour_hits` returns it; several rows for the
    same visitor, half hour and URL are added up.  ``urls`` counts distinct URLs
    and leaves out requests without one.
    """
    spans = half_hours.groupBy(*VISITOR, "half_hour").agg(F.min("first_at").alias("begin"), F.max("last_at").alias("end"))
    in_order = Window.partitionBy(*VISITOR).orderBy("half_hour")
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(in_order))
    starts = spans.withColumn("starts", F.when(F.coalesce(pause >= PAUSE_S * 1_000_000, F.lit(True)), F.col("begin")))
    named = starts.select(*(F.col(c).alias(f"of_{c}") for c in (*VISITOR, "half_hour")),
                          F.last("starts", ignorenulls=True).over(in_order).alias("session_start"))
    same = [F.col(c) == F.col(f"of_{c}") for c in (*VISITOR, "half_hour")]
    per_url = half_hours.join(named, same).groupBy(*VISITOR, "session_start", "url").agg(
        F.max("last_at").alias("last_hit"), F.sum("hits").alias("hits"))
    return per_url.groupBy(*VISITOR, "session_start").agg(
        F.max("last_hit").alias("last_hit"), F.sum("hits").alias("hits"), F.count("url").alias("urls"))
