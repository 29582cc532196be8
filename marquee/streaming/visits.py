"""Visits of a site, kept up to date while access-log lines arrive.

Each batch stores its new requests by the hour they arrived in.  It looks for
lines delivered before only in the hours that it touches, so nothing has to stay
in memory: neither lines seen nor visits, open or ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import logs
from marquee.operators.visits import half_hour_hits, visits
from marquee.plans.log_archive import add_new_rows, line_id
from marquee.plans.logs import DISTINCT_LINES_SQL
from marquee.sources.loads import LoadedTable
from marquee.streaming.logs import MERGED_LOADS, start_batches

HITS_SCHEMA = "hour BIGINT, line_id BINARY, host STRING, agent STRING, url STRING, received_at TIMESTAMP"

VISITOR_SESSIONS_SQL = f"""
WITH p AS (SELECT host, agent, url, received_at FROM ({DISTINCT_LINES_SQL}) WHERE host IS NOT NULL),
s AS (SELECT *, coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER v) >= 1800000000, true) AS starts
      FROM p WINDOW v AS (PARTITION BY host, agent ORDER BY received_at)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY host, agent ORDER BY received_at) AS visit FROM s)
SELECT host, agent, min(received_at) AS session_start, max(received_at) AS last_hit, count(*) AS hits,
       count(DISTINCT url) AS urls
FROM n GROUP BY host, agent, visit
"""


def stored_hits(state: str) -> LoadedTable:
    """The requests of all visitors under ``state``, by hour of arrival."""
    return LoadedTable(f"{state}/hits", "hour", HITS_SCHEMA, merge_after=MERGED_LOADS)


def start_visits_job(lines: DataFrame, state: str, checkpoint: str, trigger_seconds: int = 60,
                     available_now: bool = False) -> StreamingQuery:
    """Take in a stream of ``received_at``, ``source_file`` and ``line`` for :func:`current_visits`.

    Lines that match no request are left out, repeated deliveries count once,
    and a job that stops goes on from its checkpoint.  A line counts however
    late it comes.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("line_id", line_id("received_at", "source_file", "line"))
        hits = logs.parse_access_log(lines, keep=("line_id", "received_at")).select(
            F.floor(F.unix_seconds("received_at") / 3600).alias("hour"), "line_id", "host", "agent", "url", "received_at")
        # Read twice: for the hours it touches, and for its new requests.  Lines without a request are left out
        # only then, since Spark would otherwise parse each line once more to find them.
        hits.persist()
        try:
            add_new_rows(hits.where("host is not null").dropDuplicates(["line_id"]), stored_hits(state), f"{batch_id:020d}")
        finally:
            hits.unpersist()

    return start_batches(lines, handle, checkpoint, trigger_seconds, available_now)


def current_visits(spark: SparkSession, state: str) -> DataFrame:
    """All visits so far, those still open included: ``host, agent, session_start, last_hit, hits, urls``."""
    return visits(half_hour_hits(stored_hits(state).read(spark)))
