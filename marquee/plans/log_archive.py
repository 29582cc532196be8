"""The archive of access-log lines: a typed table split by day, loaded as often as lines are delivered.

Collectors deliver lines twice, and loads are repeated.  A line is the same line
when it was received at the same time in the same file with the same text; it is
archived once.  Lines that cannot be read are set aside with their text.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.operators import logs
from marquee.plans.logs import DISTINCT_LINES_SQL, LOG_TIME_SQL
from marquee.plans.physical import cut_lineage
from marquee.session import scratch_path
from marquee.sources.loads import LoadedTable, part_names
from marquee.sources.stores import new_snapshot_id
from marquee.tables import load_table

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = ("logged_at TIMESTAMP, log_day DATE, received_at TIMESTAMP, source_file STRING, host STRING, user STRING, "
                  "url STRING, status INT, bytes BIGINT, referer STRING, agent STRING")
UNREADABLE_SCHEMA = "received_at TIMESTAMP, received_day DATE, source_file STRING, line STRING"

ACCESS_LOG_ARCHIVE_SQL = f"""
SELECT logged_at, CAST(timezone('UTC', logged_at) AS DATE) AS log_day, received_at, source_file, host, "user", url,
       TRY_CAST(status AS INTEGER) AS status,
       CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS bytes, referer, agent
FROM (SELECT *, {LOG_TIME_SQL} AS logged_at FROM ({DISTINCT_LINES_SQL})) WHERE logged_at IS NOT NULL
"""


class LoadReport(NamedTuple):
    """Rows of one load: newly archived, newly set aside, and known before or delivered more than once."""

    archived: int
    set_aside: int
    redelivered: int


def line_id(*columns: str) -> Column:
    """128 bits that tell deliveries apart: the columns with their lengths, so no two rows write the same text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.md5(F.concat_ws("\n", *(F.concat_ws(":", F.length(t), t) for t in texts))))


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def archived_lines(folder: str) -> LoadedTable:
    return LoadedTable(f"{folder.rstrip('/')}/lines", "log_day", ARCHIVE_SCHEMA + ", line_id BINARY")


def unreadable_lines(folder: str) -> LoadedTable:
    return LoadedTable(f"{folder.rstrip('/')}/unreadable", "received_day", UNREADABLE_SCHEMA + ", line_id BINARY")


def _digits(text: str, to: str) -> Column:
    return F.when(F.col(text).rlike("^[0-9]+$"), F.col(text).try_cast(to))


def add_new_rows(rows: DataFrame, table: LoadedTable, load: str) -> int:
    """Add the rows whose ``line_id`` the table does not hold yet; returns their number.

    Only the parts that the rows fall in are searched.
    """
    known = table.read(rows.sparkSession, part_names(rows, table.by)).select("line_id")
    new = cut_lineage(rows.join(known, "line_id", "left_anti"))
    n = new.count()
    if n:
        table.add(new, load, part_names(new, table.by))
    return n


def load_access_log(lines: DataFrame, folder: str) -> LoadReport:
    """Archive delivered lines (``received_at``, ``source_file``, ``line``) under ``folder``.

    Loading the same lines again, alone or among others, adds nothing.  Several
    loads of one archive must not run at the same time.
    """
    load = new_snapshot_id()
    delivered = lines.select("received_at", "source_file", "line", line_id("received_at", "source_file", "line").alias("line_id"))
    once = delivered.groupBy("line_id").agg(F.first(F.struct("received_at", "source_file", "line")).alias("row"),
                                            F.count("*").alias("deliveries")).select("line_id", "deliveries", "row.*")
    parsed = logs.with_log_time(logs.parse_access_log(once, keep=("line_id", "deliveries", "received_at", "source_file", "line")))
    # The text is kept only where it is needed: in lines that could not be read.
    typed = cut_lineage(parsed.select(
        F.col("log_ts").alias("logged_at"), utc_day("log_ts").alias("log_day"), "received_at", "source_file", "host", "user",
        "url", _digits("status", "int").alias("status"), _digits("size", "bigint").alias("bytes"), "referer", "agent",
        "line_id", "deliveries", utc_day("received_at").alias("received_day"), F.when(F.col("log_ts").isNull(), F.col("line")).alias("line")))
    total = typed.agg(F.coalesce(F.sum("deliveries"), F.lit(0))).first()[0]
    archived = add_new_rows(typed.where("logged_at is not null").drop("deliveries", "received_day", "line"),
                            archived_lines(folder), load)
    set_aside = add_new_rows(typed.where("logged_at is null").select("received_at", "received_day", "source_file", "line", "line_id"),
                             unreadable_lines(folder), load)
    report = LoadReport(archived, set_aside, total - archived - set_aside)
    log.info("archived %d lines, set %d aside, knew %d already", *report)
    return report


def access_log_archive_job(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Load the folder's access log into an archive (a fresh one by default) and return all archived lines."""
    archive = archive or scratch_path(spark, "log-archive")
    load_access_log(load_table(spark, folder, "access_log"), archive)
    return archived_lines(archive).read(spark).drop("line_id")
