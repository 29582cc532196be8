"""Stored tables: immutable snapshots, keyed tables, catalog tables and query exports.

Nothing here deletes a path it was given.  "Replacing" a stored copy means
publishing a new snapshot folder ``<dest>/snapshot=<id>`` (written with
``errorifexists``, so a folder is never reused) and reading only the newest
one; older snapshots stay for the storage's own retention rules.  Snapshot
ids sort by creation time, so the newest is the largest.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.loads import has_file, subfolders


def new_snapshot_id() -> str:
    """A creation-time ordered, unique snapshot id."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def publish_snapshot(df: DataFrame, dest: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` as a new snapshot under ``dest`` (with the writer's ``options``) and return that snapshot read back."""
    path = f"{dest.rstrip('/')}/snapshot={new_snapshot_id()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def latest_snapshot_path(dest: str) -> str | None:
    """Path of the newest snapshot under ``dest``, or None when there is none."""
    return max(committed_folders(dest, "snapshot"), default=None)


def committed_folders(folder: str, *levels: str) -> list[str]:
    """Folders ``<levels[0]>=.../<levels[1]>=...`` under ``folder`` whose write ended well, sorted by path.

    Spark leaves a ``_SUCCESS`` file when a write has committed, also an empty
    one; a folder without it is unfinished.  Errors of the storage are raised.
    """
    paths = [folder.rstrip("/")]
    for level in levels:
        paths = [f"{path}/{name}" for path in paths for name in subfolders(path) if name.startswith(f"{level}=")]
    return [path for path in paths if has_file(f"{path}/_SUCCESS")]


def read_latest_snapshot(spark: SparkSession, dest: str, fmt: str = "parquet") -> DataFrame:
    """The newest snapshot under ``dest``."""
    path = latest_snapshot_path(dest)
    if path is None:
        raise FileNotFoundError(f"no snapshot under {dest}")
    return spark.read.format(fmt).load(path)


def copy_table(spark: SparkSession, dest: str, fmt: str, options: dict[str, str] | None = None,
               path: str | None = None) -> DataFrame:
    """Copy a whole source table (JDBC, Parquet, ...) to a new snapshot under ``dest``.

    For JDBC pass ``fmt="jdbc"`` and the usual ``url``/``dbtable`` options;
    adding ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` makes the read parallel instead of one connection.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    source = reader.load(path) if path else reader.load()
    return publish_snapshot(source, dest)


def export_query(spark: SparkSession, sql: str, args: dict, dest: str) -> DataFrame:
    """Run a parameterised query (named ``:markers``) and publish its rows as a new snapshot."""
    return publish_snapshot(spark.sql(sql, args=args), dest)


def write_keyed_table(df: DataFrame, dest: str) -> DataFrame:
    """Store a keyed table at a new location and read it back.

    Writing to a fresh snapshot means a merge never overwrites the table it is
    reading from.
    """
    return publish_snapshot(df, dest)


def replace_catalog_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> DataFrame:
    """Drop ``table`` if present, create it anew at a fresh location and bulk-load ``df``.

    The table is external: dropping it forgets the old definition without
    touching files, and the new definition points at a new snapshot folder,
    so no row of an earlier load is visible.  A managed table of that name is
    never dropped (that would delete data this job did not write).  Returns
    the table read back.
    """
    path = f"{location.rstrip('/')}/snapshot={new_snapshot_id()}"
    if spark.catalog.tableExists(table):
        kind = spark.catalog.getTable(table).tableType
        if kind != "EXTERNAL":
            raise RuntimeError(f"table {table} is {kind}; dropping it would delete its data, so it is left alone")
        spark.sql(f"DROP TABLE {table}")
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(table)
    return spark.table(table)
