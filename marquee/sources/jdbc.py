"""Relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.stores import copy_table


def jdbc_options(url: str, table: str, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Options for a (optionally range-partitioned, hence parallel) JDBC read."""
    opts = {"url": url, "dbtable": table, **extra}
    if partition_column:
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions or 8))
    return opts


def import_jdbc_table(spark: SparkSession, url: str, table: str, dest: str, **kwargs) -> DataFrame:
    """Copy a whole database table into a new snapshot under ``dest`` and read it back."""
    return copy_table(spark, dest, "jdbc", jdbc_options(url, table, **kwargs))
