"""Loading the site's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
