"""Sparse wide rows: one row per viewer mapping each rated movie to a rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def to_wide_rows(df: DataFrame, key: str = "user_id", qualifier: str = "movie_id",
                 value: str = "rating", order_by: str = "rated_at") -> DataFrame:
    """``row_key, cells``: per key a map ``qualifier -> value``.

    Each cell resolves to the row with the greatest ``order_by`` (NULL counts
    as oldest), ties going to the greater value, so repeats change nothing.
    The cell winner is a ``max`` over a struct, which Spark combines map-side;
    only one entry per (key, qualifier) reaches the per-key map.
    """
    cells = (df.where(F.col(value).isNotNull())
             .groupBy(key, qualifier)
             .agg(F.max(F.struct(F.col(order_by).alias("o"), F.col(value).alias("v"))).alias("w")))
    return (cells.groupBy(F.col(key).alias("row_key"))
            .agg(F.map_from_entries(F.sort_array(F.collect_list(
                F.struct(F.col(qualifier).alias("k"), F.col("w.v").alias("v"))))).alias("cells")))


def fetch_wide_row(wide: DataFrame, key: int = 1) -> DataFrame:
    """``qualifier, value``: every cell of one row; no rows for an absent key."""
    return (wide.where(F.col("row_key") == F.lit(key))
            .select(F.explode("cells").alias("qualifier", "value")))
