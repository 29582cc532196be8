"""Tables that several jobs read again, written once to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    second pass over the texts.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
