"""Physical-planning helpers shared by the operators.

* :func:`broadcast_if_small` broadcasts a side only after checking, with a
  bounded ``limit(n + 1).count()``, that it really has at most ``max_rows``
  rows; beyond that the join stays a shuffle join (which adaptive execution
  may still convert once it sees the real size, or split when skewed).
* :func:`cut_lineage` replaces ``localCheckpoint``: it writes a reliable
  checkpoint under ``spark.checkpoint.dir`` so iterative jobs survive the loss
  of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.session import checkpoint_root

# Rows of a dimension we are willing to ship to every executor.  A movie or
# hero dimension row is well under 1 KB, so this keeps a broadcast well below
# the 8 GB hard limit and typically under 100 MB.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when its row count is proven small, else leave it as is."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder (never ``localCheckpoint``)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A large input already arrives in many splits and is returned unchanged; a
    small table stored as one file would otherwise be parsed by a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def fixed_partitions(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition into the session's shuffle partition count, which adaptive execution keeps.

    Used before a fan-out (one row becoming hundreds): adaptive coalescing
    sizes partitions by their *input*, and would otherwise squeeze a small
    input that is about to grow a hundredfold into a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
