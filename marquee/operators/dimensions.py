"""Attaching dimension attributes (titles, names) to fact rows.

Two shapes occur:

* a *bounded* result (a top-k list, one looked-up row): the result is
  computed once and checkpointed (it has few rows, and both the key list and
  the final join read it), the dimension is reduced with a left-semi join
  against the result's keys, which broadcasts the few keys instead of
  shuffling the dimension, and the reduced dimension (at most one row per
  key, since dimension keys are unique) is broadcast back;
* an *unbounded* fact table (every rating row): the dimension is broadcast
  only if a bounded count proves it small; otherwise the join is a shuffle
  join that adaptive execution can split when one key (a blockbuster movie)
  dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.plans.physical import DEFAULT_BROADCAST_ROWS, broadcast_if_small, cut_lineage, has_at_most


def attach_to_small(small: DataFrame, dim: DataFrame, key: str, attrs: list[str],
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``attrs`` of ``dim`` onto ``small``, a result with few rows (e.g. a top-k).

    Rows of ``small`` whose key is absent from ``dim`` keep NULL attributes.
    If ``small`` turns out to hold more than ``max_rows`` rows, the general
    :func:`attach_to_large` path is used instead of broadcasting it.
    """
    small = cut_lineage(small)
    if not has_at_most(small, max_rows):
        return attach_to_large(small, dim, key, attrs)
    keys = small.select(key).where(F.col(key).isNotNull())
    reduced = dim.select(key, *attrs).join(F.broadcast(keys), key, "left_semi")
    return small.join(F.broadcast(reduced), key, "left")


def attach_to_large(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str],
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``attrs`` of ``dim`` onto every row of ``fact``; no fact row is dropped."""
    return fact.join(broadcast_if_small(dim.select(key, *attrs), max_broadcast_rows), key, "left")
