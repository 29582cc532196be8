"""Keyed viewer profiles: merging batches of profile changes.

The newest change wins per ``user_id``; several differing changes at the same
instant are resolved deterministically by the greatest
``(age, gender, occupation, zip)``, nulls lowest, text by code point.  The
winner is a ``max`` over a struct, a built-in aggregate that is combined
map-side, so one very active viewer never gathers all changes in one task.
Applying the same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PROFILE = ("age", "gender", "occupation", "zip")


def latest_changes(updates: DataFrame, key: str = "user_id", order_by: str = "updated_at",
                   attrs: tuple[str, ...] = PROFILE) -> DataFrame:
    """One winning change per key: greatest ``order_by``, then greatest attributes."""
    w = F.max(F.struct(F.col(order_by), *[F.col(a) for a in attrs])).alias("w")
    return updates.groupBy(key).agg(w).select(key, *[F.col(f"w.{a}").alias(a) for a in attrs])


def upsert(current: DataFrame, incoming: DataFrame, key: str = "user_id",
           order_by: str = "updated_at", attrs: tuple[str, ...] = PROFILE) -> DataFrame:
    """Keyed merge: the winning incoming row replaces the current row; other rows stay.

    One full outer join on the key; a NULL inside the winning row stays NULL.
    """
    winners = latest_changes(incoming, key, order_by, attrs).select(
        key, F.lit(True).alias("_won"), *[F.col(a).alias(f"_new_{a}") for a in attrs])
    merged = current.select(key, *attrs).join(winners, key, "full_outer")
    return merged.select(key, *[F.when(F.col("_won"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
                                for a in attrs])


def younger_than(viewers: DataFrame, age: int = 20) -> DataFrame:
    """Viewers with ``age < age``; a null age never matches."""
    return viewers.where(F.col("age") < age)


def profile_history(current: DataFrame, updates: DataFrame, key: str = "user_id", order_by: str = "updated_at",
                    attrs: tuple[str, ...] = PROFILE) -> DataFrame:
    """``user_id``, the profile, ``valid_from``, ``valid_to``: every version of each profile and when it held.

    The stored profile comes first, with no ``valid_from``; then one version for
    each time of change, chosen as in :func:`latest_changes`.  A version that
    changes nothing is left out.  Repeated changes make no difference.
    """
    profile = F.struct(*attrs)
    changes = updates.groupBy(key, F.col(order_by).alias("valid_from")).agg(F.max(profile).alias("profile"))
    first = current.select(key, F.lit(None).cast("timestamp").alias("valid_from"), profile.alias("profile"))
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    versions = (first.unionByName(changes).withColumn("before", F.lag("profile").over(in_order))
                .where(~F.col("profile").eqNullSafe(F.col("before"))))
    return versions.select(key, *(F.col(f"profile.{a}").alias(a) for a in attrs), "valid_from",
                           F.lead("valid_from").over(in_order).alias("valid_to"))
