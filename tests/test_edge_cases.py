"""Small hand-built inputs with the answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog, ratings as R, viewers, wide

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def rows(df, order=None):
    df = df.orderBy(*order) if order else df
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def ratings_small(spark):
    # Made-up ratings: 40 viewers, 12 movies, viewer taste from a simple rule, a few repeats.
    data = []
    for u in range(40):
        for m in range(1, 13):
            if (u * 7 + m * 3) % 4 != 0:
                data.append((u, m, 1 + (u + m * (u % 3)) % 5, u * 100 + m))
    data += [(3, 7, 5, 999), (3, 7, 5, 999), (5, 2, 1, 1000)]
    return spark.createDataFrame(data, RATINGS)


def test_lowest_rated_with_and_without_floor(spark):
    r = spark.createDataFrame([(u, 1, 1, 0) for u in range(10)] + [(u, 2, 2, 0) for u in range(11)], RATINGS)
    m = spark.createDataFrame([(1, "One")], "movie_id bigint, title string")
    assert [x[0] for x in rows(R.lowest_rated_movies(r, m))] == [1, 2]
    assert rows(R.lowest_rated_popular_movies(r, m, more_than=10)) == [(2, None, 11, 2.0)]


def test_rating_count_order_is_numeric(spark):
    big = spark.range(100_000).select(F.lit(1).cast("bigint").alias("user_id"), F.lit(5).cast("bigint").alias("movie_id"),
                                      F.lit(3).alias("rating"), F.lit(0).cast("bigint").alias("rated_at"))
    small = spark.range(99_999).select(F.lit(1).cast("bigint").alias("user_id"), F.lit(9).cast("bigint").alias("movie_id"),
                                       F.lit(3).alias("rating"), F.lit(0).cast("bigint").alias("rated_at"))
    assert rows(R.movies_by_rating_count(big.unionByName(small))) == [(9, 99_999), (5, 100_000)]


def test_most_rated_keeps_unknown_titles(spark):
    r = spark.createDataFrame([(1, 5, 3, 0), (2, 5, None, 0), (1, 6, 4, 0)], RATINGS)
    m = spark.createDataFrame([(6, "Six")], "movie_id bigint, title string")
    assert rows(R.most_rated_movies_named(r, m, 10)) == [(5, 2, None), (6, 1, "Six")]
    assert rows(R.rating_histogram(r)) == [(3, 1), (4, 1)]


GRAPH_LINES = ["1 2 3", "2 1 4", "3 1 4", "3 4", "4 2 3 5", "5 4", "6", "  ", ""]


def test_wide_rows_latest_wins(spark):
    r = spark.createDataFrame([(1, 10, 5, 1), (1, 10, 2, 2), (1, 20, 4, 1), (1, 20, 4, 1), (1, 30, 1, None),
                               (1, 30, 3, 0), (1, 40, 2, 7), (1, 40, 3, 7)], RATINGS)
    assert rows(wide.to_wide_rows(r)) == [(1, {10: 2, 20: 4, 30: 3, 40: 3})]
    assert sorted(rows(wide.fetch_wide_row(wide.to_wide_rows(r), 1))) == [(10, 2), (20, 4), (30, 3), (40, 3)]
    assert rows(wide.fetch_wide_row(wide.to_wide_rows(r), 2)) == []


def test_upsert_newest_change_wins_and_is_idempotent(spark):
    schema = "user_id bigint, age int, gender string, occupation string, zip string"
    current = spark.createDataFrame([(1, 30, "a", "x", "1"), (2, 40, "b", "y", "2")], schema)
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    incoming = spark.createDataFrame([(2, 41, "c", "y", "2", t2), (2, 99, "z", "z", "9", t1), (3, 20, "d", None, "3", t1),
                                      (3, None, "e", None, "3", t1)], schema + ", updated_at timestamp")
    merged = viewers.upsert(current, incoming)
    expect = [(1, 30, "a", "x", "1"), (2, 41, "c", "y", "2"), (3, 20, "d", None, "3")]
    assert rows(merged, ["user_id"]) == expect
    assert rows(viewers.upsert(merged, incoming), ["user_id"]) == expect


def test_missing_title_keeps_row(spark):
    r = spark.createDataFrame([(1, 99, 3, 0)], RATINGS)
    m = spark.createDataFrame([(1, "One")], "movie_id bigint, title string")
    assert rows(R.ratings_with_titles(r, m)) == [(1, 99, 3, 0, None)]


def test_old_movies_stats(spark):
    m = spark.createDataFrame([(1, "Old", dt.date(1939, 12, 31)), (2, "New", dt.date(1940, 1, 1)), (3, "Unrated", dt.date(1900, 1, 1)),
                               (4, "Unknown", None)], "movie_id bigint, title string, release_date date")
    r = spark.createDataFrame([(1, 1, 4, 0), (2, 1, 2, 0), (1, 2, 5, 0)], RATINGS)
    assert rows(catalog.old_movies_rating_stats(m, r, 1940), ["movie_id"]) == [(1, "Old", 2, 3.0), (3, "Unrated", 0, None)]


def test_wide_table_is_rebuilt_without_keeping_old_rows(spark, tmp_path):
    from marquee.sources import stores

    first = spark.createDataFrame([(1, {10: 5})], "row_key bigint, cells map<bigint,int>")
    second = spark.createDataFrame([(2, {20: 3})], "row_key bigint, cells map<bigint,int>")
    stores.replace_catalog_table(spark, first, "wide_check", str(tmp_path))
    again = stores.replace_catalog_table(spark, second, "wide_check", str(tmp_path))
    assert [tuple(r) for r in again.collect()] == [(2, {20: 3})]
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("managed_check")
    with pytest.raises(RuntimeError):
        stores.replace_catalog_table(spark, second, "managed_check", str(tmp_path))
    assert spark.table("managed_check").count() == 1
