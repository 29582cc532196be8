"""Catalog questions: old movies and their rating statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from marquee.operators.dimensions import attach_to_small
from marquee.operators.ratings import movie_rating_stats, rating_counts
from marquee.plans.physical import broadcast_if_small


def released_before(movies: DataFrame, cutoff_year: int) -> DataFrame:
    """``movie_id, title, release_date`` of movies released before 1 January of ``cutoff_year``."""
    return (movies.where(F.col("release_date") < F.lit(dt.date(cutoff_year, 1, 1)))
            .select("movie_id", "title", "release_date"))


def old_movies_rating_stats(movies: DataFrame, ratings: DataFrame, cutoff_year: int) -> DataFrame:
    """``movie_id, title, n, avg_rating`` for old movies; unrated ones get ``n = 0``, NULL mean.

    The old-movie list is the small side: it is used to filter ratings with a
    semi join before aggregating, so only old movies' ratings are shuffled.
    """
    old = released_before(movies, cutoff_year).select("movie_id", "title")
    old_keys = broadcast_if_small(old.select("movie_id"))
    stats = movie_rating_stats(ratings.join(old_keys, "movie_id", "left_semi"))
    return (old.join(stats, "movie_id", "left")
            .select("movie_id", "title", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "avg_rating"))


def top_movies_of_viewers(ratings: DataFrame, viewers: DataFrame, movies: DataFrame,
                          k: int = 10) -> DataFrame:
    """``movie_id, title, n``: the ``k`` movies with most rating rows from the given viewers."""
    theirs = ratings.join(broadcast_if_small(viewers.select("user_id")), "user_id", "left_semi")
    top = rating_counts(theirs).orderBy(F.desc("n"), "movie_id").limit(k)
    return (attach_to_small(top, movies, "movie_id", ["title"])
            .select("movie_id", "title", "n").orderBy(F.desc("n"), "movie_id"))
