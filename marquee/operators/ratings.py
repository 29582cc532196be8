"""Rating statistics and rankings over ``ratings(user_id, movie_id, rating, rated_at)``.

Counting conventions follow the site's reports:

* *rating counts* (``n`` in popularity rankings) count rows naming a movie,
  including repeated rows, re-ratings and rows whose rating is unreadable;
* *rating statistics* (``n`` and ``avg_rating``) use only rows with a rating.

Every ranking breaks ties by ``movie_id`` ascending, so results are stable.
All aggregates are built-in, so Spark combines partial counts map-side before
the shuffle; a blockbuster movie therefore never sends its rows to one task.
Top-k lists use ``orderBy().limit()``, which plans a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.operators.dimensions import attach_to_large, attach_to_small


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n``: rows per non-null star value, ordered by rating."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("rating"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``movie_id, n``: rows naming each movie (repeats and null ratings included)."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def movies_by_rating_count(ratings: DataFrame) -> DataFrame:
    """Every rated movie with its rating count, least rated first (global sort)."""
    return rating_counts(ratings).orderBy("n", "movie_id")


def most_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``movie_id, n``: the ``k`` movies with the most rating rows."""
    return rating_counts(ratings).orderBy(F.desc("n"), "movie_id").limit(k)


def most_rated_movies_named(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``movie_id, n, title``: the top ``k`` decided first, titles attached afterwards."""
    top = most_rated_movies(ratings, k)
    return (attach_to_small(top, movies, "movie_id", ["title"])
            .select("movie_id", "n", "title").orderBy(F.desc("n"), "movie_id"))


def frequent_movies(ratings: DataFrame, more_than: int = 100) -> DataFrame:
    """``movie_id, n``: movies with strictly more than ``more_than`` rating rows."""
    return rating_counts(ratings).where(F.col("n") > more_than)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """``movie_id, n, avg_rating`` over rows with a rating (one fused aggregate)."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


def lowest_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10,
                        more_than: int | None = None) -> DataFrame:
    """``movie_id, title, n, avg_rating``: the ``k`` lowest means, optionally above a count floor.

    Movies missing from the catalog compete and get a NULL title.
    """
    stats = movie_rating_stats(ratings)
    if more_than is not None:
        stats = stats.where(F.col("n") > more_than)
    worst = stats.orderBy("avg_rating", "movie_id").limit(k)
    return (attach_to_small(worst, movies, "movie_id", ["title"])
            .select("movie_id", "title", "n", "avg_rating")
            .orderBy("avg_rating", "movie_id"))


def lowest_rated_popular_movies(ratings: DataFrame, movies: DataFrame, more_than: int = 10,
                                k: int = 10) -> DataFrame:
    """The ``k`` worst-rated movies among those with more than ``more_than`` rated rows."""
    return lowest_rated_movies(ratings, movies, k=k, more_than=more_than)


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with its movie's title (NULL when the movie is unknown)."""
    return (attach_to_large(ratings, movies, "movie_id", ["title"])
            .select("user_id", "movie_id", "rating", "rated_at", "title"))


def viewer_history(ratings: DataFrame, movies: DataFrame, user: int = 1) -> DataFrame:
    """``movie_id, title, rating, rated_at`` of every row one viewer gave."""
    mine = ratings.where(F.col("user_id") == F.lit(user)).select("movie_id", "rating", "rated_at")
    return attach_to_large(mine, movies, "movie_id", ["title"]).select(
        "movie_id", "title", "rating", "rated_at")


def movie_title_lookup(movies: DataFrame, movie_id: int) -> DataFrame:
    """``title`` of one movie; no row when the id is absent."""
    return movies.where(F.col("movie_id") == F.lit(movie_id)).select("title")


def monthly_charts(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """``month, rank, movie_id, title, n, previous_rank, months_on_chart``: each month's ``k`` most rated movies.

    Months are UTC and every dated row counts.  ``previous_rank`` is the place in
    the calendar month before, also below the chart; ``months_on_chart`` counts
    the months on the chart so far, this one included.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    counts = (ratings.where(F.col("rated_at").isNotNull())
              .groupBy(F.trunc(day, "month").alias("month"), "movie_id").agg(F.count("*").alias("n")))
    # A month or a movie has no more rows here than there are movies or months.
    placed = counts.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("n"), "movie_id")))
    of_movie = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(of_movie) == F.add_months("month", -1)
    charts = placed.select("*", F.when(follows, F.lag("rank").over(of_movie)).alias("previous_rank"),
                           F.count(F.when(F.col("rank") <= k, 1)).over(of_movie).alias("months_on_chart")).where(F.col("rank") <= k)
    return attach_to_small(charts, movies, "movie_id", ["title"]).select(
        "month", "rank", "movie_id", "title", "n", "previous_rank", "months_on_chart")
