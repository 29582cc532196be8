"""How groups of viewers rate the genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee.operators.dimensions import attach_to_large


def genre_taste(profiles: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``gender, age_from, genre, n, avg_rating, rank`` for each gender and decade of age.

    A viewer's latest rating of a movie counts once under each of the movie's
    genres.  Viewers without a profile, or with a null in it, form groups of
    their own.  Ratings are summed by movie before genres multiply them.
    """
    latest = (ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id")
              .agg(F.max(F.struct("rated_at", "rating")).alias("last")).select("user_id", "movie_id", "last.rating"))
    groups = profiles.select("user_id", F.upper(F.trim("gender")).alias("gender"),
                             (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"))
    by_movie = (attach_to_large(latest, groups, "user_id", ["gender", "age_from"])
                .groupBy("gender", "age_from", "movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars")))
    by_genre = (attach_to_large(by_movie, movies, "movie_id", ["genres"])
                .select("gender", "age_from", F.explode(F.array_distinct("genres")).alias("genre"), "n", "stars")
                .where(F.col("genre").isNotNull()).groupBy("gender", "age_from", "genre")
                .agg(F.sum("n").alias("n"), (F.sum("stars") / F.sum("n")).alias("avg_rating")))
    best_first = Window.partitionBy("gender", "age_from").orderBy(F.desc("avg_rating"), F.desc("n"), "genre")
    return by_genre.withColumn("rank", F.row_number().over(best_first))
