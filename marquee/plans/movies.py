"""Named rating and catalog jobs over a folder of site tables.

Each ``*_job(spark, folder)`` reads the tables it needs from ``folder`` and
returns the job's DataFrame.  Where plain SQL states the same result, the
SQL text sits beside the job as ``*_SQL`` (DuckDB dialect, tables as views
under their own names) and serves as an independent check in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import audience, catalog, ratings as R, recommend, similarity, viewers, wide
from marquee.sources import stores
from marquee.session import scratch_path
from marquee.tables import load_table

# Parameter defaults of the site's standard reports.
DEFAULT_USER = 1
DEFAULT_MOVIE = 7
DEFAULT_CUTOFF_YEAR = 1940


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "ratings")


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "movies")


RATING_HISTOGRAM_SQL = """
SELECT rating, CAST(count(*) AS BIGINT) AS n FROM ratings
WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.rating_histogram(_ratings(spark, folder))


MOVIES_BY_RATING_COUNT_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY movie_id ORDER BY n, movie_id
"""


def movies_by_rating_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.movies_by_rating_count(_ratings(spark, folder))


MOST_RATED_MOVIES_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n FROM ratings
GROUP BY movie_id ORDER BY n DESC, movie_id LIMIT 10
"""


def most_rated_movies_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.most_rated_movies(_ratings(spark, folder), k)


MOST_RATED_MOVIES_NAMED_SQL = f"""
SELECT t.movie_id, t.n, m.title FROM ({MOST_RATED_MOVIES_SQL}) t
LEFT JOIN movies m ON m.movie_id = t.movie_id ORDER BY t.n DESC, t.movie_id
"""


def most_rated_movies_named_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.most_rated_movies_named(_ratings(spark, folder), _movies(spark, folder), k)


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n, CAST(avg(rating) AS DOUBLE) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def movie_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_rating_stats(_ratings(spark, folder))


FREQUENT_MOVIES_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY movie_id HAVING count(*) > 100
"""


def frequent_movies_job(spark: SparkSession, folder: str, more_than: int = 100) -> DataFrame:
    return R.frequent_movies(_ratings(spark, folder), more_than)


LOWEST_RATED_MOVIES_SQL = f"""
SELECT s.movie_id, m.title, s.n, s.avg_rating
FROM (SELECT * FROM ({MOVIE_RATING_STATS_SQL}) ORDER BY avg_rating, movie_id LIMIT 10) s
LEFT JOIN movies m ON m.movie_id = s.movie_id ORDER BY s.avg_rating, s.movie_id
"""


def lowest_rated_movies_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.lowest_rated_movies(_ratings(spark, folder), _movies(spark, folder), k)


LOWEST_RATED_POPULAR_MOVIES_SQL = f"""
SELECT s.movie_id, m.title, s.n, s.avg_rating
FROM (SELECT * FROM ({MOVIE_RATING_STATS_SQL}) WHERE n > 10 ORDER BY avg_rating, movie_id LIMIT 10) s
LEFT JOIN movies m ON m.movie_id = s.movie_id ORDER BY s.avg_rating, s.movie_id
"""


def lowest_rated_popular_movies_job(spark: SparkSession, folder: str, more_than: int = 10,
                                    k: int = 10) -> DataFrame:
    return R.lowest_rated_popular_movies(_ratings(spark, folder), _movies(spark, folder), more_than, k)


RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""


def ratings_with_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.ratings_with_titles(_ratings(spark, folder), _movies(spark, folder))


VIEWER_HISTORY_SQL = f"""
SELECT r.movie_id, m.title, r.rating, r.rated_at
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.user_id = {DEFAULT_USER}
"""


def viewer_history_job(spark: SparkSession, folder: str, user: int = DEFAULT_USER) -> DataFrame:
    return R.viewer_history(_ratings(spark, folder), _movies(spark, folder), user)


MOVIE_TITLE_LOOKUP_SQL = f"SELECT title FROM movies WHERE movie_id = {DEFAULT_MOVIE}"


def movie_title_lookup_job(spark: SparkSession, folder: str, movie_id: int = DEFAULT_MOVIE) -> DataFrame:
    return R.movie_title_lookup(_movies(spark, folder), movie_id)


_RATED_PAIRS = """
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL
"""

CO_RATED_PAIRS_SQL = f"""
SELECT a.user_id, a.movie_id AS movie1, b.movie_id AS movie2, a.rating AS rating1, b.rating AS rating2
{_RATED_PAIRS}
"""


def co_rated_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.co_rated_pairs(_ratings(spark, folder))


MOVIE_SIMILARITIES_SQL = f"""
SELECT movie1, movie2,
       CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
       n_pairs
FROM (SELECT a.movie_id AS movie1, b.movie_id AS movie2, CAST(count(*) AS BIGINT) AS n_pairs,
             CAST(sum(a.rating * b.rating) AS DOUBLE) AS sxy,
             CAST(sum(a.rating * a.rating) AS DOUBLE) AS sxx,
             CAST(sum(b.rating * b.rating) AS DOUBLE) AS syy
      {_RATED_PAIRS} GROUP BY 1, 2)
"""


def movie_similarities_job(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.movie_similarities(_ratings(spark, folder))


SIMILAR_MOVIES_SQL = f"""
WITH sims AS ({MOVIE_SIMILARITIES_SQL}),
cand AS (
  SELECT CASE WHEN movie1 = {DEFAULT_MOVIE} THEN movie2 ELSE movie1 END AS movie_id, score, n_pairs
  FROM sims WHERE (movie1 = {DEFAULT_MOVIE} OR movie2 = {DEFAULT_MOVIE}) AND score > 0.97 AND n_pairs > 50
  ORDER BY score DESC, n_pairs DESC, movie_id LIMIT 10)
SELECT c.movie_id, m.title, c.score, c.n_pairs FROM cand c LEFT JOIN movies m ON m.movie_id = c.movie_id
ORDER BY c.score DESC, c.n_pairs DESC, c.movie_id
"""


def _report_title(spark: SparkSession, folder: str, movie: int) -> None:
    title = R.movie_title_lookup(_movies(spark, folder), movie).limit(1).collect()
    print(f"movies similar to {movie}: {title[0][0] if title else '(not in the catalog)'}")


def similar_movies_from_saved(spark: SparkSession, folder: str, saved: str, movie: int, min_score: float = 0.97,
                              min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Best matches for one movie from the newest similarities saved under ``saved``.

    Reads no ratings, and of the saved pairs only the pages that can hold this movie's.
    """
    _report_title(spark, folder, movie)
    return similarity.similar_movies_from_saved(stores.read_latest_snapshot(spark, saved), _movies(spark, folder),
                                                movie, min_score, min_pairs, k)


def similar_movies_job(spark: SparkSession, folder: str, movie: int = DEFAULT_MOVIE,
                       min_score: float = 0.97, min_pairs: int = 50, k: int = 10, report: bool = True) -> DataFrame:
    """Best matches for one movie; first reports the movie's own title."""
    if report:
        _report_title(spark, folder, movie)
    return similarity.similar_movies(_ratings(spark, folder), _movies(spark, folder), movie,
                                     min_score, min_pairs, k)


SIMILAR_MOVIES_ALL_SQL = f"""
WITH sims AS ({MOVIE_SIMILARITIES_SQL}),
kept AS (SELECT * FROM sims WHERE score > 0.97 AND n_pairs > 50),
both_sides AS (
  SELECT movie1 AS movie_id, movie2 AS similar_id, score, n_pairs FROM kept
  UNION ALL SELECT movie2, movie1, score, n_pairs FROM kept)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, n_pairs DESC, similar_id)
                 AS INTEGER) AS rank
  FROM both_sides) WHERE rank <= 10
"""


def similar_movies_all_job(spark: SparkSession, folder: str, min_score: float = 0.97,
                           min_pairs: int = 50, k: int = 10) -> DataFrame:
    sims = similarity.movie_similarities(_ratings(spark, folder))
    return similarity.similar_movies_all(sims, min_score, min_pairs, k)


def _save_model(rm: recommend.RatingModel, path: str) -> None:
    print(f"rating model saved under {recommend.save_rating_model(rm, path)}")


def rating_model_fit_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the rating model, save it for the recommendation jobs, and return its fitted predictions."""
    ratings = _ratings(spark, folder)
    rm = recommend.fit_rating_model(ratings)
    _save_model(rm, model_path or scratch_path(spark, "rating-model"))
    return recommend.fitted_predictions(rm, ratings)


def _model(spark: SparkSession, ratings: DataFrame, model_path: str | None) -> recommend.RatingModel:
    return recommend.load_rating_model(spark, model_path) if model_path else recommend.fit_rating_model(ratings)


def recommend_for_viewer_job(spark: SparkSession, folder: str, user: int = DEFAULT_USER,
                             more_than: int = 100, k: int = 20, model_path: str | None = None) -> DataFrame:
    """One viewer's top picks; prints the viewer's own ratings first.

    Uses the model saved at ``model_path`` or fits one.
    """
    ratings, movies = _ratings(spark, folder), _movies(spark, folder)
    print(f"viewer {user} rated:")
    for row in R.viewer_history(ratings, movies, user).toLocalIterator():
        print(f"  {row['movie_id']}\t{row['rating']}\t{row['title']}")
    return recommend.recommend_for_viewer(_model(spark, ratings, model_path), ratings, movies, user, more_than, k)


def recommend_for_all_viewers_job(spark: SparkSession, folder: str, more_than: int = 100,
                                  k: int = 10, model_path: str | None = None) -> DataFrame:
    """Every viewer's top picks; uses the model saved at ``model_path`` or fits one."""
    ratings = _ratings(spark, folder)
    return recommend.recommend_for_all_viewers(_model(spark, ratings, model_path), ratings, more_than, k)


def recommend_from_saved_model(spark: SparkSession, folder: str, model_path: str, more_than: int = 100,
                               k: int = 20) -> DataFrame:
    """Top picks for the viewers whose profiles changed, by a model that an earlier run saved."""
    return recommend.recommend_for_batch(
        recommend.load_rating_model(spark, model_path), load_table(spark, folder, "viewer_updates"),
        _ratings(spark, folder), _movies(spark, folder), more_than, k)


def rating_model_selection_job(spark: SparkSession, folder: str, cutoff: int = 1_672_531_200,
                               model_path: str | None = None) -> DataFrame:
    """Compare model settings on ratings from 2023 on, then fit the best to all ratings and save that model."""
    ratings = _ratings(spark, folder)
    compared = recommend.compare_settings(ratings, cutoff)
    best = compared.where("best").first()
    rm = recommend.fit_rating_model(ratings, rank=best["factors"], reg_param=best["reg_param"])
    _save_model(rm, model_path or scratch_path(spark, "rating-model"))
    return compared


_MERGED_VIEWERS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, age DESC NULLS LAST,
         gender DESC NULLS LAST, occupation DESC NULLS LAST, zip DESC NULLS LAST) AS rn
  FROM viewer_updates),
winners AS (SELECT user_id, age, gender, occupation, zip FROM ranked WHERE rn = 1),
merged AS (
  SELECT user_id, age, gender, occupation, zip FROM viewers
  WHERE user_id NOT IN (SELECT user_id FROM winners)
  UNION ALL SELECT * FROM winners)
"""

VIEWERS_UPSERT_SQL = _MERGED_VIEWERS + "SELECT * FROM merged"


def viewers_upsert_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Merge profile changes into the viewer table, store it at a new location, read it back."""
    merged = viewers.upsert(load_table(spark, folder, "viewers"), load_table(spark, folder, "viewer_updates"))
    return stores.write_keyed_table(merged, dest or scratch_path(spark, "viewers"))


VIEWER_PROFILE_HISTORY_SQL = """
WITH changes AS (
  SELECT user_id, updated_at AS valid_from, age, gender, occupation, zip FROM viewer_updates
  QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY age DESC NULLS LAST, gender DESC NULLS LAST,
                             occupation DESC NULLS LAST, zip DESC NULLS LAST) = 1),
versions AS (SELECT user_id, NULL AS valid_from, age, gender, occupation, zip FROM viewers UNION ALL SELECT * FROM changes),
changed AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
       OR occupation IS DISTINCT FROM lag(occupation) OVER w OR zip IS DISTINCT FROM lag(zip) OVER w)
SELECT user_id, age, gender, occupation, zip, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changed
"""


def viewer_profile_history_job(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Every version of each viewer's profile, stored at a new location and read back."""
    history = viewers.profile_history(load_table(spark, folder, "viewers"), load_table(spark, folder, "viewer_updates"))
    return stores.write_keyed_table(history, dest or scratch_path(spark, "viewer-history"))


MONTHLY_MOVIE_CHARTS_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', timezone('UTC', to_timestamp(rated_at))) AS DATE) AS month, movie_id, count(*) AS n
  FROM ratings WHERE rated_at IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, movie_id) AS INTEGER) AS rank FROM counts)
SELECT p.month, p.rank, p.movie_id, m.title, p.n, b.rank AS previous_rank,
       (SELECT count(*) FROM placed e WHERE e.movie_id = p.movie_id AND e.month <= p.month AND e.rank <= 10) AS months_on_chart
FROM placed p LEFT JOIN placed b ON b.movie_id = p.movie_id AND b.month = p.month - INTERVAL 1 MONTH
LEFT JOIN movies m ON m.movie_id = p.movie_id WHERE p.rank <= 10
"""


def monthly_movie_charts_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each month's most rated movies, with their place in the month before."""
    return R.monthly_charts(_ratings(spark, folder), _movies(spark, folder), k)


YOUNG_VIEWERS_SQL = _MERGED_VIEWERS + "SELECT * FROM merged WHERE age < 20"


def young_viewers_job(spark: SparkSession, folder: str, age: int = 20) -> DataFrame:
    return viewers.younger_than(viewers_upsert_job(spark, folder), age)


YOUNG_VIEWERS_TOP_MOVIES_SQL = _MERGED_VIEWERS + """
, top AS (
  SELECT movie_id, CAST(count(*) AS BIGINT) AS n FROM ratings
  WHERE user_id IN (SELECT user_id FROM merged WHERE age < 20)
  GROUP BY movie_id ORDER BY n DESC, movie_id LIMIT 10)
SELECT t.movie_id, m.title, t.n FROM top t LEFT JOIN movies m ON m.movie_id = t.movie_id
ORDER BY t.n DESC, t.movie_id
"""


def young_viewers_top_movies_job(spark: SparkSession, folder: str, age: int = 20, k: int = 10) -> DataFrame:
    young = young_viewers_job(spark, folder, age)
    return catalog.top_movies_of_viewers(_ratings(spark, folder), young, _movies(spark, folder), k)


_CELL_WINNERS = """
WITH cells AS (
  SELECT user_id, movie_id, rating, row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL)
"""

RATINGS_WIDE_ROWS_SQL = _CELL_WINNERS + """
SELECT user_id AS row_key,
       map_from_entries(list(struct_pack(k := movie_id, v := rating) ORDER BY movie_id)) AS cells
FROM cells WHERE rn = 1 GROUP BY user_id
"""


def ratings_wide_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return wide.to_wide_rows(_ratings(spark, folder))


def replace_wide_ratings_table_job(spark: SparkSession, folder: str,
                                   table: str = "ratings_wide", location: str | None = None) -> DataFrame:
    """Drop, recreate and bulk-load the stored wide ratings table; check one row reads back."""
    rows = wide.to_wide_rows(_ratings(spark, folder))
    stored = stores.replace_catalog_table(spark, rows, table, location or scratch_path(spark, "wide"))
    probe = stored.select("row_key").limit(1).collect()
    if probe and wide.fetch_wide_row(stored, probe[0][0]).limit(1).count() == 0:
        raise RuntimeError(f"table {table}: row {probe[0][0]} has no cells after loading")
    return stored


GENRE_TASTE_BY_AUDIENCE_SQL = _MERGED_VIEWERS.rstrip() + "," + _CELL_WINNERS.replace("WITH", "", 1).rstrip() + """,
rated AS (
  SELECT upper(trim(v.gender)) AS gender, CAST(floor(v.age / 10) * 10 AS INTEGER) AS age_from, c.rating,
         unnest(list_distinct(m.genres)) AS genre
  FROM cells c JOIN movies m ON m.movie_id = c.movie_id LEFT JOIN merged v ON v.user_id = c.user_id WHERE c.rn = 1),
grouped AS (
  SELECT gender, age_from, genre, count(*) AS n, avg(rating) AS avg_rating
  FROM rated WHERE genre IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY gender, age_from ORDER BY avg_rating DESC, n DESC, genre) AS INTEGER)
FROM grouped
"""


def genre_taste_by_audience_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which genres viewers of each gender and decade of age rate best."""
    merged = viewers.upsert(load_table(spark, folder, "viewers"), load_table(spark, folder, "viewer_updates"))
    return audience.genre_taste(merged, _ratings(spark, folder), _movies(spark, folder))


FETCH_WIDE_ROW_SQL = _CELL_WINNERS + f"""
SELECT movie_id AS qualifier, rating AS value FROM cells WHERE rn = 1 AND user_id = {DEFAULT_USER}
"""


def fetch_wide_row_job(spark: SparkSession, folder: str, key: int = DEFAULT_USER) -> DataFrame:
    return wide.fetch_wide_row(wide.to_wide_rows(_ratings(spark, folder)), key)


EXPORT_OLD_MOVIES_SQL = f"""
SELECT movie_id, title, release_date FROM movies WHERE release_date < DATE '{DEFAULT_CUTOFF_YEAR}-01-01'
"""

# Query text of the export step; the cut-off is a bound parameter.
OLD_MOVIES_QUERY = """
SELECT movie_id, title, release_date FROM movies_copy
WHERE release_date < make_date(:cutoff_year, 1, 1)
"""


def export_old_movies(spark: SparkSession, movies_copy: DataFrame, cutoff_year: int, dest: str) -> DataFrame:
    """Publish movies released before ``cutoff_year`` as a new snapshot under ``dest``."""
    movies_copy.createOrReplaceTempView("movies_copy")
    return stores.export_query(spark, OLD_MOVIES_QUERY, {"cutoff_year": cutoff_year}, dest)


def export_old_movies_job(spark: SparkSession, folder: str, cutoff_year: int = DEFAULT_CUTOFF_YEAR,
                          dest: str | None = None) -> DataFrame:
    return export_old_movies(spark, _movies(spark, folder), cutoff_year, dest or scratch_path(spark, "old-movies"))


OLD_MOVIES_RATING_STATS_SQL = f"""
SELECT m.movie_id, m.title, CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.avg_rating
FROM movies m LEFT JOIN ({MOVIE_RATING_STATS_SQL}) s ON s.movie_id = m.movie_id
WHERE m.release_date < DATE '{DEFAULT_CUTOFF_YEAR}-01-01'
"""


def old_movies_rating_stats_job(spark: SparkSession, folder: str,
                                cutoff_year: int = DEFAULT_CUTOFF_YEAR) -> DataFrame:
    return catalog.old_movies_rating_stats(_movies(spark, folder), _ratings(spark, folder), cutoff_year)


def approx_movie_neighbours_job(spark: SparkSession, folder: str, min_score: float = 0.97,
                                min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Top-``k`` similar movies of every movie, for very large rating sets."""
    return similarity.approx_movie_neighbours(_ratings(spark, folder), min_score, min_pairs, k)
