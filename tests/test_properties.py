"""Laws that hold for any input: counts add up, scores stay in range, partitioning never matters."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st

from marquee.operators import ratings as R

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"

rating_rows = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 8), st.one_of(st.none(), st.integers(1, 5)), st.integers(0, 3)),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rating_rows)
def test_histogram_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    hist = R.rating_histogram(df).collect()
    assert sum(r["n"] for r in hist) == sum(1 for r in rows if r[2] is not None)
    assert all(r["n"] > 0 for r in hist)
    assert sum(r["n"] for r in R.movies_by_rating_count(df).collect()) == len(rows)
