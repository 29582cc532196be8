"""Streaming jobs across restarts, the rating model, and plan shapes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans import movies
from marquee.tables import load_table
from tests.conftest import sf_dir

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _line(url: str | None, when: dt.datetime) -> str:
    request = f"GET {url} HTTP/1.1" if url else "-"
    return f'h - - [{when.strftime("%d/%b/%Y:%H:%M:%S +0000")}] "{request}" 200 1 "-" "ua"'


def _events(n_files: int):
    """Made-up collector events: three files of lines, one late by two hours and one malformed."""
    files = []
    for f in range(n_files):
        rows = []
        for i in range(40):
            arrival = BASE + dt.timedelta(seconds=f * 100 + i * 2)
            rows.append((arrival, _line(f"/p{i % 4}", arrival - dt.timedelta(seconds=1))))
        rows.append((BASE + dt.timedelta(seconds=f * 100 + 90), _line("/late", BASE - dt.timedelta(hours=2))))
        rows.append((BASE + dt.timedelta(seconds=f * 100 + 91), "\x00 not a log line"))
        files.append(rows)
    return files


def _run(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_saved_model_recommends_to_a_batch(spark, tmp_path):
    folder, path = sf_dir("sf0.01"), str(tmp_path / "model")
    fitted = movies.rating_model_fit_job(spark, folder, model_path=path)
    top = movies.recommend_from_saved_model(spark, folder, path, more_than=30, k=5)
    changed = load_table(spark, folder, "viewer_updates").select("user_id")
    known = load_table(spark, folder, "ratings").where("rating is not null").join(changed, "user_id", "left_semi")
    assert top.count() == 5 * known.select("user_id").distinct().count()
    both = top.join(fitted.withColumnRenamed("prediction", "other"), ["user_id", "movie_id"])
    assert both.where(F.abs(F.col("prediction") - F.col("other")) > 1e-5).count() == 0 and both.count() > 0
