"""Shared fixtures: one local Spark session, DuckDB views over the same tables, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("access_log", "ratings", "movies", "viewers", "viewer_updates", "persons", "weather_readings",
          "purchases", "book_lines", "hero_links", "hero_names")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("marquee-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="marquee-wh-"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Normalise a value from either engine for comparison."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict") and not isinstance(v, dict):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(norm(v) for v in vals))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return [tuple(norm(v) for v in row) for row in res.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False, columns: list[str] | None = None):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert spark_df.columns == columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != sql {w}"


def assert_same_in_duckdb(spark_df, con, sql: str, scratch: str):
    """Exact multiset comparison of a large result, done inside DuckDB."""
    path = os.path.join(scratch, "result")
    spark_df.write.mode("errorifexists").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS {sql}")
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    assert extra == 0 and missing == 0, f"{extra} unexpected rows, {missing} missing rows"
