"""Delimited text layouts, each read with a declared schema (no inference pass).

Spark's CSV reader splits files into byte ranges, so every reader here scales
with the input; an empty field becomes NULL, and in the default permissive
mode an unreadable number becomes NULL rather than failing the job.  Fields
beyond the declared schema are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT"
RATINGS_DOUBLE_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
CATALOG_SCHEMA = "movie_id BIGINT, title STRING"
PURCHASES_SCHEMA = "customer_id BIGINT, item_id BIGINT, amount DECIMAL(12,2)"
WEATHER_SCHEMA = ("station_id STRING, obs_date STRING, element STRING, value INT, "
                  "m_flag STRING, q_flag STRING, s_flag STRING, obs_time STRING")
PERSONS_SCHEMA = "person_id BIGINT, name STRING, age INT, friends INT"


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t",
                   quote: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read separated lines with a declared nullable schema.

    ``sep`` may be several characters (``"::"``).  ``quote=""`` turns quoting
    off, so a double quote is an ordinary character.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE")
              .option("encoding", encoding))
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def read_ratings_tab(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``user_id, movie_id, rating, rated_at`` files."""
    return read_delimited(spark, path, RATINGS_SCHEMA, sep="\t", quote="")


def read_ratings_double_colon(spark: SparkSession, path: str) -> DataFrame:
    """``user_id::movie_id::rating::...`` files; the first three fields, rating as DOUBLE."""
    return read_delimited(spark, path, RATINGS_DOUBLE_SCHEMA, sep="::", quote="")


def read_catalog_latin1(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``movie_id, title`` from a pipe-separated Latin-1 catalog.

    No quoting: every ``|`` separates, so a title holding ``|`` keeps only the
    part before it, and lines with extra fields are tolerated.
    """
    return read_delimited(spark, path, CATALOG_SCHEMA, sep="|", quote="", encoding=encoding)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """``customer_id, item_id, amount`` with amounts as exact decimals."""
    return read_delimited(spark, path, PURCHASES_SCHEMA, sep=",", quote="")


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Daily observation lines by position; empty fields become NULL."""
    return read_delimited(spark, path, WEATHER_SCHEMA, sep=",", quote="")


def read_csv_with_header(spark: SparkSession, path: str, types: str | None = None) -> DataFrame:
    """Column names from the header line, types inferred from the data.

    ``types`` (a DDL list) optionally widens the inferred columns afterwards,
    e.g. an inferred INT id to BIGINT; inference itself is unchanged.
    """
    df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    if types:
        wanted = [f.strip().split() for f in types.split(",")]
        df = df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in wanted])
    return df


def parse_records(lines: DataFrame, schema: str, sep: str = ",", text_col: str = "value",
                  required: tuple[str, ...] = ()) -> DataFrame:
    """Split lines by position into typed fields plus a ``valid`` flag.

    A field is converted with ``try_cast``; the line is valid when every
    ``required`` field is present and converted.  An empty field is NULL.
    The original text is kept in ``text_col`` so invalid lines can be set aside.
    """
    fields = [f.strip().split() for f in schema.split(",")]
    parts = F.split(F.col(text_col), F.lit(sep), -1)
    raw = [F.nullif(F.get(parts, i), F.lit("")) for i in range(len(fields))]
    typed = [r.try_cast(dtype).alias(name) for r, (name, dtype) in zip(raw, fields)]
    ok = F.lit(True)
    for i, (name, _) in enumerate(fields):
        if name in required:
            ok = ok & raw[i].isNotNull() & raw[i].try_cast(fields[i][1]).isNotNull()
    return lines.select(F.col(text_col), *typed, ok.alias("valid"))
