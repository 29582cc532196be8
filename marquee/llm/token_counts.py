"""How many tokens a corpus has, in full and cut to any context length, from one exact histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.staging import staged
from marquee.llm.tokens import encoder, tokenizer_path
from marquee.tables import load_table

#: Lengths are summed in ranges of this size first, so no task sums up all lengths.
LENGTH_RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(n_tokens, n_docs)``: how many documents have each encoded length.

    A null or empty text has length 0.  Every row counts, repeated ones too;
    columns other than ``text`` are ignored.  An empty table gives no rows.
    """
    @F.pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = encoder(tokenizer)
        for batch in batches:
            yield pd.Series([len(texts.ids(text)) // texts.width for text in batch], dtype="int64")

    return docs.select(length("text").alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit would keep, for every length that occurs.

    Columns: ``n_tokens`` (the limit), ``n_docs`` (documents of exactly that
    length), ``docs_at_least`` and ``tokens_at_least`` (documents of that length
    or longer, and their tokens), ``truncated_tokens`` (all tokens that are left
    when each document is cut to the limit), ``total_tokens`` (uncut) and
    ``quantile`` (share of documents that fit whole).  The length at quantile q
    is the smallest ``n_tokens`` whose ``quantile`` is q or more.
    """
    counts = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
                              F.floor(F.col("n_tokens") / LENGTH_RANGE).alias("range"))
    ranges = counts.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("toks"))
    longer = Window.orderBy(F.desc("range"))
    everything = Window.partitionBy()
    ranges = ranges.select(
        F.col("range").alias("of"), (F.sum("docs").over(longer) - F.col("docs")).alias("more_docs"),
        (F.sum("toks").over(longer) - F.col("toks")).alias("more_tokens"),
        F.sum("docs").over(everything).alias("all_docs"), F.sum("toks").over(everything).alias("total_tokens"))
    from_here = Window.partitionBy("range").orderBy(F.desc("n_tokens"))
    sums = (counts.withColumn("docs_in", F.sum("n_docs").over(from_here))
            .withColumn("tokens_in", F.sum("tokens").over(from_here))
            .join(ranges, F.col("range") == F.col("of"))
            .withColumn("docs_at_least", F.col("docs_in") + F.col("more_docs"))
            .withColumn("tokens_at_least", F.col("tokens_in") + F.col("more_tokens")))
    shorter = F.col("total_tokens") - F.col("tokens_at_least")
    fit = F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")
    return sums.select("n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
                       (shorter + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
                       "total_tokens", (fit / F.col("all_docs")).alias("quantile"))


def context_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    histogram = length_histogram(load_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return context_limits(staged(histogram, "token-lengths"))
