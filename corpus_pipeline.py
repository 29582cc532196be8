"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Between stages they
are written as Parquet to the shared scratch folder, so a failure repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm import packing, quality_rules, repeats, simhash, toxicity
from marquee.llm.linear import score_column
from marquee.llm.staging import staged
from marquee.llm.tokens import tokenizer_path
from marquee.tables import load_table


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts do."""
    return quality_rules.passing(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, learned from the folder's ``labels``, finds toxic."""
    labels = load_table(spark, folder, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = docs.select(F.struct("*").alias("row"), score_column(F.col("text"), model, docs).alias("score"))
    return scored.where("score < 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are judged each by its own text: of those with equal
    fingerprints one stays.  Rows without an id stay: nothing tells which of
    them to keep.
    """
    groups = simhash.simhash_groups(docs, shingle_words=3, max_distance=2)
    key = ["doc_id", "fingerprint"]
    # The list of dropped texts grows with the corpus, so it is joined by a shuffle at every size.
    others = groups.where("doc_id != component_id").select(*key).distinct().hint("merge")
    prints = simhash.fingerprint_digits(simhash.fingerprint_column(F.col("text"), shingle_words=3))
    rows = docs.where("doc_id is not null").select("doc_id", prints.alias("fingerprint"), F.struct("*").alias("row"))
    firsts = rows.join(others, key, "left_anti").dropDuplicates(key).select("row.*")
    return firsts.unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document, or the same one, has had."""
    return repeats.with_repeats_cut(docs, min_bytes=100)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of up to 4096 tokens."""
    return packing.pack_binary(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_readable),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed sequences."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
