"""A learned judge of text quality: Naive Bayes ratios under a linear hinge-loss model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm.linear import LinearModel, fit, labelled_texts, scores, training_features
from marquee.tables import load_table

#: Labelled texts the model is fitted on; more are left unused, which bounds time and memory of the fit.
TRAINING_ROWS = 12_000


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit on the texts that ``labels`` (``doc_id``, ``quality`` 0 or 1) names, at most ``max_rows`` of them.

    Null texts count as empty; labels that are null or name no document are left out.
    """
    return fit(*training_features(labelled_texts(docs, labels, "quality", max_rows)))


def held_out(doc_id: Column) -> Column:
    """True for a third of ids, whose labels no fit may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every text for quality with a model fitted on the labels that are not held out.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from one half on).
    A null text scores as an empty one.  Other columns are ignored.
    """
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))), max_rows)
    return scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
