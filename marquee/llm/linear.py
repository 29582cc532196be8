"""Linear text classifiers: n-gram indicators scaled by class ratios, fitted by dual coordinate descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.features import WordFeatures

FEATURE_BITS = 20


@dataclass
class LinearModel:
    """``margin = sum(weights[f]) / sqrt(sum(squares[f])) + bias`` over a text's features ``f``."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    steepness: float = 3.0

    def score(self, features: np.ndarray) -> float:
        """Between 0 and 1; one half lies on the boundary between the classes."""
        norm = float(self.squares[features].sum()) ** 0.5
        margin = float(self.weights[features].sum()) / norm + self.bias if norm > 0 else self.bias
        return float(1 / (1 + np.exp(-np.clip(self.steepness * margin, -30, 30))))


def log_count_ratios(features: list[np.ndarray], positive: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each feature is among positive texts; ``positive`` may hold probabilities."""
    for_it, against = np.full(size, smoothing), np.full(size, smoothing)
    for f, p in zip(features, positive):
        for_it[f] += p
        against[f] += 1 - p
    return np.log(for_it / for_it.sum()) - np.log(against / against.sum())


def log_share_ratios(features: list[np.ndarray], positive: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """How much larger the share of positive texts with each feature is than that of other texts.

    Unlike counts, shares keep their meaning where one class has few texts: a
    feature as common in both gives zero.  ``positive`` may hold probabilities.
    """
    for_it, against = np.full(size, smoothing), np.full(size, smoothing)
    for f, p in zip(features, positive):
        for_it[f] += p
        against[f] += 1 - p
    n = float(np.sum(positive))
    return np.log(for_it / (n + 2 * smoothing)) - np.log(against / (len(features) - n + 2 * smoothing))


def fit(features: list[np.ndarray], positive: np.ndarray, bits: int = FEATURE_BITS, penalty: float = 1.0,
        sweeps: int = 10, seed: int = 0, compare: Callable[..., np.ndarray] = log_count_ratios) -> LinearModel:
    """Fit a hinge-loss model on indicators scaled by the ratios that ``compare`` gives.

    ``positive`` holds labels or probabilities between 0 and 1; a text counts
    the less, the closer its probability is to one half.  Each step of dual
    coordinate descent solves for one text's multiplier exactly.  With one
    class only, every text gets that class.
    """
    positive = np.asarray(positive, float)
    ratios = compare(features, positive, 1 << bits)
    weights, bias = np.zeros(1 << bits), 0.0
    sign, most = np.where(positive >= 0.5, 1.0, -1.0), penalty * np.abs(2 * positive - 1)
    norms = [max(1e-12, float(np.linalg.norm(ratios[f]))) for f in features]
    multipliers, order = np.zeros(len(features)), np.random.default_rng(seed)
    for _ in range(sweeps):
        for i in order.permutation(len(features)):
            f = features[i]
            x = ratios[f] / norms[i]
            slope = sign[i] * (weights[f] @ x + bias) - 1
            new = min(max(multipliers[i] - slope / (x @ x + 1), 0.0), most[i])
            step = (new - multipliers[i]) * sign[i]
            multipliers[i] = new
            weights[f] += step * x
            bias += step
    return LinearModel((weights * ratios).astype(np.float32), (ratios ** 2).astype(np.float32), bias)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``max_rows`` labelled documents, picked by a hash of their id."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("of"), F.col(label).cast("int").alias("label")).dropDuplicates(["of"])
              .orderBy(F.xxhash64("of"), "of").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("doc_id", "text", "label")


def feature_column(text: Column, bits: int = FEATURE_BITS) -> Column:
    """The feature numbers of a text column."""
    @F.pandas_udf("array<int>")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = WordFeatures(bits)
        for texts in batches:
            yield pd.Series([features.of(t) for t in texts], dtype=object)
    return of_batch(text)


def training_features(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of :func:`labelled_texts`, in the order of ids, brought to the caller.

    The features stay in one flat array; 12,000 texts of 3 KB take about 50 MB.
    """
    table = rows.select("doc_id", "label", feature_column(F.col("text")).alias("f")).toArrow().combine_chunks()
    if not len(table):
        return [], np.zeros(0)
    column = table.column("f").chunk(0)
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
    return [values[offsets[i]:offsets[i + 1]] for i in order], table.column("label").to_numpy()[order]


def score_column(text: Column, model: LinearModel, docs: DataFrame, bits: int = FEATURE_BITS) -> Column:
    """The model's score of a text column; the model reaches each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = WordFeatures(bits)
        for texts in batches:
            yield pd.Series([shared.value.score(features.of(t)) for t in texts], dtype="float64")
    return of_batch(text)


def scores(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from one half on) of every row."""
    return (docs.select("doc_id", score_column(F.col("text"), model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
