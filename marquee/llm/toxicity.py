"""Toxicity by weak supervision: many crude voters, a model of how far to trust them, and a classifier.

Voters are lexicons and patterns.  Some lexicons are fixed, others are drawn
from labelled texts, each without another part of them, so that their errors
differ.  No single voter is right often enough; the label model works out from
their agreement how accurate each is and which repeat each other, and gives
every training text a probability.  The classifier learns from those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.llm.features import WordFeatures
from marquee.llm.linear import FEATURE_BITS, LinearModel, fit, labelled_texts, log_share_ratios, scores, training_features
from marquee.tables import load_table

TRAINING_ROWS = 12_000
#: Common insults in four languages.
INSULTS = ("idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown dumb "
           "dummkopf abschaum versager idioten widerlich connard imbécile crétin ordure minable "
           "imbécil estúpido basura patético asqueroso").split()
#: Parts of the labelled texts, one of which each lexicon does without, and the evidence that puts a feature into one.
PARTS = 3
STRONG, RARE = 2.5, 3


@dataclass
class LabelModel:
    """How often each voter says yes for toxic and for other texts, and the weight of its evidence."""

    prior: float
    yes: np.ndarray  # two rows: other texts, toxic texts
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic, from its row of 0/1 votes."""
        said = votes[:, None, :]
        evidence = (np.log(np.where(said, self.yes, 1 - self.yes)) * self.weight).sum(2)
        odds = evidence[:, 1] - evidence[:, 0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _independence(votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    """Weight of each voter: one if it errs on its own, less the more others err with it."""
    total = np.zeros((votes.shape[1],) * 2)
    for p in (posterior, 1 - posterior):
        apart = votes - (p @ votes) / max(p.sum(), 1e-9)
        shared = (apart * p[:, None]).T @ apart
        spread = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        total += np.abs(shared / np.outer(spread, spread)) / (2 if p.sum() < len(p) else 1)
    np.fill_diagonal(total, 1)
    return 1 / total.sum(1)


def fit_label_model(votes: np.ndarray, rounds: int = 30) -> LabelModel:
    """Estimate accuracies and correlations of voters from their votes alone, by expectation maximisation.

    It starts from the share of voters that say yes, repeated voices counted
    once, so "toxic" is the class with more yes votes.
    """
    votes = np.asarray(votes, float)
    apart = _independence(votes, np.ones(len(votes))) if len(votes) else np.ones(votes.shape[1])
    posterior = np.clip(votes @ apart / apart.sum() * 2, 0.02, 0.98)
    model = None
    for _ in range(rounds):
        toxic, other = posterior @ votes, (1 - posterior) @ votes
        yes = np.clip(np.stack([(other + 0.1) / ((1 - posterior).sum() + 1), (toxic + 0.5) / (posterior.sum() + 1)]), 1e-4, 1 - 1e-4)
        model = LabelModel(float(np.clip(posterior.mean(), 1e-3, 0.5)), yes, _independence(votes, posterior))
        posterior = model.posterior(votes > 0)
    return model


def voters(features: list[np.ndarray], labels: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Lexicons as ``(feature numbers, hits needed for a yes)``.

    Empty ones are left out: a voter that never says yes would only count
    against every text.
    """
    known = WordFeatures(FEATURE_BITS)
    out = [(np.array([known._number("word " + w) for w in INSULTS]), 1)]
    for part in range(PARTS):
        own = [i for i in range(len(features)) if i % PARTS != part]
        if not own or not labels[own].any():
            continue
        texts, toxic = [features[i] for i in own], labels[own].astype(float)
        ratios = log_share_ratios(texts, toxic, 1 << FEATURE_BITS, smoothing=0.5)
        seen = np.zeros(1 << FEATURE_BITS, np.int32)
        for f, t in zip(texts, toxic):
            seen[f] += int(t)
        for strength, hits in ((STRONG, 2), (STRONG + 1, 1), (STRONG, 4)):
            lexicon = np.flatnonzero((ratios > strength) & (seen >= RARE))
            if len(lexicon):
                out.append((lexicon, hits))
    return out


def cast_votes(features: list[np.ndarray], lexicons: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """A row for each text, a column for each voter: 1 where enough of the lexicon occurs."""
    votes = np.zeros((len(features), len(lexicons)), np.int8)
    for k, (lexicon, hits) in enumerate(lexicons):
        listed = np.zeros(1 << FEATURE_BITS, bool)
        listed[lexicon] = True
        votes[:, k] = [listed[f].sum() >= hits for f in features]
    return votes


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> LinearModel:
    """Fit voters, label model and classifier on the texts ``labels`` (``doc_id``, ``toxic``) names, at most ``max_rows``."""
    features, known = training_features(labelled_texts(docs, labels, "toxic", max_rows))
    votes = cast_votes(features, voters(features, known))
    toxic = fit_label_model(votes).posterior(votes > 0) if len(features) else np.zeros(0)
    return fit(features, toxic, compare=log_share_ratios)


def held_out(doc_id: Column) -> Column:
    """True for a fifth of ids, whose labels no fit may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every text for toxicity with a model fitted on the labels that are not held out.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from one half
    on).  A null text scores as an empty one.  Other columns are ignored.
    """
    model = fit_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))), max_rows)
    return scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
