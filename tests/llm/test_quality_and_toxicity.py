"""Quality rules against brute force, classifiers by held-out accuracy, and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm.features import WordFeatures
from marquee.llm.linear import fit
from marquee.llm.quality_model import quality_scores
from marquee.llm.quality_rules import BASE_RULES, MORE_RULES, passing, quality_verdicts
from marquee.llm.toxicity import fit_label_model, toxicity_scores
from marquee.tables import load_table
from tests.conftest import sf_dir
from tests.llm.rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))


def test_measures_equal_brute_force(spark):
    rnd = random.Random(4)
    parts = ["a", "b", "c", "é#", "the", "\n", " ", "  ", "\t", "\x0b", "a b c", "\xa0", "日本", "|", "a b\n", "\r\n"]
    texts = [" ".join(rnd.choices(parts, k=rnd.randint(0, 90))) for _ in range(150)] + ["", None, "a", "a b", "a b c"]
    for r in quality_verdicts(documents(spark, texts)).collect():
        assert tuple(r)[1:6] == plain_measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_passing_rows_keep_their_columns(spark):
    good = prose(10, words=200)
    bad = [t.replace(" ", "*** ") for t in good[:3]] + [t.upper() for t in good[:3]] + ["same words again " * 50, "", None]
    docs = documents(spark, good + bad)
    kept = passing(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(10))
    by_any_order = passing(docs, (MORE_RULES + BASE_RULES)[::-1])
    assert sorted(r.doc_id for r in by_any_order.collect()) == list(range(10))
    assert quality_verdicts(odd_documents(spark)).count() == 10 and passing(documents(spark, [])).count() == 0


def test_rules_run_without_python_on_executors(spark):
    plan = quality_verdicts(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("score, label, least", [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, score, label, least):
    folder = sf_dir("sf0.1")
    labels = load_table(spark, folder, "labels")
    docs = load_table(spark, folder, "documents").join(labels.select("doc_id"), "doc_id").repartition(4)
    found = score(docs, labels).where("held_out").join(labels, "doc_id")
    right, n = found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert n > 500 and right > least


def test_few_labels_find_most_toxic_texts(spark):
    folder = sf_dir("sf0.01")
    labels = load_table(spark, folder, "labels")
    docs = load_table(spark, folder, "documents").join(labels.select("doc_id"), "doc_id")
    found = toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id")
    toxic, right, wrong = found.agg(F.sum("toxic"), F.sum(F.col("predicted") * F.col("toxic")),
                                    F.sum(F.col("predicted") * (1 - F.col("toxic")))).first()
    assert toxic > 0 and 2 * right > toxic and wrong == 0


def test_scores_of_odd_rows_and_without_labels(spark):
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (8, 0, 1), (None, 1, 1), (77, None, None)], "doc_id long, quality int, toxic int")
    for score in (quality_scores, toxicity_scores):
        for known in (labels, labels.limit(0)):
            rows = score(odd_documents(spark), known).collect()
            assert len(rows) == 10 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
        assert score(documents(spark, []), labels).count() == 0


def test_linear_model_separates_and_leaves_doubtful_texts_out():
    features = [np.array([i % 2, 2 + i % 5], np.int32) for i in range(60)]
    labels = np.array([float(i % 2) for i in range(60)])
    labels[:4] = 0.5
    model = fit(features, labels, bits=4)
    assert all((model.score(f) >= 0.5) == (f[0] == 1) for f in features)


def test_label_model_trusts_good_voters_and_discounts_copies():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    good = [np.where(rng.random(4000) < 0.9, truth, ~truth) for _ in range(5)]
    poor = np.where(rng.random(4000) < 0.65, truth, ~truth)
    votes = np.stack([*good, poor, poor, poor], 1)
    model = fit_label_model(votes)
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.95
    assert model.weight[5:].max() < model.weight[:5].min()


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    folder = sf_dir("sf0.01")
    docs = load_table(spark, folder, "documents")
    labels = load_table(spark, folder, "labels")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
    readable = corpus_pipeline.keep_readable(spark, docs, folder).join(labels, "doc_id")
    assert readable.where("quality = 0").count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_take_odd_rows(spark):
    folder = sf_dir("sf0.01")
    odd = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), folder).count() == 0, name
        assert stage(spark, odd, folder).count() >= 1 or name == "quality rules", name
    single = corpus_pipeline.keep_one_of_each_group(spark, odd, folder)
    assert single.where("doc_id = 4").count() == 1 and single.where("doc_id in (1, 2, 3)").count() == 1


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    one, two, three = prose(3, seed=8)
    docs = documents(spark, [one, two, three]).unionByName(documents(spark, [one, one, three], first_id=1))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    # Row 1 has the text of row 0 and goes, as does one of the equal rows with id 2 of each text.
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(0, one), (1, two), (2, three)])


def test_marks_far_into_a_word_count():
    features = WordFeatures(20)
    assert set(features["x" * 300 + "?!"]) != set(features["x" * 300])
