"""Laws of the model-dependent jobs on the regular tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import text as T
from sentiflow.plans import training

from .compare import scale_dir


@pytest.fixture(scope="module")
def data_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def train_rows(spark, data_dir):
    return training.training_rows(spark, data_dir).collect()


def majority_share(rows):
    c = Counter(r.label for r in rows)
    return 100.0 * max(c.values()) / len(rows)


@pytest.mark.parametrize("job", [training.classify_random_forest, training.classify_logistic,
                                 training.classify_mlp, training.classify_svc,
                                 training.classify_naive_bayes])
def test_classifier_laws(spark, data_dir, train_rows, job):
    preds = job(spark, data_dir).collect()
    labels = {r.label for r in train_rows}
    assert len(preds) == len(train_rows)
    assert {p.prediction for p in preds} <= labels
    acc = 100.0 * sum(p.label == p.prediction for p in preds) / len(preds)
    assert acc >= majority_share(train_rows) - 2


def test_train_classifiers_report(spark, data_dir, train_rows):
    rows = {r.model: r for r in training.train_classifiers(spark, data_dir).collect()}
    assert set(rows) == set(training.MAIN_MODELS)
    for r in rows.values():
        assert r.training_rows == len(train_rows)
        assert r.label_count == len({t.label for t in train_rows})
        assert r.training_accuracy >= majority_share(train_rows) - 2


def test_training_report_laws(spark, data_dir, train_rows):
    rep = training.training_report(spark, data_dir).collect()
    actual = Counter(r.label for r in train_rows)
    for model in training.MAIN_MODELS:
        mine = [r for r in rep if r.model == model]
        assert {r.label: r.actual for r in mine} == dict(actual)
        assert sum(r.predicted for r in mine) == len(train_rows)
        assert all(math.isclose(r.baseline, majority_share(train_rows)) for r in mine)


def test_embedding_vocabularies_are_exact(spark, data_dir):
    rows = training.training_rows(spark, data_dir)
    words = {r.w for r in rows.select(F.explode(T.drop_stop_words(T.tokens("sentences"))).alias("w"))
             .distinct().collect()}
    got = training.word_embeddings(spark, data_dir).collect()
    assert {r.word for r in got} == words
    assert all(len(r.vector) == 3 and all(math.isfinite(x) for x in r.vector) for r in got)
    grams = {r.g for r in rows.select(F.explode(T.bigrams(T.tokens("sentences"))).alias("g"))
             .distinct().collect()}
    got = training.bigram_embeddings(spark, data_dir).collect()
    assert {r.bigram for r in got} == grams
    assert all(len(r.vector) == 6 for r in got)


def test_held_out_split_keeps_copies_together(spark, data_dir):
    rows = training.training_rows(spark, data_dir)
    train_part, held = training.held_out_split(rows)
    assert train_part.count() + held.count() == rows.count()
    common = train_part.select("sentences").intersect(held.select("sentences"))
    assert common.count() == 0


def test_held_out_evaluation_laws(spark, data_dir):
    train_part, held = training.held_out_split(training.training_rows(spark, data_dir))
    n = held.count()
    rep = training.held_out_evaluation(spark, data_dir).collect()
    for model in training.MAIN_MODELS:
        mine = [r for r in rep if r.model == model]
        assert sum(r.predicted for r in mine) == n
        assert sum(r.actual for r in mine) == n
