"""Feature model and classifiers: invariants, learning on a separable corpus, persistence."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.sql import functions as F

from sentiflow.operators import features as FE
from sentiflow.operators import models as MO
from sentiflow.plans import training

from .compare import scale_dir

ALL_MODELS = training.MAIN_MODELS + training.OPT_IN_MODELS


def separable_corpus(spark):
    # Made-up messages for the test: negative ones use neg0..neg19, positive ones pos0..pos19.
    rng = random.Random(42)
    rows = []
    for i in range(400):
        label = i % 2
        prefix = "pos" if label else "neg"
        words = [f"{prefix}{rng.randrange(20)}" for _ in range(rng.randint(8, 12))]
        rows.append((i, float(label), " ".join(words)))
    return spark.createDataFrame(rows, "item_id bigint, label double, sentences string")


@pytest.fixture(scope="module")
def separable(spark, tmp_path_factory):
    corpus = separable_corpus(spark)
    train = corpus.where(F.col("item_id") % 5 != 0)
    held = corpus.where(F.col("item_id") % 5 == 0)
    store = str(tmp_path_factory.mktemp("models"))
    trained = training.train(spark, train, store, ALL_MODELS)
    feats = FE.featurize(trained.features_model, held, ["item_id", "label"])
    preds = MO.score(trained.classifiers, feats, ["item_id", "label"])
    return store, held, train, {tuple(r) for r in preds.collect()}


def test_every_classifier_learns_separable_text(separable):
    _, _, _, preds = separable
    for name in ALL_MODELS:
        rows = [p for p in preds if p[0] == name]
        assert len(rows) == 80
        correct = sum(1 for _, _, label, pred in rows if label == pred)
        assert correct >= 72, (name, correct)


def test_reloaded_models_predict_identically(spark, separable):
    store, held, train, preds = separable
    again = training.train(spark, train, store, ALL_MODELS)
    feats = FE.featurize(again.features_model, held, ["item_id", "label"])
    reloaded = {tuple(r) for r in MO.score(again.classifiers, feats, ["item_id", "label"]).collect()}
    assert reloaded == preds


def test_refit_replaces_stored_models(spark, separable, tmp_path):
    _, held, train, _ = separable
    store = str(tmp_path / "m")
    training.train(spark, train, store, ("LogisticRegressionModel",))
    first = MO.load_model(f"{store}/LogisticRegressionModel", "LogisticRegressionModel")
    training.train(spark, train.where(F.col("item_id") < 200), store, ("LogisticRegressionModel",),
                   refit=True)
    second = MO.load_model(f"{store}/LogisticRegressionModel", "LogisticRegressionModel")
    assert first.coefficients != second.coefficients


def test_feature_invariants(spark):
    data_dir = scale_dir("sf0.001")
    feats = training.message_features(spark, data_dir).collect()
    arr = np.array([r.features for r in feats])
    assert arr.shape[1] == 9
    for j in range(9):
        col = arr[:, j]
        spans = abs(col.min()) < 1e-12 and abs(col.max() - 1.0) < 1e-12
        assert spans or np.allclose(col, 0.5)
    model = training.train_for(spark, data_dir, ()).features_model
    with_text = FE.featurize(model, training.training_rows(spark, data_dir), ["sentences"])
    by_text = {}
    for r in with_text.collect():
        by_text.setdefault(r.sentences, set()).add(tuple(r.vectors.toArray()))
    assert all(len(v) == 1 for v in by_text.values())


def test_message_vector_is_mean_of_token_vectors(spark):
    data_dir = scale_dir("sf0.001")
    model = training.train_for(spark, data_dir, ()).features_model
    words_model, _ = FE.embedding_stages(model)
    vecs = {r.word: np.array(r.vector) for r in FE.term_vectors(model, FE.WORDS).collect()}
    # Made-up message for the test: two known words, one unknown word.
    known = sorted(vecs)[:2]
    df = spark.createDataFrame([(" ".join(known + ["zzzunknownzzz"]),)], "filtered_text string")
    toks = df.select(F.split("filtered_text", " ").alias("filtered"))
    out = np.array(words_model.transform(toks).first()["vfiltered"])
    assert np.allclose(out, (vecs[known[0]] + vecs[known[1]]) / 3)
    empty = spark.createDataFrame([([],)], "filtered array<string>")
    assert np.allclose(np.array(words_model.transform(empty).first()["vfiltered"]), 0)


def test_word2vec_unknown_tokens_count_in_divisor(spark):
    df = spark.createDataFrame([(["a", "b"],)], "w array<string>")
    m = Word2Vec(inputCol="w", outputCol="v", vectorSize=3, minCount=0, seed=42).fit(df)
    probe = spark.createDataFrame([(["a", "zz"],), (["a"],), ([],)], "w array<string>")
    v = [np.array(r.v) for r in m.transform(probe).collect()]
    assert np.allclose(v[0], v[1] / 2) and np.allclose(v[2], 0)


def test_naive_bayes_follows_closed_form(spark, separable):
    store, held, train, _ = separable
    trained = training.train(spark, train, store, ALL_MODELS)
    feats = FE.featurize(trained.features_model, train, ["item_id", "label"])
    rows = [(r.label, np.maximum(np.array(r.vectors.toArray()), 0.0)) for r in feats.collect()]
    labels = sorted({l for l, _ in rows})
    n = len(rows)
    logp = {}
    for c in labels:
        xs = np.array([x for l, x in rows if l == c])
        prior = math.log((len(xs) + 1) / (n + len(labels)))
        tot = xs.sum(axis=0)
        logp[c] = (prior, np.log((tot + 1) / (tot.sum() + 9)))
    got = {tuple(r)[1:] for r in MO.score({"nb": trained.classifiers["NaiveBayesModel"]}, feats,
                                          ["item_id", "label"]).collect()}
    want = {}
    for r in feats.collect():
        x = np.maximum(np.array(r.vectors.toArray()), 0.0)
        scores = [(logp[c][0] + float(x @ logp[c][1]), c) for c in labels]
        best = max(s for s, _ in scores)
        want[r.item_id] = min(c for s, c in scores if s == best)
    assert {i: p for i, _, p in got} == want


def test_distributed_featurizing_equals_broadcast(spark):
    data_dir = scale_dir("sf0.001")
    model = training.train_for(spark, data_dir, ()).features_model
    rows = training.training_rows(spark, data_dir)
    # Made-up extra messages for the test: an empty one and one of unknown words only.
    extra = spark.createDataFrame([(-1, 0.0, ""), (-2, 1.0, "zzqx qqzx")],
                                  "item_id bigint, label double, sentences string")
    rows = rows.unionByName(extra)
    fast = FE.featurize(model, rows, ["item_id", "sentences"])
    slow = FE.featurize(model, rows, ["item_id", "sentences"], broadcast_limit=0)
    a = sorted((r.item_id, r.sentences, tuple(r.vectors.toArray())) for r in fast.collect())
    b = sorted((r.item_id, r.sentences, tuple(r.vectors.toArray())) for r in slow.collect())
    assert a == b


def test_feature_model_is_the_same_for_any_partitioning(spark):
    corpus = separable_corpus(spark)
    vectors = []
    for parts in (1, 5):
        model = FE.fit_feature_model(FE.feature_pipeline(), corpus.repartition(parts))
        vectors.append([r for kind in (FE.WORDS, FE.BIGRAMS)
                        for r in FE.term_vectors(model, kind).orderBy(kind).collect()])
    assert vectors[0] == vectors[1]


def test_new_models_show_changed_predictions(spark):
    rows = training.rescore_stored_predictions(spark, scale_dir("sf0.001")).collect()
    stored = spark.read.parquet(f"{scale_dir('sf0.001')}/prediction_files.parquet")
    assert len(rows) == stored.count()
    seen = {}
    for r in rows:
        assert seen.setdefault((r.model, r.sentences), r.new_prediction) == r.new_prediction
        assert (r.new_prediction is None) == (r.model not in training.MAIN_MODELS)
        both = r.old_prediction is not None and r.new_prediction is not None
        assert r.changed == (r.old_prediction != r.new_prediction if both else None)


def test_votes_on_unlabelled_messages_match_the_scores(spark):
    data_dir = scale_dir("sf0.001")
    votes, lines = {}, {}
    for r in training.score_models(spark, data_dir).collect():
        votes.setdefault(r.sentences, {})[r.model] = r.prediction
        lines.setdefault(r.sentences, []).append(r.line_id)
    known = {r.sentences for r in training.training_rows(spark, data_dir).collect()}
    found = training.messages_to_label(spark, data_dir).collect()
    assert found and not known & {r.sentences for r in found}
    assert len({r.sentences for r in found}) == len(found)
    for r in found:
        assert r.positive_votes == sum(votes[r.sentences].values())
        assert r.lines == len(lines[r.sentences]) / 3
        assert r.disputed == (r.positive_votes in (1, 2))


def test_minimum_counts_shrink_the_vocabulary(spark):
    rows = training.compare_minimum_counts(spark, scale_dir("sf0.001")).collect()
    assert len({(r.min_count, r.model) for r in rows}) == len(rows) == 6
    size = {r.min_count: (r.words, r.bigrams) for r in rows}
    assert size[5][0] < size[0][0] and size[5][1] < size[0][1]
    total = training.training_rows(spark, scale_dir("sf0.001")).count()
    assert all(r.training_rows + r.test_rows == total and 0 <= r.accuracy <= 100 for r in rows)
