import math

from pyspark.sql import functions as F

from sentiflow.operators import features as FE
from sentiflow.operators import models as MO
from sentiflow.operators import skipgram as SG
from sentiflow.plans import training

from .test_models import separable_corpus

SIZES = {FE.WORDS: 3, FE.BIGRAMS: 6}


def vectors(rows, **settings):
    return {(r.kind, r.term): r.v for r in SG.skipgram_vectors(rows, SIZES, **settings).collect()}


def test_parts_give_every_term_one_vector(spark, monkeypatch):
    rows = separable_corpus(spark)
    monkeypatch.setattr(SG, "PART_ROWS", 50)   # several parts
    found = vectors(rows)
    counts = {(r.kind, r.term): r.uses for r in SG.term_counts(FE.message_terms(rows)).collect()}
    assert set(found) == set(counts)
    assert all(len(v) == SIZES[kind] and all(map(math.isfinite, v)) for (kind, _), v in found.items())
    again = vectors(rows.repartition(7))
    assert all(math.isclose(a, b, abs_tol=1e-6) for key, v in found.items() for a, b in zip(v, again[key]))
    frequent = {key for key, uses in counts.items() if uses >= 20}
    assert set(vectors(rows, min_count=20)) == frequent


def test_large_vocabularies_are_not_fitted_on_one_machine(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "WORD2VEC_VOCABULARY_LIMIT", 1)
    monkeypatch.setattr(FE, "fit_feature_model", None)   # MLlib's way would fail
    rows = separable_corpus(spark)
    trained = training.train(spark, rows, str(tmp_path), ("LogisticRegressionModel",))
    assert isinstance(trained.features_model, FE.VectorTable)
    scored = MO.score(trained.classifiers, FE.featurize(trained.features_model, rows, ["label"]), ["label"])
    assert scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] > 0.9


def test_spark_driver_does_not_hold_a_hundred_thousand_terms(spark, tmp_path):
    words = F.transform(F.sequence(F.lit(0), F.lit(19)), lambda k: F.concat(F.lit("w"), F.col("id") * 20 + k))
    rows = spark.range(6000).select((F.col("id") % 2).cast("double").alias("label"),
                                    F.array_join(words, " ").alias("sentences"))
    trained = training.train(spark, rows, str(tmp_path), ())
    assert isinstance(trained.features_model, FE.VectorTable)
    assert FE.vocabulary_sizes(trained.features_model) == (120_000, 114_000)


def test_training_messages_are_joined_with_vectors_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "WORD2VEC_VOCABULARY_LIMIT", 1)
    joined, mean_vectors = [], FE.mean_vectors
    monkeypatch.setattr(FE, "mean_vectors", lambda *args: joined.append(args) or mean_vectors(*args))
    rows = separable_corpus(spark)
    trained = training.train(spark, rows, str(tmp_path), ("LogisticRegressionModel",))
    assert len(joined) == 1
    # A run that finds the features stored fits the same model on them.
    again = training.train(spark, rows, str(tmp_path), ("LogisticRegressionModel", "NaiveBayesModel"))
    assert again.loaded == ("LogisticRegressionModel",) and len(joined) == 2
    assert trained.classifiers.keys() < again.classifiers.keys()
