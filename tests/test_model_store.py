"""Models that are stored, cut off, replaced and put into use."""

import os

import pytest
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sentiflow.operators import cooccurrence as CO
from sentiflow.operators import features as FE
from sentiflow.operators import models as MO
from sentiflow.plans import corpus, training
from sentiflow.sources import versions

from .compare import assert_same_rows, duck, scale_dir


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(10).select(array_to_vector(F.array(F.col("id").cast("double"))).alias("x"))


def test_half_written_models_are_never_loaded(spark, numbers, tmp_path):
    scaler, path = MinMaxScaler(inputCol="x", outputCol="y"), str(tmp_path / "scaler")
    whole = scaler.fit(numbers)
    # A save that was cut off: the metadata is there, the data isn't, and nothing was published.
    part = versions.new_version(path)
    whole.save(part)
    os.rename(f"{part}/data", f"{tmp_path}/lost")
    assert not MO.is_stored(spark, path)
    fitted = MO.fit_or_load(spark, scaler, numbers.limit(5), path, "MinMaxScalerModel")
    assert MO.is_stored(spark, path)
    # A later save that is cut off leaves the stored model in use.
    whole.save(versions.new_version(path))
    assert MO.load_model(path, "MinMaxScalerModel").originalMax == fitted.originalMax
    MO.fit_or_load(spark, scaler, numbers, path, "MinMaxScalerModel", refit=True)
    assert MO.load_model(path, "MinMaxScalerModel").originalMax == whole.originalMax


def test_forest_is_the_same_for_any_partitioning(spark):
    rows = training.training_rows(spark, scale_dir("sf0.001"))
    trees = set()
    for parts in (4, 8):
        store = f"{spark.sparkContext.getCheckpointDir()}/forest-{parts}"
        trees.add(training.train(spark, rows.repartition(parts), store, ("RandomForestClassificationModel",))
                  .classifiers["RandomForestClassificationModel"].toDebugString.split("\n", 1)[1])
    assert len(trees) == 1


def test_vectors_in_files_give_the_same_features(spark):
    data_dir = scale_dir("sf0.001")
    model = training.train_for(spark, data_dir, ()).features_model
    table = MO.load_model(f"{training.models_dir(spark, data_dir)}/features", "VectorTable")
    rows = training.training_rows(spark, data_dir)
    found = [sorted((r.item_id, r.label, *r.vectors.toArray()) for r in FE.featurize(m, rows, ["item_id", "label"]).collect())
             for m in (model, table)]
    assert found[0] == found[1] and FE.vocabulary_sizes(table) == FE.vocabulary_sizes(model)


def made_up_messages(spark):
    # "alpha" and "beta" have the same neighbours, "alone" has none.
    texts = ["alpha meets gamma", "beta meets gamma", "delta likes gamma", "alone", "", None,
             "epsilon likes theta", "theta likes zeta epsilon"]
    return spark.createDataFrame([(t,) for t in texts * 3], "sentences string")


def test_terms_with_equal_neighbours_have_equal_vectors(spark):
    messages = made_up_messages(spark)
    one, two = ({(r.kind, r.term): (r.occurrences, r.v) for r in CO.cooccurrence_vectors(df).collect()}
                for df in (messages, messages.orderBy(F.desc("sentences")).repartition(7)))
    assert one.keys() == two.keys()
    for key, (n, vector) in one.items():
        assert two[key] == (n, pytest.approx(vector, abs=1e-9))
        assert len(vector) == (3 if key[0] == "word" else 6)
    words = {term: vector for (kind, term), (_, vector) in one.items() if kind == "word"}
    assert words["alpha"] == pytest.approx(words["beta"], abs=1e-9)
    assert words["alone"] == [0, 0, 0] and one["word", "gamma"][0] == 9
    assert words["alpha"] != pytest.approx(words["theta"], abs=1e-3)


def test_neighbours_are_counted_from_both_places(spark):
    df = spark.createDataFrame([(["a", "b", "a", "c", "d", "e", "f", "g"], 2)], "terms array<string>, copies long")
    terms, want = df.first().terms, {}
    for i, term in enumerate(terms):
        for j, other in enumerate(terms):
            if i != j and abs(i - j) <= 5:
                want[term, other] = want.get((term, other), 0) + 2
    assert {(r.term, r.neighbour): r.n for r in CO.neighbour_counts(df, "terms").collect()} == want


def test_pairs_of_neighbours_are_not_stored_to_multiply_them(spark, monkeypatch):
    texts = [(["a", "b", "a", "c", "d", "e", "f", "g"], 2), (["g", "a"], 1), (["alone"], 3), ([], 1)]
    df = spark.createDataFrame(texts, "terms array<string>, copies long")
    want = {}
    for r in CO.neighbour_counts(df, "terms").collect():
        want[r.term] = want.get(r.term, 0) + r.n * ord(r.neighbour) / 4
    monkeypatch.setattr(CO, "neighbour_counts", None)
    narrow = df.select(F.explode("terms").alias("term")).distinct().select(
        "term", F.lit(2.0).alias("root"), F.array(F.ascii("term").cast("double")).alias("v"))
    found = CO._multiplied(CO.places(df, "terms"), narrow, 1).collect()
    assert {r.term: r.v[0] for r in found} == pytest.approx(want)
    assert CO.embed(CO.places(df, "terms"), 3).count() == len(want)


def test_training_with_cooccurrence_vectors(spark, tmp_path):
    rows = training.training_rows(spark, scale_dir("sf0.001"))
    for loaded in ((), ("LogisticRegressionModel",)):
        t = training.train(spark, rows, str(tmp_path), ("LogisticRegressionModel",), embeddings=training.COOCCURRENCE)
        assert t.loaded == loaded
    feats = FE.featurize(t.features_model, rows, ["item_id"])
    low, high = feats.select(F.explode(FE.as_array(FE.FEATURES)).alias("x")).agg(F.min("x"), F.max("x")).first()
    assert low >= -1e-9 and high <= 1 + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_corpus(spark, scale, tmp_path):
    data_dir = scale_dir(scale)
    clean = corpus.clean_training_corpus(spark, data_dir, str(tmp_path / "clean"))
    assert_same_rows(clean, duck(data_dir), corpus.CLEAN_TRAINING_CORPUS_SQL)
    aside = corpus.contradictory_texts(spark, str(tmp_path / "clean"))
    texts = {r[0] for r in corpus.training_set(spark, data_dir).select("sentences").collect()}
    kept, contradictory = ({r[0] for r in df.select("sentences").collect()} for df in (clean, aside))
    assert kept | contradictory == texts and not kept & contradictory


def test_thresholds(spark):
    rows = training.compare_thresholds(spark, scale_dir("sf0.001")).collect()
    assert len(rows) == 33
    for model in training.MAIN_MODELS:
        found = sorted((r for r in rows if r.model == model), key=lambda r: r.threshold)
        assert (found[0].predicted, found[0].tp) == (found[0].test_rows, found[0].positives)
        for a, b in zip(found, found[1:]):
            assert a.predicted >= b.predicted and a.tp >= b.tp
        for r in found:
            assert r.precision == (pytest.approx(100 * r.tp / r.predicted) if r.predicted else None)
