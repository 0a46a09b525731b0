"""Training job: the feature model and the classifiers, stored and reused.

Models for a data folder live below the shared folder in a location derived
from the folder and the settings, so every job over the same data loads the
models the first one fitted instead of fitting again.  `refit=True` fits and
replaces them; refitting the feature model always refits every classifier,
because stale classifiers would read features they were not trained on.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cooccurrence as CO
from ..operators import features as FE
from ..operators import labels as L
from ..operators import metrics as M
from ..operators import models as MO
from ..operators import skipgram as SG
from ..operators.partitioning import spread
from ..session import new_run_dir, qualified_path, shared_dir, stored
from ..operators import uploads as U
from ..functions.parse import decimal_or_null
from ..functions.text import tokens
from ..sources.tables import PREDICTION_FILES, STREAM_LINES, TRAIN_MESSAGES, UPLOAD_LINES, read_table

SEED = 42
MAIN_MODELS = M.NAMED_MODELS
OPT_IN_MODELS = ("LinearSVCModel", "NaiveBayesModel")


@dataclass
class Trained:
    features_model: PipelineModel | FE.VectorTable
    classifiers: dict = field(default_factory=dict)
    loaded: tuple = ()     # names of the classifiers that were stored before


# Changes whenever the features or classifier settings change, so that models
# stored by an earlier version are never loaded next to newer ones.
MODEL_FORMAT = "features=w2v3+w2v6,minmax,ordered;rf200,lr,mlp18-36-6,ordered"

# How embeddings are learned: by MLlib's Word2Vec, or from co-occurrence counts, for
# vocabularies that no single machine can hold.
WORD2VEC, COOCCURRENCE = "word2vec", "cooccurrence"


def models_dir(spark: SparkSession, data_dir: str, seed: int = SEED, min_count: int = 0,
               embedding_partitions: int = FE.EMBEDDING_PARTITIONS, embeddings: str = WORD2VEC) -> str:
    """Where the models of a data folder are stored, below the shared folder."""
    ident = f"{qualified_path(spark, data_dir)}|seed={seed}|{MODEL_FORMAT}"
    if min_count:
        ident += f"|min_count={min_count}"
    if embedding_partitions != 1:
        ident += f"|embedding_partitions={embedding_partitions}"
    if embeddings != WORD2VEC:
        ident += f"|embeddings={embeddings}"
    key = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/models-{key}"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows: item_id, label, sentences (NULL text as '')."""
    return L.training_set(spread(read_table(spark, data_dir, TRAIN_MESSAGES)))


def _estimator(name: str, n_features: int, n_classes: int, seed: int):
    if name == "RandomForestClassificationModel":
        return MO.random_forest(seed)
    if name == "LogisticRegressionModel":
        return MO.logistic_regression()
    if name == "MultilayerPerceptronClassificationModel":
        return MO.perceptron(n_features, n_classes, seed)
    if name == "LinearSVCModel":
        return MO.linear_svc()
    if name == "NaiveBayesModel":
        return MO.naive_bayes(MO.CLIPPED)
    raise ValueError(f"unknown model {name}")


def _load_features(path: str) -> PipelineModel | FE.VectorTable:
    """The stored feature model; its vectors stay in their files when there are too many to broadcast."""
    table = MO.load_model(path, "VectorTable")
    if max(FE.vocabulary_sizes(table)) > FE.BROADCAST_VOCABULARY_LIMIT or not MO.is_pipeline(path):
        return table
    return MO.load_model(path, "PipelineModel")


# Largest vocabulary (terms of one embedding) that MLlib's Word2Vec is fitted on: Spark's driver holds
# every term with its path in a tree, and again with its vector.  More terms are learned in parts.
WORD2VEC_VOCABULARY_LIMIT = 100_000


def _fit_features(rows: DataFrame, path: str, seed: int, min_count: int, partitions: int,
                  embeddings: str) -> tuple[PipelineModel | FE.VectorTable, DataFrame | None]:
    """The stored feature model, and the features of `rows` (label, deal, vectors) where fitting it gave them."""
    pipeline, feats = FE.feature_pipeline(seed, min_count=min_count, num_partitions=partitions), None
    if embeddings == COOCCURRENCE:
        model, feats = CO.fit_vector_table(pipeline.getStages()[5:7], _with_deal(rows), KEPT)
    elif SG.largest_vocabulary(rows, min_count) > WORD2VEC_VOCABULARY_LIMIT:
        word2vec = pipeline.getStages()[3:5]
        vectors = SG.skipgram_vectors(rows, dict(zip((FE.WORDS, FE.BIGRAMS), (w.getVectorSize() for w in word2vec))),
                                      min_count, word2vec[0].getWindowSize(), seed)
        model, feats = FE.VectorTable.fit(stored(vectors, "embeddings"), pipeline.getStages()[5:7],
                                          _with_deal(rows), KEPT)
    else:
        model = FE.fit_feature_model(pipeline, FE.with_text(rows))
    MO.save_model(model, path)
    return _load_features(path), feats


KEPT = ["label", "deal"]   # what classifiers are fitted with beside the features


def _with_deal(rows: DataFrame) -> DataFrame:
    """`rows` with a hash to deal them out by.

    Copies of a text are told apart by the other columns, so that no task gets all of them.
    """
    return rows.withColumn("deal", F.xxhash64(*rows.columns))


# Rows for one task that fits a classifier.  The number of tasks follows from the data alone:
# where rows lie decides which of them a tree of the forest sees.
ROWS_PER_TASK = 50_000
LEAST_TASKS = 8


def _dealt_out(features: DataFrame, rows: int) -> DataFrame:
    """Feature rows (label, vectors, deal) spread and ordered by their content alone."""
    tasks = max(LEAST_TASKS, -(-rows // ROWS_PER_TASK))
    return (features.repartition(tasks, "deal")
            .sortWithinPartitions("deal", "label", FE.as_array(FE.FEATURES)).drop("deal"))


def train(spark: SparkSession, train: DataFrame, store: str, models=MAIN_MODELS,
          refit: bool = False, seed: int = SEED, min_count: int = 0,
          embedding_partitions: int = FE.EMBEDDING_PARTITIONS, embeddings: str = WORD2VEC) -> Trained:
    """Fit (or load) the feature model once, then each named classifier on the shared features.

    Words and bigrams that occur fewer than `min_count` times get no vector.  Embeddings are
    learned in `embedding_partitions` tasks; with more than one, vectors differ a little from run
    to run.  Vocabularies above `WORD2VEC_VOCABULARY_LIMIT` are learned in parts by all tasks,
    whatever that setting.  `embeddings=COOCCURRENCE` learns from counts of neighbours instead.
    When every model is stored, the training rows are not read.  A run that was cut off is
    finished by the next one: what was stored in full is loaded, the rest is fitted.
    """
    pipe_path = f"{store}/features"
    refit_all = refit or not MO.is_stored(spark, pipe_path)
    known = () if refit_all else tuple(name for name in models if MO.is_stored(spark, f"{store}/{name}"))
    pipe, feats = (_fit_features(train, pipe_path, seed, min_count, embedding_partitions, embeddings)
                   if refit_all else (_load_features(pipe_path), None))
    trained = Trained(pipe, {name: MO.load_model(f"{store}/{name}", name) for name in known}, known)
    if len(known) == len(models):
        return trained
    if feats is None:
        feats = FE.featurize(pipe, _with_deal(train), KEPT)
    labels, rows = train.agg(F.collect_set("label"), F.count(F.lit(1))).first()
    feats = _dealt_out(feats, rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_classes = max(len(labels), int(max(labels)) + 1)
        n_features = len(feats.select(FE.FEATURES).first()[0])
        for name in models:
            if name in known:
                continue
            data = feats
            if name == "LinearSVCModel":
                data = feats.where(F.col("label").isin(0.0, 1.0))
            if name == "NaiveBayesModel":
                data = feats.withColumn(MO.CLIPPED, FE.clip_negative(FE.FEATURES))
            trained.classifiers[name] = _estimator(name, n_features, n_classes, seed).fit(data)
            MO.save_model(trained.classifiers[name], f"{store}/{name}")
        trained.classifiers = {name: trained.classifiers[name] for name in models}
        return trained
    finally:
        feats.unpersist()


# Models loaded or fitted in this process, by Spark application, store and model set.
_LOADED: dict[tuple, Trained] = {}


def train_for(spark: SparkSession, data_dir: str, models=MAIN_MODELS, refit: bool = False,
              min_count: int = 0, embedding_partitions: int = FE.EMBEDDING_PARTITIONS,
              embeddings: str = WORD2VEC) -> Trained:
    """The models of a data folder: fitted once, then loaded, then kept for the session."""
    store = models_dir(spark, data_dir, min_count=min_count, embedding_partitions=embedding_partitions,
                       embeddings=embeddings)
    key = (spark.sparkContext.applicationId, store, tuple(models))
    if refit or key not in _LOADED:
        if refit:
            for k in [k for k in _LOADED if k[1] == store]:
                del _LOADED[k]
        _LOADED[key] = train(spark, training_rows(spark, data_dir), store, models, refit,
                             min_count=min_count, embedding_partitions=embedding_partitions,
                             embeddings=embeddings)
    return _LOADED[key]


def training_predictions(spark: SparkSession, data_dir: str, models=MAIN_MODELS,
                         trained: Trained | None = None) -> DataFrame:
    """Every training row scored by each model: model, item_id, label, prediction."""
    t = trained or train_for(spark, data_dir, models)
    rows = training_rows(spark, data_dir)
    feats = FE.featurize(t.features_model, rows, ["item_id", "label"])
    if "LinearSVCModel" in models:
        feats = feats.where(F.col("label").isin(0.0, 1.0))
    return MO.score(t.classifiers, feats, ["item_id", "label"])


def _one_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (training_predictions(spark, data_dir, (name,))
            .select("item_id", "label", "prediction"))


def classify_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (200 trees) predictions for every training row."""
    return _one_model(spark, data_dir, "RandomForestClassificationModel")


def classify_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression predictions for every training row."""
    return _one_model(spark, data_dir, "LogisticRegressionModel")


def classify_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron (hidden 18, 36, 6) predictions for every training row."""
    return _one_model(spark, data_dir, "MultilayerPerceptronClassificationModel")


def classify_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM predictions for every training row labelled 0 or 1."""
    return _one_model(spark, data_dir, "LinearSVCModel")


def classify_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (negatives clipped to 0) predictions for every training row."""
    return _one_model(spark, data_dir, "NaiveBayesModel")


def train_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the feature model and the three classifiers; report per model:
    model, training_rows, label_count, training_accuracy."""
    hits = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0))
    return M.confusion(training_predictions(spark, data_dir)).groupBy("model").agg(
        F.sum("rows").alias("training_rows"), F.count_distinct("label").alias("label_count"),
        (100.0 * hits / F.sum("rows")).alias("training_accuracy"))


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and label: actual, predicted, tp, accuracy, precision, recall, f1, baseline."""
    return M.training_report(M.confusion(training_predictions(spark, data_dir)))


def message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine scaled features of every training row: item_id, label, features."""
    t = train_for(spark, data_dir, ())
    feats = FE.featurize(t.features_model, training_rows(spark, data_dir), ["item_id", "label"])
    return feats.select("item_id", "label", FE.as_array(FE.FEATURES).alias("features"))


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned 3-d vector of every distinct stop-filtered token: word, vector."""
    return FE.term_vectors(train_for(spark, data_dir, ()).features_model, FE.WORDS)


def bigram_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned 6-d vector of every distinct bigram: bigram, vector."""
    return FE.term_vectors(train_for(spark, data_dir, ()).features_model, FE.BIGRAMS)


def cooccurrence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and bigram vectors from co-occurrence counts: kind, term, occurrences, vector.

    `train(..., embeddings=COOCCURRENCE)` trains with these instead of the default ones.
    """
    return stored(CO.cooccurrence_vectors(training_rows(spark, data_dir)), "embeddings").withColumnRenamed("v", "vector")


HOLDOUT_BUCKETS = 5


def held_out_split(rows: DataFrame, buckets: int = HOLDOUT_BUCKETS):
    """(training part, held-out part): one bucket of a hash of the text is held out,
    so identical texts always fall on the same side and copies cannot leak."""
    bucket = F.pmod(F.xxhash64(F.col(FE.TEXT)), F.lit(buckets))
    return rows.where(bucket != 0), rows.where(bucket == 0)


def held_out_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the labelled corpus and evaluate on the rest:
    per model and label, actual, predicted, tp, accuracy, precision, recall, f1 and the
    held-out majority baseline."""
    train_part, held = held_out_split(training_rows(spark, data_dir))
    store = models_dir(spark, data_dir) + "-holdout"
    t = train(spark, train_part, store)
    feats = FE.featurize(t.features_model, held, ["item_id", "label"])
    return M.training_report(M.confusion(MO.score(t.classifiers, feats, ["item_id", "label"])))


def compare_minimum_counts(spark: SparkSession, data_dir: str, min_counts=(0, 5)) -> DataFrame:
    """What leaving out rare terms costs: vocabulary and held-out accuracy for each minimum count.

    One fifth of the rows, by the checksum of the text, is held out.  Returns min_count,
    model, words, bigrams (distinct terms with a vector), training_rows, test_rows,
    accuracy and baseline (the share of the training rows' most frequent label), the last
    two in percent and null without test rows.
    """
    rows = training_rows(spark, data_dir)
    held_out = text_fold(5) == 1
    train_part, held = rows.where(~held_out), rows.where(held_out)
    counts = L.label_distribution(train_part).orderBy(F.desc("samples"), "label").collect()
    reports = []
    for min_count in min_counts:
        t = train(spark, train_part, models_dir(spark, data_dir, min_count=min_count) + "-counts",
                  min_count=min_count)
        sizes = FE.vocabulary_sizes(t.features_model)
        fitted = spark.createDataFrame(
            [(min_count, name, *sizes, sum(c.samples for c in counts)) for name in t.classifiers],
            "min_count int, model string, words bigint, bigrams bigint, training_rows bigint")
        scored = MO.score(t.classifiers, FE.featurize(t.features_model, held, ["label"]), ["label"])
        tested = scored.groupBy("model").agg(
            F.count(F.lit(1)).alias("test_rows"),
            (100 * F.avg((F.col("label") == F.col("prediction")).cast("double"))).alias("accuracy"),
            (100 * F.avg((F.col("label") == counts[0].label).cast("double"))).alias("baseline"))
        reports.append(fitted.join(tested, "model", "left").select(
            *fitted.columns, F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "accuracy", "baseline"))
    return reduce(DataFrame.union, reports)


THRESHOLDS = tuple(range(0, 101, 10))


def text_fold(folds: int):
    """A fixed fold of each message by the checksum of its text: copies of a text share one."""
    return F.crc32(F.col(FE.TEXT).cast("binary")) % folds


def compare_thresholds(spark: SparkSession, data_dir: str, thresholds=THRESHOLDS) -> DataFrame:
    """How precision and recall change with the probability that a positive prediction needs.

    One fifth of the rows labelled 0 or 1 is held out.  Returns model, threshold (percent),
    test_rows, positives, predicted, tp, precision and recall (percent) and f1; measures
    without rows to divide by are null.
    """
    rows = training_rows(spark, data_dir).where(F.col("label").isin(0.0, 1.0))
    held_out = text_fold(5) == 1
    t = train(spark, rows.where(~held_out), models_dir(spark, data_dir) + "-thresholds")
    scored = MO.probabilities(t.classifiers, FE.featurize(t.features_model, rows.where(held_out), ["label"]), ["label"])
    counts = []
    for threshold in thresholds:
        predicted, positive = F.col("probability") >= threshold / 100, F.col("label") == 1.0
        counts.append(F.struct(F.lit(threshold).alias("threshold"), F.count_if(predicted).alias("predicted"),
                               F.count_if(predicted & positive).alias("tp")))
    # One pass counts for all thresholds.
    totals = scored.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"),
                                         F.count_if(F.col("label") == 1.0).alias("positives"),
                                         F.array(*counts).alias("found"))
    precision, recall = (100 * F.try_divide("tp", c) for c in ("predicted", "positives"))
    return (totals.select("model", "test_rows", "positives", F.inline("found"))
            .withColumn("precision", precision).withColumn("recall", recall)
            .select("model", "threshold", "test_rows", "positives", "predicted", "tp", "precision", "recall",
                    (2 * F.try_divide(F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
                     / 100).alias("f1")))


def train_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the uploaded training files themselves and check the result.

    The uploaded lines are parsed with each file's header (malformed records
    and bad labels left out, as in the import), four fifths of the records by
    a hash of the text train the feature model and classifiers in a store of
    their own, and the held-out fifth is reported per model and label as in
    `training_report`.
    """
    classified = U.classify_records(spread(read_table(spark, data_dir, UPLOAD_LINES)))
    rows = U.corpus(classified).select("item_id", "label", FE.TEXT)
    train_part, held = held_out_split(rows)
    t = train(spark, train_part, models_dir(spark, data_dir) + "-uploads")
    feats = FE.featurize(t.features_model, held, ["item_id", "label"])
    return M.training_report(M.confusion(MO.score(t.classifiers, feats, ["item_id", "label"])))


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every received line scored by each stored model: model, line_id, sentences, prediction."""
    t = train_for(spark, data_dir)
    lines = spread(read_table(spark, data_dir, STREAM_LINES)).select(
        "line_id", F.col("text").alias(FE.TEXT))
    feats = FE.featurize(t.features_model, lines, ["line_id", FE.TEXT])
    return MO.score(t.classifiers, feats, ["line_id", FE.TEXT])


def messages_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received texts that the training corpus lacks, with the models' votes, to pick what to label.

    Returns sentences, lines (how often the text arrived), positive_votes (models that predict
    1) and disputed (the models disagree).  Texts without tokens are left out.
    """
    t = train_for(spark, data_dir)
    lines = spread(read_table(spark, data_dir, STREAM_LINES)).select(F.col("text").alias(FE.TEXT))
    known = L.training_set(read_table(spark, data_dir, TRAIN_MESSAGES)).select(FE.TEXT).distinct()
    new = (lines.groupBy(FE.TEXT).agg(F.count(F.lit(1)).alias("lines"))
           .where(F.size(tokens(FE.TEXT)) > 0).join(known, FE.TEXT, "left_anti"))
    keep = [FE.TEXT, "lines"]
    votes = F.count_if(F.col("prediction") == 1.0).cast("int")
    return (MO.score(t.classifiers, FE.featurize(t.features_model, new, keep), keep)
            .groupBy(*keep).agg(votes.alias("positive_votes"))
            .withColumn("disputed", F.col("positive_votes").between(1, len(t.classifiers) - 1)))


def rescore_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions beside those of newly fitted models, to see what replacing the models changes.

    The new models are stored in a folder of their own; those in use stay as they are.  Returns
    model, file_name, datetime, sentences, old_prediction (null unless 0 or 1), new_prediction
    (null for models that aren't trained here) and changed (null when either is).
    """
    t = train(spark, training_rows(spark, data_dir), new_run_dir(spark, "new-models"))
    old = F.when(decimal_or_null("prediction").isin(0.0, 1.0), decimal_or_null("prediction"))
    rows = spread(read_table(spark, data_dir, PREDICTION_FILES)).select(
        F.col("model").alias("stored_model"), "file_name", "datetime",
        F.col("sentences").alias("message"), old.alias("old_prediction"),
        F.col("sentences").alias(FE.TEXT))
    keep = ["stored_model", "file_name", "datetime", "message", "old_prediction"]
    scored = MO.score(t.classifiers, FE.featurize(t.features_model, rows, keep), keep)
    # Every row comes once per new model: keep that of its own, or any one when it has none.
    own = F.when(F.col("stored_model").isin(*t.classifiers), F.col("stored_model"))
    return (scored.where(F.col("model") == F.coalesce(own, F.lit(next(iter(t.classifiers)))))
            .select(F.col("stored_model").alias("model"), "file_name", "datetime",
                    F.col("message").alias("sentences"), "old_prediction",
                    F.when(own.isNotNull(), F.col("prediction")).alias("new_prediction"))
            .withColumn("changed", F.col("old_prediction") != F.col("new_prediction")))
