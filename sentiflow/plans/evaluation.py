"""Offline evaluation of stored, labelled predictions and of the prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import binary_class_or_null, decimal_or_null, hour_of_datetime_text
from ..operators import labels as L
from ..operators import metrics as M
from ..sources.tables import MODEL_SCORES, PREDICTION_FILES, TRAIN_MESSAGES, read_table
from .sqltext import decimal_sql


def _scored(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    return M.scored_results(read_table(spark, data_dir, MODEL_SCORES), models)


def scored_results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled predictions of the three named models: model, item_id, label, prediction."""
    return _scored(spark, data_dir, M.NAMED_MODELS)


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all models whose prediction equals the label."""
    return M.correct_rows(_scored(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix per model: model, label, prediction, rows."""
    return M.confusion(_scored(spark, data_dir))


def correct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct rows per model: model, correct."""
    return M.model_totals(confusion_counts(spark, data_dir)).select("model", "correct")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model: model, rows, correct, accuracy."""
    return M.model_totals(confusion_counts(spark, data_dir))


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per model and label: model, label, tp, predicted, precision."""
    counts = M.precision_recall(M.label_counts(confusion_counts(spark, data_dir)))
    return counts.select("model", "label", "tp", "predicted", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per model and label: model, label, tp, actual, recall."""
    counts = M.precision_recall(M.label_counts(confusion_counts(spark, data_dir)))
    return counts.select("model", "label", "tp", "actual", "recall")


def f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and F2 per model and label, beside precision and recall."""
    return M.f_scores(M.label_counts(confusion_counts(spark, data_dir)), (1.0, 2.0))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each named model beside always predicting its majority class."""
    return M.majority_baseline(M.confusion(_scored(spark, data_dir, M.NAMED_MODELS)))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, whether the three named models agree: item_id, models, classes, unanimous."""
    return M.model_agreement(_scored(spark, data_dir, M.NAMED_MODELS), len(M.NAMED_MODELS))


def majority_vote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the named models and of their majority vote: model, items, correct, accuracy."""
    return M.majority_vote(_scored(spark, data_dir, M.NAMED_MODELS))


def evaluate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-label precision, recall and F1 of the three named models."""
    conf = M.confusion(_scored(spark, data_dir, M.NAMED_MODELS))
    return M.classification_report(conf, M.NAMED_MODELS, (0.0, 1.0))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per model and class with each class's share."""
    files = read_table(spark, data_dir, PREDICTION_FILES)
    counts = (files.select("model", binary_class_or_null("prediction").alias("prediction"))
              .groupBy("model", "prediction").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("model"))
    return counts.withColumn("share", 100.0 * F.col("rows") / total)


def prediction_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per model and batch hour: rows, positive, negative."""
    files = read_table(spark, data_dir, PREDICTION_FILES)
    pred = decimal_or_null("prediction")
    return (files.select("model", hour_of_datetime_text("datetime").alias("hour"),
                         pred.alias("p"))
            .groupBy("model", "hour").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("p") == 1.0).alias("positive"),
                F.count_if(F.col("p") == 0.0).alias("negative")))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day of the stored predictions: scored (rows with a 0/1 prediction),
    positive, share (percent positive), training_share (percent of labelled training rows
    with label 1) and drift = share - training_share, to notice when scoring drifts."""
    train = L.training_set(read_table(spark, data_dir, TRAIN_MESSAGES))
    training_share = train.agg(
        (100.0 * F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0))).alias("s")).first()["s"]
    files = read_table(spark, data_dir, PREDICTION_FILES)
    day = F.to_date(F.when(hour_of_datetime_text("datetime").isNotNull(), F.col("datetime")),
                    "yyyy-MM-dd HH:mm:ss")
    p = binary_class_or_null("prediction")
    per_day = (files.select("model", day.alias("day"), p.alias("p"))
               .where(F.col("day").isNotNull() & F.col("p").isNotNull())
               .groupBy("model", "day").agg(F.count(F.lit(1)).alias("scored"),
                                            F.count_if(F.col("p") == 1.0).alias("positive")))
    share = 100.0 * F.col("positive") / F.col("scored")
    ts = F.lit(training_share).cast("double")
    return per_day.select("model", "day", "scored", "positive", share.alias("share"),
                          ts.alias("training_share"), (share - ts).alias("drift"))


_NAMED = ", ".join(f"'{m}'" for m in M.NAMED_MODELS)

_SCORED = f"""
  SELECT model, item_id, {decimal_sql('label')} AS label, {decimal_sql('prediction')} AS prediction
  FROM model_scores
"""

SCORED_RESULTS_SCAN_SQL = f"SELECT * FROM ({_SCORED}) WHERE model IN ({_NAMED})"

CORRECT_PREDICTIONS_SQL = f"SELECT * FROM ({_SCORED}) WHERE label = prediction"

CONFUSION_COUNTS_SQL = f"""
SELECT model, label, prediction, count(*)::BIGINT AS rows FROM ({_SCORED}) GROUP BY ALL
"""

ACCURACY_SQL = f"""
SELECT model, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE label = prediction)::BIGINT AS correct,
       100.0 * count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM ({_SCORED}) GROUP BY model
"""

CORRECT_COUNT_SQL = f"SELECT model, correct FROM ({ACCURACY_SQL})"

_LABELS = f"""
  SELECT DISTINCT model, l AS label FROM (
    SELECT model, label AS l FROM ({_SCORED}) UNION ALL SELECT model, prediction FROM ({_SCORED}))
  WHERE l IS NOT NULL
"""

_LABEL_COUNTS = f"""
  SELECT k.model, k.label,
    (SELECT count(*) FROM ({_SCORED}) s WHERE s.model = k.model AND s.label = k.label
       AND s.prediction = k.label)::BIGINT AS tp,
    (SELECT count(*) FROM ({_SCORED}) s WHERE s.model = k.model AND s.label = k.label)::BIGINT AS actual,
    (SELECT count(*) FROM ({_SCORED}) s WHERE s.model = k.model AND s.prediction = k.label)::BIGINT AS predicted
  FROM ({_LABELS}) k
"""

PRECISION_SQL = f"""
SELECT model, label, tp, predicted, 100.0 * tp / nullif(predicted, 0) AS precision
FROM ({_LABEL_COUNTS})
"""

RECALL_SQL = f"""
SELECT model, label, tp, actual, 100.0 * tp / nullif(actual, 0) AS recall FROM ({_LABEL_COUNTS})
"""

F_SCORE_SQL = f"""
WITH pr AS (SELECT model, label, 100.0 * tp / nullif(predicted, 0) AS precision,
                   100.0 * tp / nullif(actual, 0) AS recall FROM ({_LABEL_COUNTS})),
     b AS (SELECT unnest([1.0, 2.0]) AS beta)
SELECT model, label, beta, precision, recall,
       (1 + beta * beta) * (precision / 100) * (recall / 100)
         / nullif(beta * beta * (precision / 100) + recall / 100, 0) AS f
FROM pr, b
"""

MAJORITY_BASELINE_SQL = f"""
WITH s AS (SELECT * FROM ({_SCORED}) WHERE model IN ({_NAMED})),
     t AS (SELECT model, count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct
           FROM s GROUP BY model),
     m AS (SELECT model, label AS majority_label, n FROM (
             SELECT model, label, count(*) AS n,
                    row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, label) AS r
             FROM s WHERE label IS NOT NULL GROUP BY model, label) WHERE r = 1)
SELECT t.model, t.rows::BIGINT AS rows, 100.0 * correct / rows AS accuracy, majority_label,
       100.0 * coalesce(n, 0) / rows AS baseline,
       100.0 * correct / rows - 100.0 * coalesce(n, 0) / rows AS lift
FROM t LEFT JOIN m USING (model)
"""

MODEL_AGREEMENT_SQL = f"""
SELECT item_id, count(DISTINCT model)::INTEGER AS models,
       count(DISTINCT prediction)::INTEGER AS classes,
       count(DISTINCT model) = 3 AND count(DISTINCT prediction) = 1 AS unanimous
FROM ({_SCORED}) WHERE model IN ({_NAMED}) AND prediction IS NOT NULL GROUP BY item_id
"""

MAJORITY_VOTE_ACCURACY_SQL = f"""
WITH single AS (
  SELECT item_id, model, any_value(prediction) AS prediction FROM ({_SCORED})
  WHERE model IN ({_NAMED}) GROUP BY item_id, model HAVING count(DISTINCT prediction) = 1),
labelled AS (
  SELECT item_id, any_value(label) AS label FROM ({_SCORED})
  WHERE model IN ({_NAMED}) GROUP BY item_id HAVING count(DISTINCT label) = 1),
used AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS models,
         count_if(prediction = label) OVER (PARTITION BY item_id) AS votes
  FROM single JOIN labelled USING (item_id)),
hits AS (
  SELECT model, item_id, prediction = label AS hit FROM used WHERE models = 3
  UNION ALL SELECT DISTINCT 'majority_vote', item_id, votes >= 2 FROM used WHERE models = 3)
SELECT m.model, count(item_id)::BIGINT AS items, count_if(hit)::BIGINT AS correct,
       100.0 * count_if(hit) / nullif(count(item_id), 0) AS accuracy
FROM (SELECT unnest([{_NAMED}, 'majority_vote']) AS model) m LEFT JOIN hits h ON m.model = h.model
GROUP BY m.model
"""

EVALUATE_CLASSIFIERS_SQL = f"""
WITH s AS (SELECT * FROM ({_SCORED}) WHERE model IN ({_NAMED})),
     g AS (SELECT m AS model, l AS label FROM unnest([{_NAMED}]) t(m), unnest([0.0, 1.0]) u(l)),
     c AS (SELECT g.model, g.label,
             (SELECT count(*) FROM s WHERE s.model = g.model) AS rows,
             (SELECT count(*) FROM s WHERE s.model = g.model AND s.label = s.prediction) AS correct,
             (SELECT count(*) FROM s WHERE s.model = g.model AND s.label = g.label
                AND s.prediction = g.label) AS tp,
             (SELECT count(*) FROM s WHERE s.model = g.model AND s.label = g.label) AS actual,
             (SELECT count(*) FROM s WHERE s.model = g.model AND s.prediction = g.label) AS predicted
           FROM g),
     p AS (SELECT model, label, 100.0 * correct / nullif(rows, 0) AS accuracy,
             100.0 * tp / nullif(predicted, 0) AS precision, 100.0 * tp / nullif(actual, 0) AS recall
           FROM c)
SELECT model, label, accuracy, precision, recall,
       2 * (precision / 100) * (recall / 100) / nullif(precision / 100 + recall / 100, 0) AS f1
FROM p
"""

_PRED = f"""
  SELECT model, CASE WHEN {decimal_sql('prediction')} IN (0.0, 1.0) THEN {decimal_sql('prediction')} END AS prediction
  FROM prediction_files
"""

PREDICTION_DISTRIBUTION_SQL = f"""
SELECT model, prediction, count(*)::BIGINT AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM ({_PRED}) GROUP BY model, prediction
"""

PREDICTION_HOURLY_COUNTS_SQL = f"""
SELECT model,
       CASE WHEN regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN substr(datetime, 1, 13) || ':00:00' END AS hour,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {decimal_sql('prediction')} = 1)::BIGINT AS positive,
       count(*) FILTER (WHERE {decimal_sql('prediction')} = 0)::BIGINT AS negative
FROM prediction_files GROUP BY ALL
"""

PREDICTION_DRIFT_SQL = f"""
WITH t AS (SELECT 100.0 * avg(CASE WHEN {decimal_sql('sentiment')} = 1 THEN 1.0 ELSE 0.0 END) AS ts
           FROM train_messages WHERE {decimal_sql('sentiment')} IS NOT NULL),
     p AS (SELECT model, CAST(try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
                  CASE WHEN {decimal_sql('prediction')} IN (0.0, 1.0) THEN {decimal_sql('prediction')} END AS p
           FROM prediction_files
           WHERE regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
     d AS (SELECT model, day, count(*)::BIGINT AS scored, count(*) FILTER (WHERE p = 1)::BIGINT AS positive
           FROM p WHERE day IS NOT NULL AND p IS NOT NULL GROUP BY model, day)
SELECT model, day, scored, positive, 100.0 * positive / scored AS share, ts AS training_share,
       100.0 * positive / scored - ts AS drift
FROM d, t
"""
