"""Classification metrics from one confusion-matrix aggregate.

The only pass over the scored rows is `groupBy(model, label, prediction)`,
which Spark aggregates partially in every task; the result has at most
models x labels^2 rows.  Accuracy, per-label true positives, class totals,
precision, recall, F-scores and the majority baseline are all derived from that
small table, so adding a metric never adds a scan.

Conventions: accuracy, precision and recall are percentages, F-scores are
fractions in [0, 1]; a zero denominator gives NULL; a NULL label or prediction
never matches anything but still counts as a row of its model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import decimal_or_null

NAMED_MODELS = ("RandomForestClassificationModel", "LogisticRegressionModel",
                "MultilayerPerceptronClassificationModel")


def scored_results(scores: DataFrame, models: Sequence[str] | None = None,
                   keep: Sequence[str] = ("item_id",)) -> DataFrame:
    """Stored (label, prediction) text parsed to doubles: model, keep..., label, prediction."""
    out = scores
    if models is not None:
        out = out.where(F.col("model").isin(list(models)))
    return out.select("model", *keep, decimal_or_null("label").alias("label"),
                      decimal_or_null("prediction").alias("prediction"))


def correct_rows(scored: DataFrame) -> DataFrame:
    """Rows whose prediction equals their label (NULL equals nothing)."""
    return scored.where(F.col("label") == F.col("prediction"))


def confusion(scored: DataFrame) -> DataFrame:
    """Rows per model and (label, prediction) pair, NULLs as their own groups."""
    return scored.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def model_totals(conf: DataFrame) -> DataFrame:
    """Per model: rows, correct, accuracy (percent)."""
    hit = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0))
    agg = conf.groupBy("model").agg(F.sum("rows").cast("bigint").alias("rows"),
                                    F.sum(hit).cast("bigint").alias("correct"))
    return agg.withColumn("accuracy", 100.0 * F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def label_stats(conf: DataFrame) -> DataFrame:
    """Per model and label (NULL label included): tp, actual, predicted, plus the model's
    rows and correct.

    Every confusion cell contributes its rows to its true label and to its
    predicted label; the model's totals are window sums over its labels, so
    no query needs to join two branches of the same scan.
    """
    parts = F.array(
        F.struct(F.col("label").alias("l"), F.col("rows").alias("actual"),
                 F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("rows"))
                  .otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("l"), F.lit(0).cast("bigint").alias("actual"),
                 F.col("rows").alias("predicted"), F.lit(0).cast("bigint").alias("tp")))
    per_label = (conf.select("model", F.explode(parts).alias("p"))
                 .groupBy("model", F.col("p.l").alias("label")).agg(
                     F.sum("p.tp").cast("bigint").alias("tp"),
                     F.sum("p.actual").cast("bigint").alias("actual"),
                     F.sum("p.predicted").cast("bigint").alias("predicted")))
    w = Window.partitionBy("model")
    return (per_label.withColumn("rows", F.sum("actual").over(w))
            .withColumn("correct", F.sum("tp").over(w)))


def label_counts(conf: DataFrame) -> DataFrame:
    """Per model and label seen in either column: tp, actual, predicted."""
    return label_stats(conf).where(F.col("label").isNotNull()).select(
        "model", "label", "tp", "actual", "predicted")


def _pct(num: str, den: str):
    return 100.0 * F.try_divide(F.col(num).cast("double"), F.col(den))


def precision_recall(counts: DataFrame) -> DataFrame:
    """Add precision = 100 tp / predicted and recall = 100 tp / actual (NULL on 0)."""
    return (counts.withColumn("precision", _pct("tp", "predicted"))
            .withColumn("recall", _pct("tp", "actual")))


def f_beta(precision_pct: str = "precision", recall_pct: str = "recall", beta=1.0):
    """F-beta on a 0-1 scale from percentages; NULL when undefined."""
    p = F.col(precision_pct) / 100.0
    r = F.col(recall_pct) / 100.0
    b = F.lit(float(beta)) if isinstance(beta, (int, float)) else beta
    b2 = b * b
    return F.try_divide((1.0 + b2) * p * r, b2 * p + r)


def f_scores(counts: DataFrame, betas: Sequence[float] = (1.0, 2.0)) -> DataFrame:
    """One row per model, label and beta: model, label, beta, precision, recall, f."""
    pr = precision_recall(counts)
    with_beta = pr.select("*", F.explode(F.array(*[F.lit(float(b)) for b in betas])).alias("beta"))
    return with_beta.select("model", "label", "beta", "precision", "recall",
                            f_beta(beta=F.col("beta")).alias("f"))


def _majority_rows(w: Window):
    """Rows of the most frequent non-null true label of the window's model (0 if none)."""
    return F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("actual"))).over(w), F.lit(0))


def majority_baseline(conf: DataFrame) -> DataFrame:
    """Per model: rows, accuracy, majority_label (ties to the smaller), baseline, lift."""
    stats = label_stats(conf)
    real = F.col("label").isNotNull() & (F.col("actual") > 0)
    rank_key = F.when(real, F.struct(F.col("actual"), -F.col("label")))
    per_model = stats.groupBy("model").agg(
        F.first("rows").alias("rows"), F.first("correct").alias("correct"),
        F.max_by("label", rank_key).alias("majority_label"),
        F.coalesce(F.max(F.when(real, F.col("actual"))), F.lit(0)).alias("majority_rows"))
    accuracy = 100.0 * F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    baseline = 100.0 * F.try_divide(F.col("majority_rows").cast("double"), F.col("rows"))
    return per_model.select("model", "rows", accuracy.alias("accuracy"), "majority_label",
                            baseline.alias("baseline"), (accuracy - baseline).alias("lift"))


def grid(df_any: DataFrame, models: Sequence[str], labels: Sequence[float]) -> DataFrame:
    """All (model, label) pairs of the given names and labels, built from literals."""
    one = df_any.sparkSession.range(1)
    return (one.select(F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
            .select("model", F.explode(F.array(*[F.lit(float(v)) for v in labels])).alias("label")))


def classification_report(conf: DataFrame, models: Sequence[str],
                          labels: Sequence[float] = (0.0, 1.0)) -> DataFrame:
    """Per named model and label: accuracy, precision, recall, f1 (NULL where undefined)."""
    stats = label_stats(conf)
    g = grid(conf, models, labels)
    totals = stats.groupBy("model").agg(F.max("rows").alias("rows"), F.max("correct").alias("correct"))
    zero = F.lit(0).cast("bigint")
    joined = (g.join(stats.drop("rows", "correct"), ["model", "label"], "left")
              .join(totals, "model", "left")
              .withColumn("tp", F.coalesce("tp", zero))
              .withColumn("actual", F.coalesce("actual", zero))
              .withColumn("predicted", F.coalesce("predicted", zero)))
    accuracy = 100.0 * F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    pr = precision_recall(joined)
    return pr.select("model", "label", accuracy.alias("accuracy"), "precision", "recall",
                     f_beta(beta=1.0).alias("f1"))


def training_report(conf: DataFrame) -> DataFrame:
    """Per model and label: actual, predicted, tp, accuracy, precision, recall, f1, baseline."""
    stats = label_stats(conf)
    w = Window.partitionBy("model")
    stats = stats.withColumn("_majority", _majority_rows(w)).where(F.col("label").isNotNull())
    accuracy = 100.0 * F.try_divide(F.col("correct").cast("double"), F.col("rows"))
    baseline = 100.0 * F.try_divide(F.col("_majority").cast("double"), F.col("rows"))
    pr = precision_recall(stats)
    return pr.select("model", "label", "actual", "predicted", "tp", accuracy.alias("accuracy"),
                     "precision", "recall", f_beta(beta=1.0).alias("f1"),
                     baseline.alias("baseline"))


def model_agreement(scored: DataFrame, n_models: int = len(NAMED_MODELS)) -> DataFrame:
    """Per item: number of models with a prediction, distinct predictions, unanimity.

    The sets collected per item are bounded by the number of models and classes.
    """
    valid = scored.where(F.col("prediction").isNotNull())
    agg = valid.groupBy("item_id").agg(
        F.size(F.collect_set("model")).alias("models"),
        F.size(F.collect_set("prediction")).alias("classes"))
    return agg.withColumn("unanimous", (F.col("models") == n_models) & (F.col("classes") == 1))


def majority_vote(scored: DataFrame, models: Sequence[str] = NAMED_MODELS) -> DataFrame:
    """Accuracy of each model and of their majority vote on the same items:
    model, items, correct, accuracy.

    An item takes part when its rows hold one distinct label and every model has one distinct
    prediction for it.  The vote is the class that more than half of the models predict;
    without one it is wrong.
    """
    def only(value):  # the value of all rows that have one, NULL if they differ
        return F.when(F.min(value) == F.max(value), F.min(value))

    mine = [F.when(F.col("model") == m, F.col("prediction")) for m in models]
    items = (scored.where(F.col("model").isin(list(models))).groupBy("item_id")
             .agg(only(F.col("label")).alias("label"), *[only(p).alias(f"p{i}") for i, p in enumerate(mine)])
             .dropna(subset=["label", *[f"p{i}" for i in range(len(models))]]))
    hits = [F.col(f"p{i}") == F.col("label") for i in range(len(models))]
    votes = sum((h.cast("int") for h in hits), F.lit(0))
    hits.append(votes * 2 > len(models))
    totals = items.agg(F.count(F.lit(1)).alias("items"),
                       F.array(*[F.struct(F.lit(name).alias("model"), F.count_if(hit).alias("correct"))
                                 for name, hit in zip([*models, "majority_vote"], hits)]).alias("rows"))
    return totals.select("items", F.explode("rows").alias("r")).select(
        "r.model", "items", "r.correct",
        (100.0 * F.try_divide(F.col("r.correct").cast("double"), F.col("items"))).alias("accuracy"))
