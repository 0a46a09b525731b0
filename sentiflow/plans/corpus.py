"""Preparation of the labelled training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as L
from ..session import new_run_dir, stored
from ..sources.tables import TRAIN_MESSAGES, read_table
from .sqltext import decimal_sql


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_MESSAGES)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a numeric class: item_id, label, sentences."""
    return L.training_set(_raw(spark, data_dir))


def normalize_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with text renamed to sentences and the class parsed into label."""
    return L.normalize_input(_raw(spark, data_dir), "sentiment_text", "sentiment")


def quarantine_bad_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rows without a numeric class to their own table and return that table."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    bad = L.quarantined_labels(_raw(spark, data_dir))
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def label_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels of the corpus, ascending: label."""
    return L.label_set(training_set(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per label: label, samples."""
    return L.label_distribution(training_set(spark, data_dir))


def clean_training_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corpus with each text once, under its most frequent label, stored as input for training.

    Returns item_id, label, sentences, votes and outvoted.  Texts whose most frequent labels
    tie are set aside with all their labels; see `contradictory_texts`.
    """
    out_dir = out_dir or new_run_dir(spark, "clean-corpus")
    votes = stored(L.label_votes(training_set(spark, data_dir)), "label-votes")
    elected = stored(L.elected_labels(votes), "elected-labels")
    votes.join(elected.where("label is null"), "sentences", "left_semi").write.parquet(f"{out_dir}/contradictory")
    (elected.where("label is not null").select("item_id", "label", "sentences", "votes", "outvoted")
     .write.parquet(f"{out_dir}/corpus"))
    return spark.read.parquet(f"{out_dir}/corpus")


def contradictory_texts(spark: SparkSession, out_dir: str) -> DataFrame:
    """What `clean_training_corpus` set aside in `out_dir`: sentences, label, votes, item_id."""
    return spark.read.parquet(f"{out_dir}/contradictory")


TRAINING_SET_SQL = f"""
SELECT item_id, {decimal_sql('sentiment')} AS label, coalesce(sentiment_text, '') AS sentences
FROM train_messages WHERE {decimal_sql('sentiment')} IS NOT NULL
"""

NORMALIZE_INPUT_SQL = f"""
SELECT item_id, sentiment_source, sentiment_text AS sentences, {decimal_sql('sentiment')} AS label
FROM train_messages
"""

QUARANTINE_BAD_LABELS_SQL = f"""
SELECT item_id, sentiment, sentiment_source, sentiment_text
FROM train_messages WHERE {decimal_sql('sentiment')} IS NULL
"""

LABEL_SET_SQL = f"SELECT DISTINCT label FROM ({TRAINING_SET_SQL}) ORDER BY label"

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, count(*)::BIGINT AS samples FROM ({TRAINING_SET_SQL}) GROUP BY label
"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training items whose rows carry more than one numeric label (re-uploads that flip a label):
    item_id, rows, labels, positive_share (percent of the item's rows labelled 1)."""
    train = L.training_set(_raw(spark, data_dir))
    per_item = train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("label")).alias("labels"),
        (100.0 * F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0))).alias("positive_share"))
    return per_item.where(F.col("labels") > 1)


LABEL_CONFLICTS_SQL = f"""
SELECT item_id, count(*)::BIGINT AS rows, count(DISTINCT label)::INTEGER AS labels,
       100.0 * avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM ({TRAINING_SET_SQL}) GROUP BY item_id HAVING count(DISTINCT label) > 1
"""

CLEAN_TRAINING_CORPUS_SQL = f"""
WITH votes AS (SELECT sentences, label, count(*) AS votes, min(item_id) AS item_id
               FROM (SELECT DISTINCT * FROM ({TRAINING_SET_SQL})) GROUP BY sentences, label),
     ranked AS (SELECT *, rank() OVER (PARTITION BY sentences ORDER BY votes DESC) AS place,
                       sum(votes) OVER (PARTITION BY sentences) - votes AS outvoted FROM votes)
SELECT min(item_id) AS item_id, min(label) AS label, sentences, min(votes)::BIGINT AS votes,
       min(outvoted)::BIGINT AS outvoted
FROM ranked WHERE place = 1 GROUP BY sentences HAVING count(*) = 1
"""
