"""Per-message text preparation of the training corpus: tokens, stop words, bigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import text as T
from ..operators.partitioning import spread
from ..sources.tables import TRAIN_MESSAGES, read_table
from .sqltext import STOP_LIST, tokens_sql


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, TRAIN_MESSAGES)).select("item_id", "sentiment_text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of every training message, in order: item_id, tokens."""
    return _messages(spark, data_dir).select("item_id", T.tokens("sentiment_text").alias("tokens"))


def tokenize_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of 3+ characters of every training message: item_id, tokens."""
    return _messages(spark, data_dir).select(
        "item_id", T.keep_min_length(T.tokens("sentiment_text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without stop words, order and repeats kept: item_id, filtered."""
    return _messages(spark, data_dir).select(
        "item_id", T.drop_stop_words(T.tokens("sentiment_text")).alias("filtered"))


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring token pairs of every message, stop words kept: item_id, bigrams."""
    return _messages(spark, data_dir).select(
        "item_id", T.bigrams(T.tokens("sentiment_text")).alias("bigrams"))


TOKENIZE_SQL = f"""
SELECT item_id, {tokens_sql('sentiment_text')} AS tokens FROM train_messages
"""

TOKENIZE_MIN_LENGTH_SQL = f"""
SELECT item_id, list_filter({tokens_sql('sentiment_text')}, lambda w: length(w) >= 3) AS tokens
FROM train_messages
"""

REMOVE_STOP_WORDS_SQL = f"""
SELECT item_id, list_filter({tokens_sql('sentiment_text')},
                            lambda w: NOT list_contains({STOP_LIST}, w)) AS filtered
FROM train_messages
"""

BIGRAMS_SQL = f"""
WITH t AS (SELECT item_id, {tokens_sql('sentiment_text')} AS tk FROM train_messages)
SELECT item_id,
       CASE WHEN len(tk) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]) END AS bigrams
FROM t
"""
