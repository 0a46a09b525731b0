"""Reports on single terms: how texts with a word are rated, misjudged, or not known at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import binary_class_or_null, utc_day
from ..functions.text import bigrams, counted_words, drop_stop_words, tokens
from ..operators import labels as L
from ..operators import metrics as M
from ..session import stored
from ..sources.tables import (MODEL_SCORES, PREDICTION_FILES, STREAM_LINES, TRAIN_MESSAGES,
                              read_table)
from .corpus import TRAINING_SET_SQL
from .sqltext import STOP_LIST, counted_words_sql, decimal_sql, tokens_sql


def word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and word, the messages with the word and the percentage predicted positive,
    beside that of all the model's messages: model, word, messages, positive, positive_share,
    model_share.  Rows whose stored prediction is not 0 or 1 are left out."""
    used = (read_table(spark, data_dir, PREDICTION_FILES)
            .select("model", "sentences", binary_class_or_null("prediction").alias("prediction"))
            .where("prediction is not null"))
    shares = used.groupBy("model").agg((100.0 * F.avg("prediction")).alias("model_share"))
    words = (used.select("model", "prediction", F.explode(counted_words("sentences")).alias("word"))
             .groupBy("model", "word")
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.sum(F.col("prediction").cast("bigint")).alias("positive")))
    return words.join(shares, "model").select(
        "model", "word", "messages", "positive",
        (100.0 * F.col("positive") / F.col("messages")).alias("positive_share"), "model_share")


def misclassified_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named model and word, how often messages with the word are misclassified:
    model, word, messages, wrong, error_rate (percent).

    An item has the words of all its training texts, each once, so items that were uploaded
    again don't multiply its scores.
    """
    scores = (M.scored_results(read_table(spark, data_dir, MODEL_SCORES), M.NAMED_MODELS)
              .where("label is not null and prediction is not null")
              .groupBy("model", "item_id")
              .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("label") != F.col("prediction")).alias("wrong")))
    words = (read_table(spark, data_dir, TRAIN_MESSAGES)
             .select("item_id", F.explode(counted_words("sentiment_text")).alias("word")).distinct())
    per_word = scores.join(words, "item_id").groupBy("model", "word").agg(
        F.sum("messages").alias("messages"), F.sum("wrong").alias("wrong"))
    return per_word.withColumn("error_rate", 100.0 * F.col("wrong") / F.col("messages"))


def _terms(text: str):
    """All words (no stop words) and bigrams of a text as (kind, term), repeats kept."""
    words = tokens(text)
    return F.concat(
        F.transform(drop_stop_words(words), lambda t: F.struct(F.lit("word").alias("kind"), t.alias("term"))),
        F.transform(bigrams(words), lambda t: F.struct(F.lit("bigram").alias("kind"), t.alias("term"))))


COMMON_WORDS = 2000   # most frequent known words, which nearly every line has one of


def without_common_words(lines: DataFrame, common: list[str]) -> DataFrame:
    """The rows of `lines` whose text has none of these words: others needn't be looked up."""
    return lines.where(~F.exists(drop_stop_words(tokens("text")), lambda word: word.isin(common)))


def _blind_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """day, blind_lines: how many of the `lines` (day, text) have no term of `known` (kind, term, uses)."""
    common = [r.term for r in known.where("kind = 'word'").orderBy(F.desc("uses"), "term").limit(COMMON_WORDS).collect()]
    texts = (without_common_words(lines, common).groupBy("day", "text").agg(F.count(F.lit(1)).alias("lines"))
             .select("day", "lines", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                     F.explode_outer(F.array_distinct(_terms("text"))).alias("t")))
    return (texts.select("day", "lines", "digest", "t.*")
            .join(known.select("kind", "term", F.lit(True).alias("known")), ["kind", "term"], "left")
            .groupBy("day", "digest", "lines").agg(F.count("known").alias("known"))
            .where("known = 0").groupBy("day").agg(F.sum("lines").alias("blind_lines")))


def unknown_terms_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the received words and bigrams that no training text holds: day, lines, words,
    unknown_words, bigrams, unknown_bigrams, blind_lines (lines without any known term).

    Terms are counted per day before they are looked up, so what is shuffled grows with the
    distinct terms of the days.  Only lines without a common word are looked up one by one.
    """
    known = stored(L.training_set(read_table(spark, data_dir, TRAIN_MESSAGES))
                   .select(F.explode(_terms("sentences")).alias("t")).groupBy("t.kind", "t.term")
                   .agg(F.count(F.lit(1)).alias("uses")), "known-terms")
    lines = read_table(spark, data_dir, STREAM_LINES).select(utc_day("received_at").alias("day"), "text")
    terms = (lines.select("day", F.explode(_terms("text")).alias("t")).groupBy("day", "t.kind", "t.term")
             .agg(F.count(F.lit(1)).alias("n"))
             .join(known.select("kind", "term", F.lit(True).alias("known")), ["kind", "term"], "left"))

    def total(kind: str, unknown: bool = False):
        chosen = (F.col("kind") == kind) & (F.col("known").isNull() if unknown else F.lit(True))
        return F.sum(F.when(chosen, F.col("n")).otherwise(0))

    per_day = terms.groupBy("day").agg(
        total("word").alias("words"), total("word", True).alias("unknown_words"),
        total("bigram").alias("bigrams"), total("bigram", True).alias("unknown_bigrams"))
    found = (lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
             .join(per_day, "day", "left").join(_blind_lines(lines, known), "day", "left"))
    counts = ("words", "unknown_words", "bigrams", "unknown_bigrams", "blind_lines")
    return found.select("day", "lines", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


WORD_SENTIMENT_SQL = f"""
WITH used AS (
  SELECT model, sentences, {decimal_sql('prediction')} AS p FROM prediction_files
  WHERE {decimal_sql('prediction')} IN (0, 1)),
words AS (SELECT model, p, unnest({counted_words_sql('sentences')}) AS word FROM used)
SELECT model, word, count(*)::BIGINT AS messages, sum(p)::BIGINT AS positive,
       100.0 * sum(p) / count(*) AS positive_share, any_value(model_share) AS model_share
FROM words JOIN (SELECT model, 100.0 * avg(p) AS model_share FROM used GROUP BY model) USING (model)
GROUP BY model, word
"""

_NAMED = ", ".join(f"'{m}'" for m in M.NAMED_MODELS)

MISCLASSIFIED_WORDS_SQL = f"""
WITH scored AS (
  SELECT model, item_id, {decimal_sql('label')} AS label, {decimal_sql('prediction')} AS prediction
  FROM model_scores WHERE model IN ({_NAMED})),
words AS (SELECT DISTINCT item_id, unnest({counted_words_sql('sentiment_text')}) AS word FROM train_messages)
SELECT model, word, count(*)::BIGINT AS messages, count_if(label <> prediction)::BIGINT AS wrong,
       100.0 * count_if(label <> prediction) / count(*) AS error_rate
FROM scored JOIN words USING (item_id) WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, word
"""

_WORDS = f"list_filter(t, lambda w: NOT list_contains({STOP_LIST}, w))"
_BIGRAMS = "list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])"

UNKNOWN_TERMS_BY_DAY_SQL = f"""
WITH trained AS (SELECT {tokens_sql('sentences')} AS t FROM ({TRAINING_SET_SQL})),
known_words AS (SELECT DISTINCT unnest({_WORDS}) AS term FROM trained),
known_bigrams AS (SELECT DISTINCT unnest({_BIGRAMS}) AS term FROM trained),
received AS (
  SELECT row_number() OVER () AS id, CAST(timezone('UTC', received_at) AS DATE) AS day,
         {tokens_sql('text')} AS t FROM stream_lines),
words AS (
  SELECT id, count(*) AS n, count_if(k.term IS NULL) AS unknown
  FROM (SELECT id, unnest({_WORDS}) AS term FROM received) r LEFT JOIN known_words k USING (term) GROUP BY id),
bigrams AS (
  SELECT id, count(*) AS n, count_if(k.term IS NULL) AS unknown
  FROM (SELECT id, unnest({_BIGRAMS}) AS term FROM received) r LEFT JOIN known_bigrams k USING (term) GROUP BY id)
SELECT day, count(*)::BIGINT AS lines,
       coalesce(sum(w.n), 0)::BIGINT AS words, coalesce(sum(w.unknown), 0)::BIGINT AS unknown_words,
       coalesce(sum(b.n), 0)::BIGINT AS bigrams, coalesce(sum(b.unknown), 0)::BIGINT AS unknown_bigrams,
       count_if(coalesce(w.n - w.unknown, 0) + coalesce(b.n - b.unknown, 0) = 0)::BIGINT AS blind_lines
FROM received r LEFT JOIN words w ON r.id = w.id LEFT JOIN bigrams b ON r.id = b.id
GROUP BY day
"""
