"""Word statistics jobs over the training corpus, the received stream and stored partials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import utc_day, utc_text
from ..operators import labels as L
from ..operators.partitioning import spread
from ..operators.ranking import max_before, top_rows
from ..operators import wordstats as W
from ..sources.tables import STREAM_LINES, TRAIN_MESSAGES, WORD_TALLIES, read_table
from .sqltext import counted_words_sql, decimal_sql, plain_int_sql, tokens_sql


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, STREAM_LINES))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.training_set(spread(read_table(spark, data_dir, TRAIN_MESSAGES)))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of counted words over all training messages: word, count."""
    msgs = spread(read_table(spark, data_dir, TRAIN_MESSAGES))
    return W.word_counts(msgs, "sentiment_text")


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of counted words over all received lines: word, count."""
    return W.word_counts(_stream(spark, data_dir), "text")


def ranked_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the stream with its exact rank: rank, word, count."""
    return W.ranked(stream_word_counts(spark, data_dir))


def top_stream_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most widespread words of the stream: rank, word, count."""
    return W.top_words(stream_word_counts(spark, data_dir), 100)


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word partials of every received line: line_id, word, count = 1."""
    return W.message_words(_stream(spark, data_dir), "text", keep=["line_id"])


def bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of bigrams over the received lines: bigram, count."""
    return W.bigram_counts(_stream(spark, data_dir), "text")


def daily_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency per UTC day of processing time: day, word, count."""
    lines = _stream(spark, data_dir).select(utc_day("received_at").alias("day"), "text")
    return W.word_counts(lines, "text", by=["day"])


def stream_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and word: count, previous (count on the calendar day before, 0 if none),
    change = count - previous.

    The window is partitioned by word and ordered by day, so a group holds at
    most one row per day however frequent the word is.
    """
    daily = daily_word_frequency(spark, data_dir)
    w = Window.partitionBy("word").orderBy("day")
    prev_day, prev_count = F.lag("day").over(w), F.lag("count").over(w)
    previous = F.when(prev_day == F.date_sub(F.col("day"), 1), prev_count).otherwise(F.lit(0))
    return (daily.withColumn("previous", previous.cast("bigint"))
            .withColumn("change", F.col("count") - F.col("previous")))


def word_frequency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency per class of the labelled corpus: label, word, count."""
    return W.word_counts(_labelled(spark, data_dir), "sentences", by=["label"])


def top_words_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most widespread words of each class: label, rank, word, count."""
    return W.top_words_per_group(word_frequency_by_label(spark, data_dir), ["label"], 20)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct counted words in the stream: words."""
    return W.approx_distinct_words(_stream(spark, data_dir), "text")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hundred most widespread words of the stream: word, estimate."""
    return W.approx_top_words(_stream(spark, data_dir), "text", 100)


def repeated_stream_texts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k texts received most often (hot promotional or spam lines): rank, text, lines.

    Texts are grouped with partial aggregation, so a text carried by a large
    share of all lines costs one row per task before the shuffle.
    """
    counts = _stream(spark, data_dir).groupBy("text").agg(F.count(F.lit(1)).alias("lines"))
    order = [F.col("lines").desc(), F.col("text").asc()]
    return top_rows(counts, order, k).select(F.col("rank").cast("int"), "text", "lines")


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch time: lines, late lines and their share (percent).

    A line is late when it carries an earlier processing time than some line
    the receiver numbered before it (it came from a backlog while newer
    batches were arriving); repeated deliveries of a line share its verdict.
    """
    lines = _stream(spark, data_dir).select("line_id", "received_at")
    marked = max_before(lines, "line_id", "received_at", "latest_before")
    late = F.col("received_at") < F.col("latest_before")
    return (marked.groupBy(utc_text("received_at").alias("datetime"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late"))
            .withColumn("late_share", 100.0 * F.col("late") / F.col("lines")))


def read_word_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word partials with integer counts: run_id, batch_id, word, count."""
    return W.parsed_partials(read_table(spark, data_dir, WORD_TALLIES))


def run_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals of each earlier run from its stored partials: run_id, word, count."""
    return W.partial_totals(read_table(spark, data_dir, WORD_TALLIES), by=["run_id"])


_STREAM_WORDS = f"""
  SELECT unnest({counted_words_sql('text')}) AS word FROM stream_lines
"""

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({counted_words_sql('sentiment_text')}) AS word FROM train_messages)
GROUP BY word
"""

RANKED_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank, word, count
FROM (SELECT word, count(*)::BIGINT AS count FROM ({_STREAM_WORDS}) GROUP BY word)
"""

TOP_STREAM_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, count FROM ({RANKED_WORDS_SQL}) WHERE rank <= 100
"""

MESSAGE_WORDS_SQL = f"""
SELECT line_id, unnest({counted_words_sql('text')}) AS word, 1::INTEGER AS count FROM stream_lines
"""

BIGRAM_FREQUENCY_SQL = f"""
WITH t AS (SELECT {tokens_sql('text')} AS tk FROM stream_lines),
     g AS (SELECT list_distinct(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS gs
           FROM t WHERE len(tk) >= 2)
SELECT bigram, count(*)::BIGINT AS count FROM (SELECT unnest(gs) AS bigram FROM g) GROUP BY bigram
"""

DAILY_WORD_FREQUENCY_SQL = f"""
SELECT day, word, count(*)::BIGINT AS count
FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
             unnest({counted_words_sql('text')}) AS word FROM stream_lines)
GROUP BY day, word
"""

_LABELLED = f"""
  SELECT {decimal_sql('sentiment')} AS label, coalesce(sentiment_text, '') AS sentences
  FROM train_messages WHERE {decimal_sql('sentiment')} IS NOT NULL
"""

WORD_FREQUENCY_BY_LABEL_SQL = f"""
SELECT label, word, count(*)::BIGINT AS count
FROM (SELECT label, unnest({counted_words_sql('sentences')}) AS word FROM ({_LABELLED}))
GROUP BY label, word
"""

TOP_WORDS_PER_LABEL_SQL = f"""
SELECT label, rank::INTEGER AS rank, word, count FROM (
  SELECT label, word, count,
         row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS rank
  FROM ({WORD_FREQUENCY_BY_LABEL_SQL}))
WHERE rank <= 20
"""

READ_WORD_PARTIALS_SQL = f"""
SELECT run_id, batch_id, word, {plain_int_sql('count')}::INTEGER AS count FROM word_tallies
"""

RUN_WORD_TOTALS_SQL = f"""
SELECT run_id, word, sum(n)::BIGINT AS count
FROM (SELECT run_id, word, {plain_int_sql('count')} AS n FROM word_tallies)
WHERE word IS NOT NULL AND n IS NOT NULL
GROUP BY run_id, word
"""

REPEATED_STREAM_TEXTS_SQL = """
SELECT rank::INTEGER AS rank, text, lines FROM (
  SELECT text, count(*)::BIGINT AS lines, row_number() OVER (ORDER BY count(*) DESC, text) AS rank
  FROM stream_lines GROUP BY text)
WHERE rank <= 20
"""

STREAM_WORD_TRENDS_SQL = f"""
WITH d AS ({DAILY_WORD_FREQUENCY_SQL}),
     l AS (SELECT day, word, count, lag(day) OVER (PARTITION BY word ORDER BY day) AS pd,
                  lag(count) OVER (PARTITION BY word ORDER BY day) AS pc FROM d)
SELECT day, word, count,
       (CASE WHEN pd = day - INTERVAL 1 DAY THEN pc ELSE 0 END)::BIGINT AS previous,
       count - (CASE WHEN pd = day - INTERVAL 1 DAY THEN pc ELSE 0 END)::BIGINT AS change
FROM l
"""

LATE_LINE_REPORT_SQL = """
WITH m AS (
  SELECT received_at, max(received_at) OVER (ORDER BY line_id
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM stream_lines)
SELECT strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S') AS datetime,
       count(*)::BIGINT AS lines, count(*) FILTER (WHERE received_at < latest_before)::BIGINT AS late,
       100.0 * count(*) FILTER (WHERE received_at < latest_before) / count(*) AS late_share
FROM m GROUP BY 1
"""
