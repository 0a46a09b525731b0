"""Word statistics: document frequency of words and bigrams, and word partials.

A word's count is the number of messages containing it (document frequency):
each message contributes its *distinct* counted words once.  Every count here is
an explode of per-message word sets followed by one `groupBy` - Spark
aggregates partially inside each task before the shuffle, so a hot message text
or a frequent word costs one row per task, never a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.parse import plain_int_or_null
from .ranking import rank_rows, top_rows, top_rows_per_group



def rank_order() -> list[Column]:
    """Count descending, then word ascending (byte order of UTF-8)."""
    return [F.col("count").desc(), F.col("word").asc()]


def message_words(df: DataFrame, text_col: str = "sentences", keep: list[str] | None = None,
                  min_length: int = T.MIN_WORD_LENGTH) -> DataFrame:
    """One row per message and distinct counted word: `keep` columns, word, count = 1."""
    keep = keep or []
    return (df.select(*keep, F.explode(T.counted_words(text_col, min_length)).alias("word"))
            .withColumn("count", F.lit(1).cast("int")))


def word_counts(df: DataFrame, text_col: str = "sentences", by: list[str] | None = None,
                min_length: int = T.MIN_WORD_LENGTH) -> DataFrame:
    """Document frequency per word (and per `by` columns): by..., word, count."""
    by = by or []
    return (df.select(*by, F.explode(T.counted_words(text_col, min_length)).alias("word"))
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def bigram_counts(df: DataFrame, text_col: str = "sentences") -> DataFrame:
    """Document frequency of bigrams of all tokens: bigram, count."""
    grams = F.array_distinct(T.bigrams(T.tokens(text_col)))
    return (df.select(F.explode(grams).alias("bigram"))
            .groupBy("bigram").agg(F.count(F.lit(1)).alias("count")))


def ranked(counts: DataFrame) -> DataFrame:
    """All words with their exact rank by count descending, then word: rank, word, count."""
    return rank_rows(counts, rank_order()).select("rank", "word", "count")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The `k` words with the highest counts, ties broken by word: rank, word, count."""
    return top_rows(counts, rank_order(), k).select(
        F.col("rank").cast("int"), "word", "count")


def top_words_per_group(counts: DataFrame, group: list[str], k: int = 20) -> DataFrame:
    """The `k` words with the highest counts within each group: group..., rank, word, count."""
    return top_rows_per_group(counts, group, rank_order(), k).select(
        *group, F.col("rank").cast("int"), "word", "count")


def approx_distinct_words(df: DataFrame, text_col: str = "sentences",
                          relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct counted words (HyperLogLog++): one row, words."""
    words = df.select(F.explode(T.counted_words(text_col)).alias("word"))
    return words.agg(F.approx_count_distinct("word", relative_sd).cast("double").alias("words"))


def approx_top_words(df: DataFrame, text_col: str = "sentences", k: int = 100,
                     max_items_tracked: int = 200_000, candidates_per_word: int = 10) -> DataFrame:
    """Approximate top-k words by document frequency, without shuffling the vocabulary.

    Pass 1: each task builds a frequent-items sketch of its words and the
    sketches merge into the `k * candidates_per_word` most frequent candidates
    (exact counts while the vocabulary fits `max_items_tracked`).  Pass 2: the
    candidates (a list of that fixed size, broadcast) are counted exactly, and
    the k with the highest exact counts are kept, ties broken by word.  The
    result is approximate only in which words are candidates.
    """
    n_candidates = int(k) * int(candidates_per_word)
    words = df.select(F.explode(T.counted_words(text_col)).alias("word"))
    sketch = words.agg(F.expr(
        f"approx_top_k(word, {n_candidates}, {int(max(max_items_tracked, n_candidates))})").alias("top"))
    candidates = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"))
    exact = (words.join(F.broadcast(candidates), "word", "left_semi")
             .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return (exact.orderBy(*rank_order()).limit(k)
            .select("word", F.col("count").cast("double").alias("estimate")))


def parsed_partials(tallies: DataFrame) -> DataFrame:
    """Stored word partials with counts cast to int (NULL when not a plain integer)."""
    return tallies.select("run_id", "batch_id", "word",
                          plain_int_or_null("count", "int").alias("count"))


def partial_totals(tallies: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sum of valid stored counts per word (and `by`): words taken as stored."""
    by = by or []
    valid = (tallies.select(*by, "word", plain_int_or_null("count", "bigint").alias("n"))
             .where(F.col("word").isNotNull() & F.col("n").isNotNull()))
    return valid.groupBy(*by, "word").agg(F.sum("n").alias("count"))


def add_counts(*counts: DataFrame) -> DataFrame:
    """Add several (word, count) tables word by word."""
    union = counts[0].select("word", "count")
    for c in counts[1:]:
        union = union.unionByName(c.select("word", "count"))
    return union.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
