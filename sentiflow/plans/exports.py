"""Exports of word totals: ranked single-file exports and the post-run finalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import plain_int_or_null
from ..operators import wordstats as W
from ..operators.partitioning import spread
from ..session import new_run_dir
from ..sources import snapshots
from ..sources.stores import WORD_TOTALS, export_ranked_totals, read_ranked_totals, read_totals
from ..sources.tables import STREAM_LINES, WORD_TALLIES, read_table
from .sqltext import counted_words_sql, plain_int_sql


def single_file_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Totals of the stored word partials exported as one ranked TSV file; rows read back."""
    out_path = out_path or new_run_dir(spark, "word-totals")
    totals = W.partial_totals(read_table(spark, data_dir, WORD_TALLIES))
    export_ranked_totals(totals, out_path)
    return read_ranked_totals(spark, out_path)


def finalize_totals(earlier: DataFrame, current: DataFrame, out_path: str) -> None:
    """Add earlier runs' totals to this run's counts and export them ranked as one file."""
    export_ranked_totals(W.add_counts(earlier, current), out_path)


def finalize_word_counts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stored partials of earlier runs plus the stream's counts, exported ranked: word, count."""
    out_path = out_path or new_run_dir(spark, "final-totals")
    earlier = W.partial_totals(read_table(spark, data_dir, WORD_TALLIES))
    current = W.word_counts(spread(read_table(spark, data_dir, STREAM_LINES)), "text")
    finalize_totals(earlier, current, out_path)
    return read_totals(spark, out_path)


RUN_COUNTS = "run_id bigint, batch_id bigint, word string, count bigint"


def store_run_counts(counts: DataFrame, store: str) -> None:
    """Lay out what streaming runs counted (run_id, batch_id, word, count) as one part per run."""
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(store)


def merge_finished_runs(spark: SparkSession, store: str) -> None:
    """Take the counts of all runs but the latest, which may still be going on, into the snapshot."""
    runs = sorted(snapshots.part_names(spark, store), key=lambda name: int(name.partition("=")[2]))
    snapshots.merge(spark, store, set(runs[:-1]), RUN_COUNTS, snapshots.sum_per_word, WORD_TOTALS)


def read_run_counts(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the store: run_id, batch_id, word, count, the first two null in the snapshot."""
    merged = snapshots.read_snapshot(spark, store, WORD_TOTALS).select(
        F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("bigint").alias("batch_id"), "word", "count")
    rest = snapshots.part_names(spark, store) - snapshots.merged_parts(spark, store)
    return merged.unionByName(snapshots.read_parts(spark, store, rest, RUN_COUNTS))


def compact_word_partials(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The word counts that streaming runs stored, those of finished runs merged into one snapshot."""
    store = store or new_run_dir(spark, "run-counts")
    store_run_counts(read_table(spark, data_dir, WORD_TALLIES)
                     .select("run_id", "batch_id", "word", plain_int_or_null("count").alias("count")), store)
    merge_finished_runs(spark, store)
    return read_run_counts(spark, store)


_EARLIER = f"""
  SELECT word, n FROM (SELECT word, {plain_int_sql('count')} AS n FROM word_tallies)
  WHERE word IS NOT NULL AND n IS NOT NULL
"""

SINGLE_FILE_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS position, word, count
FROM (SELECT word, sum(n)::BIGINT AS count FROM ({_EARLIER}) GROUP BY word)
"""

FINALIZE_WORD_COUNTS_SQL = f"""
SELECT word, sum(n)::BIGINT AS count FROM (
  SELECT word, n FROM ({_EARLIER})
  UNION ALL SELECT unnest({counted_words_sql('text')}) AS word, 1 AS n FROM stream_lines)
GROUP BY word
"""

COMPACT_WORD_PARTIALS_SQL = f"""
WITH counts AS (SELECT run_id, batch_id, word, {plain_int_sql('count')} AS n, max(run_id) OVER () AS latest
                FROM word_tallies)
SELECT NULL::BIGINT AS run_id, NULL::BIGINT AS batch_id, word, sum(n)::BIGINT AS count
FROM counts WHERE run_id < latest AND word IS NOT NULL AND n IS NOT NULL GROUP BY word
UNION ALL SELECT run_id, batch_id, word, n FROM counts WHERE run_id = latest
"""
