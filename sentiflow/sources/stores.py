"""Stores of word partials, predictions, dead letters and exported totals.

The streaming job writes Parquet per micro-batch into folders keyed by
`batch_id` with dynamic partition overwrite, so a replayed batch replaces its
earlier copy instead of adding to it.  Readers keep only batches whose commit
marker says `ok`; the marker is written last, so a batch that failed half-way
contributes nothing.  Predictions are exported as CSV (one folder, and after
compaction one file, per model) and word totals as one ranked TSV file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_rows
from ..operators.wordstats import rank_order
from . import snapshots
from .delimited import export_single_file, join_files, joins_files, read_delimited, write_delimited

PREDICTION_SCHEMA = "datetime string, sentences string, prediction string"


def _overwrite_partitions(df: DataFrame, path: str, fmt: str, by: list[str], **options) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).options(**options).format(fmt).save(path))


def write_word_partials(partials: DataFrame, root: str) -> None:
    """Store (batch_id, datetime, word, count) rows; replaces the batches present."""
    _overwrite_partitions(partials, f"{root}/word_partials", "parquet", ["batch_id"])


def write_commit(spark: SparkSession, root: str, batch_id: int, status: str) -> None:
    """Record that a batch finished (`ok`) or was set aside (`failed`)."""
    marker = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                                   F.lit(status).alias("status"))
    _overwrite_partitions(marker.coalesce(1), f"{root}/commits", "parquet", ["batch_id"])


def append_tsv_partials(partials: DataFrame, path: str) -> None:
    """Append (word, count) partials as tab-separated files with a header line."""
    write_delimited(partials.select("word", "count"), path, "append", header=True, sep="\t")


def read_tsv_partials(spark: SparkSession, path: str) -> DataFrame:
    """All appended TSV partials back as text: word, count (strings, as stored)."""
    return read_delimited(spark, path, header=True, sep="\t", schema="word string, count string")


def _nothing_stored(exc: AnalysisException) -> None:
    """Pass when the folder is missing or empty; any other error is raised again."""
    if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise exc


def batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Final status of every batch that had rows: batch_id, status."""
    try:
        return spark.read.parquet(f"{root}/commits").select("batch_id", "status")
    except AnalysisException as exc:
        _nothing_stored(exc)
        return spark.createDataFrame([], "batch_id bigint, status string")


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose outputs all succeeded: batch_id (one small row per batch)."""
    return batch_status(spark, root).where(F.col("status") == "ok").select("batch_id")


def _committed(spark: SparkSession, root: str, folder: str, empty_schema: str) -> DataFrame:
    try:
        rows = spark.read.parquet(f"{root}/{folder}")
    except AnalysisException as exc:
        _nothing_stored(exc)
        return spark.createDataFrame([], empty_schema)
    return rows.join(F.broadcast(committed_batches(spark, root)), "batch_id", "left_semi")


def read_word_partials(spark: SparkSession, root: str) -> DataFrame:
    """Word partials of committed batches: batch_id, datetime, word, count."""
    return _committed(spark, root, "word_partials",
                      "batch_id bigint, datetime string, word string, count bigint")


WORD_TOTALS = "word string, count bigint"
WORD_PARTIALS = "batch_id bigint, datetime string, word string, count bigint"


def compact_word_partials(spark: SparkSession, root: str) -> None:
    """Merge the word counts of all committed batches into one snapshot.

    Can run while the stream goes on: batches committed meanwhile stay as they are.
    """
    done = {f"batch_id={r.batch_id}" for r in committed_batches(spark, root).collect()}
    store = f"{root}/word_partials"
    snapshots.merge(spark, store, done & snapshots.part_names(spark, store), WORD_PARTIALS, snapshots.sum_per_word,
                    WORD_TOTALS)


def read_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """word, count over all committed batches: the snapshot and what came after it."""
    store = f"{root}/word_partials"
    done = {f"batch_id={r.batch_id}" for r in committed_batches(spark, root).collect()}
    rest = (done & snapshots.part_names(spark, store)) - snapshots.merged_parts(spark, store)
    return snapshots.sum_per_word(snapshots.read_snapshot(spark, store, WORD_TOTALS).unionByName(
        snapshots.read_parts(spark, store, rest, WORD_PARTIALS).select("word", "count")))


def write_line_counts(counts: DataFrame, root: str) -> None:
    """Store one batch's (batch_id, sentences, lines); a replay replaces it."""
    _overwrite_partitions(counts, f"{root}/line_counts", "parquet", ["batch_id"])


def read_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """sentences, lines over all batches."""
    try:
        rows = spark.read.parquet(f"{root}/line_counts")
    except AnalysisException as exc:
        _nothing_stored(exc)
        return spark.createDataFrame([], "sentences string, lines bigint")
    return rows.groupBy("sentences").agg(F.sum("lines").alias("lines"))


def write_session_messages(batch: DataFrame, root: str) -> None:
    """Store one batch's messages with the session that processed them; a replay replaces it."""
    _overwrite_partitions(batch, f"{root}/messages", "parquet", ["batch_id"])


def read_session_messages(spark: SparkSession, root: str) -> DataFrame:
    """line_id, datetime, sentences, session of all messages processed so far."""
    schema = "line_id bigint, datetime string, sentences string, session int"
    return spark.read.schema(schema).parquet(f"{root}/messages")


def write_run_totals(totals: DataFrame, history: str, run: str) -> None:
    """Store one run's (word, count) rows for later runs; a repeated run replaces its own."""
    _overwrite_partitions(totals.select("word", "count", F.lit(run).alias("run")), history, "parquet", ["run"])


def read_run_totals(spark: SparkSession, history: str) -> DataFrame:
    """What all runs have stored: word, count, run."""
    schema = "word string, count bigint, run string"
    try:
        return spark.read.schema(schema).parquet(history)
    except AnalysisException as exc:
        _nothing_stored(exc)
        return spark.createDataFrame([], schema)


def write_batch_predictions(scored: DataFrame, root: str) -> None:
    """Store one batch's predictions under model=<name>/batch_id=<n>; replays replace."""
    _overwrite_partitions(scored, f"{root}/predictions", "parquet", ["model", "batch_id"])


def read_committed_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of committed batches: model, batch_id, line_id, datetime, sentences, prediction."""
    return _committed(spark, root, "predictions",
                      "model string, batch_id bigint, line_id bigint, datetime string, "
                      "sentences string, prediction double")


def batch_prediction_rates(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Rates of one stored batch: batch_id, model, datetime, lines, positive (reads that batch only)."""
    preds = (spark.read.option("basePath", f"{root}/predictions")
             .parquet(f"{root}/predictions/model=*/batch_id={batch_id}"))
    return preds.groupBy("batch_id", "model", "datetime").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("prediction") == 1.0).alias("positive"))


def write_prediction_rates(rates: DataFrame, root: str) -> None:
    """Store one batch's rates under batch_id=<n>; replays replace."""
    _overwrite_partitions(rates, f"{root}/rates", "parquet", ["batch_id"])


def read_prediction_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch rates of committed batches: batch_id, model, datetime, lines, positive."""
    return _committed(spark, root, "rates",
                      "batch_id bigint, model string, datetime string, lines bigint, positive bigint")


def write_dead_letters(rows: DataFrame, root: str) -> None:
    """Store a failed batch's rows with its error under batch_id=<n>."""
    _overwrite_partitions(rows, f"{root}/dead_letters", "parquet", ["batch_id"])


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Rows of batches that finally failed: batch_id, error and the batch's columns."""
    try:
        rows = spark.read.parquet(f"{root}/dead_letters")
    except AnalysisException as exc:
        _nothing_stored(exc)
        return spark.createDataFrame([], "batch_id bigint, error string")
    failed = batch_status(spark, root).where(F.col("status") == "failed").select("batch_id")
    return rows.join(F.broadcast(failed), "batch_id", "left_semi")


def append_predictions(scored: DataFrame, root: str) -> None:
    """Append (model, datetime, sentences, prediction) as CSV, one folder per model, no header."""
    (scored.select("model", "datetime", "sentences", F.col("prediction").cast("string"))
     .write.mode("append").partitionBy("model")
     .options(sep=",", lineSep="\n", escape='"', quote='"', header="false",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(root))


def read_predictions(spark: SparkSession, path: str, models: list[str] | None = None) -> DataFrame:
    """Prediction CSV files below `path` (partitioned by model): model, datetime, sentences, prediction.

    Selecting models prunes the other models' folders without reading them.
    """
    df = read_delimited(spark, path, header=False, schema=PREDICTION_SCHEMA)
    if models is not None:
        df = df.where(F.col("model").isin(list(models)))
    return df


def compact_predictions(spark: SparkSession, parts_path: str, out_path: str,
                        models: list[str] | None = None) -> DataFrame:
    """One merged CSV file per model from its part files; parts are kept.

    Rows are grouped by model in one shuffle and each model's folder in
    `out_path` is replaced (dynamic overwrite), leaving other models' merged
    files alone.
    """
    parts = read_predictions(spark, parts_path, models)
    write_merged_predictions(parts, out_path)
    return read_predictions(spark, out_path, models)


def write_merged_predictions(rows: DataFrame, out_path: str) -> None:
    """One CSV file per model (datetime, sentences, prediction; no header) under model=<name>.

    Each model's folder is replaced (dynamic overwrite), other models' merged files are left
    alone.  Where the file system can join files, all tasks write and their files are joined;
    elsewhere rows are grouped by model in one shuffle and one task writes each file.
    """
    spark = rows.sparkSession
    rows = rows.select("model", "datetime", "sentences", F.col("prediction").cast("string"))
    in_parts = joins_files(spark, out_path)
    models = [r.model for r in rows.select("model").distinct().collect()] if in_parts else []
    ((rows if in_parts else rows.repartition("model")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("model")
     .options(sep=",", lineSep="\n", escape='"', quote='"', header="false",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(out_path))
    for model in models:
        join_files(spark, f"{out_path}/model={model}")


def export_ranked_totals(totals: DataFrame, path: str) -> None:
    """Word totals as one tab-separated file with header `word<TAB>count`, ranked."""
    export_single_file(totals.select("word", "count"), rank_order(), path, header=True, sep="\t")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The exported totals read back: word, count."""
    return read_delimited(spark, path, header=True, sep="\t", schema="word string, count bigint")


def read_ranked_totals(spark: SparkSession, path: str) -> DataFrame:
    """The exported totals with position = line number after the header."""
    rows = read_totals(spark, path).withColumn("_line", F.monotonically_increasing_id())
    return rank_rows(rows, [F.col("_line")], "position").select("position", "word", "count")
