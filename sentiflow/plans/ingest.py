"""Import of training data: uploaded CSV files and CSV round trips of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import uploads as U
from ..operators.partitioning import spread
from ..session import new_run_dir
from ..sources.delimited import read_delimited, read_records, write_delimited
from ..sources.tables import TRAIN_MESSAGES, UPLOAD_LINES, read_table

TRAIN_SCHEMA = "item_id bigint, sentiment string, sentiment_source string, sentiment_text string"


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.classify_records(spread(read_table(spark, data_dir, UPLOAD_LINES)))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records of every uploaded file, fields named by the file's header."""
    return U.scanned_records(_classified(spark, data_dir))


def import_training_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse uploaded files into a labelled corpus; set malformed and bad-label records aside.

    One pass classifies every line and one write stores the outcome
    partitioned by `outcome`: `outcome=kept` is the corpus table, the other
    partitions are the quarantine (with the raw line and the reason).
    """
    out_dir = out_dir or new_run_dir(spark, "imported")
    _store_outcomes(_classified(spark, data_dir), out_dir)
    return imported_corpus(spark, out_dir)


def _store_outcomes(classified: DataFrame, out_dir: str) -> None:
    records = classified.where(F.col("outcome") != U.BLANK).select(
        "file_id", "line_no", F.col("ItemID").alias("item_id"), "label",
        F.coalesce(F.col("SentimentText"), F.lit("")).alias("sentences"),
        F.when(F.col("outcome") != U.KEPT, F.col("line")).alias("line"), "outcome")
    records.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)


def import_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Import a folder of CSV files, each read with its own header, as one labelled corpus.

    Records may span several lines.  Returns item_id, label and sentences of the records with a
    numeric label.  The others are set aside with their file and the reason; see
    `imported_quarantine`.
    """
    out_dir = out_dir or new_run_dir(spark, "imported-folder")
    _store_outcomes(U.classify_records(read_records(spark, folder)), out_dir)
    return imported_corpus(spark, out_dir).select(F.col("item_id").try_cast("bigint").alias("item_id"), "label",
                                                  "sentences")


def imported_corpus(spark: SparkSession, out_dir: str) -> DataFrame:
    """The corpus written by `import_training_files` (partition `outcome=kept`)."""
    return (spark.read.parquet(out_dir).where(F.col("outcome") == U.KEPT)
            .select("file_id", "line_no", "item_id", "label", "sentences"))


def imported_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records set aside by `import_training_files`: file_id, line_no, line, reason."""
    return (spark.read.parquet(out_dir).where(F.col("outcome") != U.KEPT)
            .select("file_id", "line_no", "line", F.col("outcome").alias("reason")))


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: columns, records, blank, malformed, bad_label, kept."""
    lines = spread(read_table(spark, data_dir, UPLOAD_LINES))
    return U.file_summary(lines, U.classify_records(lines))


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training corpus as CSV part files with a header and read it back."""
    out_dir = out_dir or new_run_dir(spark, "corpus-csv")
    write_delimited(read_table(spark, data_dir, TRAIN_MESSAGES), out_dir, "overwrite", header=True)
    return read_delimited(spark, out_dir, header=True, schema=TRAIN_SCHEMA)


CSV_ROUNDTRIP_SQL = "SELECT item_id, sentiment, sentiment_source, sentiment_text FROM train_messages"
