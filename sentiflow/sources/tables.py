"""Access to the stored tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables of a data folder and their columns.
TRAIN_MESSAGES = "train_messages"   # item_id, sentiment, sentiment_source, sentiment_text
UPLOAD_LINES = "upload_lines"       # file_id, line_no, line
STREAM_LINES = "stream_lines"       # line_id, received_at, text
WORD_TALLIES = "word_tallies"       # run_id, batch_id, word, count
PREDICTION_FILES = "prediction_files"  # model, file_name, datetime, sentences, prediction
MODEL_SCORES = "model_scores"       # item_id, model, datetime, label, prediction

BATCH_BYTES = 1 << 30               # of stored files that a micro-batch of a stream reads


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files (a file or a folder of files).

    The file stream source needs a folder or a glob; the table path is turned
    into a glob that matches exactly that name (its last character as a
    one-letter class), so a single file and a folder of part files both work
    and new files landing in the folder are picked up.
    """
    path = table_path(data_dir, name)
    return stream_files(spark, f"{path[:-1]}[{path[-1]}]", read_table(spark, data_dir, name).schema,
                        max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files in a folder, in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:  # bounds a micro-batch; the rest follows in the next ones
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)
