"""Labelled corpus preparation: normalising, keeping numeric labels, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import decimal_or_null

TEXT = "sentences"
LABEL = "label"


def normalize_input(df: DataFrame, text_col: str, class_col: str | None = None) -> DataFrame:
    """Rename the text column to `sentences`; replace the class column by a double `label`.

    Other columns are kept in place; a class value that is not a decimal number
    becomes NULL.  No row is dropped.
    """
    out = df
    if class_col is not None:
        out = out.withColumn(LABEL, decimal_or_null(class_col))
        if class_col != LABEL:
            out = out.drop(class_col)
    if text_col != TEXT:
        out = out.withColumnRenamed(text_col, TEXT)
    return out


def training_set(raw: DataFrame, text_col: str = "sentiment_text",
                 class_col: str = "sentiment", keep: list[str] | None = None) -> DataFrame:
    """Rows with a numeric class: keep..., label (double), sentences (NULL text as '')."""
    keep = ["item_id"] if keep is None else keep
    return (raw.select(*keep, decimal_or_null(class_col).alias(LABEL),
                       F.coalesce(F.col(text_col), F.lit("")).alias(TEXT))
            .where(F.col(LABEL).isNotNull()))


def quarantined_labels(raw: DataFrame, class_col: str = "sentiment") -> DataFrame:
    """Rows whose class is missing or not a number, columns unchanged."""
    return raw.where(decimal_or_null(class_col).isNull())


def label_distribution(train: DataFrame) -> DataFrame:
    """Samples per label: label, samples."""
    return train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("samples"))


def label_set(train: DataFrame) -> DataFrame:
    """Distinct labels, ascending."""
    return train.select(LABEL).distinct().orderBy(LABEL)


def label_votes(train: DataFrame) -> DataFrame:
    """sentences, label, votes, item_id (the smallest): rows equal in all columns vote once."""
    return (train.select("item_id", LABEL, TEXT).distinct().groupBy(TEXT, LABEL)
            .agg(F.count(F.lit(1)).alias("votes"), F.min("item_id").alias("item_id")))


def elected_labels(votes: DataFrame) -> DataFrame:
    """Per text its most frequent label: sentences, label (null when several tie), item_id, votes, outvoted."""
    # The most frequent label is the only one when it wins whichever way ties are broken.
    best = votes.groupBy(TEXT).agg(F.max(F.struct("votes", LABEL, "item_id")).alias("high"),
                                   F.max(F.struct("votes", -F.col(LABEL))).alias("low"), F.sum("votes").alias("all"))
    return best.select(TEXT, F.when(F.col("high.label") == -F.col("low.col2"), F.col("high.label")).alias(LABEL),
                       "high.item_id", "high.votes", (F.col("all") - F.col("high.votes")).alias("outvoted"))
