"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sentiflow.session import new_run_dir

ZSTD_LEVEL = 6


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once and read it back: cuts the lineage and survives lost executors."""
    path = new_run_dir(df.sparkSession, label)
    # Texts take a quarter less than with the default, and at this level 6 % less again.
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", ZSTD_LEVEL).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
