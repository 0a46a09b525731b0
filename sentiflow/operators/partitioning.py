"""Input parallelism: spread narrow inputs before CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

# From so many partitions for each slot on, rows lie in enough of them.
ENOUGH = 4


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over `min_partitions` partitions when its rows may lie in fewer.

    A small file stored as a single row group would otherwise tokenise, train or score in one
    task.  Spark cuts such a file into several splits by bytes, of which only one has rows, so
    splits count only when there are as many files, or far more splits than needed.  A large
    table arrives like that and is returned unchanged, so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    if partitions >= ENOUGH * target or partitions >= target and len(df.inputFiles()) >= target:
        return df
    return df.repartition(max(target, partitions))
