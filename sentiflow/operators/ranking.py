"""Exact, gap-free ranking over a total order without a single-partition window.

`row_number()` over an un-partitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark's distributed sort, each
row gets its position inside its partition, and a table of partition sizes (one
row per partition, so its size is bounded by the partition count, never by the
data) turns those into global positions through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add `rank_col` = 1-based position of each row in `order` (ties must not occur).

    The sorted rows are checkpointed (to the shared checkpoint folder) so that
    partition positions and partition sizes come from the same materialised data,
    which also cuts lineage and survives lost executors.
    """
    staged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_row") - F.col("_first") + F.col("_offset") + 1)
            .drop("_part", "_row", "_first", "_offset"))


def top_rows(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows in `order` with their 1-based rank.

    Spark plans `orderBy(...).limit(k)` as a per-partition top-k followed by a
    merge of at most k rows per partition, so no task sees more than that.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                       rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group in `order`, with their 1-based rank.

    The filter on `row_number()` lets Spark insert a partial group limit before
    the shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def max_before(df: DataFrame, key: str, value: str, out_col: str = "max_before") -> DataFrame:
    """Add `out_col` = the largest `value` among rows with a strictly smaller integer `key`.

    Rows are range-partitioned by `key` (equal keys share a partition) and
    checkpointed; the maximum of all earlier partitions comes from a table with
    one row per partition (broadcast), the maximum of earlier rows inside a
    partition from a window over that partition alone.
    """
    staged = (df.repartitionByRange(key)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    part_max = staged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("_part", F.max("_pmax").over(earlier).alias("_before_part"))
    inside = (Window.partitionBy("_part").orderBy(F.col(key))
              .rangeBetween(Window.unboundedPreceding, -1))
    return (staged.join(F.broadcast(prefix), "_part")
            .withColumn(out_col, F.greatest(F.max(value).over(inside), F.col("_before_part")))
            .drop("_part", "_before_part"))
