"""Top-k, per-group top-k and ordered listings with the order as a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, numbered 1..k.

    `orderBy().limit()` plans as TakeOrderedAndProject: each task keeps its
    own k best rows, so only k rows per task cross the network.  The order
    must be total (end it with a unique key) for the result to be stable.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group in `order`, numbered 1..k within the group.

    A rank filter over a window lets Spark insert a partial per-group limit
    before the shuffle, so a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1..n in `order` without sending them through one task.

    Rows are range-partitioned on the order and sorted within partitions;
    each row's place inside its partition comes from its partition-local
    index, and a running total of the per-partition counts (one small row
    per partition) gives each partition its offset.  The sorted rows are
    checkpointed once so both uses see the same partitions.
    """
    x = (df.repartitionByRange(*order).sortWithinPartitions(*order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())
         .checkpoint(eager=True))
    counts = x.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (x.join(F.broadcast(offsets), "_pid")
            .withColumn(position_col, (F.col("_offset") + local + 1).cast("long"))
            .drop("_pid", "_mid", "_offset"))
