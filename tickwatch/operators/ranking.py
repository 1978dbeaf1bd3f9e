"""Ranks over a total order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position`` = 1, 2, ... following ``order`` over the whole DataFrame.

    ``row_number()`` over an unpartitioned window would pull every row into
    one task. Instead the rows are range-partitioned and sorted (Spark samples
    the keys, so a hot value does not crowd one partition), the partition
    index is fixed by a checkpoint, each partition is numbered locally, and a
    partition's first position comes from the counts of the partitions before
    it - a table with one row per partition.
    """
    spark = df.sparkSession
    from tickwatch.session import checkpoint_root

    checkpoint_root(spark)
    ranged = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (
        numbered.join(F.broadcast(starts), "_pid")
        .withColumn("position", (F.col("_base") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_base")
    )
