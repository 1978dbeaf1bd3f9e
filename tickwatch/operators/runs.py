"""Streaks of consecutive alerting ticks (gaps and islands, split by time bucket)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.sequence import running_max, time_bucket, with_previous

ORDER = ["event_time", "partition", "offset"]


def alert_runs(changes: DataFrame, min_length: int = 2, bucket_seconds: int = 3600) -> DataFrame:
    """Maximal runs of consecutive ticks of one symbol that all alert.

    A run starts at an alerting tick whose previous tick did not alert. The
    run of an alerting tick is the latest start at or before it, which is a
    running maximum of the start position; runs are then ordinary groups.
    Only alerting ticks, which are few, are numbered and grouped.
    """
    bucket = time_bucket(F.col("event_time"), bucket_seconds)
    slim = changes.select("symbol", "partition", "offset", "event_time", "is_alert")
    p = with_previous(slim, ["symbol"], ORDER, ["is_alert"], bucket)
    starts = p.where("is_alert").withColumn(
        "_start",
        F.when(~F.coalesce(F.col("previous_is_alert"), F.lit(False)), F.struct("event_time", "partition", "offset")),
    )
    runs = running_max(starts, ["symbol"], ORDER, "_start", bucket, "_run")
    return (
        runs.groupBy("symbol", "_run")
        .agg(
            F.count(F.lit(1)).alias("run_length"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
        )
        .where(F.col("run_length") >= min_length)
        .select(
            "symbol",
            F.col("_run.partition").alias("first_partition"),
            F.col("_run.offset").alias("first_offset"),
            "start_time",
            "end_time",
            "run_length",
        )
    )
