"""Micro-batch membership from a consumer's offset log, and per-batch observations.

A micro-batch consumer commits, per batch and log partition, the exclusive
end offset it read. A record belongs to the first batch whose end offset for
its partition exceeds the record's offset. That is a range lookup; it runs as
an equi-join on a coarse offset bucket followed by the exact range test, so
a hot partition is spread over many join keys and every record meets only
the few batch intervals that overlap its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.sequence import running_max, with_previous

PARTITION_KEY = ["topic", "partition"]


def batch_intervals(offsets: DataFrame) -> DataFrame:
    """``topic, partition, batch_id, start_offset, end_offset, committed_at`` of every non-empty read.

    ``start_offset`` is the previous batch's end offset for the partition (0
    before the first batch); batches that read nothing from a partition are
    left out.
    """
    prev = with_previous(
        offsets.select(*PARTITION_KEY, "batch_id", "end_offset", "committed_at"),
        key=PARTITION_KEY,
        order=["batch_id"],
        carry=["end_offset"],
        bucket=F.floor(F.col("batch_id") / F.lit(4096)).cast("bigint"),
    )
    return prev.select(
        *PARTITION_KEY,
        "batch_id",
        F.coalesce(F.col("previous_end_offset"), F.lit(0)).cast("bigint").alias("start_offset"),
        F.col("end_offset").cast("bigint").alias("end_offset"),
        "committed_at",
    ).where(F.col("end_offset") > F.col("start_offset"))


def bucket_width(offsets: DataFrame) -> int:
    """Offset bucket width for the range join: about the mean number of offsets a batch reads per partition.

    With buckets about as wide as an interval, each bucket overlaps two or
    three intervals and each interval spans two or three buckets, so the
    join neither multiplies records nor explodes intervals. The width only
    tunes the join; any width gives the same result. One aggregate over the
    offset log, and only this one number reaches the driver.
    """
    row = (
        offsets.groupBy("topic", "partition")
        .agg(F.max("end_offset").alias("span"), F.count(F.lit(1)).alias("reads"))
        .agg((F.sum("span") / F.sum("reads")).alias("w"))
        .collect()[0]
    )
    return max(1, int(row["w"] or 1))


def assign_batches(records: DataFrame, offsets: DataFrame, width: int | None = None, how: str = "inner") -> DataFrame:
    """Add ``batch_id`` and ``committed_at`` to each record (``topic, partition, offset``).

    Records past the last commit belong to no batch yet: they are left out, or
    kept without a batch with ``how="left"``.
    """
    return in_intervals(records, batch_intervals(offsets), bucket_width(offsets) if width is None else width, how)


def in_intervals(records: DataFrame, intervals: DataFrame, width: int | None = None, how: str = "inner") -> DataFrame:
    """As :func:`assign_batches`, for the offset ranges of :func:`batch_intervals` or some of them."""
    iv = intervals
    if width is None:
        width = max(1, int(iv.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0] or 1))
    w = F.lit(width)
    spans = iv.select(
        *PARTITION_KEY,
        "batch_id",
        "start_offset",
        "end_offset",
        "committed_at",
        F.explode(
            F.sequence(F.floor(F.col("start_offset") / w), F.floor((F.col("end_offset") - 1) / w))
        ).alias("_ob"),
    )
    keyed = records.withColumn("_ob", F.floor(F.col("offset") / w).cast("bigint"))
    same = (keyed["offset"] >= spans["start_offset"]) & (keyed["offset"] < spans["end_offset"])
    for c in [*PARTITION_KEY, "_ob"]:
        same = same & (keyed[c] == spans[c])
    return keyed.join(spans, same, how).select(*[keyed[c] for c in records.columns], "batch_id", "committed_at")


def last_per_batch(ticks: DataFrame) -> DataFrame:
    """Per (symbol, batch): the tick with the greatest (event_time, partition, offset), and the tick count."""
    last = F.max_by(
        F.struct("partition", "offset", "event_time", "price", "raw_timestamp"),
        F.struct("event_time", "partition", "offset"),
    )
    return (
        ticks.groupBy("symbol", "batch_id")
        .agg(last.alias("_last"), F.count(F.lit(1)).alias("tick_count"))
        .select("symbol", "batch_id", "_last.*", "tick_count")
    )


def batch_watermarks(ticks: DataFrame, delay_seconds: float) -> DataFrame:
    """Per batch: the watermark in force while it runs.

    That is the greatest event time over all ticks of earlier batches, minus
    the delay; a batch with no earlier ticks has none. Computed as a running
    maximum over one row per batch, split into buckets of batch ids.
    """
    per_batch = ticks.groupBy("batch_id").agg(F.max("event_time").alias("_max")).withColumn("_all", F.lit(0))
    earlier = running_max(
        per_batch,
        key=["_all"],
        order=["batch_id"],
        value="_max",
        bucket=F.floor(F.col("batch_id") / F.lit(4096)).cast("bigint"),
        out="_earlier",
        before=True,
    )
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(delay_seconds)))
    return earlier.select("batch_id", (F.col("_earlier") - delay).alias("watermark"))
