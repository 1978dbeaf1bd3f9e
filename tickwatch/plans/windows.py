"""Closed-window jobs: tumbling-window averages per symbol and the window detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import DEFAULT_THRESHOLD, DEFAULT_WINDOW
from tickwatch.operators import windows as W
from tickwatch.operators.ticks import distinct_records
from tickwatch.plans.common import load_timed_ticks, load_valid_ticks



def window_averages(spark: SparkSession, data_dir: str, duration: str = DEFAULT_WINDOW) -> DataFrame:
    """Average price and tick count per symbol and tumbling event-time window."""
    return W.window_averages(distinct_records(load_timed_ticks(spark, data_dir)), duration)


def window_alerts(
    spark: SparkSession, data_dir: str, duration: str = DEFAULT_WINDOW, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Alert when a window average moved from the symbol's previous non-empty window."""
    return W.window_alerts(window_averages(spark, data_dir, duration), threshold)


def hourly_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed-window detector with one-hour windows."""
    return window_alerts(spark, data_dir, duration="1 hour")


TIME_SOURCES = ("event", "sent", "processing")


def stamped_ticks(spark: SparkSession, data_dir: str, time_source: str = "event") -> DataFrame:
    """Distinct ticks with ``event_time`` taken from the chosen clock.

    ``event``: the payload's own time (ticks without a readable one are left
    out). ``sent``: the record's send time, which every record has.
    ``processing``: the time the job reads the tick, as a job that stamps
    ticks on receipt does; results then depend on when the job runs.
    """
    if time_source not in TIME_SOURCES:
        raise ValueError(f"time_source must be one of {TIME_SOURCES}")
    if time_source == "event":
        return distinct_records(load_timed_ticks(spark, data_dir))
    ticks = distinct_records(load_valid_ticks(spark, data_dir))
    clock = F.col("sent_at") if time_source == "sent" else F.current_timestamp()
    return ticks.withColumn("event_time", clock)


def arrival_window_alerts(
    spark: SparkSession, data_dir: str, duration: str = DEFAULT_WINDOW, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The closed-window detector on arrival (send) time instead of payload time."""
    averages = W.window_averages(stamped_ticks(spark, data_dir, "sent"), duration)
    return W.window_alerts(averages, threshold).drop("previous_window_start")


def window_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed-window alert as JSON, with the window bounds in both styles the window jobs use."""
    from tickwatch.functions.encode import window_alert_json

    a = window_alerts(spark, data_dir)
    return a.select(
        "symbol",
        "window_start",
        window_alert_json(a, "time_of_day").alias("value_time_of_day"),
        window_alert_json(a, "full").alias("value_full"),
    )


def price_bars(spark: SparkSession, data_dir: str, duration: str = "1 hour") -> DataFrame:
    """Open, high, low and close price per symbol and tumbling event-time window, with the tick count.

    Open and close are the window's first and last tick in (event_time,
    partition, offset) order. Every measure is a mergeable aggregate, so a
    hot symbol is pre-aggregated in each task before the shuffle.
    """
    ticks = distinct_records(load_timed_ticks(spark, data_dir))
    order = F.struct("event_time", "partition", "offset")
    return (
        ticks.groupBy("symbol", F.window("event_time", duration).alias("w"))
        .agg(
            F.min_by("price", order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", order).alias("close_price"),
            F.count(F.lit(1)).alias("tick_count"),
        )
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "tick_count",
        )
    )
