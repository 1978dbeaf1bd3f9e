"""The four detectors side by side on the same log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import DEFAULT_THRESHOLD, DEFAULT_WINDOW
from tickwatch.functions.alerts import alert_object, string_field
from tickwatch.functions.decode import iso_to_utc
from tickwatch.operators import batches as B
from tickwatch.operators import windows as W
from tickwatch.operators.ticks import distinct_records, tick_alerts, tick_changes
from tickwatch.plans.batches import batch_observation_alerts
from tickwatch.plans.common import ALERT_LOG, LIVE_ALERT_LOG, OFFSET_LOG, load_timed_ticks
from tickwatch.plans.windows import window_alerts
from tickwatch.session import use_utc
from tickwatch.sources.storage import stored
from tickwatch.sources.tables import read_table

WINDOW_TOPICS = ("flink-windowed-alerts", "spark-windowed-alerts")


def _counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("symbol").agg(F.count(F.lit(1)).alias(name))


def located_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct timed ticks with their micro-batch, null past the last commit; decoded once and stored."""
    ticks = distinct_records(load_timed_ticks(spark, data_dir))
    return stored(B.assign_batches(ticks, read_table(spark, data_dir, OFFSET_LOG), how="left"), "located-ticks")


def detector_comparison(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, duration: str = DEFAULT_WINDOW
) -> DataFrame:
    """Per symbol: its tick count and how many alerts each of the four detectors raised.

    The log is decoded once for the four detectors; every count is a
    per-symbol aggregate, and the joins are on one row per symbol.
    """
    ticks = located_ticks(spark, data_dir)
    batched = ticks.where("batch_id is not null")
    per_tick = tick_alerts(tick_changes(ticks, threshold=threshold, copies=False))
    per_batch = batch_observation_alerts(B.last_per_batch(batched), threshold)
    per_window = W.window_alerts(W.window_averages(ticks, duration), threshold)
    running = W.running_window_alerts(W.running_window_averages(batched, duration), threshold)
    out = _counts(ticks, "tick_count")
    for df, name in (
        (per_tick, "tick_alerts"),
        (per_batch, "batch_alerts"),
        (per_window, "window_alerts"),
        (running, "running_window_alerts"),
    ):
        out = out.join(_counts(df, name), "symbol", "left")
    return out.select(
        "symbol",
        "tick_count",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tick_alerts", "batch_alerts", "window_alerts", "running_window_alerts")],
    )


def detector_overlap(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, duration: str = DEFAULT_WINDOW
) -> DataFrame:
    """For each per-tick alert: did the per-batch and closed-window detectors alert there too?"""
    ticks = located_ticks(spark, data_dir)
    per_tick = tick_changes(ticks, threshold=threshold, copies=False).where("is_alert")
    per_batch = batch_observation_alerts(B.last_per_batch(ticks.where("batch_id is not null")), threshold).select(
        "symbol", "batch_id", F.lit(True).alias("in_batch_alerts")
    )
    per_window = W.window_alerts(W.window_averages(ticks, duration), threshold).select(
        "symbol", "window_start", F.lit(True).alias("in_window_alerts")
    )
    located = per_tick.withColumn("window_start", W.window_start(F.col("event_time"), duration))
    return (
        located.join(per_batch, ["symbol", "batch_id"], "left")
        .join(per_window, ["symbol", "window_start"], "left")
        .select(
            "partition",
            "offset",
            "symbol",
            "batch_id",
            "window_start",
            F.coalesce("in_batch_alerts", F.lit(False)).alias("in_batch_alerts"),
            F.coalesce("in_window_alerts", F.lit(False)).alias("in_window_alerts"),
        )
    )


def window_alert_starts(log: DataFrame) -> DataFrame:
    """``topic``, ``symbol``, ``window_start`` and ``timestamp`` of the received window alerts that can be read.

    A start without a date is the latest such time at or before the record's
    own timestamp.
    """
    alert = alert_object(F.make_valid_utf8(F.col("value").cast("string")))
    read = log.select("topic", "timestamp", string_field(alert, "symbol").alias("symbol"), string_field(alert, "windowStart").alias("start"))
    same_day = F.concat(F.date_format("timestamp", "yyyy-MM-dd "), F.col("start")).try_cast("timestamp")
    time_only = F.when(same_day > F.col("timestamp"), same_day - F.expr("interval 1 day")).otherwise(same_day)
    start = F.when(F.col("start").rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), time_only).otherwise(iso_to_utc(F.col("start")))
    # The condition names the record's time, so that a stream's watermark also follows records that are left out.
    readable = F.when(F.col("timestamp").isNotNull(), (F.col("symbol") != "") & F.col("window_start").isNotNull())
    return read.select("topic", "symbol", start.alias("window_start"), "timestamp").where(readable)


def window_alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received window alerts against those recomputed from the tick log, per topic and UTC day.

    Shows which alerts the running jobs missed and which they sent without
    ground. Alerts match on symbol and window start.
    """
    use_utc(spark)
    logs = read_table(spark, data_dir, ALERT_LOG).unionByName(read_table(spark, data_dir, LIVE_ALERT_LOG))
    received = window_alert_starts(logs.where(F.col("topic").isin(*WINDOW_TOPICS))).drop("timestamp").distinct().withColumn("received", F.lit(1))
    recomputed = window_alerts(spark, data_dir).select("symbol", "window_start", F.explode(F.lit(list(WINDOW_TOPICS))).alias("topic"))
    both = received.join(recomputed.withColumn("recomputed", F.lit(1)), ["topic", "symbol", "window_start"], "full")
    return both.groupBy("topic", F.to_date("window_start").alias("day")).agg(
        F.count("received").alias("received_count"),
        F.count("recomputed").alias("recomputed_count"),
        F.count_if(F.col("received").isNotNull() & F.col("recomputed").isNotNull()).alias("matched_count"),
        F.count_if(F.col("received").isNull()).alias("missing_count"),
        F.count_if(F.col("recomputed").isNull()).alias("unexpected_count"),
    )
