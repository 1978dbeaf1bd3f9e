"""Approximate reports: sketches that merge across tasks, so hot keys never gather in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators.ticks import distinct_records
from tickwatch.plans.common import load_timed_ticks, load_valid_ticks

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols per UTC hour of event time, estimated with a mergeable sketch."""
    t = distinct_records(load_timed_ticks(spark, data_dir))
    return t.groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.approx_count_distinct("symbol", DISTINCT_RSD).alias("estimated_symbols"),
    )


def approx_ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile ingest delay per UTC hour of sending."""
    t = distinct_records(load_timed_ticks(spark, data_dir))
    delay = F.unix_micros("sent_at") - F.unix_micros("event_time")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        t.groupBy(F.date_trunc("hour", "sent_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("tick_count"), q.alias("q"))
        .select("hour", "tick_count", F.col("q")[0].alias("p50_us"), F.col("q")[1].alias("p90_us"), F.col("q")[2].alias("p99_us"))
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all ticks.

    Per-symbol counts are pre-aggregated in every task before the shuffle,
    so they are exact and cheap; the total is one more aggregate of those
    counts, attached as a single broadcast row.
    """
    t = distinct_records(load_valid_ticks(spark, data_dir))
    counts = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = counts.agg(F.sum("estimated_count").alias("_n")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("estimated_count") >= F.lit(share) * F.col("_n"))
        .select("symbol", "estimated_count")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily median and 95th-percentile price, from a mergeable quantile sketch."""
    t = distinct_records(load_timed_ticks(spark, data_dir))
    q = F.percentile_approx("price", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        t.groupBy("symbol", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("tick_count"), q.alias("q"))
        .select("symbol", "day", "tick_count", F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p95_price"))
    )
