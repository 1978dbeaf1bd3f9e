"""Reports over periods that overlap, answered from hourly sums and sketches instead of all ticks again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.operators import windows as W
from tickwatch.operators.ticks import distinct_records
from tickwatch.plans.common import load_timed_ticks
from tickwatch.session import work_folder
from tickwatch.sources.state import AppendedTable

SHORT_HOURS, LONG_HOURS = 6, 24


def _side(short: str, long: str) -> Column:
    """1 if the short average is above the long one, -1 if below, 0 if equal.

    Compares sum * count crosswise, as equal averages can differ once divided;
    sums too large for that are compared as doubles.
    """
    def product(a: str, b: str) -> Column:
        return F.col(f"{a}_sum").try_cast("decimal(27,8)") * F.col(f"{b}_count").try_cast("decimal(10,0)")

    exact = F.signum(product(short, long) - product(long, short))
    return F.coalesce(exact, F.signum(F.col(f"{short}_avg") - F.col(f"{long}_avg"))).cast("int")


def moving_average_crossovers(spark: SparkSession, data_dir: str, short_hours: int = SHORT_HOURS, long_hours: int = LONG_HOURS) -> DataFrame:
    """Hours at which a symbol's average price of the last hours crosses that of a longer period.

    Hours without ticks in the short period, and hours with equal averages, are
    skipped. A symbol's first side is no crossing.
    """
    hourly = W.window_sums(distinct_records(load_timed_ticks(spark, data_dir)), "1 hour")
    sides = W.sliding_averages(hourly, {"short": short_hours, "long": long_hours}).withColumn("side", _side("short", "long"))
    before = F.lag("side").over(Window.partitionBy("symbol").orderBy("hour"))
    turns = sides.where("side != 0").withColumn("before", before).where("side != before")
    return turns.select("symbol", "hour", F.when(F.col("side") > 0, "up").otherwise("down").alias("direction"), "short_avg", "long_avg")


# Sketch sizes: distinct counts within about 1% (two standard deviations), ranks within about 0.2%.
SYMBOL_SKETCH_LOG_SIZE = 14
DELAY_SKETCH_SIZE = 2000


def store_hourly_traffic(spark: SparkSession, data_dir: str, table: AppendedTable) -> DataFrame:
    """Summarise the ticks that the log has gained since the last run, and return all summaries.

    A summary covers one hour of sending and one log partition: tick count,
    sketches of symbols and delays, and the last offset read.
    """
    ticks, stored = load_timed_ticks(spark, data_dir), table.read()
    if stored is not None:
        upto = stored.groupBy("topic", "partition").agg(F.max("read_upto").alias("upto"))
        ticks = ticks.join(F.broadcast(upto), ["topic", "partition"], "left").where("upto is null or offset > upto").drop("upto")
    delay = F.unix_micros("sent_at") - F.unix_micros("event_time")
    return table.append(
        distinct_records(ticks)
        .groupBy("topic", "partition", F.date_trunc("hour", "sent_at").alias("hour"))
        .agg(
            F.max("offset").alias("read_upto"),
            F.count(F.lit(1)).alias("tick_count"),
            F.hll_sketch_agg("symbol", SYMBOL_SKETCH_LOG_SIZE).alias("symbols"),
            F.kll_sketch_agg_bigint(delay, DELAY_SKETCH_SIZE).alias("delays"),
        )
    )


def rolling_day_traffic(spark: SparkSession, data_dir: str, table_dir: str | None = None, hours: int = 24) -> DataFrame:
    """Ticks, active symbols and typical delay of the last 24 hours, at every hour in which ticks were sent.

    Run again with the same ``table_dir``, it reads only what the log has
    gained. Symbols and delays are estimates; each delay is one that occurred.
    """
    stored = store_hourly_traffic(spark, data_dir, AppendedTable(spark, table_dir or work_folder(spark, "hourly-traffic")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead")
    counted = stored.select("tick_count", "symbols", "delays", F.col("hour").alias("sent"), ahead)
    counted = counted.withColumn("hour", F.timestamp_seconds(F.unix_seconds("sent") + F.col("ahead") * 3600))
    periods = counted.join(stored.select("hour").distinct(), "hour").groupBy("hour").agg(
        F.sum("tick_count").alias("tick_count"), F.hll_union_agg("symbols").alias("symbols"), F.kll_merge_agg_bigint("delays").alias("delays")
    )
    return periods.select(
        "hour",
        "tick_count",
        F.hll_sketch_estimate("symbols").alias("estimated_symbols"),
        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5)).alias("p50_delay_us"),
        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.99)).alias("p99_delay_us"),
    )
