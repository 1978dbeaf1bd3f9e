"""The alert table as daily versions, and a feed of what changed between them.

A tick can change two alerts only: its own and that of the symbol's next tick.
Each day therefore compares again just the hours of a symbol that gained ticks,
with the ticks next to them, however old these hours are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.operators import ticks as T
from tickwatch.operators.sequence import time_bucket
from tickwatch.plans.common import load_timed_ticks
from tickwatch.session import use_utc, work_folder
from tickwatch.sources.storage import exists, read_parts, stored, subfolders

ALERT = "topic string, partition int, offset bigint, symbol string, event_time timestamp, current_price double, previous_price double, change_percent double"
CHANGE = f"{ALERT}, change string, version_day date"
TICK = ["event_time", "partition", "offset", "topic", "price"]  # in the order in which ticks are compared


def finished_days(spark: SparkSession, root: str) -> list[str]:
    """Days whose version of the alert table is complete."""
    days = [name.removeprefix("version_day=") for name in subfolders(spark, f"{root}/alerts")]
    return sorted(day for day in days if exists(spark, f"{root}/alerts/version_day={day}/_SUCCESS"))


def file_new_ticks(spark: SparkSession, data_dir: str, root: str, last: str | None) -> None:
    """Store the ticks sent after day ``last`` by the day of their own time, and each symbol's first and last tick per hour.

    A run that broke off may have stored some before; such copies count once.
    """
    days = [F.to_date("sent_at").alias("version_day"), F.to_date("event_time").alias("event_day")]
    ticks = T.distinct_records(load_timed_ticks(spark, data_dir)).select("symbol", *TICK, time_bucket(F.col("event_time"), 3600).alias("hour"), *days)
    new = F.lit(True) if last is None else F.col("version_day") > F.lit(last).cast("date")
    ticks = stored(ticks.where(new), "new-ticks")
    ticks.write.mode("append").partitionBy("event_day").parquet(f"{root}/ticks")
    ends = ticks.groupBy("symbol", "hour", "version_day", "event_day").agg(F.min(F.struct(*TICK)).alias("first"), F.max(F.struct(*TICK)).alias("last"))
    ends.write.mode("append").parquet(f"{root}/hours")


def compared_again(spark: SparkSession, root: str, day: dt.date, event_days: list[dt.date]) -> DataFrame:
    """Ticks whose previous tick may differ since the day before, compared with their present one."""
    so_far = F.col("version_day") <= F.lit(day)
    hours = spark.read.parquet(f"{root}/hours").where(so_far).groupBy("symbol", "hour")
    hours = hours.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("version_day").alias("changed"))
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    hours = hours.withColumns({"before": F.lag("last").over(by_hour), "after": F.lead("first").over(by_hour)}).where(F.col("changed") == F.lit(day))
    ticks = spark.read.parquet(f"{root}/ticks").where(so_far & F.col("event_day").isin(event_days))
    inside = ticks.join(hours.select("symbol", "hour"), ["symbol", "hour"], "left_semi").select("symbol", *TICK, F.lit(True).alias("judged"))
    # The tick before an hour is only there to be compared with; the tick after it is compared itself.
    beside = F.inline(F.array(*(F.struct(F.col(c).alias("tick"), F.lit(c == "after").alias("judged")) for c in ("before", "after"))))
    beside = hours.select("symbol", beside).where("tick is not null").select("symbol", "tick.*", "judged")
    rows = inside.unionByName(beside).groupBy("symbol", *TICK).agg(F.bool_or("judged").alias("judged"))
    return T.tick_changes(rows).where("judged")


def update_alerts(spark: SparkSession, root: str, day: dt.date, event_days: list[dt.date], before: str | None) -> None:
    """Write the day's changes to the feed, then its version of the alert table, which marks the day as finished."""
    old = read_parts(spark, f"{root}/alerts/version_day={before}", ALERT)
    was = old.select(*T.RECORD_ID, F.col("previous_price").alias("old_price"), F.col("change_percent").alias("old_percent"))
    both = compared_again(spark, root, day, event_days).join(was, T.RECORD_ID, "left")
    gone = ~F.col("is_alert") & F.col("old_price").isNotNull()
    change = F.when(gone, "delete").when(F.col("is_alert") & F.col("old_price").isNull(), "insert")
    change = change.when(F.col("is_alert") & (F.col("old_price") != F.col("previous_price")), "update")
    changes = both.select(
        *T.RECORD_ID,
        "symbol",
        "event_time",
        F.col("price").alias("current_price"),
        F.when(gone, F.col("old_price")).otherwise(F.col("previous_price")).alias("previous_price"),
        F.when(gone, F.col("old_percent")).otherwise(F.col("change_percent")).alias("change_percent"),
        change.alias("change"),
    ).where("change is not null")
    feed = f"{root}/feed/version_day={day}"
    changes.write.mode("overwrite").parquet(feed)
    changes = spark.read.schema(changes.schema).parquet(feed)
    kept = old.join(changes, T.RECORD_ID, "left_anti").unionByName(changes.where("change != 'delete'").drop("change"))
    kept.write.mode("overwrite").parquet(f"{root}/alerts/version_day={day}")


def alert_changes(spark: SparkSession, root: str, after: str | None = None) -> DataFrame:
    """The feed, or what a reader that stopped after the version of day ``after`` has yet to see."""
    if not finished_days(spark, root):
        return spark.createDataFrame([], CHANGE)
    feed = spark.read.schema(CHANGE).parquet(f"{root}/feed")
    return feed if after is None else feed.where(F.col("version_day") > F.lit(after).cast("date"))


def alert_change_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the table of per-tick alerts up to date day by day; return what each day added, changed or withdrew.

    A day is the UTC day on which records were sent. Run again with the same
    ``out_dir``, the job goes on after the last finished day, so run it once a
    day's records are complete. Only lists of days reach the driver.
    """
    use_utc(spark)
    root = out_dir or work_folder(spark, "alert-changes")
    last = max(finished_days(spark, root), default=None)
    file_new_ticks(spark, data_dir, root, last)
    hours = spark.read.parquet(f"{root}/hours")
    new = hours if last is None else hours.where(F.col("version_day") > F.lit(last).cast("date"))
    for row in sorted(new.groupBy("version_day").agg(F.collect_set("event_day").alias("event_days")).collect()):
        update_alerts(spark, root, row.version_day, row.event_days, last)
        last = row.version_day.isoformat()
    columns = "version_day", "partition", "offset", "change", "symbol", "event_time", "current_price", "previous_price", "change_percent"
    return alert_changes(spark, root).select(*columns)
