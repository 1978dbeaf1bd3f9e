"""Whole jobs: read a log, quarantine bad records, detect, and publish alert messages to sinks.

An alert job keeps its progress below ``out_dir``. Each run decodes only what
the log has gained since the last one, and publishes only alerts that no
earlier run has published. Parts that a broken run left unfinished are ignored,
so a restarted job neither repeats nor loses alerts. A published alert stays as
it was sent, even if later arrivals would change its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import DEFAULT_THRESHOLD, DEFAULT_WINDOW
from tickwatch.functions.encode import point_alert_json, tick_json, window_alert_json
from tickwatch.functions.text import iso_text
from tickwatch.operators import batches as B
from tickwatch.operators import ticks as T
from tickwatch.operators import windows as W
from tickwatch.plans.batches import batch_observation_alerts
from tickwatch.plans.common import OFFSET_LOG, load_timed_ticks, tick_log
from tickwatch.session import use_utc, work_folder
from tickwatch.sources.messages import MESSAGE_LOG_SCHEMA
from tickwatch.sources.state import AppendedTable, KeyedTable
from tickwatch.sources.storage import subfolders
from tickwatch.sources.tables import read_table

POINT_TOPIC = "flink-alerts"
BATCH_TOPIC = "spark-alerts"
WINDOW_TOPIC = "flink-windowed-alerts"
RUNNING_WINDOW_TOPIC = "spark-windowed-alerts"
TICK_TOPIC = "stock-data"

# JSON-lines sink options: every field written, timestamps to the microsecond.
JSON_LINES = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def publish_new(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key isn't in the table at ``path`` yet; return the whole table."""
    table = AppendedTable(rows.sparkSession, path)
    sent = table.read()
    return table.append(rows if sent is None else rows.join(sent.select(*key), key, "left_anti").select(*rows.columns))


def take_in_ticks(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Decode the new part of the log once, quarantine its bad records and return all ticks so far.

    Invalid and untimed records go to ``quarantine`` with their reason. Only
    these keep their payload.
    """
    use_utc(spark)
    decoded = AppendedTable(spark, f"{out_dir}/decoded")
    log, earlier = tick_log(spark, data_dir), decoded.read()
    if earlier is not None:
        upto = earlier.groupBy("topic", "partition").agg(F.max("offset").alias("upto"))
        log = log.join(upto, ["topic", "partition"], "left").where("upto is null or offset > upto")
    untimed = F.when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
    new = T.decode_log(log).withColumn("reason", F.coalesce("reason", untimed))
    new = new.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    records = decoded.append(T.distinct_records(new))
    rejected = records.where("reason is not null").select(*T.RECORD_ID, "sent_at", "reason", "payload")
    publish_new(rejected, f"{out_dir}/quarantine", T.RECORD_ID)
    return records.where("reason is null").select(*T.TICK_COLUMNS)


def point_alert_rows(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Per-tick alerts with the alerting tick's payload time text, ready to encode."""
    c = T.tick_changes(load_timed_ticks(spark, data_dir), threshold=threshold)
    return c.where("is_alert")


def encoded_point_alerts(alerts: DataFrame) -> DataFrame:
    value = point_alert_json(
        F.col("symbol"), F.col("price"), F.col("previous_price"), F.col("change_percent"), F.col("raw_timestamp")
    )
    return alerts.select("partition", "offset", value.alias("value"))


def point_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each per-tick alert as the JSON message of the alert topics."""
    return encoded_point_alerts(point_alert_rows(spark, data_dir))


def point_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode, quarantine, detect per tick and publish JSON alerts to the point-alert topic."""
    out = out_dir or work_folder(spark, "point-alert-job")
    found = T.tick_changes(take_in_ticks(spark, data_dir, out), threshold=DEFAULT_THRESHOLD).where("is_alert")
    alerts = encoded_point_alerts(found).select(F.lit(POINT_TOPIC).alias("topic"), "partition", "offset", "value")
    return publish_new(alerts, f"{out}/alerts", ["partition", "offset"])


def batch_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode, quarantine, compare each symbol's last tick per micro-batch and publish JSON alerts."""
    out = out_dir or work_folder(spark, "batch-alert-job")
    batched = B.assign_batches(take_in_ticks(spark, data_dir, out), read_table(spark, data_dir, OFFSET_LOG))
    a = batch_observation_alerts(B.last_per_batch(batched), DEFAULT_THRESHOLD)
    value = point_alert_json(
        F.col("symbol"), F.col("current_price"), F.col("previous_price"), F.col("change_percent"), F.col("raw_timestamp")
    )
    alerts = a.select(F.lit(BATCH_TOPIC).alias("topic"), "symbol", "batch_id", value.alias("value"))
    return publish_new(alerts, f"{out}/alerts", ["symbol", "batch_id"])


def closed_window_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, input_ended: bool = True) -> DataFrame:
    """Decode, quarantine, compare 5-second window averages and publish JSON window alerts.

    While the log still grows, pass ``input_ended=False``: windows that later
    ticks could change are then held back until every log partition has ticks
    from after their end. On a log in time order, a job run in parts thus
    publishes what a single run does.
    """
    out = out_dir or work_folder(spark, "closed-window-alert-job")
    ticks = take_in_ticks(spark, data_dir, out)
    a = W.window_alerts(W.window_averages(ticks, DEFAULT_WINDOW), DEFAULT_THRESHOLD)
    if not input_ended:
        front = ticks.groupBy("topic", "partition").agg(F.max("event_time").alias("t")).agg(F.min("t").alias("front"))
        a = a.join(F.broadcast(front), F.col("window_end") <= F.col("front")).drop("front")
    alerts = a.select(
        F.lit(WINDOW_TOPIC).alias("topic"), "symbol", "window_start", window_alert_json(a, "time_of_day").alias("value")
    )
    return publish_new(alerts, f"{out}/alerts", ["symbol", "window_start"])


def running_window_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode, quarantine, compare running window averages after each micro-batch and publish JSON alerts."""
    out = out_dir or work_folder(spark, "running-window-alert-job")
    batched = B.assign_batches(take_in_ticks(spark, data_dir, out), read_table(spark, data_dir, OFFSET_LOG))
    a = W.running_window_alerts(W.running_window_averages(batched, DEFAULT_WINDOW), DEFAULT_THRESHOLD)
    alerts = a.select(
        F.lit(RUNNING_WINDOW_TOPIC).alias("topic"),
        "symbol",
        "window_start",
        "batch_id",
        window_alert_json(a, "full").alias("value"),
    )
    return publish_new(alerts, f"{out}/alerts", ["symbol", "window_start", "batch_id"])


LOG_PART = ["symbol", "topic", "partition"]


def symbol_state_update(table: KeyedTable, ticks: DataFrame) -> int:
    """Merge a slice of ticks into the state table: last tick, tick count and last offset read.

    The table has a row per symbol and log partition. Its offset tells which
    ticks were merged before, so a slice that is merged again, or a copy that
    arrives later, counts once. New ticks are reduced to one row per key by a
    two-phase aggregate and then combined with the stored rows.
    """
    ticks, stored = T.distinct_records(ticks), table.read()
    if stored is not None:
        ticks = ticks.join(stored.select(*LOG_PART, "read_upto"), LOG_PART, "left").where("read_upto is null or offset > read_upto")
    new = ticks.select(
        *LOG_PART, F.struct("event_time", "partition", "offset", "price").alias("last"), F.lit(1).cast("long").alias("tick_count"), F.col("offset").alias("read_upto")
    )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*LOG_PART).agg(*(f(c).alias(c) for f, c in ((F.max, "last"), (F.sum, "tick_count"), (F.max, "read_upto"))))

    return table.merge(combine(new), combine=combine)


def symbol_state_snapshot(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each symbol's last price and tick count, from a state table that each run brings up to date."""
    use_utc(spark)
    table = KeyedTable(spark, table_dir or work_folder(spark, "symbol-state"), key=LOG_PART)
    symbol_state_update(table, load_timed_ticks(spark, data_dir))
    per_symbol = table.read().groupBy("symbol").agg(F.max("last").alias("last"), F.sum("tick_count").alias("tick_count"))
    return per_symbol.select(
        "symbol", F.col("last.price").alias("last_price"), F.col("last.event_time").alias("last_event_time"), "tick_count"
    )


STAGED = "topic string, partition int, offset bigint, symbol string, price double, event_time timestamp, run int, day date"
LAST_TICK = ["last_price", "last_event_time", "last_partition", "last_offset"]


def stage_new_ticks(spark: SparkSession, data_dir: str, root: str, baselines: KeyedTable) -> None:
    """Take in the part of the log that earlier runs haven't read.

    Its ticks are stored by UTC day of event time, however late they arrived,
    and the last tick of each symbol and day goes into ``baselines``. The
    offsets read are written last, so a failed run is repeated as a whole.
    """
    run = len(subfolders(spark, f"{root}/read"))
    ticks = T.distinct_records(load_timed_ticks(spark, data_dir))
    if run:
        upto = spark.read.parquet(f"{root}/read").groupBy("topic", "partition").agg(F.max("upto").alias("upto"))
        ticks = ticks.join(upto, ["topic", "partition"], "left").where("upto is null or offset > upto")
    staged = f"{root}/ticks/run={run}"
    ticks.select("topic", "partition", "offset", "symbol", "price", "event_time", F.to_date("event_time").alias("day")).write.mode(
        "overwrite"
    ).partitionBy("day").parquet(staged)
    new = spark.read.schema(STAGED).parquet(f"{root}/ticks").where(F.col("run") == run)
    order = F.struct("event_time", "partition", "offset")
    last = F.max_by(F.struct(*(F.col(c.removeprefix("last_")).alias(c) for c in LAST_TICK)), order)
    per_day = new.groupBy("symbol", "day").agg(last.alias("_l")).select("symbol", "day", "_l.*")

    def later(df: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*LAST_TICK), F.struct(*LAST_TICK[1:]))
        return df.groupBy("symbol", "day").agg(newest.alias("_l")).select("symbol", "day", "_l.*")

    baselines.merge(per_day, combine=later)
    new.groupBy("topic", "partition").agg(F.max("offset").alias("upto")).write.mode("overwrite").parquet(f"{root}/read/run={run}")


def tick_alerts_for_day(spark: SparkSession, root: str, day: str, baselines: KeyedTable) -> DataFrame:
    """Per-tick alerts of one UTC day; they replace that day's folder of alerts.

    Each symbol's last tick before the day is put in front of the day's ticks,
    so its first tick of the day is compared with it.
    """
    that_day = F.lit(day).cast("date")
    cols = ["topic", "partition", "offset", "symbol", "price", "event_time"]
    today = spark.read.schema(STAGED).parquet(f"{root}/ticks").where(F.col("day") == that_day).select(*cols, F.lit(True).alias("_today"))
    newest = F.max_by(F.struct(*LAST_TICK), F.struct(*LAST_TICK[1:]))
    before = baselines.read().where(F.col("day") < that_day).groupBy("symbol").agg(newest.alias("_l")).select("symbol", "_l.*")
    seeds = before.select(
        F.lit(None).cast("string").alias("topic"), "symbol", F.lit(False).alias("_today"), *(F.col(c).alias(c.removeprefix("last_")) for c in LAST_TICK)
    )
    alerts = T.tick_alerts(T.tick_changes(today.unionByName(seeds)).where("_today"))
    alerts.write.mode("overwrite").parquet(f"{root}/alerts/day={day}")
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts/day={day}")


def daily_incremental_tick_alerts(
    spark: SparkSession, data_dir: str, day: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Run the per-tick detector one UTC day at a time, carrying baselines through a state table.

    With ``day`` given, the alerts of that day are returned, whether or not
    earlier days were run in ``work_dir`` before. Without it, every day is run
    in date order, and all alerts are returned, which equal the per-tick alerts
    of the whole log. Each run first takes in what the log has gained since the
    last one. Only the list of days reaches the driver.
    """
    use_utc(spark)
    root = work_dir or work_folder(spark, "daily-tick-alerts")
    baselines = KeyedTable(spark, f"{root}/baselines", key=["symbol", "day"])
    stage_new_ticks(spark, data_dir, root, baselines)
    if day is not None:
        return tick_alerts_for_day(spark, root, day, baselines)
    days = [r["day"].isoformat() for r in baselines.read().select("day").distinct().orderBy("day").collect()]
    found = [tick_alerts_for_day(spark, root, d, baselines) for d in days]
    if not found:
        return tick_alerts_for_day(spark, root, "1970-01-01", baselines)
    return spark.read.schema(found[0].schema).parquet(*(f"{root}/alerts/day={d}" for d in days))


def message_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish valid ticks as keyed JSON messages to a message-log folder, read them back and decode them."""
    use_utc(spark)
    out = out_dir or work_folder(spark, "tick-messages")
    ticks = T.distinct_records(load_timed_ticks(spark, data_dir))
    messages = ticks.select(
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        F.encode(tick_json(F.col("symbol"), F.col("price"), iso_text(F.col("event_time"))), "UTF-8").alias("value"),
        F.lit(TICK_TOPIC).alias("topic"),
        "partition",
        "offset",
        F.col("sent_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    messages.write.mode("overwrite").parquet(out)
    back = spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(out)
    decoded = T.valid_ticks(back).select(
        "partition",
        "offset",
        F.col("symbol").alias("decoded_symbol"),
        F.col("price").alias("decoded_price"),
        F.col("event_time").alias("decoded_event_time"),
    )
    return ticks.select("partition", "offset", "symbol", "price", "event_time").join(
        decoded, ["partition", "offset"], "left"
    )


def alert_sink_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-tick alerts to a Parquet folder and a JSON-lines folder, and read the JSON folder back."""
    use_utc(spark)
    out = out_dir or work_folder(spark, "alert-files")
    alerts = T.tick_alerts(point_alert_rows(spark, data_dir))
    alerts.write.mode("overwrite").parquet(f"{out}/parquet")
    spark.read.schema(alerts.schema).parquet(f"{out}/parquet").write.mode("overwrite").options(**JSON_LINES).json(f"{out}/json")
    return spark.read.schema(alerts.schema).options(**JSON_LINES).json(f"{out}/json")
