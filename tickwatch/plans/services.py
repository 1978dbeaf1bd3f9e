"""Whole services: tick streams and requests in, JSON alerts out, with durable state.

A service takes in its log as a stream. Everything a micro-batch writes (decoded
ticks, quarantined records, alerts and the state after it) goes to folders
named after the micro-batch. It reads only the state that the one before it
left, so a micro-batch repeated after a failure gives the same and replaces
its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import DEFAULT_THRESHOLD, DEFAULT_WINDOW
from tickwatch.functions.encode import point_alert_json, tick_json, window_alert_json
from tickwatch.operators import batches as B
from tickwatch.operators import ticks as T
from tickwatch.operators import windows as W
from tickwatch.operators.joins import broadcast_if_small
from tickwatch.operators.sequence import change_percent, is_move, time_bucket, with_previous
from tickwatch.plans.batches import batch_observation_alerts
from tickwatch.plans.common import OFFSET_LOG, TICK_LOG, load_timed_ticks
from tickwatch.plans.feed import report_fields, topics
from tickwatch.plans.jobs import BATCH_TOPIC, POINT_TOPIC, TICK_TOPIC, WINDOW_TOPIC, publish_new
from tickwatch.plans.replay import replay
from tickwatch.plans.requests import validated_tick_requests
from tickwatch.plans.streams import DELAY_SECONDS, run_running_windows
from tickwatch.session import use_utc, work_folder
from tickwatch.sources.recorded import read_recorded_batches, records_between
from tickwatch.sources.state import KeyedTable
from tickwatch.sources.storage import file_names, read_parts, stored
from tickwatch.sources.tables import read_stream_table, read_table
from tickwatch.streaming.jobs import MicroBatch, run_foreach_batch, run_until_idle

CATCH_UP_STEPS = 6
CLOCKS = {"arrival": "sent_at", "payload": "event_time"}


def run_batch_alerts(
    spark: SparkSession, log: DataFrame, offsets: DataFrame, root: str, upto: int | None = None, each: int = 1, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare each symbol's last tick of a recorded batch with that of its latest earlier one.

    Reads the stored ``log`` in the batches of the offset log, ``each`` of them
    per micro-batch, and stops after batch ``upto``. Called again with the same
    ``root``, it goes on with the next batch. Neither changes the result.
    State: each symbol's last observation, see :func:`batch_baselines`.
    """
    intervals = stored(B.batch_intervals(offsets), "batch-intervals")
    last = intervals.agg(F.max("batch_id")).first()[0]
    upto = last if upto is None else upto

    def detect(numbers: DataFrame, number: int) -> None:
        batch = MicroBatch(spark, root, number)
        first, end = numbers.agg(F.min("batch_id"), F.max("batch_id")).first()
        read = intervals.where(F.col("batch_id").between(first, end))
        new = B.in_intervals(batch.ticks(records_between(log, read)), read)
        seen = batch.write("observations", batch.with_earlier("state", B.last_per_batch(T.distinct_records(new))))
        newest = F.max_by(F.struct(*seen.columns), "batch_id").alias("last")
        batch.write("state", seen.groupBy("symbol").agg(newest).select("last.*"))
        found = batch_observation_alerts(seen, threshold)
        value = point_alert_json(*(F.col(c) for c in ("symbol", "current_price", "previous_price", "change_percent", "raw_timestamp")))
        batch.write("alerts", found.withColumns({"topic": F.lit(BATCH_TOPIC), "value": value}))

    if upto is not None:
        run_until_idle(read_recorded_batches(spark, upto, each), detect, f"{root}/checkpoint", "batch_alert_service")
    return read_parts(spark, f"{root}/alerts", BATCH_ALERTS)


BATCH_ALERTS = (
    "symbol string, batch_id bigint, previous_batch_id bigint, event_time timestamp, current_price double, "
    "previous_price double, change_percent double, raw_timestamp string, topic string, value string"
)
BASELINES = "symbol string, batch_id bigint, partition int, offset bigint, event_time timestamp, price double, raw_timestamp string, tick_count bigint"


def batch_baselines(spark: SparkSession, root: str) -> DataFrame:
    """What a stopped :func:`run_batch_alerts` remembers: each symbol's last tick and its batch.

    Taken from the state that its last finished micro-batch left.
    """
    finished = [int(name) for name in file_names(spark, f"{root}/checkpoint/commits") if name.isdigit()]
    if not finished:
        return spark.createDataFrame([], BASELINES)
    return spark.read.schema(BASELINES).parquet(f"{root}/state/batch={max(finished)}")


def micro_batch_size(offsets: DataFrame) -> int:
    """Recorded batches per micro-batch for a job that catches up with the whole log in a few steps."""
    return (offsets.agg(F.max("batch_id")).first()[0] or 0) // CATCH_UP_STEPS + 1


def stream_batch_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch detector as a service that reads the log in its recorded batches; equals the batch form."""
    use_utc(spark)
    offsets = read_table(spark, data_dir, OFFSET_LOG)
    found = run_batch_alerts(spark, read_table(spark, data_dir, TICK_LOG), offsets, work_folder(spark, "batch-service"), each=micro_batch_size(offsets))
    return found.select("symbol", "batch_id", "previous_batch_id", "event_time", "current_price", "previous_price", "change_percent")


def stopped_job_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the per-batch job half-way and compare what it remembers with where the log stands.

    One row per symbol: the remembered price and its batch, the latest price of
    the log and the ticks that the job hasn't read. Reading changes nothing in
    the job's folder, so the job can go on.
    """
    use_utc(spark)
    log, offsets = read_table(spark, data_dir, TICK_LOG), read_table(spark, data_dir, OFFSET_LOG)
    root, half = work_folder(spark, "stopped-job"), (offsets.agg(F.max("batch_id")).first()[0] or 0) // 2
    run_batch_alerts(spark, log, offsets, root, upto=half, each=micro_batch_size(offsets))
    remembered = batch_baselines(spark, root).select("symbol", F.col("price").alias("baseline_price"), F.col("batch_id").alias("baseline_batch_id"))
    last = B.last_per_batch(T.distinct_records(B.assign_batches(load_timed_ticks(spark, data_dir), offsets)))
    unread = F.sum(F.when(F.col("batch_id") > half, F.col("tick_count")).otherwise(0)).alias("unread_ticks")
    now = last.groupBy("symbol").agg(F.max_by("price", "batch_id").alias("latest_price"), unread)
    return now.join(remembered, "symbol", "left").select("symbol", "baseline_price", "baseline_batch_id", "latest_price", "unread_ticks")


def live_running_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-window detector as a service: late ticks still update open windows, and alerts leave as JSON."""
    use_utc(spark)
    offsets = read_table(spark, data_dir, OFFSET_LOG)
    found = replay(spark, data_dir, "running-service", lambda log, root: run_running_windows(spark, log, offsets, root), uncommitted=False)
    return found.select("topic", "symbol", "window_start", "batch_id", "value")


def run_window_alerts(
    spark: SparkSession, log: DataFrame, root: str, clock: str = "arrival", duration: str = DEFAULT_WINDOW, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Take in what the stream has, then publish the alerts of all windows that have become final.

    Windows are closed only after everything available was read, so no tick is
    late because of the order in which files or partitions came. ``clock`` is
    ``arrival`` or ``payload``.
    """
    time_column = CLOCKS[clock]
    run_foreach_batch(log, lambda rows, number: MicroBatch(spark, root, number).ticks(rows, time_column), f"{root}/checkpoint", "window_service")
    ticks = spark.read.parquet(f"{root}/decoded").where("reason is null").select(*T.RECORD_ID, "symbol", "price", time_column)
    latest = ticks.agg((F.max(time_column) - F.make_dt_interval(secs=F.lit(float(DELAY_SECONDS)))).alias("closed_to"))
    found = W.window_alerts(W.window_averages(T.distinct_records(ticks), duration, time_column), threshold)
    final = found.join(F.broadcast(latest), F.col("window_end") <= F.col("closed_to"))
    alerts = final.select(F.lit(WINDOW_TOPIC).alias("topic"), "symbol", "window_start", window_alert_json(final, "time_of_day").alias("value"))
    return publish_new(alerts, f"{root}/alerts", ["symbol", "window_start"])


def live_arrival_window_job(spark: SparkSession, data_dir: str, clock: str = "arrival", out_dir: str | None = None) -> DataFrame:
    """The closed-window detector as a service on a chosen clock; run again, it goes on where it stopped."""
    use_utc(spark)
    return run_window_alerts(spark, read_stream_table(spark, data_dir, TICK_LOG), out_dir or work_folder(spark, "window-service"), clock)


def request_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check and publish tick requests, watch the published ticks and show the alerts as the dashboard does.

    Writes ``rejected``, ``messages`` and ``alerts`` below ``out_dir``.
    """
    use_utc(spark)
    out = out_dir or work_folder(spark, "request-alerts")
    checked = stored(validated_tick_requests(read_table(spark, data_dir, "tick_requests")), "checked-requests")
    checked.where("not accepted").select("request_id", "symbol", "price", "reason").write.mode("overwrite").parquet(f"{out}/rejected")
    ticks = checked.where("accepted")
    message = tick_json(F.col("symbol"), F.col("price"), F.col("timestamp_text"))
    ticks.select("request_id", F.lit(TICK_TOPIC).alias("topic"), F.col("symbol").alias("key"), message.alias("value")).write.mode(
        "overwrite"
    ).parquet(f"{out}/messages")
    compared = with_previous(ticks, ["symbol"], ["received_at", "request_id"], ["price"], time_bucket(F.col("received_at"), 3600))
    price, previous = F.col("price"), F.col("previous_price")
    value = point_alert_json(F.col("symbol"), price, previous, change_percent(price, previous), F.col("timestamp_text"))
    alerts = compared.where(is_move(price, previous, DEFAULT_THRESHOLD)).select("request_id", F.lit(POINT_TOPIC).alias("topic"), value.alias("value"), "received_at")
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    labelled = spark.read.parquet(f"{out}/alerts").join(broadcast_if_small(topics(spark, data_dir)), "topic", "left")
    return labelled.select("request_id", "topic", "processor", "value", *report_fields("value")).drop("time_text")


def alert_restatement_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Correct the table of live alerts once all ticks stand in the order of their own times.

    Live alerts compare ticks as they arrived. The table first holds these and
    then exactly the restated ones; the result tells what became of each.
    """
    use_utc(spark)
    table = KeyedTable(spark, table_dir or work_folder(spark, "live-alerts"), key=T.RECORD_ID)
    ticks = stored(T.distinct_records(load_timed_ticks(spark, data_dir)), "restated-ticks")
    tick = [*T.RECORD_ID, "symbol", "event_time", F.col("price").alias("current_price")]

    def alerts(time_column: str) -> DataFrame:
        return T.tick_changes(ticks, time_col=time_column).where("is_alert").select(*tick, "previous_price", "change_percent")

    table.replace(alerts("sent_at"))
    sides = [
        df.select(*[c for c in df.columns if c not in values], *(F.col(c).alias(f"{side}_{c}") for c in values))
        for values in [("previous_price", "change_percent")]
        for side, df in (("live", table.read()), ("restated", alerts("event_time")))
    ]
    live, restated = F.col("live_previous_price"), F.col("restated_previous_price")
    status = F.when(live.isNull(), "added").when(restated.isNull(), "withdrawn").when(live != restated, "changed").otherwise("confirmed")
    both = sides[0].join(sides[1], [*T.RECORD_ID, "symbol", "event_time", "current_price"], "full")
    both = stored(both.withColumn("status", status), "restatement")
    right = both.where("status != 'withdrawn'")
    table.replace(
        right.select(*T.RECORD_ID, "symbol", "event_time", "current_price", restated.alias("previous_price"), F.col("restated_change_percent").alias("change_percent"))
    )
    return both.select(
        "partition", "offset", "symbol", "event_time", "status", "current_price",
        "live_previous_price", "restated_previous_price", "live_change_percent", "restated_change_percent",
    )
