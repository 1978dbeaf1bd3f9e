"""Continuous jobs run over the stored logs read as streams.

Each function starts the streaming query with a fresh checkpoint below the
session's checkpoint folder, lets it consume everything available, and
returns what its durable sink holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import DEFAULT_THRESHOLD, DEFAULT_WINDOW
from tickwatch.functions.encode import window_alert_json
from tickwatch.operators import batches as B
from tickwatch.operators import windows as W
from tickwatch.operators.sequence import change_percent, is_move, time_bucket, with_previous
from tickwatch.operators.ticks import DEFAULT_BUCKET_SECONDS, RECORD_ID
from tickwatch.plans.common import ALERT_LOG, ALERT_TOPICS, TICK_LOG
from tickwatch.plans.feed import ENVELOPE_COLUMNS, envelopes_of
from tickwatch.plans.jobs import RUNNING_WINDOW_TOPIC
from tickwatch.session import work_folder
from tickwatch.sources.storage import read_parts, stored
from tickwatch.sources.tables import read_stream_table, read_table
from tickwatch.streaming import jobs as S

DECODED_COLUMNS = ["partition", "offset", "symbol", "price", "raw_timestamp", "event_time", "sent_at"]
POINT_ALERT = ["partition", "offset", "symbol", "event_time", "current_price", "previous_price", "change_percent"]
POINT_ALERT_SCHEMA = "partition int, offset bigint, symbol string, event_time timestamp, current_price double, previous_price double, change_percent double"
RUNNING_WINDOW_ALERT = ["symbol", "window_start", "window_end", "batch_time", "current_avg", "previous_avg", "change_percent", "data_points"]
OPEN_WINDOW = ["symbol", "window_start", "window_end"]
WINDOW_AVERAGE_SCHEMA = "symbol string, window_start timestamp, window_end timestamp, avg_price double, data_points bigint"
DELAY_SECONDS = 2


def _tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare(spark)
    return read_stream_table(spark, data_dir, TICK_LOG)


def run_point_alerts(spark: SparkSession, log: DataFrame, root: str, offsets: DataFrame | None = None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Run the per-tick detector over a streaming log, or with ``offsets`` the per-batch detector.

    The per-batch detector compares each symbol's last tick of every batch in
    the offset log, however many of them a micro-batch brings. A symbol's ticks
    are compared in slices of time, so a busy one is shared by many tasks.
    State: each symbol's last tick, which never expires. Alerts, state and
    quarantine go below ``root``.
    """
    S.prepare(spark)
    delivered = S.Delivered(spark, f"{root}/delivered")
    order = ["batch_id", "event_time", "partition", "offset"]
    slices = F.struct("batch_id", time_bucket(F.col("event_time"), DEFAULT_BUCKET_SECONDS)) if offsets is None else F.floor(F.col("batch_id") / 4096)

    def detect(rows: DataFrame, number: int) -> None:
        batch = S.MicroBatch(spark, root, number)
        records = batch.write("records", delivered.unseen(rows, number))
        batch.write("quarantine", records.where("reason is not null").select(*RECORD_ID, "sent_at", "reason", "payload"))
        ticks = records.where("reason is null and event_time is not null")
        if offsets is None:
            ticks = ticks.withColumn("batch_id", F.lit(number).cast("bigint"))
        else:
            ticks = batch.write("observations", B.last_per_batch(B.assign_batches(ticks, offsets)))
        seen = batch.with_earlier("last", ticks.select("symbol", "price", *order))
        newest = F.max_by(F.struct(*seen.columns), F.struct(*order)).alias("last")
        batch.write("last", seen.groupBy("symbol").agg(newest).select("last.*"))
        compared = with_previous(seen, ["symbol"], order, ["price"], slices).withColumn("is_alert", is_move(F.col("price"), F.col("previous_price"), threshold))
        changed = change_percent(F.col("price"), F.col("previous_price")).alias("change_percent")
        batch.write("alerts", compared.where("is_alert").select(*POINT_ALERT[:4], F.col("price").alias("current_price"), "previous_price", changed))
        delivered.add(records, number)

    decoded = S.stream_ticks(log, keep="all")
    decoded = decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    S.run_foreach_batch(decoded, detect, f"{root}/checkpoints/alerts", "alerts")
    return read_parts(spark, f"{root}/alerts", POINT_ALERT_SCHEMA).select(*POINT_ALERT)


def stream_point_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick detector as a continuous job with per-symbol state that outlives it."""
    return run_point_alerts(spark, _tick_stream(spark, data_dir), work_folder(spark, "stream-point-alerts"))


def run_closed_windows(spark: SparkSession, log: DataFrame, root: str, duration: str = DEFAULT_WINDOW, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Close each window once the watermark reaches its end, and compare it with the symbol's window before.

    Ticks at or before the watermark are dropped and counted. State: sums of the
    open windows, each symbol's last closed window and the greatest tick time.
    ``averages``, ``alerts``, ``late_count`` and the state go below ``root``.
    """
    S.prepare(spark)
    delivered = S.Delivered(spark, f"{root}/delivered")
    closed_to = (F.col("latest") - F.make_dt_interval(secs=F.lit(float(DELAY_SECONDS)))).alias("closed_to")

    def close(rows: DataFrame, number: int) -> None:
        batch = S.MicroBatch(spark, root, number)
        ticks = delivered.unseen(rows, number)
        received = delivered.received(rows, number)
        latest = batch.with_earlier("latest", received.agg(F.max("event_time").alias("latest")))
        latest = batch.write("latest", latest.agg(F.max("latest").alias("latest")))
        if number:
            before = spark.read.schema(latest.schema).parquet(f"{root}/latest/batch={number - 1}")
            ticks = ticks.crossJoin(F.broadcast(before.select(closed_to)))
            ticks = ticks.withColumn("is_late", F.coalesce(F.col("event_time") <= F.col("closed_to"), F.lit(False)))
        else:
            ticks = ticks.withColumn("is_late", F.lit(False))
        sums = batch.write("sums", W.window_sums(ticks, duration, extra=["is_late"]))
        late = F.coalesce(F.sum("data_points"), F.lit(0)).alias("late_ticks")
        late = sums.where("is_late").agg(late)

        sums = sums.where("not is_late").drop("is_late")
        if number:
            sums = _joined_sums(batch.with_earlier("open", sums)).select(*sums.columns)
        sums = sums.crossJoin(F.broadcast(latest.select(closed_to)))
        still_open = sums.where(F.col("window_end") > F.col("closed_to")).drop("closed_to")
        average = W.exact_average(F.col("sum_price"), F.col("data_points"), F.col("float_sum")).alias("avg_price")
        closed = sums.where(F.col("window_end") <= F.col("closed_to")).select(*OPEN_WINDOW, average, "data_points")
        closed = batch.with_earlier("last", batch.write("averages", closed))
        newest = F.max_by(F.struct(*closed.columns), "window_start").alias("last")
        last = closed.groupBy("symbol").agg(newest).select("last.*")
        batch.write_all(alerts=W.window_alerts(closed, threshold), open=still_open, last=last, late_count=late)
        delivered.add(received, number)

    ticks = S.stream_ticks(log).where(F.col("event_time").isNotNull()).select(*RECORD_ID, "symbol", "price", "event_time")
    S.run_foreach_batch(ticks, close, f"{root}/checkpoints/windows", "closed_windows")


def _joined_sums(sums: DataFrame, *more: Column) -> DataFrame:
    """One row per symbol and window, with the total of its sums and the aggregates ``more``."""
    total = F.when(F.count("sum_price") == F.count(F.lit(1)), F.try_sum("sum_price"))
    return sums.groupBy(*OPEN_WINDOW).agg(
        total.cast(sums.schema["sum_price"].dataType).alias("sum_price"), F.sum("float_sum").alias("float_sum"), F.sum("data_points").alias("data_points"), *more
    )


def stream_closed_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-window detector as a continuous job: 5-second windows, 2-second watermark."""
    root = work_folder(spark, "stream-window-alerts")
    run_closed_windows(spark, _tick_stream(spark, data_dir), root)
    return read_parts(spark, f"{root}/alerts", S.WINDOW_ALERT_SCHEMA).select(*S.WINDOW_ALERT_SCHEMA.names)


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 5-second window averages, each emitted once the watermark closes its window."""
    root = work_folder(spark, "stream-window-averages")
    run_closed_windows(spark, _tick_stream(spark, data_dir), root)
    return read_parts(spark, f"{root}/averages", WINDOW_AVERAGE_SCHEMA).select(*OPEN_WINDOW, "avg_price", "data_points")


def run_running_windows(
    spark: SparkSession, log: DataFrame, offsets: DataFrame | None, root: str, duration: str = DEFAULT_WINDOW, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare each update of a symbol's window averages with the update before it, whatever its window.

    A recorded batch updates every window that its ticks fall into and that the
    watermark hasn't closed. State: sums of the open windows, each symbol's last
    update and the greatest tick time. Without ``offsets``, each micro-batch of
    the stream counts as one batch.
    """
    delivered = S.Delivered(spark, f"{root}/delivered")
    delay = F.make_dt_interval(secs=F.lit(float(DELAY_SECONDS)))
    intervals = None if offsets is None else stored(B.batch_intervals(offsets), "batch-intervals")

    def detect(rows: DataFrame, number: int) -> None:
        batch = S.MicroBatch(spark, root, number)
        ticks = batch.ticks(delivered.unseen(rows, number))
        ticks = ticks.withColumn("batch_id", F.lit(number).cast("bigint")) if intervals is None else B.in_intervals(ticks, intervals)
        ticks = batch.write("batched", ticks.select("symbol", "price", "event_time", "batch_id"))
        times = batch.with_earlier("latest", ticks.groupBy("batch_id").agg(F.max("event_time").alias("event_time")))
        times = batch.write("times", times)  # one row per batch, which the watermarks read several times
        latest = batch.write("latest", times.agg(F.max("batch_id").alias("batch_id"), F.max("event_time").alias("event_time")))
        marks = B.batch_watermarks(times, DELAY_SECONDS)
        open_still = F.col("watermark").isNull() | (F.window("event_time", duration).end > F.col("watermark"))
        in_time = ticks.join(marks, "batch_id").where(open_still)

        sums = W.window_sums(in_time, duration, extra=["batch_id"]).withColumn("is_new", F.lit(True))
        sums = batch.write("sums", batch.with_earlier("open", sums))
        held = _joined_sums(sums, F.max("batch_id").alias("batch_id"), F.lit(False).alias("is_new"))
        end = latest.select((F.col("event_time") - delay).alias("closed_to"))
        still_open = held.join(F.broadcast(end), F.col("window_end") > F.col("closed_to")).select(*sums.columns)

        updates = W.running_averages(sums, "is_new").where("is_new").drop("is_new")
        updates = batch.write("updates", batch.with_earlier("last", updates))
        newest = F.max_by(F.struct(*updates.columns), F.struct("batch_id", "window_start")).alias("last")
        found = W.running_window_alerts(updates, threshold, by_arrival=True)
        found = found.withColumns({"topic": F.lit(RUNNING_WINDOW_TOPIC), "value": window_alert_json(found, "full"), "batch_time": F.current_timestamp()})
        batch.write_all(alerts=found, open=still_open, last=updates.groupBy("symbol").agg(newest).select("last.*"))
        delivered.add(rows, number)

    S.run_foreach_batch(log, detect, f"{root}/checkpoint", "running_window_service")
    return spark.read.parquet(f"{root}/alerts")


def run_running_window_alerts(spark: SparkSession, log: DataFrame, root: str, offsets: DataFrame | None = None) -> DataFrame:
    """The alerts of :func:`run_running_windows` as typed rows, with the time at which they were found."""
    S.prepare(spark)
    return run_running_windows(spark, log, offsets, root).select(*RUNNING_WINDOW_ALERT)


def stream_running_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-window detector as a continuous job."""
    return run_running_window_alerts(spark, _tick_stream(spark, data_dir), work_folder(spark, "stream-running-window-alerts"))


def stream_decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the tick log continuously, routing valid ticks and quarantined records to two tables.

    Each micro-batch is written under its batch id with overwrite, so a batch
    replayed after a failure replaces its own output instead of adding to it.
    """
    root = work_folder(spark, "stream-decode")
    decoded = S.stream_ticks(_tick_stream(spark, data_dir), keep="all")
    decoded = decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    delivered = S.Delivered(spark, f"{root}/delivered")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = delivered.unseen(batch, batch_id).persist()
        batch.where(F.col("reason").isNull()).select(*DECODED_COLUMNS).write.mode("overwrite").parquet(
            f"{root}/ticks/batch={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload").write.mode(
            "overwrite"
        ).parquet(f"{root}/quarantine/batch={batch_id}")
        delivered.add(batch, batch_id)
        batch.unpersist()

    S.run_foreach_batch(decoded, route, f"{root}/checkpoints/decode", "decode")
    return spark.read.parquet(f"{root}/ticks").select(*DECODED_COLUMNS)


def stream_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled alert envelopes delivered once each, from the alert topics read as one stream."""
    S.prepare(spark)
    root = work_folder(spark, "stream-alert-feed")
    topics = read_table(spark, data_dir, ALERT_TOPICS).select("topic", "processor")
    env = envelopes_of(read_stream_table(spark, data_dir, ALERT_LOG), topics)

    delivered = S.Delivered(spark, f"{root}/delivered")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Written under the batch id: a replayed batch replaces its own delivery.
        batch = delivered.unseen(batch, batch_id).persist()
        batch.write.mode("overwrite").parquet(f"{root}/feed/batch={batch_id}")
        delivered.add(batch, batch_id)
        batch.unpersist()

    S.run_foreach_batch(env, deliver, f"{root}/checkpoints/feed", "alert_feed")
    return read_parts(spark, f"{root}/feed", env.schema).select(*ENVELOPE_COLUMNS)


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running alert count per listed topic, updated after each micro-batch, zero for silent topics.

    Each micro-batch adds the records that no earlier one held to the totals
    before it and stores the new totals under its id, so the table is current
    while the job runs, and a replayed batch replaces its own totals.
    """
    S.prepare(spark)
    root = work_folder(spark, "stream-alert-counts")
    topics = read_table(spark, data_dir, ALERT_TOPICS).select("topic", "processor")
    env = envelopes_of(read_stream_table(spark, data_dir, ALERT_LOG), topics)

    delivered = S.Delivered(spark, f"{root}/delivered")
    schema = "topic string, alert_count bigint, batch bigint"

    def totals(before: int | None = None) -> DataFrame:
        """The totals after the last micro-batch, or after the last one before ``before``."""
        stored = read_parts(spark, f"{root}/totals", schema)
        stored = stored if before is None else stored.where(F.col("batch") < before)
        return stored.groupBy("topic").agg(F.max_by("alert_count", "batch").alias("alert_count"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch = delivered.unseen(batch, batch_id).persist()
        new = batch.groupBy("topic").agg(F.count(F.lit(1)).alias("alert_count"))
        both = totals(batch_id).unionByName(new).groupBy("topic").agg(F.sum("alert_count").alias("alert_count"))
        both.write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")
        delivered.add(batch, batch_id)
        batch.unpersist()

    S.run_foreach_batch(env, add, f"{root}/checkpoints/counts", "alert_counts")
    stored = totals()
    return topics.join(stored, "topic", "left").select(
        "topic", "processor", F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count")
    )


def stream_late_ticks(spark: SparkSession, data_dir: str, delay_seconds: float = 2.0) -> DataFrame:
    """Ticks that a window job with a ``delay_seconds`` watermark drops as late, reported as they arrive."""
    return run_late_ticks(spark, _tick_stream(spark, data_dir), work_folder(spark, "stream-late-ticks"), delay_seconds)


def run_late_ticks(spark: SparkSession, log: DataFrame, root: str, delay_seconds: float = 2.0) -> DataFrame:
    """Report late ticks of a streaming log, one micro-batch at a time.

    The watermark in force for a micro-batch is the greatest event time of
    earlier batches minus the delay; that single number is kept in a small
    table keyed by batch id, so a replayed batch sees the same watermark.
    """
    S.prepare(spark)
    ticks = S.stream_ticks(log).where(F.col("event_time").isNotNull())
    marks_dir = f"{root}/max_event_time"

    delivered = S.Delivered(spark, f"{root}/delivered")

    def report(batch: DataFrame, batch_id: int) -> None:
        batch = delivered.unseen(batch, batch_id).persist()
        earlier = read_parts(spark, marks_dir, "max_event_time timestamp, batch bigint").where(F.col("batch") < batch_id)
        before = earlier.agg(F.max("max_event_time").alias("m")).collect()[0]["m"]
        if before is not None:
            wm = F.lit(before) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(delay_seconds)))
            late = batch.where(F.col("event_time") <= wm).select(
                "partition",
                "offset",
                "symbol",
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                "event_time",
                wm.alias("watermark"),
                (F.unix_micros(wm) - F.unix_micros("event_time")).alias("lateness_us"),
            )
            late.write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        top = batch.agg(F.max("event_time").alias("max_event_time"))
        top.where(F.col("max_event_time").isNotNull()).write.mode("overwrite").parquet(f"{marks_dir}/batch={batch_id}")
        delivered.add(batch, batch_id)
        batch.unpersist()

    S.run_foreach_batch(ticks, report, f"{root}/checkpoints/late", "late_ticks")
    schema = "partition int, offset bigint, symbol string, batch_id bigint, event_time timestamp, watermark timestamp, lateness_us bigint"
    return read_parts(spark, f"{root}/late", schema).select(
        "partition", "offset", "symbol", "batch_id", "event_time", "watermark", "lateness_us"
    )
