"""Per-tick jobs: decoding, quarantine, tick-to-tick changes and alerts, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch import DEFAULT_THRESHOLD
from tickwatch.operators import ticks as T
from tickwatch.operators.sequence import running_sum, time_bucket, with_previous
from tickwatch.operators.runs import alert_runs
from tickwatch.plans.common import TICK_LOG, decoded_log, load_timed_ticks, load_valid_ticks
from tickwatch.session import use_utc
from tickwatch.sources.storage import stored
from tickwatch.sources.tables import read_table



def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick log projected to its payload text: the first step of every tick job."""
    use_utc(spark)
    log = read_table(spark, data_dir, TICK_LOG)
    return log.select(
        "partition",
        "offset",
        F.col("timestamp").alias("sent_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks: one row per distinct record whose payload is a valid tick.

    Copies are compared without their payload, which its fields stand for.
    """
    return T.distinct_records(load_valid_ticks(spark, data_dir)).select(
        "partition", "offset", "symbol", "price", "raw_timestamp", "event_time", "sent_at"
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every distinct record that is not a valid tick, with the first reason."""
    d = decoded_log(spark, data_dir, keep="rejected")
    return T.distinct_records(d).select("partition", "offset", "reason", "payload")


def reject_reasons_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: per UTC hour of sending, records rejected for each reason and their share.

    A valid tick without a readable payload time counts as ``bad_timestamp``.
    Counting happens per (hour, reason) including the accepted records, so
    each hour's total comes from a window over a handful of rows per hour.
    """
    d = decoded_log(spark, data_dir, keep="all").select("topic", "partition", "offset", "sent_at", "reason", "event_time")
    reason = F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit("bad_timestamp")))
    per = (
        T.distinct_records(d)
        .groupBy(F.date_trunc("hour", "sent_at").alias("hour"), reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    total = F.sum("record_count").over(Window.partitionBy("hour"))
    return (
        per.withColumn("share", F.col("record_count") / total)
        .where(F.col("reason").isNotNull())
        .select("hour", "reason", "record_count", F.col("share").cast("double").alias("share"))
    )


# Session setting for the width of the per-symbol time buckets of the previous-tick step.
BUCKET_SECONDS_SETTING = "spark.tickwatch.bucketSeconds"


def bucket_seconds(spark: SparkSession) -> int:
    """Bucket width for splitting a symbol's ticks: the session setting, else one minute.

    A bucket must fit one task: with very bursty data use a smaller width.
    """
    return int(spark.conf.get(BUCKET_SECONDS_SETTING, str(T.DEFAULT_BUCKET_SECONDS)))


def changes(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each tick with its symbol's previous one. The comparison reads the ticks several times, so they are decoded once and stored."""
    ticks = stored(T.distinct_records(load_timed_ticks(spark, data_dir)), "ticks")
    return T.tick_changes(ticks, threshold=threshold, bucket_seconds=bucket_seconds(spark), copies=False)


def tick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid tick with its symbol's previous price and the relative change."""
    return changes(spark, data_dir).select(
        "partition",
        "offset",
        "symbol",
        "event_time",
        "price",
        "previous_price",
        "previous_event_time",
        "change_percent",
        "is_alert",
    )


def tick_alerts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ticks whose price moved at least ``threshold`` from the same symbol's previous tick."""
    return T.tick_alerts(changes(spark, data_dir, threshold))


def largest_moves(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` largest tick-to-tick moves of the whole log, in either direction.

    A global top-k: Spark keeps a bounded heap per task and merges the heaps
    (TakeOrderedAndProject), so no full sort of the log happens.
    """
    c = changes(spark, data_dir).where(F.col("change_percent").isNotNull())
    top = c.orderBy(F.abs("change_percent").desc(), "partition", "offset").limit(n)
    w = Window.orderBy(F.abs("change_percent").desc(), "partition", "offset")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "partition",
        "offset",
        "symbol",
        "event_time",
        "price",
        "previous_price",
        "change_percent",
    )


def threshold_sweep(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Alert and symbol counts for thresholds of 1%, 2%, ... ``steps``%.

    The previous price is attached once. Thresholds are nested, so each tick
    only needs ``level`` = how many thresholds it reaches; the counts per
    threshold are then suffix sums over at most ``steps + 1`` levels, with no
    per-threshold pass and no row explosion.
    """
    c = changes(spark, data_dir).where(F.col("previous_price").isNotNull())
    ratio = F.abs((F.col("price") - F.col("previous_price")) / F.col("previous_price"))
    level = F.size(F.filter(F.sequence(F.lit(1), F.lit(steps)), lambda k: ratio >= k.cast("double") / F.lit(100.0)))
    levels = c.select("symbol", level.alias("level")).where(F.col("level") > 0)
    alerts_at = levels.groupBy("level").agg(F.count(F.lit(1)).alias("n"))
    symbols_at = (
        levels.groupBy("symbol").agg(F.max("level").alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias("s"))
    )
    ks = c.sparkSession.range(1, steps + 1).select(F.col("id").cast("int").alias("k"))
    hist = alerts_at.join(symbols_at, "level", "full")
    return (
        ks.join(hist, F.col("level") >= F.col("k"), "left")
        .groupBy("k")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("alert_count"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("symbol_count"),
        )
        .select(F.col("k").alias("threshold_percent"), "alert_count", "symbol_count")
    )


def daily_alerts_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: alert count, ups, downs and the largest absolute move."""
    a = tick_alerts(spark, data_dir)
    return (
        a.groupBy("symbol", F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.count(F.when(F.col("change_percent") > 0, 1)).alias("up_count"),
            F.count(F.when(F.col("change_percent") < 0, 1)).alias("down_count"),
            F.max(F.abs("change_percent")).alias("max_abs_change_percent"),
        )
    )


def top_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` symbols with the most per-tick alerts.

    Counting first shrinks the data to one row per (day, symbol); the ranking
    window then runs per day over those counts, with a group limit.
    """
    counts = (
        tick_alerts(spark, data_dir)
        .groupBy(F.to_date("event_time").alias("day"), "symbol")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )
    w = Window.partitionBy("day").orderBy(F.col("alert_count").desc(), F.col("symbol").cast("binary"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("day", "rank", "symbol", "alert_count")
    )


def consecutive_alert_runs(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Streaks of consecutive alerting ticks of one symbol, at least ``min_length`` long."""
    flags = changes(spark, data_dir).select("symbol", "partition", "offset", "event_time", "is_alert")
    return alert_runs(stored(flags, "alert-flags"), min_length=min_length)


def pump_and_dump_patterns(spark: SparkSession, data_dir: str, min_rises: int = 3, fall: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``min_rises`` or more rises of a symbol's price in a row, then a drop by ``fall`` at once.

    Ticks that repeat the price before them don't count. Rises are counted
    along each symbol in time buckets; a fall then only needs the count at the
    symbol's latest tick before it that wasn't a rise, which is where the
    pattern started. So no symbol is worked on as a whole by one task.
    """
    hour = time_bucket(F.col("event_time"), 3600)
    price, before = F.col("price"), F.col("previous_price")
    ticks = changes(spark, data_dir).select(*T.RECORD_ID, "symbol", "event_time", "price", "previous_price")
    moves = ticks.where(before.isNull() | (price != before)).withColumn("rise", F.coalesce((price > before).cast("bigint"), F.lit(0)))
    counted = running_sum(stored(moves, "moves"), ["symbol"], T.TICK_ORDER, "rise", hour, "rises")
    turns = with_previous(counted.where("rise = 0"), ["symbol"], T.TICK_ORDER, ["event_time", "price", "rises"], hour, prefix="start_")
    count = F.col("rises") - F.col("start_rises")
    dropped = (price - before) / before
    return turns.where((count >= min_rises) & (dropped <= -fall)).select(
        "partition",
        "offset",
        "symbol",
        F.col("start_event_time").alias("start_time"),
        F.col("event_time").alias("fall_time"),
        "start_price",
        before.alias("peak_price"),
        price.alias("fall_price"),
        count.alias("rise_count"),
        (dropped * 100.0).alias("fall_percent"),
    )


def alert_reversals(spark: SparkSession, data_dir: str, within_seconds: int = 60) -> DataFrame:
    """Alerts followed by the symbol's next alert in the other direction within ``within_seconds``."""
    a = tick_alerts(spark, data_dir)
    p = with_previous(
        a,
        key=["symbol"],
        order=["event_time", "partition", "offset"],
        carry=["partition", "offset", "change_percent", "event_time"],
        bucket=time_bucket(F.col("event_time"), 3600),
        prefix="first_",
    )
    gap = F.unix_micros("event_time") - F.unix_micros("first_event_time")
    return p.where(
        F.col("first_change_percent").isNotNull()
        & (F.signum("first_change_percent") != F.signum("change_percent"))
        & (gap <= F.lit(within_seconds * 1_000_000))
    ).select(
        "symbol",
        "first_partition",
        "first_offset",
        F.col("partition").alias("second_partition"),
        F.col("offset").alias("second_offset"),
        "first_change_percent",
        F.col("change_percent").alias("second_change_percent"),
        gap.alias("gap_us"),
    )


def dedup_tick_alerts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-tick alerts after dropping resent payloads (same symbol, price and payload time).

    The copy with the lowest (partition, offset) is kept, so a producer retry
    neither counts twice nor resets the comparison.
    """
    t = T.distinct_records(load_timed_ticks(spark, data_dir))
    copy_key = ["symbol", "price", "raw_timestamp"]
    kept = t.groupBy(*copy_key).agg(
        F.min(F.struct("partition", "offset", "topic", "event_time")).alias("_first")
    ).select(*copy_key, "_first.*")
    return T.tick_alerts(T.tick_changes(kept, threshold=threshold))


def tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid tick, newest first, numbered, with its price as display text.

    Numbering a total order needs a global sort; Spark range-partitions the
    sort, and ``zipWithIndex``-style numbering is done by a window over the
    sorted data only through ``row_number`` over the whole set, so the
    position is computed from per-partition counts instead of one task.
    """
    t = T.distinct_records(load_timed_ticks(spark, data_dir))
    ordered = t.select("partition", "offset", "symbol", "event_time", "price")
    from tickwatch.operators.ranking import global_position
    from tickwatch.functions.text import price_text

    pos = global_position(ordered, [F.col("event_time").desc(), F.col("partition"), F.col("offset")])
    return pos.select(
        "position", "partition", "offset", "symbol", "event_time", "price", price_text(F.col("price")).alias("price_text")
    )


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of sending: how far payload times trail the send time, in microseconds."""
    t = T.distinct_records(load_timed_ticks(spark, data_dir))
    delay = F.unix_micros("sent_at") - F.unix_micros("event_time")
    return (
        t.select(F.date_trunc("hour", "sent_at").alias("hour"), delay.alias("d"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("tick_count"),
            F.min("d").alias("min_delay_us"),
            F.max("d").alias("max_delay_us"),
            F.avg("d").alias("avg_delay_us"),
            F.count(F.when(F.col("d") > 2_000_000, 1)).alias("over_2s"),
            F.count(F.when(F.col("d") < 0, 1)).alias("ahead"),
        )
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once: repeated identical rows, and payloads resent at the next offset."""
    use_utc(spark)
    log = read_table(spark, data_dir, TICK_LOG).select("topic", "partition", "offset", "value")
    repeated = (
        log.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("partition", "offset", F.lit("repeated_row").alias("kind"), "copies")
    )
    one = log.dropDuplicates(["topic", "partition", "offset"])
    prev = one.select(
        "topic", "partition", (F.col("offset") + 1).alias("offset"), F.col("value").alias("prev_value")
    )
    resend = (
        one.where(F.col("value").isNotNull())
        .join(prev, ["topic", "partition", "offset"])
        .where(F.col("value") == F.col("prev_value"))
        .select("partition", "offset", F.lit("resend").alias("kind"), F.lit(1).cast("bigint").alias("copies"))
    )
    return repeated.unionByName(resend)


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that differ only in case or surrounding white space."""
    from tickwatch.functions.text import strip_space, unicode_upper

    t = T.distinct_records(decoded_log(spark, data_dir, keep="valid"))
    canon = unicode_upper(strip_space(F.col("symbol")))
    per = t.groupBy(canon.alias("canonical_symbol"), "symbol").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("canonical_symbol")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.array_sort(F.collect_list(F.col("symbol"))).alias("variants"),
            F.sum("n").alias("tick_count"),
        )
        .where(F.col("variant_count") > 1)
    )


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: tick count, mean and sample standard deviation of tick-to-tick changes.

    Built on the per-tick changes (a symbol's first tick has none); the
    moments are two-phase aggregates, so hot symbols are pre-aggregated per
    task. A quiet day with one change has a null deviation.
    """
    c = changes(spark, data_dir).where(F.col("change_percent").isNotNull())
    return c.groupBy("symbol", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("change_count"),
        F.avg("change_percent").alias("mean_change_percent"),
        F.stddev_samp("change_percent").alias("stddev_change_percent"),
        F.max(F.abs("change_percent")).alias("max_abs_change_percent"),
    )
