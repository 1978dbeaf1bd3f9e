"""The tick publisher's data rules: normalise, validate and expand requests, then publish ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.encode import tick_json
from tickwatch.functions.numbers import FLOAT_TEXT, INTEGER_TEXT, is_readable, parse_float, parse_int
from tickwatch.functions.text import iso_text, unicode_upper
from tickwatch.session import use_utc, work_folder
from tickwatch.sources.tables import read_table

TICK_TOPIC = "stock-data"
MAX_EVENTS = 10_000


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def normalized_tick_requests(requests: DataFrame) -> DataFrame:
    """Upper-cased symbol (null as empty, never trimmed), coerced price, ISO request time."""
    return requests.select(
        "request_id",
        "received_at",
        unicode_upper(F.coalesce(F.col("symbol"), F.lit(""))).alias("symbol"),
        parse_float(F.col("price"), null_as=0.0).alias("price"),
        iso_text(F.col("received_at")).alias("timestamp_text"),
    )


def validated_tick_requests(requests: DataFrame) -> DataFrame:
    n = normalized_tick_requests(requests)
    reason = (
        F.when(F.col("price").isNull(), F.lit("unreadable_price"))
        .when(F.col("symbol") == "", F.lit("empty_symbol"))
        .when(~(_finite(F.col("price")) & (F.col("price") > 0)), F.lit("bad_price"))
    )
    return n.select("*", reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def normalize_tick_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-tick requests with the symbol upper-cased, the price coerced and the time as ISO text."""
    use_utc(spark)
    return normalized_tick_requests(read_table(spark, data_dir, "tick_requests")).drop("received_at")


def validate_tick_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each single-tick request with the first failing reason."""
    use_utc(spark)
    v = validated_tick_requests(read_table(spark, data_dir, "tick_requests"))
    return v.select("request_id", "symbol", "price", "accepted", "reason")


def validated_batch_requests(requests: DataFrame, max_events: int = MAX_EVENTS) -> DataFrame:
    """Range requests checked in order: coercion, symbol, price range, count; the first failure wins."""
    lo = parse_float(F.col("minPrice"), null_as=0.0)
    hi = parse_float(F.col("maxPrice"), null_as=0.0)
    n = parse_int(F.col("numEvents"), null_as=1)
    readable = (
        is_readable(F.col("minPrice"), FLOAT_TEXT)
        & is_readable(F.col("maxPrice"), FLOAT_TEXT)
        & is_readable(F.col("numEvents"), INTEGER_TEXT)
        & lo.isNotNull()
        & hi.isNotNull()
        & n.isNotNull()
    )
    symbol = unicode_upper(F.coalesce(F.col("symbol"), F.lit("")))
    bad_range = ~(_finite(lo) & _finite(hi) & (lo > 0) & (hi > 0) & (lo < hi))
    reason = (
        F.when(~readable, F.lit("unreadable"))
        .when(symbol == "", F.lit("bad_symbol"))
        .when(bad_range, F.lit("bad_range"))
        .when((n < 1) | (n > max_events), F.lit("bad_count"))
    )
    staged = requests.select(
        "request_id",
        "received_at",
        symbol.alias("symbol"),
        F.when(readable, lo).alias("min_price"),
        F.when(readable, hi).alias("max_price"),
        F.when(readable, n.try_cast("int")).alias("num_events"),
        reason.alias("reason"),
    )
    return staged.withColumn("accepted", F.col("reason").isNull())


def validate_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each range request: coercion, symbol, price range and count."""
    use_utc(spark)
    v = validated_batch_requests(read_table(spark, data_dir, "batch_requests"))
    return v.select("request_id", "symbol", "min_price", "max_price", "num_events", "accepted", "reason")


def uniform(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) from a hash of ``parts``: fixed for the same input, however data is partitioned."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def expanded_requests(validated: DataFrame, seed: int = 0) -> DataFrame:
    """Each accepted request as its N ticks, one second apart, uniformly priced in its range, in cents."""
    ok = validated.where("accepted")
    idx = ok.select("*", F.explode(F.sequence(F.lit(1), F.col("num_events"))).alias("index"))
    u = uniform(seed, F.col("request_id"), F.col("index"))
    price = F.round(F.col("min_price") + u * (F.col("max_price") - F.col("min_price")), 2)
    return idx.select(
        "request_id",
        F.col("index").cast("int").alias("index"),
        F.col("num_events").cast("int").alias("total"),
        "symbol",
        F.timestamp_add("SECOND", F.col("index") - 1, F.col("received_at")).alias("event_time"),
        price.alias("price"),
    )


def expand_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted range requests expanded into their ticks."""
    use_utc(spark)
    return expanded_requests(validated_batch_requests(read_table(spark, data_dir, "batch_requests")))


def summarized_requests(validated: DataFrame) -> DataFrame:
    """What each accepted request expands to, worked out from the request itself."""
    return validated.where("accepted").select(
        "request_id",
        "symbol",
        F.col("num_events").cast("bigint").alias("tick_count"),
        F.col("received_at").alias("first_event_time"),
        F.timestamp_add("SECOND", F.col("num_events") - 1, F.col("received_at")).alias("last_event_time"),
        F.lit("complete").alias("status"),
    )


def expansion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One completion record per accepted range request: tick count and time span."""
    use_utc(spark)
    return summarized_requests(validated_batch_requests(read_table(spark, data_dir, "batch_requests")))


def request_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher requests per UTC day and outcome, for single-tick and range requests."""
    use_utc(spark)
    t = validated_tick_requests(read_table(spark, data_dir, "tick_requests")).select(
        "received_at", F.lit("tick").alias("source"), "reason"
    )
    b = validated_batch_requests(read_table(spark, data_dir, "batch_requests")).select(
        "received_at", F.lit("batch").alias("source"), "reason"
    )
    both = t.unionByName(b)
    return both.groupBy(
        F.to_date("received_at").alias("day"), "source", F.coalesce("reason", F.lit("accepted")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("request_count"))


def tick_publish_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish accepted single-tick requests as JSON tick messages; rejected ones go to their own folder.

    Writes ``rejected`` (request, reason) and ``messages`` (topic, key, value)
    below ``out_dir`` and returns the published messages as written.
    """
    use_utc(spark)
    out = out_dir or work_folder(spark, "tick-publish")
    v = validated_tick_requests(read_table(spark, data_dir, "tick_requests"))
    v.where(~F.col("accepted")).select("request_id", "symbol", "price", "reason").write.mode("overwrite").parquet(
        f"{out}/rejected"
    )
    messages = v.where("accepted").select(
        "request_id",
        F.lit(TICK_TOPIC).alias("topic"),
        F.col("symbol").alias("key"),
        tick_json(F.col("symbol"), F.col("price"), F.col("timestamp_text")).alias("value"),
    )
    messages.write.mode("overwrite").parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def batch_publish_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate range requests, expand accepted ones into ticks, publish them and summarise each request.

    Writes ``rejected``, ``messages`` and ``summary`` below ``out_dir`` and
    returns the published ticks with their JSON message.
    """
    use_utc(spark)
    out = out_dir or work_folder(spark, "batch-publish")
    v = validated_batch_requests(read_table(spark, data_dir, "batch_requests"))
    v.where(~F.col("accepted")).select("request_id", "symbol", "reason").write.mode("overwrite").parquet(
        f"{out}/rejected"
    )
    ticks = expanded_requests(v).withColumn(
        "value", tick_json(F.col("symbol"), F.col("price"), iso_text(F.col("event_time")))
    )
    ticks.write.mode("overwrite").parquet(f"{out}/messages")
    summarized_requests(v).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/messages")
