"""From message-log records to typed ticks, and the per-tick comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.decode import decode_tick
from tickwatch.operators.sequence import change_percent, is_move, time_bucket, with_previous

RECORD_ID = ["topic", "partition", "offset"]
TICK_ORDER = ["event_time", "partition", "offset"]
DEFAULT_BUCKET_SECONDS = 60


def decode_log(log: DataFrame, keep: str = "all") -> DataFrame:
    """Decode the records of a message log.

    Output: ``topic, partition, offset, sent_at, payload, reason, symbol,
    price, raw_timestamp, event_time``; ``reason`` is null for a valid tick.
    ``keep`` selects ``"all"`` records, only ``"valid"`` ticks or only
    ``"rejected"`` ones. Selection happens in the same generator that decodes,
    so no filter is pushed below it and each payload is parsed once. Repeated
    copies of a record are kept; see :func:`distinct_records`.
    """
    d = decode_tick(F.col("value"))
    if keep == "valid":
        d = F.explode(F.filter(F.array(d), lambda x: x["reason"].isNull()))
    elif keep == "rejected":
        d = F.explode(F.filter(F.array(d), lambda x: x["reason"].isNotNull()))
    rows = log.select("topic", "partition", "offset", F.col("timestamp").alias("sent_at"), d.alias("_d"))
    return rows.select(
        "topic", "partition", "offset", "sent_at",
        *[F.col("_d")[c].alias(c) for c in ("payload", "reason", "symbol", "price", "raw_timestamp", "event_time")],
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record ``(topic, partition, offset)``.

    Copies of a record are identical rows and decode identically, so a plain
    ``distinct`` removes them: a hash aggregate on the row itself that drops
    copies in every task before the shuffle, however many there are.
    """
    return df.distinct()


TICK_COLUMNS = ["topic", "partition", "offset", "sent_at", "symbol", "price", "raw_timestamp", "event_time"]


def valid_ticks(log: DataFrame) -> DataFrame:
    """Valid ticks of a message log: ``topic, partition, offset, sent_at, symbol, price, raw_timestamp, event_time``."""
    return decode_log(log, keep="valid").select(*TICK_COLUMNS)


def timed_ticks(log: DataFrame) -> DataFrame:
    """Valid ticks whose payload time could be read; the detectors order by it."""
    return valid_ticks(log).where(F.col("event_time").isNotNull())


def tick_changes(
    ticks: DataFrame,
    threshold: float = 0.05,
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
    time_col: str = "event_time",
    copies: bool = True,
) -> DataFrame:
    """Each tick with its symbol's previous tick, the change and the alert flag.

    Ticks are ordered per symbol by ``(time_col, partition, offset)``; the
    baseline moves to every tick, alerting or not. Repeated copies of a record
    are dropped first (partial aggregation removes them before the shuffle,
    however many there are), which ticks without ``copies`` are spared. Output adds ``previous_price``,
    ``previous_event_time``, ``change_percent`` and ``is_alert``.
    """
    order = [time_col, "partition", "offset"]
    bucket = time_bucket(F.col(time_col), bucket_seconds) if bucket_seconds else None
    prev = with_previous(
        distinct_records(ticks) if copies else ticks,
        key=["symbol"],
        order=order,
        carry=["price", time_col],
        bucket=bucket,
    )
    return prev.select(
        *ticks.columns,
        F.col("previous_price"),
        F.col("previous_" + time_col).alias("previous_event_time"),
        change_percent(F.col("price"), F.col("previous_price")).alias("change_percent"),
        is_move(F.col("price"), F.col("previous_price"), threshold).alias("is_alert"),
    )


def tick_alerts(changes: DataFrame) -> DataFrame:
    """The alerting rows of :func:`tick_changes`, in the alert shape."""
    return changes.where("is_alert").select(
        "partition",
        "offset",
        "symbol",
        "event_time",
        F.col("price").alias("current_price"),
        "previous_price",
        "change_percent",
    )
