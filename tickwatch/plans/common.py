"""Shared loading steps of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.operators.ticks import decode_log, timed_ticks, valid_ticks
from tickwatch.session import use_utc
from tickwatch.sources.tables import read_table

TICK_LOG = "tick_messages"
OFFSET_LOG = "trigger_offsets"
ALERT_LOG = "alert_messages"
LIVE_ALERT_LOG = "live_alert_messages"
ALERT_TOPICS = "alert_topics"


def tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, TICK_LOG, spread=True)


def decoded_log(spark: SparkSession, data_dir: str, keep: str = "all") -> DataFrame:
    """Records of the tick log, decoded, repeated copies included."""
    return decode_log(tick_log(spark, data_dir), keep=keep)


def load_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ticks(tick_log(spark, data_dir))


def load_timed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_ticks(tick_log(spark, data_dir))
