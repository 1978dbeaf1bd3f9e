"""The four detectors on one hand-made input, threshold boundaries, and the bucket split."""

import random

import pytest
from pyspark.sql import functions as F
from tickwatch.plans import ticks as PT

# seq, symbol, second, price, batch
FOUR_ANSWERS = [
    (0, "AAA", 0, 100, 0),
    (1, "AAA", 1, 120, 1),
    (2, "AAA", 2, 101, 1),
    (3, "AAA", 5, 108, 2),
    (4, "AAA", 9, 110, 3),
    (5, "AAA", 20, 100, 4),
    (6, "BBB", 40, 500, 5),
]


def pairs(rows, prev="previous_price", cur="current_price"):
    return sorted((r["symbol"], round(r[prev], 6), round(r[cur], 6)) for r in rows)


BOUNDARIES = [
    (150, 157.5, True),
    (100, 105, True),
    (100, 95, True),
    (100, 104, False),
    (100, 100, False),
    (2, 2.1, True),
    (3, 3.15, False),
]


def test_higher_threshold_gives_subset(spark, sf001):
    low = {(r["partition"], r["offset"]) for r in PT.tick_alerts(spark, sf001, threshold=0.05).collect()}
    high = {(r["partition"], r["offset"]) for r in PT.tick_alerts(spark, sf001, threshold=0.10).collect()}
    assert high <= low and len(high) < len(low)
    sweep = {r["threshold_percent"]: r["alert_count"] for r in PT.threshold_sweep(spark, sf001).collect()}
    assert sweep[5] == len(low) and sweep[10] == len(high)
    assert all(sweep[k] >= sweep[k + 1] for k in range(1, 20))


def test_repartitioning_changes_nothing(spark, sf001):
    from tickwatch.operators.ticks import tick_alerts, tick_changes, timed_ticks

    log = spark.read.parquet(f"{sf001}/tick_messages.parquet")
    base = {tuple(r) for r in tick_alerts(tick_changes(timed_ticks(log))).collect()}
    shuffled = {tuple(r) for r in tick_alerts(tick_changes(timed_ticks(log.repartition(13)))).collect()}
    assert base == shuffled


def test_symbols_are_independent(spark, sf001):
    from tickwatch.operators.ticks import tick_alerts, tick_changes, timed_ticks

    ticks = timed_ticks(spark.read.parquet(f"{sf001}/tick_messages.parquet"))
    subset = ["QZVX", "NNKH", "7", " DKF"]
    alone = {tuple(r) for r in tick_alerts(tick_changes(ticks.where(F.col("symbol").isin(subset)))).collect()}
    together = {tuple(r) for r in tick_alerts(tick_changes(ticks)).where(F.col("symbol").isin(subset)).collect()}
    assert alone == together and alone


def test_bucket_width_does_not_change_alerts(spark, sf001):
    from tickwatch.plans.ticks import BUCKET_SECONDS_SETTING

    base = {tuple(r) for r in PT.tick_alerts(spark, sf001).collect()}
    spark.conf.set(BUCKET_SECONDS_SETTING, "5")
    try:
        fine = {tuple(r) for r in PT.tick_alerts(spark, sf001).collect()}
    finally:
        spark.conf.unset(BUCKET_SECONDS_SETTING)
    assert fine == base
