"""Reports and whole jobs on small hand-made logs, with their laws."""

import json

from pyspark.sql import functions as F
from tickwatch.plans import approx as PA
from tickwatch.plans import jobs as PJ
from tickwatch.plans import ticks as PT


def test_round_trip_and_file_sinks(spark, sf001):
    rt = PJ.message_round_trip(spark, sf001)
    bad = rt.where(
        ~(F.col("symbol") == F.col("decoded_symbol"))
        | ~(F.col("price") == F.col("decoded_price"))
        | ~(F.col("event_time") == F.col("decoded_event_time"))
        | F.col("decoded_symbol").isNull()
    )
    assert bad.count() == 0
    files = {tuple(r) for r in PJ.alert_sink_files(spark, sf001).collect()}
    assert files == {tuple(r) for r in PT.tick_alerts(spark, sf001).collect()}


def test_heavy_symbols_bounds(spark, sf001):
    heavy = {r["symbol"]: r["estimated_count"] for r in PA.approx_heavy_symbols(spark, sf001).collect()}
    exact = {r["symbol"]: r["count"] for r in PT.decode_ticks(spark, sf001).groupBy("symbol").count().collect()}
    n = sum(exact.values())
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(heavy)
    assert all(exact[s] >= 0.009 * n and abs(heavy[s] - exact[s]) <= 0.001 * n for s in heavy)


def _rank_ok(values, estimate, q):
    """The estimate is a member whose rank is within 1% of n (at least one rank) of q * n."""
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    lo = values.index(estimate) + 1
    hi = n - values[::-1].index(estimate)
    slack = max(1, 0.01 * n)
    return lo - slack <= q * n <= hi + slack


def test_sketches_within_their_bounds(spark, sf001):
    ticks = PT.decode_ticks(spark, sf001).where("event_time is not null").collect()
    by_hour, delays, by_day = {}, {}, {}
    for t in ticks:
        h = t["event_time"].replace(minute=0, second=0, microsecond=0)
        by_hour.setdefault(h, set()).add(t["symbol"])
        sh = t["sent_at"].replace(minute=0, second=0, microsecond=0)
        d = (t["sent_at"] - t["event_time"])
        delays.setdefault(sh, []).append(d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds)
        by_day.setdefault((t["symbol"], t["event_time"].date()), []).append(t["price"])
    for r in PA.approx_distinct_symbols(spark, sf001).collect():
        exact = len(by_hour[r["hour"]])
        assert abs(r["estimated_symbols"] - exact) <= 0.05 * exact
    for r in PA.approx_ingest_delay_quantiles(spark, sf001).collect():
        vals = delays[r["hour"]]
        assert r["tick_count"] == len(vals)
        assert all(_rank_ok(vals, r[c], q) for c, q in (("p50_us", 0.5), ("p90_us", 0.9), ("p99_us", 0.99)))
    for r in PA.approx_price_quantiles(spark, sf001).collect():
        vals = by_day[(r["symbol"], r["day"])]
        assert _rank_ok(vals, r["median_price"], 0.5) and _rank_ok(vals, r["p95_price"], 0.95)
