"""Tick decoding: hand-made payloads with their expected outcome, and a brute-force check over a whole log."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tickwatch.operators.ticks import decode_log
from tickwatch.plans import ticks as P

# Made-up payloads for the test, many deliberately broken: (payload, reason or None, symbol, price).
CASES = [
    ('{"symbol":"A","price":1.5,"timestamp":"2024-01-01T00:00:00"}', None, "A", 1.5),
    ('{"symbol":"A","price":"1.5"}', None, "A", 1.5),
    ('{"symbol":7,"price":1}', None, "7", 1.0),
    ('{"symbol":"A","price":1} junk', None, "A", 1.0),
    ('{"price":2,"symbol":" a "}', None, " a ", 2.0),
    ('{"symbol":"A"}', "bad_price", None, None),
    ('{"symbol":"A","price":null}', "bad_price", None, None),
    ('{"price":1}', "bad_symbol", None, None),
    ('{"symbol":"","price":1}', "bad_symbol", None, None),
    ('{"symbol":true,"price":1}', "bad_symbol", None, None),
    ('{"symbol":{"a":1},"price":1}', "bad_symbol", None, None),
    ('{"symbol":["A"],"price":1}', "bad_symbol", None, None),
    ("null", "not_json", None, None),
    ('{"symbol":"A","price":1,"x":1}', "unknown_field", None, None),
    ('{"symbol":"A","price":"abc"}', "bad_price", None, None),
    ('{"symbol":"A","price":"1.2.3"}', "bad_price", None, None),
    ('{"symbol":"A","price":"12,50"}', "bad_price", None, None),
    ('{"symbol":"A","price":0}', "bad_price", None, None),
    ('{"symbol":"A","price":-3}', "bad_price", None, None),
    ('{"symbol":"A","price":1e400}', "bad_price", None, None),
    ('{"symbol":"A","price":NaN}', "not_json", None, None),
    ('{"symbol":"A","price":Infinity}', "not_json", None, None),
    ("{'symbol':'A','price':1}", "not_json", None, None),
    ('{"symbol":"A","price":1', "not_json", None, None),
    ('[{"symbol":"A","price":1}]', "not_json", None, None),
    ("[]", "not_json", None, None),
    ("", "not_json", None, None),
    ("price=3", "not_json", None, None),
    (None, "null_value", None, None),
]


# ---- brute force over a whole log -------------------------------------------------------

_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$")


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def brute_decode(value):
    """Plain-Python statement of the tick rules: (reason, symbol, price, event_time)."""
    if value is None:
        return ("null_value", None, None, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("not_json", None, None, None)
    decoder = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    try:
        obj, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return ("not_json", None, None, None)
    if not isinstance(obj, dict):
        return ("not_json", None, None, None)
    if set(obj) - {"symbol", "price", "timestamp"}:
        return ("unknown_field", None, None, None)
    sym = obj.get("symbol")
    if isinstance(sym, bool) or not ((isinstance(sym, str) and sym) or isinstance(sym, (int, float))):
        return ("bad_symbol", None, None, None)
    price = obj.get("price")
    if isinstance(price, bool):
        price = None
    elif isinstance(price, str):
        price = float(price) if _DECIMAL.match(price) else None
    elif isinstance(price, (int, float)):
        price = float(price)
    else:
        price = None
    if price is None or price != price or price in (float("inf"), float("-inf")) or price <= 0:
        return ("bad_price", None, None, None)
    ts = obj.get("timestamp")
    event_time = None
    if isinstance(ts, str) and _TS.match(ts):
        try:
            event_time = dt.datetime.fromisoformat(ts.rstrip("Z").replace(" ", "T"))
        except ValueError:
            event_time = None
    return (None, sym if isinstance(sym, str) else str(sym), price, event_time)


def brute_tick_alerts(path, threshold=0.05):
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    records = {(r["partition"], r["offset"]): r["value"] for r in table}
    ticks = {}
    for (part, off), value in records.items():
        reason, sym, price, et = brute_decode(value)
        if reason is None and et is not None:
            ticks.setdefault(sym, []).append((et, part, off, price))
    alerts = {}
    for sym, rows in ticks.items():
        rows.sort()
        for prev, cur in zip(rows, rows[1:]):
            change = (cur[3] - prev[3]) / prev[3]
            if abs(change) >= threshold:
                alerts[(cur[1], cur[2])] = (sym, cur[3], prev[3], change * 100)
    return records, alerts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    path = f"{sf001}/tick_messages.parquet"
    records, _ = brute_tick_alerts(path)
    expected = {}
    for key, value in records.items():
        reason = brute_decode(value)[0]
        expected[key] = reason
    valid = {(r["partition"], r["offset"]) for r in P.decode_ticks(spark, sf001).collect()}
    rejected = {(r["partition"], r["offset"]): r["reason"] for r in P.rejected_payloads(spark, sf001).collect()}
    assert valid == {k for k, v in expected.items() if v is None}
    assert rejected == {k: v for k, v in expected.items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tick_alerts_match_brute_force(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    _, expected = brute_tick_alerts(f"{sf001}/tick_messages.parquet")
    got = {
        (r["partition"], r["offset"]): (r["symbol"], r["current_price"], r["previous_price"], r["change_percent"])
        for r in P.tick_alerts(spark, sf001).collect()
    }
    assert got == expected


def test_reject_reasons_hourly_adds_up(spark, sf001):
    rows = P.reject_reasons_hourly(spark, sf001).collect()
    rejected = P.rejected_payloads(spark, sf001).count()
    untimed = P.decode_ticks(spark, sf001).where("event_time is null").count()
    assert sum(r["record_count"] for r in rows) == rejected + untimed
    assert all(0 < r["share"] <= 1 for r in rows)
    assert {r["reason"] for r in rows} <= {"not_json", "unknown_field", "bad_symbol", "bad_price", "null_value", "bad_timestamp"}
