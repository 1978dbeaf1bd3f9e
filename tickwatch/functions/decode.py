"""Strict decoding of tick payloads with built-in JSON and variant expressions.

A tick payload is UTF-8 text that starts with one JSON object (anything after
the object is ignored) whose keys are exactly ``symbol`` and ``price`` and
optionally ``timestamp``. A payload in the producer's canonical layout (keys
in order, plain strings, a numeric price) is read with an anchored regular
expression. Any other payload is parsed once into a VARIANT, which keeps each
value's JSON type, so a quoted price, a numeric symbol, a boolean or a nested
object can be told apart without a Python UDF. Parsing runs with single
quotes and bare NaN/Infinity turned off, so such payloads are not JSON.

Every expression here is a plain column expression: it runs inside
whole-stage code generation and works the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options: strict JSON, as a conforming producer writes it.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# The keys a tick may carry.
TICK_KEYS = ("symbol", "price", "timestamp")

# Rejection reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ("null_value", "not_json", "unknown_field", "bad_symbol", "bad_price", "bad_timestamp")

# A price sent as text must be a plain decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Accepted timestamp text: date, 'T' or space, time, optional 1-6 digit fraction, optional Z.
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$"

def parse_object(text: Column) -> Column:
    """The leading JSON object of ``text`` as MAP<STRING, VARIANT>; null if there is none."""
    variant = F.from_json(text, "variant", STRICT_JSON)
    return F.try_variant_get(variant, "$", "map<string,variant>")


def variant_type(v: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def iso_to_utc(text: Column) -> Column:
    """Zone-less ISO text (meant as UTC), with 'T' or space and optional 'Z', as a TIMESTAMP.

    Anything else gives null. The text is re-stated with an explicit UTC zone,
    so the result does not depend on the session time zone.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_TEXT), F.concat(F.rtrim(text, F.lit("Z\r\n")), F.lit("Z")).try_cast("timestamp"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines column aliases into every place that uses them (and
    pushes filters down the same way), so a parsed payload referenced ten
    times would be parsed ten times. Binding it through a one-element
    ``transform`` keeps a single evaluation, whatever the optimizer moves.
    """
    return F.transform(F.array(value), body)[0]


NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# A symbol given as a number keeps the digits as they were written. The first match is the
# object's own: quotes within its strings have a backslash, and other text comes after it.
NUMERIC_SYMBOL = r'[{,]\s*"symbol"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def _fields(o: Column) -> Column:
    """Second step: typed fields and the reason, from ``struct(payload, utf8_ok, obj)``."""
    obj = o["obj"]
    keys = F.map_keys(obj)
    sym_v = F.element_at(obj, F.lit("symbol"))
    price_v = F.element_at(obj, F.lit("price"))
    ts_v = F.element_at(obj, F.lit("timestamp"))
    digits = F.when(variant_type(sym_v).rlike(NUMBER_TYPE), F.regexp_extract(o["payload"], NUMERIC_SYMBOL, 1))
    typed = F.struct(
        o["payload"].alias("payload"),
        o["utf8_ok"].alias("utf8_ok"),
        obj.isNull().alias("no_object"),
        F.exists(keys, lambda k: ~k.isin(*TICK_KEYS)).alias("unknown"),
        variant_type(sym_v).alias("sym_type"),
        F.coalesce(F.nullif(digits, F.lit("")), variant_text(sym_v)).alias("sym_text"),
        variant_type(price_v).alias("price_type"),
        variant_text(price_v).alias("price_text"),
        F.try_variant_get(price_v, "$", "double").alias("price_number"),
        F.array_contains(keys, "timestamp").alias("ts_present"),
        variant_type(ts_v).alias("ts_type"),
        variant_text(ts_v).alias("ts_text"),
    )
    return _let(typed, _reasoned)


def _reasoned(t: Column) -> Column:
    sym_ok = ((t["sym_type"] == "STRING") & (F.length(t["sym_text"]) > 0)) | F.coalesce(
        t["sym_type"].rlike(NUMBER_TYPE), F.lit(False)
    )
    price = (
        F.when(t["price_type"].rlike(NUMBER_TYPE), t["price_number"])
        .when((t["price_type"] == "STRING") & t["price_text"].rlike(DECIMAL_TEXT), t["price_text"].try_cast("double"))
    )
    price_ok = is_finite(price) & (price > 0)
    ts_ok = ~t["ts_present"] | (t["ts_type"] == "STRING") | F.coalesce(t["ts_type"].rlike(NUMBER_TYPE), F.lit(False))
    reason = (
        F.when(t["payload"].isNull(), F.lit("null_value"))
        .when(~t["utf8_ok"] | t["no_object"], F.lit("not_json"))
        .when(t["unknown"], F.lit("unknown_field"))
        .when(~F.coalesce(sym_ok, F.lit(False)), F.lit("bad_symbol"))
        .when(~F.coalesce(price_ok, F.lit(False)), F.lit("bad_price"))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp"))
    )
    raw_ts = F.when(t["ts_present"], t["ts_text"])
    return F.struct(
        t["payload"].alias("payload"),
        reason.alias("reason"),
        t["sym_text"].alias("symbol"),
        price.alias("price"),
        raw_ts.alias("raw_timestamp"),
        iso_to_utc(raw_ts).alias("event_time"),
    )


# The layout a conforming producer writes: the three keys in order, one space after each
# separator, a plain JSON string symbol and timestamp without escapes, and a JSON number price.
_PLAIN_STRING = r'"([^"\\\x00-\x1f]+)"'
_JSON_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
CANONICAL_TICK = "^\\{\"symbol\": " + _PLAIN_STRING + ", \"price\": " + _JSON_NUMBER + ", \"timestamp\": " + _PLAIN_STRING + "\\}$"


def decode_tick(value: Column) -> Column:
    """Decode one message value into ``struct(payload, reason, symbol, price, raw_timestamp, event_time)``.

    ``reason`` is null for a valid tick and otherwise the first of
    :data:`REJECT_REASONS` that applies; the typed fields are only meaningful
    when ``reason`` is null.

    A payload in the canonical layout with a finite price > 0 is a valid tick
    under the strict rules. One replacement leaves its three fields, each with a
    line end behind it, which none of them can hold, and gives the same fields
    as the JSON parse at a fraction of the cost. Any other payload stays as it
    is in the replacement and is parsed exactly once as JSON.
    """
    raw = value.cast("string")
    payload = F.make_valid_utf8(raw)
    seed = F.struct(
        payload.alias("payload"),
        F.coalesce(F.is_valid_utf8(raw), F.lit(True)).alias("utf8_ok"),
        parse_object(payload).alias("obj"),
    )
    fields = F.regexp_replace(raw, CANONICAL_TICK, "$1\n$2\n$3\n")
    fields = F.when(F.is_valid_utf8(raw) & (fields != raw), F.split(fields, "\n"))

    def typed(f: Column) -> Column:
        return F.struct(f[0].alias("symbol"), f[1].try_cast("double").alias("price"), f[2].alias("ts"))

    def decoded(t: Column) -> Column:
        plain = F.struct(
            raw.alias("payload"),
            F.lit(None).cast("string").alias("reason"),
            t["symbol"].alias("symbol"),
            t["price"].alias("price"),
            t["ts"].alias("raw_timestamp"),
            iso_to_utc(t["ts"]).alias("event_time"),
        )
        return F.when((t["price"] > 0) & (t["price"] < F.lit(float("inf"))), plain).otherwise(_let(seed, _fields))

    return _let(fields, lambda f: _let(typed(f), decoded))
