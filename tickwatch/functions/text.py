"""Display and normalisation text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def is_infinite(x: Column) -> Column:
    return F.abs(x) == F.lit(float("inf"))


def fixed2(x: Column) -> Column:
    """A number with exactly two decimals and no grouping; infinities as ``Infinity``/``-Infinity``."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")))
    )


def price_text(price: Column, missing: str = NA) -> Column:
    """``$`` and the price with two decimals, such as ``$157.50``; ``$N/A`` when missing."""
    return F.concat(F.lit("$"), F.coalesce(fixed2(price), F.lit(missing)))


def change_text(change_percent: Column) -> Column:
    """Signed percent rounded to two places without trailing zeros: ``+5%``, ``-7.1%``.

    Zero, including a negative value that rounds to zero, counts as positive.
    The magnitude is formatted and the sign added, so ``-0`` never appears.
    """
    x = change_percent
    magnitude = (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(is_infinite(x), F.lit("Infinity"))
        .otherwise(F.call_function("format_number", F.abs(x), F.lit("0.##")))
    )
    negative = (x < 0) & (magnitude != F.lit("0"))
    sign = F.when(negative, F.lit("-")).otherwise(F.lit("+"))
    return F.when(x.isNull(), F.lit(NA)).otherwise(F.concat(sign, magnitude, F.lit("%")))


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` in the session zone (UTC for every job)."""
    return F.date_format(ts, "HH:mm:ss")


def full_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.S``, the style of a Java ``Timestamp``, such as ``2026-03-02 14:30:05.0``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.S")


def iso_text(ts: Column) -> Column:
    """Zone-less ISO text ``yyyy-MM-ddTHH:mm:ss.ffffff``; the fraction is omitted when it is zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), frac))


def unicode_upper(s: Column) -> Column:
    """Upper case by full Unicode rules (``ß`` becomes ``SS``)."""
    return F.upper(s)


def strip_space(s: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
