"""Reading numbers typed by people, with the rules of the publisher's form handler.

A number may have surrounding white space, a sign, digits with an optional
fraction and exponent, and underscores between digits (``1_000``); the words
``inf``, ``infinity`` and ``nan`` are read in any case. Anything else is
unreadable. An integer has no fraction or exponent. All of it is one regular
expression and a cast, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"[0-9](_?[0-9])*"
_NUMBER = rf"({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?"
FLOAT_TEXT = rf"^[+-]?({_NUMBER}|(?i:inf|infinity|nan))$"
INTEGER_TEXT = rf"^[+-]?{_DIGITS}$"


def _core(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_float(text: Column, null_as: float | None = 0.0) -> Column:
    """The text as a double; ``null_as`` for null text; null when unreadable."""
    core = _core(text)
    value = F.when(core.rlike(FLOAT_TEXT), F.regexp_replace(core, "_", "").try_cast("double"))
    if null_as is None:
        return value
    return F.when(text.isNull(), F.lit(float(null_as))).otherwise(value)


def parse_int(text: Column, null_as: int | None = 1) -> Column:
    """The text as a whole number (bigint); ``null_as`` for null text; null when unreadable."""
    core = _core(text)
    digits = F.regexp_replace(core, "_", "")
    value = F.when(core.rlike(INTEGER_TEXT), digits.try_cast("decimal(38,0)"))
    if null_as is None:
        return value
    return F.when(text.isNull(), F.lit(null_as).cast("decimal(38,0)")).otherwise(value)


def is_readable(text: Column, pattern: str) -> Column:
    return text.isNull() | _core(text).rlike(pattern)
