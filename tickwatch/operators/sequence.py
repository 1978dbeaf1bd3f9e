"""Previous row per key, without putting a hot key into one task.

``lag(x) OVER (PARTITION BY key ORDER BY t)`` sends every row of a key to one
task. When one symbol carries a third of the log that task holds a third of
the data. :func:`with_previous` gives the same answer while splitting each key
into ordered buckets (for example one minute of event time):

1. rows are hash-partitioned by ``(key, bucket)`` - the only full shuffle;
2. the last row of every ``(key, bucket)`` is found by a two-phase
   aggregate, which sends one partial row per task and bucket;
3. a small window over those bucket tails (one row per non-empty bucket)
   hands each bucket the last row of the key's preceding non-empty bucket;
4. that tail is joined back on ``(key, bucket)``, which keeps the existing
   partitioning, and ``lag`` inside the bucket does the rest. The first row
   of a bucket takes the preceding bucket's tail instead.

The bucket must never decrease along the order (a function of the first order
column, like a time bucket), so "previous in order" never crosses back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp, ``seconds`` wide."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _split_null_keys(shuffled: DataFrame, part: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every key and the bucket set, and the rest (compared with nothing).

    Both halves read the same input; rows with a null key are passed through
    unchanged instead of being lost in the join.
    """
    keyed = F.lit(True)
    for c in part:
        keyed = keyed & F.col(c).isNotNull()
    return shuffled.where(keyed), shuffled.where(~keyed)


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column | None,
    prefix: str = "previous_",
) -> DataFrame:
    """Attach ``<prefix><c>`` for each ``c`` in ``carry``: the value in the previous row of the same key.

    ``order`` must be a total order within a key. ``bucket`` splits a key into
    ordered slices as described in the module docstring; pass ``None`` for a
    plain per-key window when the input is already small per key. Rows whose
    key or bucket is null have no previous row.
    """
    key = list(key)
    order = list(order)
    carry = list(carry)
    if bucket is None:
        w = Window.partitionBy(*key).orderBy(*order)
        out = df
        for c in carry:
            out = out.withColumn(prefix + c, F.lag(c).over(w))
        return out

    part = key + ["_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    b, unkeyed = _split_null_keys(bucketed.repartition(*part), part)

    # Bucket tails come from a two-phase aggregate of the narrow carry columns,
    # so each task sends one row per (key, bucket) to that shuffle. When the
    # input itself ends in a shuffle (such as a de-duplication), both uses read
    # its output and the input is computed once.
    keyed_rows, _ = _split_null_keys(bucketed, part)
    tail = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    tails = keyed_rows.groupBy(*part).agg(tail.alias("_tail"))
    wk = Window.partitionBy(*key).orderBy("_bucket")
    carried = tails.select(*part, F.lag("_tail").over(wk).alias("_carry"))

    joined = b.join(carried, on=part, how="left")
    wb = Window.partitionBy(*part).orderBy(*order)
    first_in_bucket = F.row_number().over(wb) == 1
    cols = [F.col(c) for c in df.columns]
    prev = [
        F.when(first_in_bucket, F.col("_carry")[c]).otherwise(F.lag(c).over(wb)).alias(prefix + c)
        for c in carry
    ]
    types = dict(df.dtypes)
    passed = unkeyed.select(*cols, *[F.lit(None).cast(types[c]).alias(prefix + c) for c in carry])
    return joined.select(*cols, *prev).unionByName(passed)


def running_max(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
    before: bool = False,
) -> DataFrame:
    """``out`` = the maximum of ``value`` over the key's rows up to and including this one, or only those ``before`` it."""
    return _running(df, key, order, value, bucket, out, F.max, F.greatest, before)


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str) -> DataFrame:
    """``out`` = the sum of ``value`` (never null) over the key's rows up to and including this one."""
    return _running(df, key, order, value, bucket, out, F.sum, lambda inside, before: inside + F.coalesce(before, F.lit(0)))


def _running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
    total: Callable[[Column | str], Column],
    join: Callable[[Column, Column], Column],
    without_own: bool = False,
) -> DataFrame:
    """A running total with the bucket split of :func:`with_previous`.

    The running total inside each ``(key, bucket)`` is joined with the total of
    all earlier buckets, which a small window over one row per bucket provides.
    """
    key = list(key)
    order = list(order)
    part = key + ["_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    b, unkeyed = _split_null_keys(bucketed.repartition(*part), part)
    keyed_rows, _ = _split_null_keys(bucketed, part)
    per_bucket = keyed_rows.groupBy(*part).agg(total(value).alias("_top"))
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*part, total("_top").over(before).alias("_carry"))
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if without_own else 0)
    joined = b.join(carried, on=part, how="left")
    cols = [F.col(c) for c in df.columns]
    own = F.lit(None).cast(df.schema[value].dataType) if without_own else F.col(value)
    passed = unkeyed.select(*cols, own.alias(out))
    running = join(total(value).over(inside), F.col("_carry"))
    return joined.select(*cols, running.alias(out)).unionByName(passed)


def change_ratio(current: Column, previous: Column) -> Column:
    """(current - previous) / previous in double arithmetic; null without a previous value or for 0."""
    return F.try_divide(current.cast("double") - previous.cast("double"), previous.cast("double"))


def is_move(current: Column, previous: Column, threshold: float) -> Column:
    """True when the relative change reaches ``threshold`` in either direction (inclusive)."""
    return F.coalesce(F.abs(change_ratio(current, previous)) >= F.lit(float(threshold)), F.lit(False))


def change_percent(current: Column, previous: Column) -> Column:
    """Signed change in percent, unrounded: the ratio times 100, after the division."""
    return change_ratio(current, previous) * F.lit(100.0)
