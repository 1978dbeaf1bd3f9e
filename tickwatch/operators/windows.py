"""Tumbling-window averages, exact to the cent, and running averages per micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.sequence import change_percent, is_move, time_bucket, with_previous

# Prices are summed as decimals with this many fractional digits, so an average
# is the exact decimal sum divided by the count, whatever the order of addition.
PRICE_SCALE = 8
PRICE_DECIMAL = f"decimal(38,{PRICE_SCALE})"


def exact_sum(price: Column) -> Column:
    """The prices' decimal sum; null if one of them, or the sum, has no exact decimal of this size."""
    exact = price.try_cast(PRICE_DECIMAL)
    fits = F.coalesce(exact.cast("double") == price, F.lit(False))
    return F.when(F.bool_and(fits), F.try_sum(exact))


def exact_average(decimal_sum: Column, count: Column, float_sum: Column) -> Column:
    """The decimal sum divided by the count, as a double; extreme prices are summed as doubles."""
    return F.coalesce(decimal_sum.cast("double"), float_sum) / count.cast("double")


def window_start(ts: Column, duration: str) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    return F.window(ts, duration).start


def window_sums(ticks: DataFrame, duration: str, time_col: str = "event_time", extra: list[str] | None = None) -> DataFrame:
    """Per (symbol, window[, extra...]): decimal sum of prices and tick count.

    The aggregate is two-phase: each task pre-sums its rows per key before the
    shuffle, so a hot symbol sends one partial row per task and window.
    """
    keys = ["symbol", F.window(F.col(time_col), duration).alias("w")] + list(extra or [])
    return (
        ticks.groupBy(*keys)
        .agg(exact_sum(F.col("price")).alias("sum_price"), F.sum("price").alias("float_sum"), F.count(F.lit(1)).alias("data_points"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *(extra or []),
            "sum_price",
            "float_sum",
            "data_points",
        )
    )


def window_averages(ticks: DataFrame, duration: str, time_col: str = "event_time") -> DataFrame:
    s = window_sums(ticks, duration, time_col)
    return s.select(
        "symbol",
        "window_start",
        "window_end",
        exact_average(F.col("sum_price"), F.col("data_points"), F.col("float_sum")).alias("avg_price"),
        "data_points",
    )


def window_alerts(averages: DataFrame, threshold: float, bucket_seconds: int = 86400) -> DataFrame:
    """Compare each window's average with the symbol's previous non-empty window.

    One row per window per symbol is small, but a long history of a hot
    symbol is still split by day of window start before the comparison.
    """
    p = with_previous(
        averages,
        key=["symbol"],
        order=["window_start"],
        carry=["avg_price", "window_start"],
        bucket=time_bucket(F.col("window_start"), bucket_seconds),
    )
    return p.where(is_move(F.col("avg_price"), F.col("previous_avg_price"), threshold)).select(
        "symbol",
        "window_start",
        "window_end",
        F.col("avg_price").alias("current_avg"),
        F.col("previous_avg_price").alias("previous_avg"),
        F.col("previous_window_start"),
        change_percent(F.col("avg_price"), F.col("previous_avg_price")).alias("change_percent"),
        "data_points",
    )


def running_window_averages(batched_ticks: DataFrame, duration: str) -> DataFrame:
    """Per (symbol, window, batch that adds to it): the window's average over batches so far.

    Sums per (symbol, window, batch) are accumulated over the batches of that
    window only, so each group holds the few batches one window spans.
    """
    return running_averages(window_sums(batched_ticks, duration, extra=["batch_id"]))


def running_averages(s: DataFrame, *extra: str) -> DataFrame:
    """Add up each window's sums over the batches so far; ``extra`` columns are passed on."""
    upto = Window.partitionBy("symbol", "window_start").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    exact = F.when(F.count("sum_price").over(upto) == F.count(F.lit(1)).over(upto), F.try_sum("sum_price").over(upto))
    return s.select(
        "symbol",
        "window_start",
        "window_end",
        "batch_id",
        exact_average(exact, F.sum("data_points").over(upto), F.sum("float_sum").over(upto)).alias("avg_price"),
        F.sum("data_points").over(upto).alias("data_points"),
        *extra,
    )


def running_window_alerts(running: DataFrame, threshold: float, bucket_seconds: int = 86400, by_arrival: bool = False) -> DataFrame:
    """Compare each update of a window average with the symbol's preceding update, even in one window.

    Updates are ordered by window and then batch, or the other way round with ``by_arrival``.
    """
    p = with_previous(
        running,
        key=["symbol"],
        order=["batch_id", "window_start"] if by_arrival else ["window_start", "batch_id"],
        carry=["avg_price"],
        bucket=F.floor(F.col("batch_id") / 64) if by_arrival else time_bucket(F.col("window_start"), bucket_seconds),
    )
    return p.where(is_move(F.col("avg_price"), F.col("previous_avg_price"), threshold)).select(
        "symbol",
        "window_start",
        "window_end",
        "batch_id",
        F.col("avg_price").alias("current_avg"),
        F.col("previous_avg_price").alias("previous_avg"),
        change_percent(F.col("avg_price"), F.col("previous_avg_price")).alias("change_percent"),
        "data_points",
    )


def sliding_averages(hourly: DataFrame, hours: dict[str, int]) -> DataFrame:
    """Averages over the last hours, at every full hour whose shortest period holds ticks.

    ``hourly`` has the sums of :func:`window_sums` for one-hour windows, so each
    tick is added up once however many periods overlap. ``hours`` maps a name to
    a period's length. Returns ``symbol, hour`` and, per name, ``<name>_avg``,
    ``<name>_sum`` (exact, or null for prices without one) and ``<name>_count``.
    A symbol has one row per hour here, however many ticks it has.
    """
    sums = ["sum_price", "float_sum", "data_points"]
    number = F.floor(F.unix_seconds("window_end") / 3600)
    steps = F.explode(F.sequence(F.lit(0), F.lit(min(hours.values()) - 1))).alias("_step")
    own = hourly.select("symbol", number.alias("_end"), *sums, steps)
    own = own.select("symbol", (F.col("_end") + F.col("_step")).alias("_hour"), *(F.when(F.col("_step") == 0, F.col(c)).alias(c) for c in sums))
    # An hour has sums of its own at most once; the other rows only say that it needs an average.
    points = own.groupBy("symbol", "_hour").agg(*(F.max(c).alias(c) for c in sums))
    out = [F.col("symbol"), F.timestamp_seconds(F.col("_hour") * 3600).alias("hour")]
    for name, length in hours.items():
        last = Window.partitionBy("symbol").orderBy("_hour").rangeBetween(1 - length, 0)
        exact = F.when(F.count("sum_price").over(last) == F.count("data_points").over(last), F.try_sum("sum_price").over(last))
        count = F.sum("data_points").over(last)
        out += [exact_average(exact, count, F.sum("float_sum").over(last)).alias(f"{name}_avg"), exact.alias(f"{name}_sum"), count.alias(f"{name}_count")]
    return points.select(*out)
