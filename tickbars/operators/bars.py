"""Per-symbol event-time bars: average, low, high and tick count per window.

The same functions serve batch and streaming: a streaming caller applies its
watermark to ``event_time`` first. Aggregation is a hash aggregate with a
partial (map-side) step, so one shuffle on (window, symbol) moves only one
partial row per key and task, however skewed a symbol is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickbars.functions.wire import as_text_time, text_time_or_null
from tickbars.schemas import BAR_COLUMNS


def bar_aggregates(price: str = "price", symbol: str = "symbol") -> list[Column]:
    """avg/min/max over non-NULL prices and the count of non-NULL symbols.

    NaN orders above every number in Spark, so a NaN price makes avg and max
    NaN while min stays the lowest real price. A tick with a bad price still
    counts; a NULL-symbol bar counts 0.
    """
    return [F.avg(price).alias("avg_price"), F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.count(symbol).alias("trade_count")]


def flatten_bars(bars: DataFrame, count_name: str = "trade_count",
                 count_type: str = "int", extra: tuple[str, ...] = ()) -> DataFrame:
    """Window struct to text bounds, the 64-bit count as asked, fixed order.

    ``("records", "bigint")`` gives the second stored layout.
    """
    return bars.select(
        as_text_time(F.col("window.start")).alias("window_start"),
        as_text_time(F.col("window.end")).alias("window_end"),
        "symbol", "avg_price", "min_price", "max_price",
        F.col("trade_count").cast(count_type).alias(count_name), *extra)


def window_bars(ticks: DataFrame, duration: str = "1 minute",
                slide: str | None = None) -> DataFrame:
    """Bars keyed by the ``window`` struct (for streaming and further work).

    Ticks with NULL event_time join no window. Windows are half-open and
    aligned to the epoch, i.e. whole UTC minutes and hours.
    """
    win = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    return ticks.groupBy(win.alias("window"), "symbol").agg(*bar_aggregates())


def price_bars(ticks: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Flagship bars in the stored bar layout: window_start, window_end,
    symbol, avg_price, min_price, max_price, trade_count (int)."""
    return flatten_bars(window_bars(ticks, duration))


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Bars over whole UTC hours."""
    return price_bars(ticks, "1 hour")


def sliding_bars(ticks: DataFrame, duration: str = "5 minutes",
                 slide: str = "1 minute") -> DataFrame:
    """Overlapping bars of whole steps: each tick counts in every window that
    contains it. Ticks are summed up by step first, and only those sums are
    copied to the windows."""
    steps = ticks.groupBy(F.window("event_time", slide).alias("step"), "symbol").agg(
        F.sum("price").alias("total"), F.count("price").alias("priced"), F.min("price").alias("low"),
        F.max("price").alias("high"), F.count("symbol").alias("ticks"))
    bars = steps.groupBy(F.window("step.start", duration, slide).alias("window"), "symbol").agg(
        F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"), F.min("low").alias("min_price"),
        F.max("high").alias("max_price"), F.sum("ticks").alias("trade_count"))
    return flatten_bars(bars)


def ohlc_bars(ticks: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Minute bars with open and close prices.

    Open/close are the priced ticks with the least/greatest
    (event_time, kpartition, msg_offset); taken with ``min``/``max`` over a
    struct, so they stay partial aggregates and need no sort or extra pass.
    """
    priced = F.when(F.col("price").isNotNull(),
                    F.struct("event_time", "kpartition", "msg_offset", "price"))
    bars = (ticks.groupBy(F.window("event_time", duration).alias("window"), "symbol")
            .agg(*bar_aggregates(), F.min(priced).alias("first"), F.max(priced).alias("last")))
    return bars.select(
        as_text_time(F.col("window.start")).alias("window_start"),
        as_text_time(F.col("window.end")).alias("window_end"),
        "symbol", F.col("first.price").alias("open_price"), "min_price", "max_price",
        F.col("last.price").alias("close_price"), "avg_price", F.col("trade_count").cast("int"))


def gap_filled_bars(bars: DataFrame, step: str = "1 minute") -> DataFrame:
    """A regular per-symbol series: every minute from a symbol's first to its
    last bar. Missing minutes repeat the last known average price.

    Each bar is repeated up to the next bar of its symbol, so the bars are
    read once and nothing is joined. A symbol's series holds one row per
    minute of the span, so a partition is bounded by time, not by tick volume.
    """
    by_time = Window.partitionBy("symbol").orderBy("ws")
    interval = F.expr(f"interval {step}")
    b = (bars.withColumn("ws", text_time_or_null(F.col("window_start")))
         .where(F.col("symbol").isNotNull() & F.col("ws").isNotNull())
         .withColumn("carried", F.last("avg_price", ignorenulls=True)
                     .over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("until", F.greatest("ws", F.lead("ws").over(by_time) - interval)))
    series = b.withColumn("at", F.explode(F.sequence("ws", "until", interval)))
    filled = F.col("at") > F.col("ws")
    return series.select(
        as_text_time(F.col("at")).alias("window_start"),
        as_text_time(F.col("at") + interval).alias("window_end"),
        "symbol",
        *[F.when(filled, F.col("carried")).otherwise(F.col(c)).alias(c)
          for c in ("avg_price", "min_price", "max_price")],
        F.when(filled, F.lit(0)).otherwise(F.col("trade_count")).cast("int").alias("trade_count"),
        filled.alias("filled"))


def rollup_bars(bars: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Roll stored minute bars up to longer bars without going back to ticks.

    The average is weighted by trade count (the exact tick mean when the
    minute bars are exact); repeated rows count each time.
    """
    b = bars.withColumn("ws", text_time_or_null(F.col("window_start"))).where(F.col("ws").isNotNull())
    weighted = (F.col("avg_price").isNotNull() & F.col("trade_count").isNotNull()
                & (F.col("trade_count") > 0))
    out = (b.groupBy(F.window("ws", duration).alias("window"), "symbol")
           .agg(F.sum(F.when(weighted, F.col("avg_price") * F.col("trade_count"))).alias("pv"),
                F.sum(F.when(weighted, F.col("trade_count").cast("bigint"))).alias("wn"),
                F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
                F.sum(F.col("trade_count").cast("bigint")).alias("trade_count"),
                F.count(F.lit(1)).alias("bar_count")))
    return out.select(
        as_text_time(F.col("window.start")).alias("window_start"),
        as_text_time(F.col("window.end")).alias("window_end"),
        "symbol", (F.col("pv") / F.col("wn")).alias("avg_price"),
        "min_price", "max_price", "trade_count", "bar_count")


__all__ = ["BAR_COLUMNS", "bar_aggregates", "flatten_bars", "window_bars", "price_bars",
           "hourly_bars", "sliding_bars", "ohlc_bars", "gap_filled_bars", "rollup_bars"]
