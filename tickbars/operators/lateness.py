"""The watermark rule of the streaming bar job, stated over a whole table.

A stream delivered in batches keeps one watermark for all symbols: after
each batch it becomes the greatest event time seen so far minus the delay. A
tick is dropped when its window has already closed, i.e. its window end is
at or before the watermark as it stood when its batch began. Structured
Streaming applies this rule but cannot say which ticks it dropped; this
module reproduces the rule with joins and aggregates so that dropped ticks
can be counted and kept aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.wire import as_text_time


def _watermarks(newest: DataFrame, delay: str) -> DataFrame:
    """Per batch, the watermark in force when it begins, from ``newest`` (batch,
    newest event time). One row per batch, so the table stays tiny and is
    broadcast after a size check."""
    before = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return newest.groupBy("batch").agg(F.max("newest").alias("newest")).select(
        "batch", (F.max("newest").over(before) - F.expr(f"interval {delay}")).alias("watermark"))


def classify_late(ticks: DataFrame, batch: Column, delay: str = "1 minute",
                  duration: str = "1 minute") -> DataFrame:
    """Ticks with a parsed event time, plus ``window`` and ``dropped``.

    ``batch`` orders the deliveries (e.g. the broker-time hour).
    """
    t = (ticks.where(F.col("event_time").isNotNull())
         .withColumn("batch", batch)
         .withColumn("window", F.window("event_time", duration)))
    marks = _watermarks(t.select("batch", F.col("event_time").alias("newest")), delay)
    dropped = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    return t.join(marks, "batch").withColumn("dropped", dropped)


def delivered_bars(ticks: DataFrame, batch: Column, duration: str = "1 minute") -> DataFrame:
    """What each batch adds to each bar, summed up. A batch's ticks of one bar
    are kept or dropped together, so lateness can be decided on these sums,
    which are far fewer than the ticks."""
    return (ticks.where(F.col("event_time").isNotNull())
            .groupBy(batch.alias("batch"), F.window("event_time", duration).alias("window"), "symbol")
            .agg(F.sum("price").alias("total"), F.count("price").alias("priced"), F.min("price").alias("low"),
                 F.max("price").alias("high"), F.count("symbol").alias("named"), F.count(F.lit(1)).alias("ticks"),
                 F.max("event_time").alias("newest")))


def lateness_bars(delivered: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Bars over kept ticks, with ``dropped`` = late ticks of the same bar, from
    stored ``delivered_bars``."""
    kept = F.coalesce(F.col("window.end") > F.col("watermark"), F.lit(True))

    def of_kept(name: str) -> Column:
        return F.when(kept, F.col(name))

    bars = (delivered.join(_watermarks(delivered, delay), "batch").groupBy("window", "symbol")
            .agg(F.try_divide(F.sum(of_kept("total")), F.sum(of_kept("priced"))).alias("avg_price"),
                 F.min(of_kept("low")).alias("min_price"), F.max(of_kept("high")).alias("max_price"),
                 F.coalesce(F.sum(of_kept("named")), F.lit(0)).cast("int").alias("trade_count"),
                 F.sum(F.when(kept, 0).otherwise(F.col("ticks"))).alias("dropped")))
    return bars.select(as_text_time(F.col("window.start")).alias("window_start"),
                       as_text_time(F.col("window.end")).alias("window_end"),
                       "symbol", "avg_price", "min_price", "max_price", "trade_count", "dropped")
