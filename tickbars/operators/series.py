"""Per-symbol series over minute bars: returns, volatility, smoothing,
co-movement.

A symbol's bar series holds at most one row per minute of the time span, so
per-symbol windows here are bounded by time, not by tick volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _valid_bars(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("symbol").isNotNull() & F.col("avg_price").isNotNull()
                      & ~F.isnan("avg_price"))


def minute_returns(bars: DataFrame) -> DataFrame:
    """Return from each bar's average price to the next bar's, per symbol.

    Gaps are not filled; a previous average of 0 gives NULL.
    """
    w = Window.partitionBy("symbol").orderBy("window_start")
    prev = F.lag("avg_price").over(w)
    b = _valid_bars(bars).select("symbol", "window_start", "avg_price",
                                 F.lag("window_start").over(w).alias("prev_window_start"),
                                 prev.alias("prev_avg"))
    ret = F.when(F.col("prev_avg") != 0, F.col("avg_price") / F.col("prev_avg") - 1)
    return (b.where(F.col("prev_window_start").isNotNull())
            .select("symbol", "window_start", "prev_window_start", ret.alias("ret")))


def rolling_volatility(returns: DataFrame, rows: int = 30) -> DataFrame:
    """Sample standard deviation of each symbol's last ``rows`` returns."""
    r = returns.where(F.col("ret").isNotNull())
    w = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(-(rows - 1), 0)
    return r.select("symbol", "window_start", F.count("ret").over(w).cast("int").alias("n"),
                    F.stddev_samp("ret").over(w).alias("volatility"))


# Over a chunk of bars, weights change by a factor of about exp(30), which keeps
# them in range, and what is weighed by less than exp(-42) no longer counts.
CHUNK_DECAY, FORGOTTEN = 30.0, 42.0


def ewma_prices(bars: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each symbol's bar averages:
    first = avg_price, then alpha x avg_price + (1 - alpha) x previous.

    The whole series counts, to the precision of a double, for any ``alpha`` in
    (0, 1]. Each chunk of bars is summed with weights scaled to its first bar;
    only its last value is carried, to the few chunks after it.
    """
    b = _valid_bars(bars).select("symbol", "window_start", "avg_price")
    if alpha == 1:
        return b.withColumn("ewma", F.col("avg_price"))
    keep, decay = F.lit(1.0 - alpha), -math.log1p(-alpha)
    size = max(1, int(CHUNK_DECAY / decay))
    pos = F.row_number().over(Window.partitionBy("symbol").orderBy("window_start")) - 1
    b = b.withColumn("_pos", pos).withColumn("_chunk", F.floor(F.col("_pos") / size)).withColumn("_k", F.col("_pos") % size)
    w = Window.partitionBy("symbol", "_chunk").orderBy("_k")
    # The first price of a series counts in full.
    x = F.when(F.col("_pos") == 0, F.col("avg_price")).otherwise(F.col("avg_price") * alpha)
    b = b.withColumn("_in", F.sum(x * F.pow(keep, -F.col("_k"))).over(w) * F.pow(keep, F.col("_k")))
    ends = b.groupBy("symbol", "_chunk").agg(F.max_by("_in", "_k").alias("last"))
    chunks = Window.partitionBy("symbol").orderBy("_chunk")
    carried = [F.coalesce(F.lag("last", k).over(chunks), F.lit(0.0)) * math.exp(-decay * size * (k - 1)) for k in range(1, math.ceil(FORGOTTEN / (decay * size)) + 2)]
    carry = ends.select("symbol", "_chunk", sum(carried).alias("_carry"))
    return (b.join(carry, ["symbol", "_chunk"])
            .select("symbol", "window_start", "avg_price", (F.col("_in") + F.col("_carry") * F.pow(keep, F.col("_k") + 1)).alias("ewma")))
