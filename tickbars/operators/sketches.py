"""Approximate summaries for dashboards over the whole history.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are partial aggregates: each task builds a
small sketch and only sketches are shuffled and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most 1 / ACCURACY of the count.
ACCURACY = 10_000
# Symbols that a day's sketch tracks: estimates are off by 0.2 % of the day at most.
TRACKED = 2048


def approx_distinct_symbols(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per UTC hour of event time."""
    t = ticks.where(F.col("event_time").isNotNull() & F.col("symbol").isNotNull())
    return (t.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.approx_count_distinct("symbol", rsd).alias("symbols")))


def approx_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile price per symbol, and the
    exact tick count."""
    t = ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                    & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], ACCURACY)
    return (t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def feed_lag_quantiles(ticks: DataFrame) -> DataFrame:
    """Delay from event time to log arrival per log partition, in seconds:
    exact count and maximum, estimated median and 99th percentile.

    Expects one row per log position (see ``dedupe_messages``).
    """
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / 1e6
    t = ticks.where(F.col("event_time").isNotNull()).select("kpartition", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.99], ACCURACY)
    return (t.groupBy("kpartition").agg(F.count(F.lit(1)).alias("n"), q.alias("q"),
                                        F.max("lag").alias("max_lag"))
            .select("kpartition", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
                    "max_lag"))


def heavy_hitter_symbols(ticks: DataFrame, share: float = 0.01, tracked: int = TRACKED) -> DataFrame:
    """Per UTC day, every symbol with at least ``share`` of the day's ticks, by a
    frequent-items sketch that keeps ``tracked`` symbols of a day.

    However many symbols there are, no count is too low, and none is too high by
    more than 3.5 / ``tracked`` of the day's ticks. Symbols may thus be returned
    that fall short of ``share`` by that much.
    """
    t = ticks.where(F.col("event_time").isNotNull() & F.col("symbol").isNotNull())
    # Symbols whose estimate reaches the share: 1 / share of them, and some that are estimated too high.
    top = F.expr(f"approx_top_k(symbol, {int(2 / share)}, {tracked})")
    days = t.groupBy(F.to_date("event_time").alias("day")).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (days.select("day", "total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= share * F.col("total"))
            .select("day", F.col("t.item").alias("symbol"), F.col("t.count").alias("est_ticks")))
