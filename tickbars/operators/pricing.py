"""Price paths from returns, and drawdowns along them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.ordered import running_max, running_product

PATH_ORDER = ["step_time", "move_id"]


def compound_prices(moves: DataFrame, assets: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each symbol's price path: base_price x running product of (1 + r).

    The first move already includes its own return; a NULL return counts as
    0; market_cap = price x supply. Repeated moves count once, moves without
    a time are left out, unknown symbols keep NULL prices. The running
    product is taken per (symbol, ``bucket``) and chained across buckets.
    """
    distinct = moves.dropDuplicates(["move_id"]).where(F.col("step_time").isNotNull())
    path = running_product(distinct, "symbol", PATH_ORDER, F.date_trunc(bucket, "step_time"),
                           1 + F.coalesce(F.col("r"), F.lit(0.0)), "growth")
    base = assets.select("symbol", "base_price", "supply")
    price = F.col("base_price") * F.col("growth")
    return (path.join(base, "symbol", "left")
            .select("move_id", "symbol", "step_time", "r", price.alias("price"),
                    (price * F.col("supply").cast("double")).alias("market_cap")))


def max_drawdown(path: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per symbol: the largest fall from a running peak along the path.

    The running peak is a running max of (price, -time) so it also carries
    the time the peak was first reached. Rows whose peak is not positive are
    skipped; among equal drawdowns the earliest trough wins.
    """
    p = path.where(F.col("price").isNotNull())
    peak = F.struct(F.col("price").alias("p"), (-F.unix_micros("step_time")).alias("t"))
    run = running_max(p, "symbol", PATH_ORDER, F.date_trunc(bucket, "step_time"), peak, "peak")
    dd = (run.where(F.col("peak.p") > 0)
          .withColumn("dd", 1 - F.col("price") / F.col("peak.p")))
    worst = F.max(F.struct("dd", (-F.unix_micros("step_time")).alias("nt"),
                           (-F.col("move_id")).alias("nm"),
                           F.col("step_time").alias("trough_time"),
                           F.col("peak.t").alias("peak_t")))
    return (dd.groupBy("symbol").agg(worst.alias("w"))
            .select("symbol", F.col("w.dd").alias("max_drawdown"),
                    F.timestamp_micros(-F.col("w.peak_t")).alias("peak_time"),
                    F.col("w.trough_time").alias("trough_time")))
