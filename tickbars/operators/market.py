"""The market by the hour: median prices, a chained index and trading rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAST, SLOW = (1, 2, 3), (4, 8, 24)
MARGIN = 1e-6            # by how much the fast mean must exceed the slow one


def hourly_prices(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exact median of each symbol's finite prices in every UTC hour.

    Equal prices are counted before the shuffle, so a group has one row per
    price level, however many ticks it has.
    """
    levels = (history.where(F.col("price") < float("inf"))
              .groupBy("symbol", *keep, F.date_trunc("hour", "event_time").alias("hour"), "price").agg(F.count(F.lit(1)).alias("n")))
    return levels.groupBy("symbol", *keep, "hour").agg(F.percentile("price", 0.5, F.col("n")).alias("price"))


def market_index(prices: DataFrame) -> DataFrame:
    """Index of the whole market from hourly ``prices`` (symbol, supply, hour,
    price), weighted by market capitalisation and 100 in the first hour.

    An asset keeps its last capitalisation through hours without ticks. Each step
    compares only assets that were quoted before, so new ones cause no jump.
    """
    caps = prices.where(F.col("supply") > 0).select("symbol", "hour", (F.col("price") * F.col("supply").cast("double")).alias("cap"))
    # One row per hour of trading: few enough to be numbered in one task.
    numbers = caps.select("hour").distinct().select("hour", F.row_number().over(Window.orderBy("hour")).alias("n"), F.count("*").over(Window.partitionBy()).alias("last"))
    quotes = caps.join(numbers, "hour")
    w = Window.partitionBy("symbol").orderBy("n")
    held = (quotes.withColumn("next", F.lead("n").over(w)).withColumn("before", F.lag("cap").over(w))
            .withColumn("until", F.coalesce(F.col("next") - 1, "last"))
            .select("cap", "before", "n", F.explode(F.sequence(F.col("n").cast("long"), F.col("until").cast("long"))).alias("at")))
    previous = F.when(F.col("at") == F.col("n"), F.col("before")).otherwise(F.col("cap"))
    sums = held.groupBy(F.col("at").alias("n")).agg(
        F.count(F.lit(1)).alias("assets"), F.sum("cap").alias("market_cap"),
        F.sum(F.when(previous.isNotNull(), F.col("cap"))).alias("now"), F.sum(previous).alias("then"))
    level = 100 * F.product(F.coalesce(F.col("now") / F.col("then"), F.lit(1.0))).over(Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
    return sums.join(numbers, "n").select("hour", "assets", "market_cap", level.alias("index_level"))


def backtest_crossovers(prices: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW) -> DataFrame:
    """How moving-average rules would have done on hourly ``prices`` (symbol,
    hour, price), against holding: one row per symbol and rule.

    A rule holds the asset until the next hour while the mean of its latest
    ``fast`` prices exceeds that of the latest ``slow`` ones.
    """
    w = Window.partitionBy("symbol").orderBy("hour")
    mean = {k: F.avg("price").over(w.rowsBetween(1 - k, 0)) for k in {*fast, *slow}}
    rules = F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), (mean[f] > mean[s] * (1 + MARGIN)).alias("held")) for f in fast for s in slow])
    hours = prices.select("symbol", "hour", F.row_number().over(w).alias("n"), (F.lead("price").over(w) / F.col("price")).alias("step"), rules.alias("rules"))
    steps = (hours.where(F.col("step").isNotNull()).select("symbol", "n", "step", F.explode("rules").alias("r")).select("symbol", "n", "step", "r.*")
             .where(F.col("n") >= F.col("slow")))
    before = F.lag("held").over(Window.partitionBy("symbol", "fast", "slow").orderBy("n"))
    marked = steps.withColumn("buys", F.col("held") & ~F.coalesce(before, F.lit(False)))
    return marked.groupBy("symbol", "fast", "slow").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("buys").alias("buys"),
        F.product(F.when(F.col("held"), F.col("step")).otherwise(1.0)).alias("growth"), F.product("step").alias("hold_growth"))
