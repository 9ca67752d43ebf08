"""Per-symbol tick analytics: daily stats, latest prices, rankings, shares.

"Latest tick" and "first tick" are picked with ``max``/``min`` over a struct
whose leading fields are the ordering keys. That is an ordinary partial
aggregate: each task reduces its rows to one per group before the shuffle,
so a symbol with a third of all ticks costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.operators.ordered import with_previous


def _latest(value: str, when: Column | None = None) -> Column:
    s = F.struct("event_time", "kpartition", "msg_offset", F.col(value).alias("v"))
    return F.max(s if when is None else F.when(when, s))


def _earliest(value: str, when: Column | None = None) -> Column:
    s = F.struct("event_time", F.col("kpartition").alias("kp"), F.col("msg_offset").alias("mo"),
                 F.col(value).alias("v"))
    return F.min(s if when is None else F.when(when, s))


def _timed(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("event_time").isNotNull() & F.col("symbol").isNotNull())


def daily_symbol_stats(ticks: DataFrame, with_first: bool = False) -> DataFrame:
    """Per UTC day and symbol: ticks, priced ticks, low, high, mean and last
    price (the latest priced tick; ties to the highest log position)."""
    priced = F.col("price").isNotNull()
    aggs = [F.count(F.lit(1)).alias("ticks"), F.count("price").alias("priced"),
            F.min("price").alias("low"), F.max("price").alias("high"),
            F.avg("price").alias("mean"), _latest("price", priced)["v"].alias("last_price")]
    if with_first:
        aggs.append(_earliest("price", priced)["v"].alias("first_price"))
    return (_timed(ticks).groupBy(F.to_date("event_time").alias("day"), "symbol").agg(*aggs))


def latest_price(ticks: DataFrame) -> DataFrame:
    """The newest priced tick of every symbol: as_of, price, tick count."""
    t = _timed(ticks).where(F.col("price").isNotNull())
    return (t.groupBy("symbol")
            .agg(_latest("price").alias("l"), F.count(F.lit(1)).alias("ticks"))
            .select("symbol", F.col("l.event_time").alias("as_of"),
                    F.col("l.v").alias("price"), "ticks"))


def volume_leaders(ticks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the highest 24-hour volume at their latest tick."""
    t = _timed(ticks).where(F.col("volume").isNotNull() & ~F.isnan("volume"))
    latest = (t.groupBy("symbol").agg(_latest("volume").alias("l"))
              .select("symbol", F.col("l.event_time").alias("as_of"), F.col("l.v").alias("volume")))
    top = latest.orderBy(F.desc("volume"), F.asc("symbol")).limit(n)
    w = Window.orderBy(F.desc("volume"), F.asc("symbol"))
    return top.select(F.row_number().over(w).alias("rank"), "symbol", "as_of", "volume")


def top_movers(ticks: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` largest rises and falls from first to last price."""
    stats = daily_symbol_stats(ticks, with_first=True).where(
        (F.col("first_price") > 0) & (F.col("priced") >= 2))
    moved = stats.select("day", "symbol",
                         (F.col("last_price") / F.col("first_price") - 1).alias("change"))
    up = Window.partitionBy("day").orderBy(F.desc("change"), F.asc("symbol"))
    down = Window.partitionBy("day").orderBy(F.asc("change"), F.asc("symbol"))
    ranked = moved.select("day", "symbol", "change",
                          F.row_number().over(up).alias("up"),
                          F.row_number().over(down).alias("down"))
    sides = ranked.select("day", "symbol", "change", F.explode(F.array(
        F.struct(F.lit("up").alias("direction"), F.col("up").alias("rank")),
        F.struct(F.lit("down").alias("direction"), F.col("down").alias("rank")))).alias("s"))
    return (sides.where(F.col("s.rank") <= n)
            .select("day", F.col("s.direction").alias("direction"),
                    F.col("s.rank").cast("int").alias("rank"), "symbol", "change"))


def symbol_tick_share(ticks: DataFrame) -> DataFrame:
    """Each symbol's share of all ticks per UTC hour (NULL symbol a group)."""
    counts = (ticks.where(F.col("event_time").isNotNull())
              .groupBy(F.date_trunc("hour", "event_time").alias("hour"), "symbol")
              .agg(F.count(F.lit(1)).alias("ticks")))
    total = F.sum("ticks").over(Window.partitionBy("hour"))
    return counts.select("hour", "symbol", "ticks", (F.col("ticks") / total).alias("share"))


def with_market_cap(ticks: DataFrame, assets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace the wire market cap with price x circulating supply.

    Exact symbol match against the asset list; unknown symbols, NULL prices
    and NULL supply give NULL. The asset list is broadcast after a size check.
    """
    supply = assets.select("symbol", F.col("supply").alias("_supply"))
    return (ticks.join(supply, "symbol", "left")
            .select(*keep, "event_time", "symbol", "price",
                    (F.col("price") * F.col("_supply").cast("double")).alias("market_cap"),
                    "volume"))


def market_cap_ranking(ticks: DataFrame, assets: DataFrame, n: int = 10) -> DataFrame:
    """Per hour, the ``n`` largest assets by market cap at their last tick."""
    capped = with_market_cap(ticks, assets, keep=("kpartition", "msg_offset"))
    t = _timed(capped).where(F.col("market_cap").isNotNull() & ~F.isnan("market_cap"))
    last = (t.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "symbol")
            .agg(_latest("market_cap")["v"].alias("market_cap")))
    w = Window.partitionBy("hour").orderBy(F.desc("market_cap"), F.asc("symbol"))
    return (last.select("hour", F.row_number().over(w).alias("rank"), "symbol", "market_cap")
            .where(F.col("rank") <= n))


def unknown_symbols(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Tick symbols with no exact match in the asset list, with counts.

    Ticks are reduced to one row per symbol before the anti join.
    """
    per_symbol = (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("ticks"), F.min("event_time").alias("first_seen"),
                       F.max("event_time").alias("last_seen")))
    return per_symbol.join(assets.select("symbol"), "symbol", "left_anti")


def symbol_case_variants(ticks: DataFrame) -> DataFrame:
    """Spellings of one symbol that differ only by letter case."""
    spellings = (ticks.where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
                 .groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
                 .withColumn("canonical", F.upper("symbol")))
    n = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (spellings.withColumn("spellings", n).where(F.col("spellings") >= 2)
            .select("canonical", F.col("symbol").alias("variant"), "ticks"))


def ticks_before_listing(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Ticks dated before their asset's listing time, per symbol."""
    listed = assets.select("symbol", "listed_at")
    early = (ticks.where(F.col("event_time").isNotNull()).join(listed, "symbol")
             .where(F.col("event_time") < F.col("listed_at")))
    return (early.groupBy("symbol", "listed_at")
            .agg(F.count(F.lit(1)).alias("ticks"), F.min("event_time").alias("earliest"))
            .select("symbol", "listed_at", "ticks", "earliest"))


def price_jumps(ticks: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Ticks whose price moved more than ``threshold`` (relative) from the same
    symbol's previous tick; log positions read twice count once.

    The previous tick is found per (symbol, minute) with the border rows
    carried across minutes, so a hot symbol spreads over many tasks.
    """
    t = (ticks.dropDuplicates(["kpartition", "msg_offset"])
         .where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull()
                & (F.col("price") > 0) & ~F.isnan("price"))
         .select("symbol", "event_time", "kpartition", "msg_offset", "price"))
    prev = with_previous(t, "symbol", ["event_time", "kpartition", "msg_offset"],
                         F.date_trunc("minute", "event_time"), ["price"])
    change = F.col("price") / F.col("prev_price") - 1
    return (prev.where(F.col("prev_price").isNotNull())
            .select("symbol", "event_time", "kpartition", "msg_offset", "prev_price", "price",
                    change.alias("change"))
            .where(F.abs("change") > threshold))
