"""The tick history: every real tick once, tied to its asset and stored by day.

Retries and replays of a message have the same body, so one body is one tick.
What can't be a tick, or belongs to no known asset, is kept beside the history.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.wire import parse_ticks
from tickbars.operators.ordered import exact_median
from tickbars.operators.quality import quarantine_reason
from tickbars.session import has_files

#: Full-width forms of the ASCII signs from ! to ~, and a to z, as upper-case ASCII.
WIDE = "".join(map(chr, [*range(0xFF01, 0xFF5F), *range(ord("a"), ord("z") + 1)]))
NARROW = "".join(chr(ord(c) - 0xFEE0 if c > "~" else ord(c)).upper() for c in WIDE)

HISTORY, REJECTED, UNKNOWN = "history", "rejected", "unknown"
COLUMNS = {
    HISTORY: ["day", "event_time", "symbol", "price", "market_cap", "volume", "kpartition", "msg_offset"],
    REJECTED: ["day", "value", "reason", "kpartition", "msg_offset"],
    UNKNOWN: ["day", "event_time", "symbol", "price", "market_cap", "volume", "kpartition", "msg_offset"],
}


def clean_symbol(symbol: Column) -> Column:
    """A symbol without white space of any kind, in upper-case ASCII where it
    has full-width or lower-case letters. Other letters stay."""
    return F.translate(F.regexp_replace(symbol, r"\p{IsWhite_Space}", ""), WIDE, NARROW)


def distinct_ticks(messages: DataFrame) -> DataFrame:
    """One parsed tick per message body, at its earliest position in the log."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    bodies = messages.groupBy("value").agg(first)
    keep = [F.col("value").cast("string").alias("body"), F.col("first.timestamp").alias("broker_time"), F.col("first.partition").alias("kpartition"),
            F.col("first.offset").alias("msg_offset")]
    return parse_ticks(bodies, keep).withColumnRenamed("body", "value")


def with_asset(ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Add ``asset`` and ``supply`` of the asset with the tick's symbol, or else
    with its cleaned-up symbol; NULL if there is none. Spark broadcasts the asset
    list while it is small."""
    known = assets.select(F.col("symbol").alias("asset"), "supply")
    exact = known.select(F.col("asset").alias("_exact"), F.col("supply").alias("_supply"))
    joined = ticks.join(exact, F.col("symbol") == F.col("_exact"), "left").join(known, clean_symbol(F.col("symbol")) == F.col("asset"), "left")
    found = F.col("_exact").isNotNull()
    return joined.select(*ticks.columns, F.coalesce("_exact", "asset").alias("asset"), F.when(found, F.col("_supply")).otherwise(F.col("supply")).alias("supply"))


def classify_ticks(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Every distinct message with its ``kind``: part of the history, rejected
    (with a reason) or of an unknown symbol. ``day`` is the UTC date of the event
    time or, without one, of the message. In the history, ``symbol`` is the
    asset's and ``market_cap`` is price times supply."""
    t = with_asset(quarantine_reason(distinct_ticks(messages)), assets)
    kind = F.when(F.col("reason").isNotNull(), REJECTED).when(F.col("asset").isNull(), UNKNOWN).otherwise(HISTORY)
    real = F.col("kind") == HISTORY
    return t.withColumn("kind", kind).select(
        "kind", F.to_date(F.coalesce("event_time", "broker_time")).alias("day"), "event_time",
        F.when(real, F.col("asset")).otherwise(F.col("symbol")).alias("symbol"), "price",
        F.when(real, F.col("price") * F.col("supply").cast("double")).otherwise(F.col("market_cap")).alias("market_cap"),
        "volume", F.when(~real, F.col("value")).alias("value"), "reason", "supply", "kpartition", "msg_offset")


def store_history(classified: DataFrame, root: str) -> None:
    """Store classified ticks under ``root``, one folder per run, kind and day.

    Each day that they hold replaces that day of earlier runs, in all three
    tables; other days stay. So pass whole days. Files of earlier runs are left
    in place, and a run counts only once all of it is written: readers never see
    half of one, and a failed run can simply be repeated.
    """
    spark = classified.sparkSession
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:6]}"
    rows = f"{root}/rows/run={run}"
    classified.drop("supply").hint("rebalance", "kind", "day").write.partitionBy("kind", "day").parquet(rows)
    days = spark.read.schema("kind string, day date").parquet(rows).select("day").distinct()
    days.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{root}/days")


def read_history(spark: SparkSession, root: str, kind: str = HISTORY) -> DataFrame:
    """The stored history, or the ``rejected`` or ``unknown`` ticks beside it,
    each day as its newest run left it."""
    schema = ("event_time timestamp, symbol string, price double, market_cap double, volume double, value string, reason string, "
              "kpartition int, msg_offset long, run string, kind string, day date")
    if not has_files(spark, f"{root}/days"):
        return spark.createDataFrame([], schema).select(*COLUMNS[kind])
    newest = spark.read.parquet(f"{root}/days").groupBy("day").agg(F.max("run").alias("run"))
    rows = spark.read.schema(schema).parquet(f"{root}/rows").where(F.col("kind") == kind)
    return rows.join(newest, ["day", "run"]).select(*COLUMNS[kind])


def refresh_assets(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """The asset list with the assets that trade but aren't listed, and with
    missing supplies filled in.

    A supply is the median of market cap over price in the asset's ticks. New
    assets have their cleaned-up symbol, no name, and price and time of their
    first tick. Listed values stay, so a second run changes nothing.
    """
    ticks = with_asset(quarantine_reason(distinct_ticks(messages)), assets).where("reason IS NULL").where(F.col("price") < float("inf"))
    traded = ticks.withColumn("key", F.coalesce("asset", clean_symbol(F.col("symbol")))).where("key <> ''")
    first = F.min(F.struct("event_time", "kpartition", "msg_offset", "price")).alias("first")
    new = traded.where("asset IS NULL").groupBy("key").agg(first)
    implied = F.when((F.col("market_cap") > 0) & (F.col("market_cap") < float("inf")), F.col("market_cap") / F.col("price"))
    supplies = exact_median(traded.where("supply IS NULL").withColumn("implied", implied), "key", "implied")
    whole = F.round("median")
    supplies = supplies.select("key", F.when(whole < 2.0 ** 63, whole.try_cast("long")).alias("implied"))
    listed = assets.select(F.col("symbol").alias("key"), "asset_name", "base_price", "supply", "listed_at")
    added = new.select("key", F.lit(None).cast("string"), "first.price", F.lit(None).cast("long"), "first.event_time")
    return listed.union(added).join(supplies, "key", "left").select(
        F.col("key").alias("symbol"), "asset_name", "base_price", F.coalesce("supply", "implied").alias("supply"), "listed_at")
