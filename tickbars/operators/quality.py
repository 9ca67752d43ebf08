"""Feed hygiene: replays, retries, lost offsets, bad messages, rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ["topic", "kpartition", "msg_offset", "broker_time", "msg_key", "msg_value"]


def dedupe_messages(stored_log: DataFrame) -> DataFrame:
    """One row per log position: consumer replays repeat whole rows."""
    return stored_log.dropDuplicates(["kpartition", "msg_offset"]).select(*LOG_COLUMNS)


def dedupe_ticks(stored_log: DataFrame) -> DataFrame:
    """Producer retries: one row per (key, body), bytes compared, NULL equal
    to NULL; the earliest copy (broker time, then position) is kept."""
    first = F.min(F.struct("broker_time", "kpartition", "msg_offset"))
    return (stored_log.groupBy("msg_key", "msg_value")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("f.kpartition").alias("kpartition"),
                    F.col("f.msg_offset").alias("msg_offset"),
                    F.col("f.broker_time").alias("broker_time"),
                    "msg_key", "msg_value", "copies"))


def offset_gaps(stored_log: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets between present ones, per log partition.

    A log has few partitions, each holding a big slice of the data, so the
    offsets are split into fixed buckets: gaps inside a bucket come from a
    windowed ``lead`` per (partition, bucket), gaps across buckets from one
    min/max row per bucket.
    """
    offsets = (stored_log.select("kpartition", "msg_offset").dropDuplicates()
               .withColumn("bucket", F.floor(F.col("msg_offset") / bucket_size)))
    w = Window.partitionBy("kpartition", "bucket").orderBy("msg_offset")
    inside = (offsets.select("kpartition", F.col("msg_offset").alias("a"),
                             F.lead("msg_offset").over(w).alias("b")))
    spans = offsets.groupBy("kpartition", "bucket").agg(F.min("msg_offset").alias("lo"),
                                                        F.max("msg_offset").alias("hi"))
    wb = Window.partitionBy("kpartition").orderBy("bucket")
    across = spans.select("kpartition", F.col("hi").alias("a"), F.lead("lo").over(wb).alias("b"))
    pairs = inside.unionByName(across).where(F.col("b") > F.col("a") + 1)
    return pairs.select("kpartition", (F.col("a") + 1).alias("first_missing"),
                        (F.col("b") - 1).alias("last_missing"),
                        (F.col("b") - F.col("a") - 1).alias("missing"))


def quarantine_reason(ticks: DataFrame) -> DataFrame:
    """Add ``reason``: why a parsed message is not a clean tick, else NULL.

    Needs the decoded text in ``value`` next to the parsed columns.
    """
    reason = (F.when(F.col("value").isNull(), "null_message")
              .when(F.col("value") == "", "blank")
              .when(F.col("event_time").isNull(), "no_time")
              .when(F.col("symbol").isNull() | (F.col("symbol") == ""), "no_symbol")
              .when(F.col("price").isNull(), "bad_price")
              .when(F.isnan("price") | (F.col("price") <= 0), "nonpositive_price"))
    return ticks.withColumn("reason", reason)


def tick_quality_report(ticks: DataFrame) -> DataFrame:
    """Per broker-time hour: messages and how many fail each parsing check.

    Copies of one log position are identical, so rows are first folded per
    position (partial aggregate), then per hour.
    """
    per_position = (ticks.groupBy(F.date_trunc("hour", "broker_time").alias("hour"),
                                  "kpartition", "msg_offset")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.col("value").isNull().cast("long")).alias("null_value"),
                         F.sum(F.col("event_time").isNull().cast("long")).alias("no_time"),
                         F.sum((F.col("symbol").isNull() | (F.col("symbol") == ""))
                               .cast("long")).alias("no_symbol"),
                         F.sum(F.col("price").isNull().cast("long")).alias("bad_price"),
                         F.sum(F.isnan("price").cast("long")).alias("nan_price")))
    return (per_position.groupBy("hour")
            .agg(F.sum("n").alias("messages"), F.sum("null_value").alias("null_value"),
                 F.sum("no_time").alias("no_time"), F.sum("no_symbol").alias("no_symbol"),
                 F.sum("bad_price").alias("bad_price"), F.sum("nan_price").alias("nan_price"),
                 (F.sum("n") - F.count(F.lit(1))).alias("replayed")))


def conflicting_bars(bars: DataFrame) -> DataFrame:
    """Bars stored more than once with different values (NULL equals NULL)."""
    cols = bars.columns
    versions = (bars.where(F.col("window_start").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("window_start", "symbol")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("trade_count").alias("min_count"), F.max("trade_count").alias("max_count"))
            .where(F.col("versions") > 1))


def one_bar_per_key(bars: DataFrame) -> DataFrame:
    """Resolve repeated stored bars: per (window_start, symbol) keep the one
    with the greatest trade count, then greatest average (NULLs last)."""
    rank = F.struct(F.col("trade_count").isNotNull().alias("c0"), F.col("trade_count").alias("c1"),
                    F.col("avg_price").isNotNull().alias("a0"), F.col("avg_price").alias("a1"),
                    *[F.col(c) for c in bars.columns])
    return (bars.where(F.col("window_start").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("window_start", "symbol").agg(F.max(rank).alias("best"))
            .select(*[F.col("best")[c].alias(c) for c in bars.columns]))


def merge_bars(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: every fresh bar, plus each stored bar whose key has none.

    Merging the same fresh bars again gives the same table.
    """
    kept = one_bar_per_key(stored).join(fresh.select("window_start", "symbol"),
                                        ["window_start", "symbol"], "left_anti")
    return fresh.select(*stored.columns).unionByName(kept)
