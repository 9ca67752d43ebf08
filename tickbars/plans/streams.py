"""Streaming jobs over the message log, replayed from its stored copy.

Every job starts real Structured Streaming queries with checkpoints in a
fresh folder under ``spark.checkpoint.dir`` and returns what its sink holds
afterwards, read back as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.wire import parse_ticks
from tickbars.operators import lateness as L
from tickbars.operators import quality as Q
from tickbars.operators.ticks import with_market_cap
from tickbars.plans import ticks as TJ
from tickbars.plans.inputs import assets, messages, position_columns, table
from tickbars.schemas import BAR, STORED_TICK
from tickbars.session import new_work_dir, table_path, use_utc
from tickbars.sources.log import stream_stored_log
from tickbars.sources.text import scan_delimited
from tickbars.streaming import alerts, changes, sinks
from tickbars.streaming.bars import bar_stream, stored_tick_layout
from tickbars.streaming.replay import STATE_PARTITIONS, deliver, hourly_slice, replay, stage_slices


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    path = table_path(tables_dir, "tick_messages")
    return stream_stored_log(spark, path, spark.read.parquet(path).schema)


def _read_bars(spark: SparkSession, path: str) -> DataFrame:
    return scan_delimited(spark, path, BAR)


def run_bar_files_job(messages_stream: DataFrame, out: str, checkpoint: str,
                      interval: str | None = "10 seconds", available_now: bool = False,
                      max_records: int = 10_000, writers: int = 1):
    """The main streaming job: closed one-minute bars appended as headerless
    CSV, at most ``max_records`` rows per file, restartable from
    ``checkpoint``. Live use: a Kafka source and the 10-second timer. The few
    bars that close in a trigger go through ``writers`` tasks, so that not
    every state partition leaves a small file."""
    return sinks.sink_csv(bar_stream(messages_stream), out, checkpoint, interval=interval,
                          available_now=available_now, max_records=max_records, writers=writers)


#: Writing tasks where one trigger closes the bars of a whole log.
REPLAY_WRITERS = 8


def stream_ticks_to_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log in one trigger; the sink then holds the closed bars."""
    work = new_work_dir(spark, "bar-files-job")
    sinks.finish(run_bar_files_job(_log_stream(spark, tables_dir), f"{work}/out",
                                   f"{work}/checkpoint", available_now=True, writers=REPLAY_WRITERS))
    return _read_bars(spark, f"{work}/out")


STREAM_TICKS_TO_BAR_FILES_SQL = TJ.with_parsed("""
SELECT * FROM (
SELECT strftime(w, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(w + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(count(symbol) AS INTEGER) AS trade_count, w
FROM (SELECT *, date_trunc('minute', event_time) AS w FROM parsed WHERE event_time IS NOT NULL)
GROUP BY w, symbol)
WHERE w + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM parsed) - INTERVAL 1 MINUTE
""")


def _without_w(sql: str) -> str:
    return f"SELECT window_start, window_end, symbol, avg_price, min_price, max_price, trade_count FROM ({sql})"


STREAM_TICKS_TO_BAR_FILES_SQL = _without_w(STREAM_TICKS_TO_BAR_FILES_SQL)


BAR_KEY = ("window_start", "symbol")


def stream_live_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update mode: each batch's changed bars are kept and printed; the result
    is the last version of every bar."""
    work = new_work_dir(spark, "live-bars")
    keep = changes.write_changes(f"{work}/table", BAR_KEY)

    def keep_and_print(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        sinks.print_rows(batch.sparkSession.read.schema(batch.schema).parquet(f"{work}/table/changes/batch={batch_id}"))

    sinks.finish(sinks.sink_batches(bar_stream(_log_stream(spark, tables_dir)), keep_and_print, f"{work}/checkpoint"))
    return changes.read_latest(spark, f"{work}/table", BAR_KEY)


STREAM_LIVE_BARS_SQL = TJ.PRICE_BARS_SQL


def console_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the running bars each batch changed; returns the progress of
    the printing query (batch id, input rows, state rows)."""
    work = new_work_dir(spark, "console-bars")
    q = sinks.finish(sinks.sink_console(bar_stream(_log_stream(spark, tables_dir)),
                                        available_now=True, checkpoint=f"{work}/checkpoint"))
    rows = [(p["batchId"], p["numInputRows"],
             sum(s.get("numRowsTotal", 0) for s in p.get("stateOperators", [])))
            for p in q.recentProgress]
    return spark.createDataFrame(rows, "batch_id long, input_rows long, state_rows long")


def stream_bars_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plan, two sinks: live bars to the console (update mode) and final
    bars to CSV (append mode, own checkpoint). Returns the CSV rows."""
    work = new_work_dir(spark, "fan-out")
    bars = bar_stream(_log_stream(spark, tables_dir))
    sinks.fan_out([
        lambda: sinks.sink_console(bars, available_now=True, checkpoint=f"{work}/console-ck"),
        lambda: sinks.sink_csv(bars, f"{work}/out", f"{work}/csv-ck", available_now=True),
    ])
    return _read_bars(spark, f"{work}/out")


STREAM_BARS_FAN_OUT_SQL = STREAM_TICKS_TO_BAR_FILES_SQL


def timed_trigger_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final bars written by batches on a ten-second processing-time timer;
    runs until the replayed log is consumed."""
    work = new_work_dir(spark, "timed-bars")
    q = run_bar_files_job(_log_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint",
                          interval="10 seconds")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return _read_bars(spark, f"{work}/out")


def land_parsed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed tick appended as headerless CSV in the stored tick layout,
    with a checkpoint of its own; returns the landed folder read back."""
    work = new_work_dir(spark, "landed-ticks")
    ticks = stored_tick_layout(parse_ticks(_log_stream(spark, tables_dir)))
    sinks.finish(sinks.sink_csv(ticks, f"{work}/ticks", f"{work}/checkpoint", available_now=True))
    return scan_delimited(spark, f"{work}/ticks", STORED_TICK)


LAND_PARSED_TICKS_SQL = TJ.with_parsed("""
SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, symbol, price AS price_usd,
       market_cap AS marketcap_usd, volume AS volume24h FROM parsed
""")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated log positions dropped in a stream, state bounded by a
    10-minute watermark on broker time; appended to a folder."""
    work = new_work_dir(spark, "dedupe-stream")
    msgs = _log_stream(spark, tables_dir)
    distinct = (msgs.withWatermark("timestamp", "10 minutes")
                .dropDuplicatesWithinWatermark(["partition", "offset"]))
    sinks.finish(sinks.sink_parquet(distinct, f"{work}/out", f"{work}/checkpoint"))
    out = spark.read.parquet(f"{work}/out")
    return out.select(F.col("topic"), F.col("partition").alias("kpartition"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_time"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


STREAM_DEDUPE_MESSAGES_SQL = TJ.DEDUPE_MESSAGES_SQL


def stream_enrich_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live ticks joined to the static asset list (stream-static join)."""
    work = new_work_dir(spark, "enrich-stream")
    enriched = with_market_cap(parse_ticks(_log_stream(spark, tables_dir)),
                               assets(spark, tables_dir))
    sinks.finish(sinks.sink_parquet(enriched, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


STREAM_ENRICH_MARKET_CAP_SQL = TJ.WITH_MARKET_CAP_SQL


def stream_tick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks per hour and symbol in complete mode: every batch rewrites the
    whole (small) table from checkpointed state. No watermark."""
    work = new_work_dir(spark, "tick-counts")
    ticks = parse_ticks(_log_stream(spark, tables_dir)).where(F.col("event_time").isNotNull())
    counts = (ticks.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "symbol")
              .agg(F.count(F.lit(1)).alias("ticks")))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/table/batch={batch_id}")

    sinks.finish(sinks.sink_batches(counts, refresh, f"{work}/checkpoint", output_mode="complete"))
    return latest_version(spark.read.parquet(f"{work}/table"))


def latest_version(versions: DataFrame) -> DataFrame:
    """Rows of the newest ``batch`` partition of a versioned table."""
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")


STREAM_TICK_COUNTS_SQL = TJ.with_parsed("""
SELECT date_trunc('hour', event_time) AS hour, symbol, count(*) AS ticks
FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2
""")


def read_tick_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log under the Kafka source's schema. Live use:
    ``tickbars.sources.log.source_kafka`` subscribes by topic name, starts
    at the latest offsets and does not fail on lost offsets."""
    return messages(spark, tables_dir)


READ_TICK_LOG_SQL = """
SELECT msg_key AS key, msg_value AS value, topic, kpartition AS partition, msg_offset AS "offset",
       broker_time AS "timestamp", 0 AS timestampType FROM tick_messages
"""

# ----------------------------------------- hourly deliveries and lateness


def _hourly_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.classify_late(TJ.ticks(spark, tables_dir), F.date_trunc("hour", "broker_time"))


def bound_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the log delivered in broker-hour batches under a one-minute
    watermark, with the count of ticks each bar lost to lateness."""
    path = new_work_dir(spark, "delivered-bars")
    L.delivered_bars(TJ.ticks(spark, tables_dir), F.date_trunc("hour", "broker_time")).write.parquet(path)
    return L.lateness_bars(spark.read.parquet(path))


# Lateness rule in SQL: per delivery hour the watermark in force is the
# greatest earlier event time minus one minute.
LATE_CTE = """
, t AS (SELECT *, @BATCH@ AS batch, date_trunc('minute', event_time) AS w
        FROM parsed WHERE event_time IS NOT NULL),
marks AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 1 MINUTE AS w_start
          FROM (SELECT batch, max(event_time) AS mx FROM t GROUP BY batch)),
c AS (SELECT t.*, coalesce(t.w + INTERVAL 1 MINUTE <= m.w_start, false) AS dropped
      FROM t JOIN marks m USING (batch)),
lb AS (SELECT w, strftime(w, '%Y-%m-%d %H:%M:%S') AS window_start,
              strftime(w + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
              avg(price) FILTER (WHERE NOT dropped) AS avg_price,
              min(price) FILTER (WHERE NOT dropped) AS min_price,
              max(price) FILTER (WHERE NOT dropped) AS max_price,
              CAST(count(symbol) FILTER (WHERE NOT dropped) AS INTEGER) AS trade_count,
              count(*) FILTER (WHERE dropped) AS dropped, count(*) FILTER (WHERE NOT dropped) AS kept
       FROM c GROUP BY w, symbol)
"""
HOURLY_CTE = LATE_CTE.replace("@BATCH@", "date_trunc('hour', broker_time)")
BOUND_LATENESS_SQL = TJ.with_parsed(HOURLY_CTE + """
SELECT window_start, window_end, symbol, avg_price, min_price, max_price, trade_count, dropped FROM lb
""")


def late_ticks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks a one-minute watermark drops, per symbol and broker hour.

    Dropped ticks are first written to a side table of their own (instead
    of being lost); the report is aggregated from that table.
    """
    side = new_work_dir(spark, "late-ticks")
    late = _hourly_ticks(spark, tables_dir).where("dropped")
    (late.select("symbol", "event_time", "broker_time", "kpartition", "msg_offset", "price")
     .write.parquet(side))
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / 1e6
    return (spark.read.parquet(side)
            .groupBy("symbol", F.date_trunc("hour", "broker_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("dropped"), F.max(lag).alias("max_lag_seconds")))


LATE_TICKS_REPORT_SQL = TJ.with_parsed(HOURLY_CTE + """
SELECT symbol, date_trunc('hour', broker_time) AS hour, count(*) AS dropped,
       max(epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS max_lag_seconds
FROM c WHERE dropped GROUP BY 1, 2
""")


#: Trigger of a job that takes each delivery as soon as it is there.
AT_ONCE = "0 seconds"


def _deliver_hours(spark: SparkSession, tables_dir: str, work: str, start, partitions: int = STATE_PARTITIONS) -> None:
    """Feed the log to the job ``start(messages_stream)``, one broker hour after the other."""
    stored = table(spark, tables_dir, "tick_messages")
    deliver(spark, stage_slices(stored, hourly_slice(), f"{work}/stage"), f"{work}/inbox", stored.schema, start, partitions)


def stream_final_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode bars of the log replayed in broker-hour deliveries: each
    bar once, when the watermark passes its end."""
    work = new_work_dir(spark, "final-bars")
    _deliver_hours(spark, tables_dir, work, lambda src: run_bar_files_job(src, f"{work}/out", f"{work}/checkpoint", interval=AT_ONCE))
    return _read_bars(spark, f"{work}/out")


_FINAL_SELECT = """
SELECT window_start, window_end, symbol, avg_price, min_price, max_price, trade_count FROM lb
WHERE kept > 0 AND w + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM t) - INTERVAL 1 MINUTE
"""
STREAM_FINAL_BARS_SQL = TJ.with_parsed(HOURLY_CTE + _FINAL_SELECT)


#: The two states of an alert job cost a commit each per partition and batch.
ALERT_PARTITIONS = 4


def _replay_alerts(spark: SparkSession, tables_dir: str, find) -> DataFrame:
    """The alerts that ``find`` makes of the ticks of the hourly replay."""
    work = new_work_dir(spark, "alerts")
    _deliver_hours(spark, tables_dir, work, lambda src: alerts.start_alerts(spark, find(parse_ticks(src)), f"{work}/out", f"{work}/checkpoint", AT_ONCE),
                   ALERT_PARTITIONS)
    return spark.read.parquet(f"{work}/out")


def stream_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five percent that a symbol's bar average moved since its last
    alert, from final bars of the log delivered by the hour."""
    return _replay_alerts(spark, tables_dir, alerts.price_alerts)


# Bars of a symbol in turn, each with the price at the alert before it.
STREAM_PRICE_ALERTS_SQL = TJ.with_parsed(HOURLY_CTE + f"""
, b AS (SELECT symbol, window_start, avg_price, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS n
        FROM ({_FINAL_SELECT}) WHERE symbol IS NOT NULL AND avg_price > 0 AND isfinite(avg_price)),
steps AS (
  SELECT symbol, window_start, avg_price, n, avg_price AS reference, NULL::DOUBLE AS reference_price, 0.0::DOUBLE AS change
  FROM b WHERE n = 1
  UNION ALL
  SELECT symbol, window_start, avg_price, n, CASE WHEN abs(change) >= 0.05 THEN avg_price ELSE reference_price END,
         reference_price, change
  FROM (SELECT b.*, s.reference AS reference_price, round(b.avg_price / s.reference - 1, 6) AS change
        FROM steps s JOIN b ON b.symbol = s.symbol AND b.n = s.n + 1))
SELECT symbol, window_start, reference_price, avg_price, change FROM steps WHERE abs(change) >= 0.05
""").replace("WITH ", "WITH RECURSIVE ", 1)


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every half hour or more without a bar of a symbol, from final bars of
    the log delivered by the hour, as soon as the watermark shows it."""
    return _replay_alerts(spark, tables_dir, alerts.silence_alerts)


STREAM_SILENCE_ALERTS_SQL = TJ.with_parsed(HOURLY_CTE + f"""
, b AS (SELECT symbol, window_end, avg_price, CAST(window_end AS TIMESTAMP) AS over,
               lead(CAST(window_start AS TIMESTAMP)) OVER (PARTITION BY symbol ORDER BY window_start) AS next
        FROM ({_FINAL_SELECT}) WHERE symbol IS NOT NULL)
SELECT symbol, window_end AS silent_since, avg_price FROM b
WHERE (next IS NULL OR next >= over + INTERVAL 30 MINUTE)
  AND over + INTERVAL 30 MINUTE <= (SELECT max(event_time) FROM t) - INTERVAL 1 MINUTE
""")


def restart_bar_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of the appending bar job on one checkpoint, split at the
    midpoint of broker time; the sink must equal one uninterrupted run's."""
    work = new_work_dir(spark, "restart")
    stored = table(spark, tables_dir, "tick_messages")
    span = stored.agg(F.min("broker_time").alias("lo"), F.max("broker_time").alias("hi")).first()
    mid = span["lo"] + (span["hi"] - span["lo"]) / 2
    half = F.when(F.col("broker_time") < F.lit(mid), F.lit("1")).otherwise(F.lit("2"))
    replay(spark, stage_slices(stored, half, f"{work}/stage"), stored.schema,
           lambda src: run_bar_files_job(src, f"{work}/out", f"{work}/checkpoint",
                                         available_now=True))
    return _read_bars(spark, f"{work}/out")


# Two deliveries split at the midpoint of broker time.
RESTART_BAR_STREAM_SQL = TJ.with_parsed(LATE_CTE.replace(
    "@BATCH@", "CASE WHEN broker_time < (SELECT min(broker_time) + (max(broker_time) - min(broker_time)) / 2 "
               "FROM tick_messages) THEN 1 ELSE 2 END") + _FINAL_SELECT)


def stream_upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A keyed bar table kept up to date by the hourly replay: every batch
    writes the bars it changed, so late ticks correct stored bars."""
    work = new_work_dir(spark, "upsert-stream")
    merge = changes.write_changes(f"{work}/table", BAR_KEY)
    _deliver_hours(spark, tables_dir, work, lambda src: sinks.sink_batches(bar_stream(src), merge, f"{work}/checkpoint", available_now=False, interval=AT_ONCE))
    return changes.read_latest(spark, f"{work}/table", BAR_KEY)


STREAM_UPSERT_BARS_SQL = TJ.with_parsed(HOURLY_CTE + """
SELECT window_start, window_end, symbol, avg_price, min_price, max_price, trade_count FROM lb
WHERE kept > 0
""")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks to one table, bad messages with a reason to another;
    returns the quarantined rows read back."""
    work = new_work_dir(spark, "quarantine")
    split_bad_messages(spark, tables_dir, work)
    return spark.read.parquet(f"{work}/clean=false").select("kpartition", "msg_offset", "value", "reason")


def split_bad_messages(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write every message of the log to exactly one of two tables under
    ``path``, in one pass: parsed ticks to ``clean=true``, and position, raw text
    and the reason why it is no usable tick to ``clean=false``."""
    keep = position_columns()[:2] + [F.col("value").cast("string").alias("text")]
    marked = Q.quarantine_reason(parse_ticks(messages(spark, tables_dir), keep).withColumnRenamed("text", "value"))
    clean = F.col("reason").isNull()
    (marked.withColumn("clean", clean).withColumn("value", F.when(~clean, F.col("value")))
     .write.partitionBy("clean").parquet(path))


QUARANTINE_BAD_MESSAGES_SQL = TJ.with_parsed("""
, r AS (SELECT kpartition, msg_offset, value,
   CASE WHEN value IS NULL THEN 'null_message' WHEN value = '' THEN 'blank'
        WHEN event_time IS NULL THEN 'no_time' WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
        WHEN price IS NULL THEN 'bad_price' WHEN isnan(price) OR price <= 0 THEN 'nonpositive_price'
   END AS reason FROM parsed)
SELECT * FROM r WHERE reason IS NOT NULL
""")
