"""Jobs over the message log: parsing steps, bars and tick analytics.

Each ``*_SQL`` constant states the job's result as plain SQL over the input
tables (DuckDB dialect); the test suite checks the Spark job against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import wire
from tickbars.operators import bars as B
from tickbars.operators import quality as Q
from tickbars.operators import series as S
from tickbars.operators import sketches as K
from tickbars.operators import ticks as T
from tickbars.plans.inputs import assets, messages, table, ticks

# ---------------------------------------------------------------- parsing

# Wire parsing in SQL: split on every comma, drop U+0020 spaces, strict
# decimal numbers, the two ISO time forms.
PARSED_TICKS_SQL = r"""
wire AS (
  SELECT kpartition, msg_offset, broker_time, decode(msg_value) AS value,
         string_split(decode(msg_value), ',') AS f
  FROM tick_messages),
stripped AS (
  SELECT kpartition, msg_offset, broker_time, value,
         replace(f[1], ' ', '') AS raw_time, replace(f[2], ' ', '') AS symbol,
         replace(f[3], ' ', '') AS price_t, replace(f[4], ' ', '') AS cap_t,
         replace(f[5], ' ', '') AS vol_t
  FROM wire),
parsed AS (
  SELECT kpartition, msg_offset, broker_time, value, raw_time, symbol,
    CASE WHEN regexp_full_match(price_t, '@NUM@') THEN TRY_CAST(price_t AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(cap_t, '@NUM@') THEN TRY_CAST(cap_t AS DOUBLE) END AS market_cap,
    CASE WHEN regexp_full_match(vol_t, '@NUM@') THEN TRY_CAST(vol_t AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z')
         THEN TRY_CAST(replace(replace(raw_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time
  FROM stripped)
""".replace("@NUM@", r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)")


def with_parsed(select_sql: str) -> str:
    """A query over the ``parsed`` ticks relation."""
    return "WITH " + PARSED_TICKS_SQL + select_sql


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies as text."""
    return wire.decode_payload(messages(spark, tables_dir))


DECODE_PAYLOAD_SQL = "SELECT decode(msg_value) AS value FROM tick_messages"


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five positional fields of each body, as text."""
    return wire.split_fields(wire.decode_payload(messages(spark, tables_dir)))


SPLIT_FIELDS_SQL = """
SELECT f[1] AS raw_time, f[2] AS symbol, f[3] AS price, f[4] AS market_cap, f[5] AS volume
FROM (SELECT string_split(decode(msg_value), ',') AS f FROM tick_messages)
"""


def strip_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fields with every U+0020 space removed."""
    return wire.strip_spaces(split_fields(spark, tables_dir))


STRIP_SPACES_SQL = with_parsed(
    "SELECT raw_time, symbol, price_t AS price, cap_t AS market_cap, vol_t AS volume FROM stripped")


def cast_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric fields as doubles, unreadable ones NULL."""
    return wire.cast_fields(strip_spaces(spark, tables_dir))


CAST_FIELDS_SQL = with_parsed("SELECT raw_time, symbol, price, market_cap, volume FROM parsed")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw time text and the event time read from it."""
    return wire.parse_event_time(strip_spaces(spark, tables_dir)).select("raw_time", "event_time")


PARSE_EVENT_TIME_SQL = with_parsed("SELECT raw_time, event_time FROM parsed")


def parse_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as a typed tick."""
    return ticks(spark, tables_dir, with_position=False)


PARSE_TICKS_SQL = with_parsed(
    "SELECT raw_time, symbol, price, market_cap, volume, event_time FROM parsed")

# ------------------------------------------------------------------- bars

_BARS_SQL = """
SELECT strftime(w, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(w + INTERVAL @D@, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(count(symbol) AS @T@) AS @C@
FROM (SELECT *, date_trunc('@U@', event_time) AS w FROM parsed WHERE event_time IS NOT NULL)
GROUP BY w, symbol
"""


def _bars_sql(unit: str, count_type: str = "INTEGER", count_name: str = "trade_count") -> str:
    return with_parsed(_BARS_SQL.replace("@D@", f"1 {unit.upper()}").replace("@U@", unit)
                       .replace("@T@", count_type).replace("@C@", count_name))


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per symbol from every parsed message."""
    return B.price_bars(ticks(spark, tables_dir, with_position=False))


PRICE_BARS_SQL = _bars_sql("minute")


def flatten_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars in the second layout, with a 64-bit ``records`` count."""
    t = ticks(spark, tables_dir, with_position=False)
    return B.flatten_bars(B.window_bars(t), count_name="records", count_type="bigint")


FLATTEN_BARS_SQL = _bars_sql("minute", "BIGINT", "records")


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars over whole UTC hours."""
    return B.hourly_bars(ticks(spark, tables_dir, with_position=False))


HOURLY_BARS_SQL = _bars_sql("hour")


def sliding_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars sliding every minute."""
    return B.sliding_bars(ticks(spark, tables_dir, with_position=False))


SLIDING_BARS_SQL = with_parsed("""
SELECT strftime(w, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(w + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CAST(count(symbol) AS INTEGER) AS trade_count
FROM (SELECT p.*, date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE AS w
      FROM parsed p, range(0, 5) r(k) WHERE event_time IS NOT NULL)
GROUP BY w, symbol
""")


def ohlc_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars with open and close prices."""
    return B.ohlc_bars(ticks(spark, tables_dir))


OHLC_BARS_SQL = with_parsed("""
SELECT strftime(w, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(w + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
       first(price ORDER BY event_time, kpartition, msg_offset) FILTER (WHERE price IS NOT NULL) AS open_price,
       min(price) AS min_price, max(price) AS max_price,
       last(price ORDER BY event_time, kpartition, msg_offset) FILTER (WHERE price IS NOT NULL) AS close_price,
       avg(price) AS avg_price, CAST(count(symbol) AS INTEGER) AS trade_count
FROM (SELECT *, date_trunc('minute', event_time) AS w FROM parsed WHERE event_time IS NOT NULL)
GROUP BY w, symbol
""")


def gap_filled_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars with empty minutes filled from the previous bar."""
    return B.gap_filled_bars(price_bars(spark, tables_dir))


GAP_FILLED_BARS_SQL = with_parsed("""
, bars AS (
  SELECT date_trunc('minute', event_time) AS ws, symbol, avg(price) AS avg_price,
         min(price) AS min_price, max(price) AS max_price, CAST(count(symbol) AS INTEGER) AS trade_count
  FROM parsed WHERE event_time IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT symbol, unnest(generate_series(min(ws), max(ws), INTERVAL 1 MINUTE)) AS ws
  FROM bars GROUP BY symbol),
j AS (
  SELECT g.symbol, g.ws, b.avg_price, b.min_price, b.max_price, b.trade_count, b.ws IS NULL AS filled,
         last_value(b.avg_price IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.ws
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
  FROM grid g LEFT JOIN bars b ON g.symbol = b.symbol AND g.ws = b.ws)
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
       CASE WHEN filled THEN carried ELSE avg_price END AS avg_price,
       CASE WHEN filled THEN carried ELSE min_price END AS min_price,
       CASE WHEN filled THEN carried ELSE max_price END AS max_price,
       CASE WHEN filled THEN 0 ELSE trade_count END AS trade_count, filled
FROM j
""")

# ------------------------------------------------------- tick analytics


def daily_symbol_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and symbol: ticks, priced, low, high, mean, last price."""
    return T.daily_symbol_stats(ticks(spark, tables_dir))


DAILY_SYMBOL_STATS_SQL = with_parsed("""
SELECT CAST(event_time AS DATE) AS day, symbol, count(*) AS ticks, count(price) AS priced,
       min(price) AS low, max(price) AS high, avg(price) AS mean,
       last(price ORDER BY event_time, kpartition, msg_offset) FILTER (WHERE price IS NOT NULL) AS last_price
FROM parsed WHERE event_time IS NOT NULL AND symbol IS NOT NULL
GROUP BY 1, 2
""")


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest price of every symbol."""
    return T.latest_price(ticks(spark, tables_dir))


LATEST_PRICE_SQL = with_parsed("""
SELECT symbol, max(event_time) AS as_of,
       last(price ORDER BY event_time, kpartition, msg_offset) AS price, count(*) AS ticks
FROM parsed WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
GROUP BY symbol
""")


def volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten symbols with the highest volume at their latest tick."""
    return T.volume_leaders(ticks(spark, tables_dir))


VOLUME_LEADERS_SQL = with_parsed("""
, latest AS (
  SELECT symbol, max(event_time) AS as_of,
         last(volume ORDER BY event_time, kpartition, msg_offset) AS volume
  FROM parsed WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND volume IS NOT NULL
       AND NOT isnan(volume)
  GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, symbol) AS INTEGER) AS rank, symbol, as_of, volume
FROM latest ORDER BY volume DESC, symbol LIMIT 10
""")


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten largest rises and falls from first to last price."""
    return T.top_movers(ticks(spark, tables_dir))


TOP_MOVERS_SQL = with_parsed("""
, d AS (
  SELECT CAST(event_time AS DATE) AS day, symbol, count(price) AS priced,
    first(price ORDER BY event_time, kpartition, msg_offset) FILTER (WHERE price IS NOT NULL) AS first_price,
    last(price ORDER BY event_time, kpartition, msg_offset) FILTER (WHERE price IS NOT NULL) AS last_price
  FROM parsed WHERE event_time IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2),
c AS (SELECT day, symbol, last_price / first_price - 1 AS change FROM d
      WHERE first_price > 0 AND priced >= 2),
r AS (SELECT day, symbol, change,
        row_number() OVER (PARTITION BY day ORDER BY change DESC, symbol) AS up,
        row_number() OVER (PARTITION BY day ORDER BY change ASC, symbol) AS down FROM c)
SELECT day, 'up' AS direction, CAST(up AS INTEGER) AS rank, symbol, change FROM r WHERE up <= 10
UNION ALL
SELECT day, 'down', CAST(down AS INTEGER), symbol, change FROM r WHERE down <= 10
""")


def symbol_tick_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's share of all ticks per hour."""
    return T.symbol_tick_share(ticks(spark, tables_dir, with_position=False))


SYMBOL_TICK_SHARE_SQL = with_parsed("""
, c AS (SELECT date_trunc('hour', event_time) AS hour, symbol, count(*) AS ticks
        FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT hour, symbol, ticks, ticks / sum(ticks) OVER (PARTITION BY hour) AS share FROM c
""")


def with_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ticks with market cap = price x circulating supply."""
    return T.with_market_cap(ticks(spark, tables_dir, with_position=False),
                             assets(spark, tables_dir))


WITH_MARKET_CAP_SQL = with_parsed("""
SELECT p.event_time, p.symbol, p.price, p.price * CAST(a.supply AS DOUBLE) AS market_cap, p.volume
FROM parsed p LEFT JOIN assets a ON p.symbol = a.symbol
""")


def market_cap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the ten largest assets by market cap at their last tick."""
    return T.market_cap_ranking(ticks(spark, tables_dir), assets(spark, tables_dir))


MARKET_CAP_RANKING_SQL = with_parsed("""
, m AS (SELECT p.* EXCLUDE (market_cap), p.price * CAST(a.supply AS DOUBLE) AS market_cap
        FROM parsed p LEFT JOIN assets a ON p.symbol = a.symbol),
l AS (SELECT date_trunc('hour', event_time) AS hour, symbol,
        last(market_cap ORDER BY event_time, kpartition, msg_offset) AS market_cap
      FROM m WHERE event_time IS NOT NULL AND symbol IS NOT NULL AND market_cap IS NOT NULL
           AND NOT isnan(market_cap)
      GROUP BY 1, 2),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY market_cap DESC, symbol) AS INTEGER) AS rank,
             symbol, market_cap FROM l)
SELECT * FROM r WHERE rank <= 10
""")


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick symbols the asset list does not know."""
    return T.unknown_symbols(ticks(spark, tables_dir, with_position=False),
                             assets(spark, tables_dir))


UNKNOWN_SYMBOLS_SQL = with_parsed("""
SELECT symbol, count(*) AS ticks, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM parsed WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM assets)
GROUP BY symbol
""")


def symbol_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that differ only by letter case."""
    return T.symbol_case_variants(ticks(spark, tables_dir, with_position=False))


SYMBOL_CASE_VARIANTS_SQL = with_parsed("""
, s AS (SELECT symbol, upper(symbol) AS canonical, count(*) AS ticks FROM parsed
        WHERE symbol IS NOT NULL AND symbol <> '' GROUP BY symbol)
SELECT canonical, symbol AS variant, ticks FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) >= 2)
""")


def ticks_before_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks dated before their asset was listed."""
    return T.ticks_before_listing(ticks(spark, tables_dir, with_position=False),
                                  assets(spark, tables_dir))


TICKS_BEFORE_LISTING_SQL = with_parsed("""
SELECT p.symbol, a.listed_at, count(*) AS ticks, min(p.event_time) AS earliest
FROM parsed p JOIN assets a ON p.symbol = a.symbol
WHERE p.event_time IS NOT NULL AND p.event_time < a.listed_at
GROUP BY p.symbol, a.listed_at
""")


def price_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks more than 5% away from the symbol's previous tick."""
    return T.price_jumps(ticks(spark, tables_dir))


PRICE_JUMPS_SQL = with_parsed("""
, d AS (SELECT DISTINCT ON (kpartition, msg_offset) * FROM parsed),
t AS (SELECT symbol, event_time, kpartition, msg_offset, price,
        lag(price) OVER (PARTITION BY symbol ORDER BY event_time, kpartition, msg_offset) AS prev_price
      FROM d WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND NOT isnan(price))
SELECT symbol, event_time, kpartition, msg_offset, prev_price, price, price / prev_price - 1 AS change
FROM t WHERE prev_price IS NOT NULL AND abs(price / prev_price - 1) > 0.05
""")

# ---------------------------------------------------------------- quality


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log position."""
    return Q.dedupe_messages(table(spark, tables_dir, "tick_messages"))


DEDUPE_MESSAGES_SQL = """
SELECT DISTINCT ON (kpartition, msg_offset) topic, kpartition, msg_offset, broker_time, msg_key, msg_value
FROM tick_messages
"""


def dedupe_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (key, body): producer retries count once."""
    return Q.dedupe_ticks(table(spark, tables_dir, "tick_messages"))


DEDUPE_TICKS_SQL = """
SELECT arg_min(kpartition, (broker_time, kpartition, msg_offset)) AS kpartition,
       arg_min(msg_offset, (broker_time, kpartition, msg_offset)) AS msg_offset,
       min(broker_time) AS broker_time, msg_key, msg_value, count(*) AS copies
FROM tick_messages GROUP BY msg_key, msg_value
"""


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing log positions per partition."""
    return Q.offset_gaps(table(spark, tables_dir, "tick_messages"))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT kpartition, msg_offset FROM tick_messages),
p AS (SELECT kpartition, msg_offset AS a,
        lead(msg_offset) OVER (PARTITION BY kpartition ORDER BY msg_offset) AS b FROM o)
SELECT kpartition, a + 1 AS first_missing, b - 1 AS last_missing, b - a - 1 AS missing
FROM p WHERE b > a + 1
"""


def tick_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker-time hour: messages and parse failures by kind."""
    return Q.tick_quality_report(wire.parse_ticks(
        messages(spark, tables_dir),
        [F.col("partition").alias("kpartition"), F.col("offset").alias("msg_offset"),
         F.col("timestamp").alias("broker_time"),
         F.col("value").cast("string").alias("decoded")])
        .withColumnRenamed("decoded", "value"))


TICK_QUALITY_REPORT_SQL = with_parsed("""
SELECT date_trunc('hour', broker_time) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE event_time IS NULL) AS no_time,
       count(*) FILTER (WHERE symbol IS NULL OR symbol = '') AS no_symbol,
       count(*) FILTER (WHERE price IS NULL) AS bad_price,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) - count(DISTINCT (kpartition, msg_offset)) AS replayed
FROM parsed GROUP BY 1
""")

# ----------------------------------------------------------------- series


def minute_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar-to-bar returns of each symbol's average price."""
    return S.minute_returns(price_bars(spark, tables_dir))


_RETURNS_CTE = """
, bars AS (SELECT strftime(date_trunc('minute', event_time), '%Y-%m-%d %H:%M:%S') AS window_start,
                  symbol, avg(price) AS avg_price
           FROM parsed WHERE event_time IS NOT NULL GROUP BY date_trunc('minute', event_time), symbol),
vb AS (SELECT * FROM bars WHERE symbol IS NOT NULL AND avg_price IS NOT NULL AND NOT isnan(avg_price)),
lagged AS (SELECT symbol, window_start, avg_price,
             lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_window_start,
             lag(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_avg FROM vb),
returns AS (SELECT symbol, window_start, prev_window_start,
              CASE WHEN prev_avg <> 0 THEN avg_price / prev_avg - 1 END AS ret
            FROM lagged WHERE prev_window_start IS NOT NULL)
"""

MINUTE_RETURNS_SQL = with_parsed(_RETURNS_CTE + "SELECT * FROM returns")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each symbol's last thirty minute returns."""
    return S.rolling_volatility(minute_returns(spark, tables_dir))


ROLLING_VOLATILITY_SQL = with_parsed(_RETURNS_CTE + """
SELECT symbol, window_start,
  CAST(count(ret) OVER w AS INTEGER) AS n, stddev_samp(ret) OVER w AS volatility
FROM returns WHERE ret IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
""")


def ewma_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially weighted average of each symbol's minute bar prices."""
    return S.ewma_prices(price_bars(spark, tables_dir))

# --------------------------------------------------------------- sketches


def approx_distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct symbols trading per hour."""
    return K.approx_distinct_symbols(ticks(spark, tables_dir, with_position=False))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 5th, 50th, 95th percentile price per symbol."""
    return K.approx_price_quantiles(ticks(spark, tables_dir, with_position=False))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most active symbols per day."""
    return K.heavy_hitter_symbols(ticks(spark, tables_dir, with_position=False))


HEAVY_HITTER_SYMBOLS_SQL = with_parsed("""
, c AS (SELECT CAST(event_time AS DATE) AS day, symbol, count(*) AS est_ticks FROM parsed
        WHERE event_time IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2)
SELECT day, symbol, est_ticks FROM c
WHERE est_ticks >= 0.01 * (SELECT sum(est_ticks) FROM c c2 WHERE c2.day = c.day)
""")


def feed_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between event time and log arrival per partition."""
    deduped = messages(spark, tables_dir).dropDuplicates(["partition", "offset"])
    return K.feed_lag_quantiles(wire.parse_ticks(
        deduped, [F.col("partition").alias("kpartition"), F.col("timestamp").alias("broker_time")]))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation of minute returns between symbols."""
    from tickbars.operators.correlation import return_correlation as correlate
    return correlate(minute_returns(spark, tables_dir))


RETURN_CORRELATION_SQL = with_parsed(_RETURNS_CTE + """
, r AS (SELECT * FROM returns WHERE ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN stddev_pop(a.ret) = 0 OR stddev_pop(b.ret) = 0 THEN NULL
            ELSE corr(a.ret, b.ret) END AS corr
FROM r a JOIN r b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
""")


def symbol_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols grouped by the return and volatility of their minute bars."""
    from tickbars.operators.clusters import symbol_clusters as cluster
    return cluster(minute_returns(spark, tables_dir))
