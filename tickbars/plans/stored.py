"""Jobs over the stored text tables (landed ticks, stream bars, agg bars).

The stored tables arrive as inventories of text lines; each job reads them
by the rules of the CSV file reader (see ``tickbars.sources.text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import catalog
from tickbars.functions import wire
from tickbars.operators import bars as B
from tickbars.operators import quality as Q
from tickbars.operators import reports as R
from tickbars.plans import ticks as TJ
from tickbars.plans.inputs import stored_agg_bars, stored_bars, stored_ticks
from tickbars.schemas import BAR
from tickbars.session import new_work_dir
from tickbars.sinks import write_csv
from tickbars.sources.text import scan_delimited

# ------------------------------------------------- SQL for the text scans

_NUM = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)"


def _field(i: int) -> str:
    t = f"tok[{i}]"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' OR {t} = '\\N' THEN NULL "
            f"WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
            f"THEN replace(substr({t}, 2, length({t}) - 2), '\\\"', '\"') ELSE {t} END")


def _typed(i: int, name: str, kind: str) -> str:
    f = f"f{i}"
    if kind == "string":
        return f"{f} AS {name}"
    if kind == "double":
        return (f"CASE WHEN regexp_full_match(trim({f}), '{_NUM}') "
                f"THEN TRY_CAST(trim({f}) AS DOUBLE) END AS {name}")
    return (f"CASE WHEN regexp_full_match(trim({f}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({f}) AS {kind.upper()}) END AS {name}")


def scan_sql(source: str, prefix: str, columns: list[tuple[str, str]]) -> str:
    """SQL reading committed, non-blank lines of ``source`` under ``prefix``."""
    toks = ", ".join(f"{_field(i + 1)} AS f{i + 1}" for i in range(len(columns)))
    typed = ", ".join(_typed(i + 1, n, k) for i, (n, k) in enumerate(columns))
    return (f"(SELECT {typed} FROM (SELECT {toks} FROM (SELECT regexp_extract_all(line, "
            f"'(?:^|,)(\"(?:[^\"\\\\]|\\\\.)*\"|[^,]*)', 1) AS tok FROM {source} "
            f"WHERE starts_with(file_path, '{prefix}') "
            f"AND NOT regexp_matches(file_path, '(^|/)[_.]') "
            f"AND NOT regexp_full_match(line, '[\\x00-\\x20]*'))))")


STORED_TICKS_RELATION = scan_sql("tick_lines", "landing/ticks/", [
    ("event_time", "string"), ("symbol", "string"), ("price_usd", "double"),
    ("marketcap_usd", "double"), ("volume24h", "double")])
_BAR_COLUMNS = [("window_start", "string"), ("window_end", "string"), ("symbol", "string"),
                ("avg_price", "double"), ("min_price", "double"), ("max_price", "double")]
STORED_BARS_RELATION = scan_sql("bar_lines", "stream_out/", _BAR_COLUMNS + [("trade_count", "integer")])
STORED_AGG_BARS_RELATION = scan_sql("bar_lines", "warehouse/bars_agg/",
                                    _BAR_COLUMNS + [("records", "bigint")])

# ------------------------------------------------------------------ scans


def scan_tick_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed tick files as the stored tick table."""
    return stored_ticks(spark, tables_dir)


SCAN_TICK_FILES_SQL = f"SELECT * FROM {STORED_TICKS_RELATION}"


def scan_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job's bar files as the bar table."""
    return stored_bars(spark, tables_dir)


SCAN_BAR_FILES_SQL = f"SELECT * FROM {STORED_BARS_RELATION}"


def scan_agg_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second bar table, with its 64-bit ``records`` count."""
    return stored_agg_bars(spark, tables_dir)


SCAN_AGG_BAR_FILES_SQL = f"SELECT * FROM {STORED_AGG_BARS_RELATION}"

# ---------------------------------------------------------------- reports


def bar_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored bar rows."""
    return R.bar_count(stored_bars(spark, tables_dir))


BAR_COUNT_SQL = f"SELECT count(*) AS total_records FROM {STORED_BARS_RELATION}"


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bars, mean of bar averages, total trades."""
    return R.symbol_activity(stored_bars(spark, tables_dir))


SYMBOL_ACTIVITY_SQL = f"""
SELECT symbol, count(*) AS record_count, avg(avg_price) AS overall_avg_price,
       CAST(sum(trade_count) AS BIGINT) AS total_trades
FROM {STORED_BARS_RELATION} GROUP BY symbol
ORDER BY total_trades DESC NULLS LAST, symbol NULLS FIRST
"""


def symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bars, mean of averages, lowest low, highest high, trades."""
    return R.symbol_summary(stored_bars(spark, tables_dir))


SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS window_count, avg(avg_price) AS overall_avg_price,
       min(min_price) AS lowest_price, max(max_price) AS highest_price,
       CAST(sum(trade_count) AS BIGINT) AS total_trades
FROM {STORED_BARS_RELATION} GROUP BY symbol
ORDER BY total_trades DESC NULLS LAST, symbol NULLS FIRST
"""


def top_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten symbols with the highest peak price."""
    return R.top_symbols(stored_bars(spark, tables_dir))


TOP_SYMBOLS_SQL = f"""
SELECT symbol, max(max_price) AS highest_price, count(*) AS window_count
FROM {STORED_BARS_RELATION} GROUP BY symbol
ORDER BY highest_price DESC NULLS LAST, symbol NULLS FIRST LIMIT 10
"""


def peak_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_symbols under the second report's column names."""
    return R.peak_prices(stored_bars(spark, tables_dir))


PEAK_PRICES_SQL = f"""
SELECT symbol, max(max_price) AS highest_price_reached, count(*) AS number_of_windows
FROM {STORED_BARS_RELATION} GROUP BY symbol
ORDER BY highest_price_reached DESC NULLS LAST, symbol NULLS FIRST LIMIT 10
"""


def recent_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest ten stored bar rows."""
    return R.recent_bars(stored_bars(spark, tables_dir))


RECENT_BARS_SQL = f"""
SELECT * FROM {STORED_BARS_RELATION}
ORDER BY window_start DESC NULLS LAST, symbol NULLS FIRST, window_end NULLS FIRST,
         avg_price NULLS FIRST, min_price NULLS FIRST, max_price NULLS FIRST,
         trade_count NULLS FIRST
LIMIT 10
"""


def recent_agg_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest twenty rows of the second bar table."""
    return R.recent_agg_bars(stored_agg_bars(spark, tables_dir))


RECENT_AGG_BARS_SQL = f"""
SELECT * FROM {STORED_AGG_BARS_RELATION}
ORDER BY window_start DESC NULLS LAST, symbol NULLS FIRST, window_end NULLS FIRST,
         avg_price NULLS FIRST, min_price NULLS FIRST, max_price NULLS FIRST,
         records NULLS FIRST
LIMIT 20
"""


def tick_count_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks per symbol."""
    return R.tick_count_by_symbol(stored_ticks(spark, tables_dir))


TICK_COUNT_BY_SYMBOL_SQL = (f"SELECT symbol, count(*) AS total_records "
                            f"FROM {STORED_TICKS_RELATION} GROUP BY symbol")


def tick_avg_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored tick price per symbol."""
    return R.tick_avg_by_symbol(stored_ticks(spark, tables_dir))


TICK_AVG_BY_SYMBOL_SQL = (f"SELECT symbol, avg(price_usd) AS avg_price_overall "
                          f"FROM {STORED_TICKS_RELATION} GROUP BY symbol")


def preview_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten stored ticks, the earliest by event time text."""
    return R.preview_ticks(stored_ticks(spark, tables_dir), 10, order_by="event_time")


PREVIEW_TICKS_SQL = f"""
SELECT * FROM {STORED_TICKS_RELATION}
ORDER BY event_time NULLS FIRST, symbol NULLS FIRST, price_usd NULLS FIRST,
         marketcap_usd NULLS FIRST, volume24h NULLS FIRST
LIMIT 10
"""


# -------------------------------------------------------- bar maintenance


def conflicting_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars written more than once with different values."""
    return Q.conflicting_bars(stored_bars(spark, tables_dir))


CONFLICTING_BARS_SQL = f"""
WITH v AS (SELECT window_start, window_end, symbol, avg_price, min_price, max_price, trade_count,
                  count(*) AS n
           FROM {STORED_BARS_RELATION} WHERE window_start IS NOT NULL
           GROUP BY ALL)
SELECT window_start, symbol, sum(n)::BIGINT AS copies, count(*) AS versions,
       min(trade_count) AS min_count, max(trade_count) AS max_count
FROM v GROUP BY window_start, symbol HAVING count(*) > 1
"""


def rollup_bars_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute bars rolled up to hourly bars."""
    return B.rollup_bars(stored_bars(spark, tables_dir))


ROLLUP_BARS_HOURLY_SQL = f"""
WITH b AS (SELECT *, TRY_STRPTIME(window_start, '%Y-%m-%d %H:%M:%S') AS ws
           FROM {STORED_BARS_RELATION}
           WHERE regexp_full_match(window_start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT strftime(date_trunc('hour', ws), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(date_trunc('hour', ws) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS window_end, symbol,
       sum(avg_price * trade_count) FILTER (WHERE avg_price IS NOT NULL AND trade_count > 0)
         / sum(trade_count) FILTER (WHERE avg_price IS NOT NULL AND trade_count > 0) AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price,
       CAST(sum(trade_count) AS BIGINT) AS trade_count, count(*) AS bar_count
FROM b WHERE ws IS NOT NULL GROUP BY date_trunc('hour', ws), symbol
"""


def upsert_bars(spark: SparkSession, tables_dir: str, table_name: str = "ticks_db.bars") -> DataFrame:
    """Fresh minute bars merged into the stored bar table by key.

    The merged bars are written to a fresh folder, to which the catalog table is
    then pointed, so readers find either all old or all new bars. Merging the
    same bars again changes nothing.
    """
    fresh = TJ.price_bars(spark, tables_dir).where(F.col("symbol").isNotNull())
    path = new_work_dir(spark, "bars-upserted")
    write_csv(Q.merge_bars(stored_bars(spark, tables_dir), fresh), path)
    catalog.ensure_database(spark, table_name.split(".")[0])
    catalog.register_table(spark, table_name, BAR, path)
    return spark.table(table_name)


UPSERT_BARS_SQL = TJ.with_parsed(f"""
, fresh AS (
  SELECT strftime(date_trunc('minute', event_time), '%Y-%m-%d %H:%M:%S') AS window_start,
         strftime(date_trunc('minute', event_time) + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
         symbol, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
         CAST(count(symbol) AS INTEGER) AS trade_count
  FROM parsed WHERE event_time IS NOT NULL AND symbol IS NOT NULL
  GROUP BY date_trunc('minute', event_time), symbol),
stored AS (
  SELECT * FROM {STORED_BARS_RELATION} WHERE window_start IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY window_start, symbol
                             ORDER BY trade_count DESC NULLS LAST, avg_price DESC NULLS LAST) = 1)
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored s ANTI JOIN fresh f ON s.window_start = f.window_start AND s.symbol = f.symbol
""")

# --------------------------------------------------------- wire encoding


def _readable_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = stored_ticks(spark, tables_dir)
    return (t.withColumn("ts", wire.text_time_or_null(F.col("event_time")))
            .where(F.col("ts").isNotNull()))


def encode_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks rendered as wire messages."""
    t = _readable_ticks(spark, tables_dir)
    return t.select(wire.encode_columns(F.col("ts"), F.col("symbol"), F.col("price_usd"),
                                        F.col("marketcap_usd"), F.col("volume24h")).alias("value"))


def _fixed_sql(c: str, decimals: int) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' WHEN isnan({c}) THEN 'NaN' "
            f"WHEN isinf({c}) THEN CASE WHEN {c} > 0 THEN 'Infinity' ELSE '-Infinity' END "
            f"ELSE printf('%.{decimals}f', {c}) END")


_ENCODE_SQL = f"""
WITH t AS (SELECT *, TRY_STRPTIME(event_time, '%Y-%m-%d %H:%M:%S') AS ts FROM {STORED_TICKS_RELATION}
           WHERE regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
e AS (SELECT symbol, concat_ws(',', strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'), coalesce(symbol, ''),
        @P@, @M@, @V@) AS value
      FROM t WHERE ts IS NOT NULL)
""".replace("@P@", _fixed_sql("price_usd", 2)).replace("@M@", _fixed_sql("marketcap_usd", 0)).replace(
    "@V@", _fixed_sql("volume24h", 2))
ENCODE_TICKS_SQL = _ENCODE_SQL + "SELECT value FROM e"


def publish_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value frames for the log writer: symbol and wire line as bytes.

    ``tickbars.streaming.sinks.publish_frames`` sends them to a topic with
    ``acks=all``; keying by symbol keeps a symbol in one log partition.
    """
    t = _readable_ticks(spark, tables_dir)
    line = wire.encode_columns(F.col("ts"), F.col("symbol"), F.col("price_usd"),
                               F.col("marketcap_usd"), F.col("volume24h"))
    return t.select(F.col("symbol").cast("binary").alias("key"), line.cast("binary").alias("value"))


PUBLISH_TICKS_SQL = _ENCODE_SQL + "SELECT encode(symbol) AS key, encode(value) AS value FROM e"

# ------------------------------------------------------------ bar writing


def write_bar_files(spark: SparkSession, tables_dir: str, writers: int = 1,
                    max_records: int = 10_000) -> DataFrame:
    """Write minute bars as headerless CSV through ``writers`` tasks, rolling
    files at ``max_records`` rows; one row per written file with its row
    count."""
    path = new_work_dir(spark, "bar-files")
    write_csv(TJ.price_bars(spark, tables_dir), path, writers=writers,
              max_records=max_records, mode="overwrite")
    back = scan_delimited(spark, path, BAR)
    return (back.groupBy(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"))
            .agg(F.count(F.lit(1)).alias("file_rows")))
