"""Jobs over the cleaned tick history: the history itself, the market index and
tests of trading rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import history as H
from tickbars.operators import market as M
from tickbars.plans.inputs import assets, messages
from tickbars.plans.ticks import with_parsed
from tickbars.session import new_work_dir


def clean_tick_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the log's ticks by day under ``root`` (a fresh folder by default),
    with rejected and unknown ones in tables of their own; returns the history."""
    root = root or new_work_dir(spark, "tick-history")
    H.store_history(H.classify_ticks(messages(spark, tables_dir), assets(spark, tables_dir)), root)
    return H.read_history(spark, root)


# Distinct bodies, why they are no ticks, and the asset by exact or cleaned symbol.
_HISTORY_CTE = f"""
, one AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY value ORDER BY broker_time, kpartition, msg_offset) = 1),
clean AS (SELECT *, translate(regexp_replace(symbol, '[\\s\\x0B\\x{{85}}\\pZ]', '', 'g'), '{H.WIDE.replace("'", "''")}', '{H.NARROW.replace("'", "''")}') AS tidy
          FROM one WHERE value <> '' AND event_time IS NOT NULL AND symbol <> '' AND price > 0 AND NOT isnan(price)),
history AS (
  SELECT CAST(event_time AS DATE) AS day, event_time, a.symbol, price, price * a.supply AS market_cap, volume, kpartition, msg_offset, a.supply
  FROM clean c JOIN assets a ON a.symbol = CASE WHEN c.symbol IN (SELECT symbol FROM assets) THEN c.symbol ELSE c.tidy END),
hourly AS (SELECT symbol, supply, date_trunc('hour', event_time) AS hour, median(price) AS price
           FROM history WHERE isfinite(price) GROUP BY ALL)
"""
CLEAN_TICK_HISTORY_SQL = with_parsed(_HISTORY_CTE + "SELECT * EXCLUDE (supply) FROM history")


def _hourly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = H.classify_ticks(messages(spark, tables_dir), assets(spark, tables_dir))
    return M.hourly_prices(ticks.where(F.col("kind") == H.HISTORY), keep=("supply",))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly index of all assets, weighted by market capitalisation."""
    return M.market_index(_hourly_prices(spark, tables_dir))


MARKET_INDEX_SQL = with_parsed(_HISTORY_CTE + """
, caps AS (SELECT symbol, hour, price * supply AS cap FROM hourly WHERE supply > 0),
grid AS (SELECT h.hour, s.symbol, last_value(c.cap IGNORE NULLS) OVER (PARTITION BY s.symbol ORDER BY h.hour) AS cap
         FROM (SELECT DISTINCT hour FROM caps) h CROSS JOIN (SELECT DISTINCT symbol FROM caps) s
         LEFT JOIN caps c ON c.hour = h.hour AND c.symbol = s.symbol),
moves AS (SELECT *, lag(cap) OVER (PARTITION BY symbol ORDER BY hour) AS before FROM grid),
sums AS (SELECT hour, count(cap) AS assets, sum(cap) AS market_cap,
                coalesce(sum(cap) FILTER (WHERE before IS NOT NULL) / sum(before), 1) AS step FROM moves GROUP BY hour)
SELECT hour, assets, market_cap, 100 * product(step) OVER (ORDER BY hour) AS index_level FROM sums
""")


def backtest_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine moving-average rules on every asset's hourly prices, against holding."""
    return M.backtest_crossovers(_hourly_prices(spark, tables_dir).select("symbol", "hour", "price"))


BACKTEST_CROSSOVERS_SQL = with_parsed(_HISTORY_CTE + """
, n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hour) AS n FROM hourly),
rules AS (SELECT f AS fast, s AS slow FROM unnest([1, 2, 3]) AS a(f), unnest([4, 8, 24]) AS b(s)),
steps AS (SELECT x.symbol, fast, slow, x.n, y.price / x.price AS step,
                 (SELECT avg(price) FROM n WHERE n.symbol = x.symbol AND n.n BETWEEN x.n - fast + 1 AND x.n)
                 > 1.000001 * (SELECT avg(price) FROM n WHERE n.symbol = x.symbol AND n.n BETWEEN x.n - slow + 1 AND x.n) AS held
          FROM n x JOIN n y ON x.symbol = y.symbol AND y.n = x.n + 1 JOIN rules ON x.n >= slow),
b AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY symbol, fast, slow ORDER BY n), false) AS buy FROM steps)
SELECT symbol, fast, slow, count(*) AS steps, count(*) FILTER (WHERE buy) AS buys,
       coalesce(product(step) FILTER (WHERE held), 1) AS growth, product(step) AS hold_growth FROM b GROUP BY symbol, fast, slow
""")


def refresh_asset_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new version of the asset list, completed from the feed and written as a
    table in the layout of the old one."""
    path = new_work_dir(spark, "assets")
    H.refresh_assets(messages(spark, tables_dir), assets(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


REFRESH_ASSET_LIST_SQL = with_parsed(_HISTORY_CTE + """
, k AS (SELECT c.*, a.symbol AS asset, coalesce(a.symbol, tidy) AS key
        FROM clean c LEFT JOIN assets a ON a.symbol = CASE WHEN c.symbol IN (SELECT symbol FROM assets) THEN c.symbol ELSE c.tidy END
        WHERE isfinite(price)),
m AS (SELECT key, round(median(market_cap / price)) AS s FROM k WHERE market_cap > 0 AND isfinite(market_cap) GROUP BY key),
l AS (SELECT symbol, asset_name, base_price, supply, listed_at FROM assets UNION ALL
      SELECT key, NULL, arg_min(price, (event_time, kpartition, msg_offset)), NULL, min(event_time)
      FROM k WHERE asset IS NULL AND key <> '' GROUP BY key)
SELECT symbol, asset_name, base_price, coalesce(supply, CASE WHEN s < 9223372036854775808 THEN CAST(s AS BIGINT) END) AS supply, listed_at
FROM l LEFT JOIN m ON m.key = l.symbol
""")
