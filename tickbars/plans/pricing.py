"""Jobs over returns and the asset list: price paths and drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import pricing as P
from tickbars.operators import risk
from tickbars.plans.inputs import assets, table


def compound_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's price path compounded from the asset's base price."""
    return P.compound_prices(table(spark, tables_dir, "price_moves"), assets(spark, tables_dir))


_PATH_CTE = """
WITH m AS (SELECT DISTINCT ON (move_id) * FROM price_moves WHERE step_time IS NOT NULL),
g AS (SELECT m.*, product(1 + coalesce(r, 0)) OVER (PARTITION BY symbol ORDER BY step_time, move_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth FROM m),
path AS (SELECT move_id, g.symbol, step_time, r, a.base_price * growth AS price,
           a.base_price * growth * CAST(a.supply AS DOUBLE) AS market_cap
         FROM g LEFT JOIN assets a ON g.symbol = a.symbol)
"""
COMPOUND_PRICES_SQL = _PATH_CTE + "SELECT * FROM path"


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the largest fall from a running peak along its price path."""
    return P.max_drawdown(compound_prices(spark, tables_dir))


MAX_DRAWDOWN_SQL = _PATH_CTE + """,
p AS (SELECT * FROM path WHERE price IS NOT NULL),
r AS (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY step_time, move_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM p),
d AS (SELECT *, 1 - price / peak AS dd FROM r WHERE peak > 0
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY dd DESC, step_time, move_id) = 1)
SELECT d.symbol, d.dd AS max_drawdown,
       (SELECT min(p2.step_time) FROM p p2 WHERE p2.symbol = d.symbol AND p2.price = d.peak) AS peak_time,
       d.step_time AS trough_time
FROM d
"""


def value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how far its price may fall or rise over its next 100 moves."""
    return risk.value_at_risk(table(spark, tables_dir, "price_moves"))
