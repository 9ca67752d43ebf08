"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["tick_messages", "tick_lines", "bar_lines", "price_moves", "assets"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    # Sort key: exact values, with floats coarsened so near-equal rows align.
    out = []
    for v in row:
        if isinstance(v, float) and not isinstance(v, bool):
            out.append((1, f"{v:.5g}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, float) or isinstance(b, float):
        return False
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def same_rows(a, b, rel: float = 1e-9) -> str:
    """Empty when the two row lists are equal as multisets (floats within
    ``rel``); otherwise a short description of the first difference."""
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    if len(na) != len(nb):
        ca, cb = Counter(na), Counter(nb)
        return (f"{len(na)} rows vs {len(nb)} rows; only left {list((ca - cb).elements())[:3]}; "
                f"only right {list((cb - ca).elements())[:3]}")
    for x, y in zip(na, nb):
        if len(x) != len(y) or not all(_close(u, v, rel) for u, v in zip(x, y)):
            return f"row differs: {x} vs {y}"
    return ""


def diff(spark_df, con, sql: str, rel: float = 1e-9) -> str:
    """Empty when the Spark result equals the SQL result."""
    return same_rows(spark_rows(spark_df), duck_rows(con, sql), rel)
