"""Models on made-up series with a planted signal, against simple baselines."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickbars.operators import sketches


@pytest.fixture(scope="module")
def bars(spark):
    """Returns that half repeat the one before, for three symbols; and odd bars."""
    rng, rows = np.random.default_rng(2), []
    for symbol in "ABC":
        level, move = 5.0, 0.0
        for minute in range(1500):
            move = 0.5 * move + rng.normal(0, 0.001)
            level += move
            rows.append((symbol, minute, float(np.exp(level))))
    rows += [("A", 700.5, 1e12), ("odd", 1, None), ("odd", 2, float("nan")), (None, 3, 1.0), ("single", 4, 7.0)]
    return spark.createDataFrame([(s, float(m), p) for s, m, p in rows], "symbol string, window_start double, avg_price double").repartition(3).cache()


def test_frequent_symbols_among_too_many_to_track(spark):
    """A day with 20,000 symbols, of which the sketch tracks 2,048."""
    often = {"A": 30_000, "B": 2_000, "C": 1_000, "D": 300}
    rare = spark.range(60_000).select(F.concat(F.lit("s"), F.col("id") % 20_000).alias("symbol"))
    ticks = rare
    for symbol, n in often.items():
        ticks = ticks.union(spark.range(n).select(F.lit(symbol).alias("symbol")))
    total = 60_000 + sum(often.values())
    day = ticks.repartition(6).withColumn("event_time", F.timestamp_seconds(F.lit(1_700_000_000)))
    found = {r["symbol"]: r["est_ticks"] for r in sketches.heavy_hitter_symbols(day).collect()}
    assert {"A", "B", "C"} >= found.keys() >= {s for s, n in often.items() if n >= 0.01 * total}
    assert all(often[s] <= n <= often[s] + 0.005 * total for s, n in found.items())
