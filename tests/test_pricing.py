"""Drawdowns over hour borders, against a plain walk along each path."""

import datetime as dt
import random

import pytest

from tickbars.operators import pricing

START = dt.datetime(2024, 3, 1)


def worst_fall(path):
    peak, best = None, None
    for time, move, price in sorted(path):
        if peak is None or price > peak[0]:
            peak = (price, time)
        if peak[0] > 0 and (best is None or 1 - price / peak[0] > best[0]):
            best = (1 - price / peak[0], peak[1], time)
    return best


@pytest.mark.parametrize("partitions", [1, 7])
def test_drawdowns_over_hour_borders(spark, partitions):
    """Returns are made up; the first after each hour border is missing."""
    rng, rows, paths = random.Random(partitions), [], {}
    for symbol in "AB":
        price = 100.0
        for minute in range(0, 600, 7):
            r = None if minute % 60 < 7 else rng.uniform(-0.05, 0.05)
            time, move = START + dt.timedelta(minutes=minute), len(rows)
            price *= 1 + (r or 0.0)
            rows.append((move, symbol, time, r))
            paths.setdefault(symbol, []).append((time, move, price))
    rng.shuffle(rows)
    moves = spark.createDataFrame(rows, "move_id long, symbol string, step_time timestamp, r double").repartition(partitions)
    assets = spark.createDataFrame([("A", 100.0, 3), ("B", 100.0, None)], "symbol string, base_price double, supply long")
    found = {r["symbol"]: r for r in pricing.max_drawdown(pricing.compound_prices(moves, assets)).collect()}
    for symbol, path in paths.items():
        fall, peak, trough = worst_fall(path)
        assert found[symbol]["max_drawdown"] == pytest.approx(fall, rel=1e-12)
        assert (found[symbol]["peak_time"], found[symbol]["trough_time"]) == (peak, trough)
