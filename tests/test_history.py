"""The tick history of made-up messages, its reruns, and the index built on it."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tickbars.operators import history as H
from tickbars.operators import market as M
from tickbars.operators.ordered import exact_median

ASSETS = [("BTC", 10), ("btc", None), ("ÉX", 2)]
LINES = [
    "2024-03-01T10:00:00Z,BTC,5.0,1,7", "2024-03-01T10:00:00Z,BTC,5.0,1,7", "2024-03-01T10:00:01Z,btc,6.0,1,7", "2024-03-02T10:00:00.500Z,ｂ t\tC　,7.0,,",
    "2024-03-02T10:00:00Z,éx,7.0,1,1", "2024-03-02T10:00:00Z,Éx,8.0,1,1", "2024-03-02T10:00:00Z,BTC,0.0,1,1", "no time,BTC,1,1,1", "", None, None,
]


def messages(spark, lines, hour=12):
    rows = [(line.encode() if line is not None else None, 1, i, dt.datetime(2024, 3, 3, hour, 0, i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")


def test_history_rejected_and_unknown_add_up(spark, tmp_path):
    assets = spark.createDataFrame(ASSETS, "symbol string, supply long")
    root = str(tmp_path / "ticks")
    assert H.read_history(spark, root).count() == 0
    for _ in range(2):                                                 # the second run changes nothing
        H.store_history(H.classify_ticks(messages(spark, LINES), assets), root)
        ticks = sorted((r["msg_offset"], r["symbol"], r["price"], r["market_cap"]) for r in H.read_history(spark, root).collect())
        assert ticks == [(0, "BTC", 5.0, 50.0), (2, "btc", 6.0, None), (3, "BTC", 7.0, 70.0), (5, "ÉX", 8.0, 16.0)]
        rejected = {r["msg_offset"]: r["reason"] for r in H.read_history(spark, root, H.REJECTED).collect()}
        assert rejected == {6: "nonpositive_price", 7: "no_time", 8: "blank", 9: "null_message"}
        assert [r["symbol"] for r in H.read_history(spark, root, H.UNKNOWN).collect()] == ["éx"]

    # A run over one day replaces that day only.
    H.store_history(H.classify_ticks(messages(spark, ["2024-03-01T11:00:00Z,BTC,9.0,1,7"]), assets), root)
    assert sorted(r["price"] for r in H.read_history(spark, root).collect()) == [7.0, 8.0, 9.0]


@pytest.mark.parametrize("scale", [1, 1000])
def test_new_assets_cause_no_jump(spark, scale):
    start = dt.datetime(2024, 3, 1)
    quotes = [("A", 2, 0, 10.0), ("A", 2, 1, 11.0), ("B", 1, 1, 500.0), ("B", 1, 5, 550.0), ("C", None, 0, 3.0), ("D", 0, 2, 3.0)]
    prices = spark.createDataFrame([(s, n and n * scale, start + dt.timedelta(hours=h), p) for s, n, h, p in quotes], "symbol string, supply long, hour timestamp, price double")
    rows = M.market_index(prices).orderBy("hour").collect()
    assert [r["hour"].hour for r in rows] == [0, 1, 5] and [r["assets"] for r in rows] == [1, 2, 2]
    assert [r["market_cap"] for r in rows] == [20.0 * scale, 522.0 * scale, 572.0 * scale]
    assert [r["index_level"] for r in rows] == pytest.approx([100, 110, 110 * 572 / 522])


def test_hourly_price_is_the_exact_median(spark):
    times = dt.datetime(2024, 3, 1, 7, 30)
    ticks = spark.createDataFrame([("A", times, p) for p in (1.0, 2.0, 2.0, 5.0, 9.0, 9.5, float("inf"))] + [("B", times, 4.0)], "symbol string, event_time timestamp, price double")
    assert {r["symbol"]: r["price"] for r in M.hourly_prices(ticks).collect()} == {"A": 3.5, "B": 4.0}
    assert M.hourly_prices(ticks).select(F.min("hour")).first()[0] == times.replace(minute=0)


def test_exact_median_of_skewed_keys(spark):
    rng = random.Random(1)
    values = {"hot": [rng.randrange(10 ** 6) / 7 for _ in range(30_001)], "same": [5.0] * 999 + [6.0], "pair": [1.0, 4.0], "one": [3.0], None: [1.0, 2.0, 9.0]}
    rows = [(k, v) for k, vs in values.items() for v in [*vs, None]]
    found = {r["k"]: (r["n"], r["median"]) for r in exact_median(spark.createDataFrame(rows, "k string, v double").repartition(4), "k", "v").collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in values.items()}


def test_assets_are_completed_from_the_feed_once(spark):
    listed = spark.createDataFrame([("BTC", "Coin", 1.0, None, None), ("ETH", None, 2.0, 7, None)], "symbol string, asset_name string, base_price double, supply long, listed_at timestamp")
    lines = ["2024-03-01T10:00:01Z,BTC,2.0,21,1", "2024-03-01T10:00:02Z,btc,2.0,20,1", "2024-03-01T10:00:03Z,ETH,2.0,20,1", "2024-03-01T10:00:05Z,ｎew,4.0,1e300,1",
             "2024-03-01T10:00:04Z,NEW,5.0,0,1", "2024-03-01T10:00:04Z,\t,5.0,10,1"]
    once = H.refresh_assets(messages(spark, lines), listed)
    rows = {r["symbol"]: tuple(r)[1:4] for r in once.collect()}
    assert rows == {"BTC": ("Coin", 1.0, 10), "ETH": (None, 2.0, 7), "NEW": (None, 5.0, None)}
    assert sorted(H.refresh_assets(messages(spark, lines), once).collect()) == sorted(once.collect())
