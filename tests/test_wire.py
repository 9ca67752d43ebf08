"""Wire parsing and minute bars on dirty messages (made-up test lines)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickbars.functions.wire import encode_ticks, parse_lines, parse_ticks
from tickbars.operators.bars import price_bars

LINES = [
    "2024-03-01T09:00:05Z,AAA,10.5,1000,7.25",
    "2024-03-01T09:00:06.250Z,AAA,11.5,1000,7.25",
    " 2024-03-01T09:00:07Z , A AA , 1 4.0 ,1000,7.25",
    "2024-03-01T09:00:08Z,AAA,oops,1000,7.25",
    "2024-03-01T09:00:09Z,BBB",
    "2024-03-01T09:00:10Z,CCC,1e1,1000,7.25,extra",
    "2024-03-01T09:00:11Z",
    "2024-03-01T09:00:12Z,,3,1000,7.25",
    "2024-03-01 09:00:13,AAA,99,1000,7.25",
    "2024-03-01T09:00:14.123456Z,AAA,99,1000,7.25",
    "2024-03-01T11:00:15+02:00,AAA,99,1000,7.25",
    "",
    None,
    "2024-03-01T09:01:00Z,AAA,-2,1000,7.25",
]


def t(s, ms=0):
    return dt.datetime(2024, 3, 1, *map(int, s.split(":"))) + dt.timedelta(milliseconds=ms)


def messages(spark, lines):
    rows = [(None if v is None else bytearray(v.encode()),) for v in lines]
    return spark.createDataFrame(rows, "value binary")


def test_parse_keeps_every_row(spark):
    got = parse_ticks(messages(spark, LINES)).collect()
    assert len(got) == len(LINES)
    by_line = dict(zip(range(len(LINES)), got))
    assert by_line[0]["event_time"] == t("09:00:05") and by_line[0]["price"] == 10.5
    assert by_line[1]["event_time"] == t("09:00:06", 250)
    assert by_line[2]["symbol"] == "AAA" and by_line[2]["price"] == 14.0
    assert by_line[3]["price"] is None and by_line[3]["symbol"] == "AAA"
    assert by_line[4]["symbol"] == "BBB" and by_line[4]["price"] is None
    assert by_line[5]["price"] == 10.0
    assert by_line[6]["symbol"] is None
    assert by_line[7]["symbol"] == "" and by_line[7]["price"] == 3.0
    for i in (8, 9, 10):
        assert by_line[i]["event_time"] is None and by_line[i]["price"] == 99.0
    assert by_line[11]["raw_time"] == "" and by_line[11]["symbol"] is None
    assert all(by_line[12][c] is None for c in by_line[12].asDict())


def test_numbers_are_strict(spark):
    vals = ["1e1", "NaN", "Infinity", "-2", "+.5", "1d", "inf", "0x1p3", "1.2.3", "$12", "N/A",
            "1\t2", ""]
    df = spark.createDataFrame([(f"2024-03-01T09:00:00Z,S,{v},1,1",) for v in vals], "value string")
    got = [r["price"] for r in parse_lines(df).collect()]
    assert got[0] == 10.0 and got[1] != got[1] and got[2] == float("inf")
    assert got[3] == -2.0 and got[4] == 0.5
    assert got[5:] == [None] * 8


def test_dirty_minute_bars(spark):
    bars = price_bars(parse_ticks(messages(spark, LINES)))
    got = {(r["window_start"][11:16], r["symbol"]): (r["avg_price"], r["min_price"], r["max_price"],
                                                   r["trade_count"]) for r in bars.collect()}
    assert got == {
        ("09:00", "AAA"): (12.0, 10.5, 14.0, 4),
        ("09:00", "BBB"): (None, None, None, 1),
        ("09:00", "CCC"): (10.0, 10.0, 10.0, 1),
        ("09:00", ""): (3.0, 3.0, 3.0, 1),
        ("09:00", None): (None, None, None, 0),
        ("09:01", "AAA"): (-2.0, -2.0, -2.0, 1),
    }


def test_nan_price_rules(spark):
    lines = ["2024-03-01T09:00:01Z,N,5,1,1", "2024-03-01T09:00:02Z,N,NaN,1,1",
             "2024-03-01T09:00:03Z,N,7,1,1"]
    r = price_bars(parse_lines(spark.createDataFrame([(v,) for v in lines], "value string"))).first()
    assert r["min_price"] == 5.0 and r["max_price"] != r["max_price"] and r["avg_price"] != r["avg_price"]
    assert r["trade_count"] == 3


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 86_399_999), st.from_regex(r"[A-Z]{1,5}", fullmatch=True),
                          st.decimals(0, 10**6, places=2), st.integers(0, 10**12),
                          st.decimals(0, 10**9, places=2)), min_size=1, max_size=20))
def test_encode_then_parse_round_trips(spark, rows):
    base = dt.datetime(2024, 3, 1)
    data = [(base + dt.timedelta(milliseconds=ms), s, float(p), float(c), float(v))
            for ms, s, p, c, v in rows]
    ticks = spark.createDataFrame(data, "event_time timestamp, symbol string, price double, "
                                        "market_cap double, volume double")
    back = parse_lines(encode_ticks(ticks)).select("event_time", "symbol", "price", "market_cap",
                                                    "volume")
    assert sorted(back.collect()) == sorted(ticks.select(
        "event_time", "symbol", F.round("price", 2).alias("price"),
        F.round("market_cap", 0).alias("market_cap"), F.round("volume", 2).alias("volume")).collect())
