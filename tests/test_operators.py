"""Reports, pricing, ordered helpers, series and sketches on small made-up
tables, checked by hand values or by brute force."""

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import data_dir
from tickbars.operators import ordered, pricing, series, sketches
from tickbars.operators.bars import price_bars
from tickbars.plans import ticks as TJ

T0 = dt.datetime(2024, 3, 1, 9, 0)


def test_compound_prices_and_market_cap(spark):
    assets = spark.createDataFrame([("AAA", 100.0, 1000, T0), ("BBB", 0.5, 40_000_000_000, T0)],
                                   "symbol string, base_price double, supply long, listed_at timestamp")
    moves = spark.createDataFrame(
        [(1, "AAA", T0, 0.02), (2, "AAA", T0 + dt.timedelta(seconds=1), -0.02), (2, "AAA",
         T0 + dt.timedelta(seconds=1), -0.02), (3, "BBB", T0, 0.004), (4, "ZZZ", T0, 0.01),
         (5, "AAA", None, 0.5)], "move_id long, symbol string, step_time timestamp, r double")
    got = {r["move_id"]: (r["price"], r["market_cap"])
           for r in pricing.compound_prices(moves, assets).collect()}
    assert set(got) == {1, 2, 3, 4}
    for k, (p, c) in {1: (102.0, 102000.0), 2: (99.96, 99960.0), 3: (0.502, 20080000000.0)}.items():
        assert math.isclose(got[k][0], p, rel_tol=1e-9) and math.isclose(got[k][1], c, rel_tol=1e-9)
    assert got[4] == (None, None)


def _random_series(n, seed):
    rnd = random.Random(seed)
    rows, t = [], T0
    for i in range(n):
        t += dt.timedelta(seconds=rnd.choice([0, 1, 7, 61, 3600]))
        rows.append((rnd.choice(["A", "B", "C"]), t, i, rnd.choice([None, 0.0, -1.0, 1.5, 0.25,
                                                                   rnd.uniform(-0.5, 2)])))
    return rows


def test_ordered_helpers_match_brute_force(spark):
    rows = _random_series(400, 7)
    df = spark.createDataFrame(rows, "k string, t timestamp, i long, v double")
    bucket = F.date_trunc("hour", "t")
    prev = {r["i"]: r["prev_v"] for r in
            ordered.with_previous(df, "k", ["t", "i"], bucket, ["v"]).collect()}
    prod = {r["i"]: r["p"] for r in ordered.running_product(
        df, "k", ["t", "i"], bucket, 1 + F.coalesce(F.col("v"), F.lit(0.0)), "p").collect()}
    peak = {r["i"]: r["m"] for r in ordered.running_max(df, "k", ["t", "i"], bucket,
                                                       F.col("v"), "m").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "i", "v"]).sort_values(["k", "t", "i"])
    for _, g in pdf.groupby("k"):
        last, acc, top = None, 1.0, None
        for j, r in enumerate(g.itertuples()):
            assert (prev[r.i] is None) if j == 0 else (prev[r.i] == last or
                                                        (prev[r.i] is None and last is None))
            last = None if pd.isna(r.v) else r.v
            acc *= 1 + (0.0 if pd.isna(r.v) else r.v)
            assert math.isclose(prod[r.i], acc, rel_tol=1e-9, abs_tol=1e-12)
            if not pd.isna(r.v):
                top = r.v if top is None else max(top, r.v)
            assert peak[r.i] == top


def test_ewma_matches_recursion(spark):
    rnd = random.Random(3)
    rows = [("S", f"2024-03-01 {h:02d}:{m:02d}:00", rnd.uniform(1, 100))
            for h in range(10) for m in range(60)]
    bars = spark.createDataFrame(rows, "symbol string, window_start string, avg_price double")
    got = {r["window_start"]: r["ewma"] for r in series.ewma_prices(bars, 0.1).collect()}
    y = None
    for _, ws, x in rows:
        y = x if y is None else 0.1 * x + 0.9 * y
        assert math.isclose(got[ws], y, rel_tol=1e-12)


def test_sketches_within_bounds(spark):
    folder = data_dir("sf0.001")
    ticks = TJ.ticks(spark, folder)
    exact = {r["hour"]: r["n"] for r in ticks.where(
        F.col("event_time").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("hour"))
        .agg(F.count_distinct("symbol").alias("n")).collect()}
    for r in sketches.approx_distinct_symbols(ticks).collect():
        assert abs(r["symbols"] - exact[r["hour"]]) <= 0.05 * exact[r["hour"]]
    priced = ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                         & ~F.isnan("price")).select("symbol", "price").toPandas()
    for r in sketches.approx_price_quantiles(ticks).collect():
        vals = sorted(priced.loc[priced.symbol == r["symbol"], "price"])
        assert r["n"] == len(vals)
        tol = max(1, 0.01 * len(vals))
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= tol + 1


def test_return_correlation_blocks_match_brute_force(spark):
    from tickbars.operators.correlation import return_correlation
    rnd = random.Random(11)
    syms = ["S%02d" % i for i in range(9)] + ["FLAT"]
    rows = []
    for day in (1, 2):
        for m in range(40):
            ws = f"2024-03-0{day} 09:{m:02d}:00"
            for s in syms:
                if s == "FLAT":
                    rows.append((s, ws, 0.0))
                elif rnd.random() < 0.8:
                    rows.append((s, ws, rnd.gauss(0, 0.01) if rnd.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "symbol string, window_start string, ret double")
    got = {(r["symbol_a"], r["symbol_b"]): (r["n"], r["corr"])
           for r in return_correlation(df, min_common=30, block_size=3).collect()}
    pdf = pd.DataFrame(rows, columns=["symbol", "window_start", "ret"]).dropna()
    wide = pdf.pivot(index="window_start", columns="symbol", values="ret")
    want = {}
    for a in syms:
        for b in syms:
            if a < b:
                both = wide[[a, b]].dropna()
                if len(both) >= 30:
                    flat = both[a].nunique() == 1 or both[b].nunique() == 1
                    want[(a, b)] = (len(both), None if flat else both[a].corr(both[b]))
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None) if c is None else math.isclose(got[k][1], c, rel_tol=1e-9)


def test_symbol_clusters_assign_nearest_centre(spark):
    from tickbars.operators.clusters import symbol_clusters
    rnd = random.Random(5)
    rows = []
    for i in range(12):
        scale = 0.001 if i % 2 else 0.05
        for m in range(60):
            size = scale * (1 + 0.1 * rnd.random())
            rows.append((f"S{i:02d}", f"2024-03-01 10:{m:02d}:00", size if m % 2 else -size))
    df = spark.createDataFrame(rows, "symbol string, window_start string, ret double")
    got = symbol_clusters(df, k=2).toPandas()
    assert len(got) == 12
    calm = set(got.loc[got.symbol.str[1:].astype(int) % 2 == 1, "cluster"])
    wild = set(got.loc[got.symbol.str[1:].astype(int) % 2 == 0, "cluster"])
    assert len(calm) == 1 and len(wild) == 1 and calm != wild


def test_ewma_counts_the_whole_series_for_small_alpha(spark):
    bars = spark.createDataFrame([("A", f"{i:05d}", 100.0 + (i == 0)) for i in range(900)],
                                 "symbol string, window_start string, avg_price double")
    expected = 101.0
    for _ in range(899):
        expected = 0.001 * 100 + 0.999 * expected
    last = series.ewma_prices(bars, 0.001).orderBy("window_start").collect()[-1]
    assert abs(last["ewma"] - expected) < 1e-9


def test_thin_symbols_keep_a_row_without_cluster(spark):
    from tickbars.operators.clusters import symbol_clusters

    rows = [(s, 0.01 * (i % 5) * (1 + (s == "B"))) for s in "AB" for i in range(40)] + [("C", 0.1)] * 5
    got = {r["symbol"]: r["cluster"] for r in symbol_clusters(spark.createDataFrame(rows, "symbol string, ret double"), k=2).collect()}
    assert set(got) == {"A", "B", "C"} and got["C"] is None and got["A"] != got["B"]


def test_return_correlation_sends_only_finished_pairs(spark):
    """Rare symbols have no pair, and a pair's sums over several days are taken in one task."""
    from tickbars.operators.correlation import return_correlation
    rows = [(s, f"2024-03-{day:02d} 09:{m:02d}:00", 0.01 * (m % 7) * sign) for day in (1, 2, 3) for m in range(12) for s, sign in (("A", 1), ("B", -1))]
    rows += [(f"R{k}", f"2024-03-01 09:{m:02d}:00", 0.1) for k in range(20) for m in range(3)]
    pairs = return_correlation(spark.createDataFrame(rows, "symbol string, window_start string, ret double"))
    [found] = pairs.collect()
    assert found[:3] == ("A", "B", 36) and math.isclose(found["corr"], -1.0)
    assert "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString()
