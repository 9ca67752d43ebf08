"""Quantiles of made-up returns against exact distributions and simulation."""

import math

import numpy as np
import pytest

from tickbars.operators import risk


def moves(spark, returns):
    rows = [(i, symbol, r) for symbol, values in returns.items() for i, r in enumerate(values)]
    return spark.createDataFrame(rows, "move_id long, symbol string, r double")


def between_quantiles(found, sorted_factors, chances):
    """Each estimate lies between the true quantiles around its own."""
    total = np.cumsum(chances)
    for name, (low, high) in {"p01": (0.005, 0.015), "p05": (0.04, 0.06), "p50": (0.49, 0.51), "p95": (0.94, 0.96)}.items():
        least, most = (sorted_factors[min(np.searchsorted(total, q), len(total) - 1)] for q in (low, high))
        assert least - 1e-9 * abs(least) <= found[name] <= most + 1e-9 * abs(most), name


def test_few_returns_give_exact_factors(spark):
    pairs = {"rise or fall": (0.01, -0.02), "turns": (0.01, -2.005), "ruin": (0.001, -1.0)}
    table = moves(spark, {k: [a, a, a, b] for k, (a, b) in pairs.items()} | {"one": [0.5], "none": [None]})
    found = {r["symbol"]: r for r in risk.value_at_risk(table.union(table)).collect()}
    assert found.keys() == {*pairs, "one"} and found["one"]["n"] == 1
    assert found["one"]["p01"] == pytest.approx(1.5 ** 100) == found["one"]["p95"]
    for symbol, (a, b) in pairs.items():
        factors = np.array([(1 + a) ** (100 - k) * (1 + b) ** k for k in range(101)])
        chances = np.array([math.comb(100, k) * 0.75 ** (100 - k) * 0.25 ** k for k in range(101)])
        order = np.argsort(factors, kind="stable")
        assert found[symbol]["n"] == 4
        between_quantiles(found[symbol], factors[order], chances[order])


@pytest.mark.parametrize("apart", [50_000, 0])
def test_many_returns_against_simulation(spark, monkeypatch, apart):
    monkeypatch.setattr(risk, "APART", apart)
    rng = np.random.default_rng(5)
    returns = {"calm": rng.normal(0.0001, 0.004, 2000), "drift": 0.01 + rng.normal(0, 1e-6, 500), "wild": np.r_[rng.normal(0, 0.01, 900), -0.9, 3.0, -1.00001]}
    found = {r["symbol"]: r for r in risk.value_at_risk(moves(spark, {k: v.tolist() for k, v in returns.items()})).collect()}
    for symbol, values in returns.items():
        factors = np.ones(1_000_000)
        for _ in range(100):
            factors *= 1 + rng.choice(values, len(factors))
        between_quantiles(found[symbol], np.sort(factors), np.full(len(factors), 1e-6))
