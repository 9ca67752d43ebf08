"""How far a price may move over the next so many returns.

A symbol's returns are first summed up as a histogram, exactly and in Spark, so
that no task ever holds all returns of a symbol; one task per symbol then draws
future paths from its histogram.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVES = 100
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95}
PATHS = 100_000          # standard error of a path's rank: at most 0.16 percentage points
BINS_PER_OCTAVE = 512    # a return is off from its bin's mean by 0.14 % of its distance to the symbol's mean at most
APART = 50_000           # up to so many returns of a symbol, only equal ones share a bin
AT_ONCE = 1 << 20        # returns laid out one by one for drawing


def return_histogram(moves: DataFrame) -> DataFrame:
    """Returns ``r`` by ``symbol``, in bins of (symbol, n, growth, sign): log
    ``growth`` is the mean over the bin of log |1 + r|, ``sign`` that of 1 + r.
    Returns of exactly -1 have sign 0.

    Few returns of a symbol have a bin each. Else bins are fine near the symbol's
    mean and wider away from it, in proportion. Either way a symbol has some ten
    thousand bins at most, however many moves it has.
    """
    factors = moves.select("symbol", F.signum(1 + F.col("r")).cast("int").alias("sign"), F.log(F.abs(1 + F.col("r"))).alias("y"))
    means = factors.groupBy(F.col("symbol").alias("_symbol")).agg(F.avg("y").alias("_mean"), F.count(F.lit(1)).alias("_n"))
    away = F.col("y") - F.col("_mean")
    side = F.signum(away).cast("int")
    place = F.when(F.col("_n") <= APART, F.col("y")).when(side != 0, F.floor(F.log2(F.abs(away)) * BINS_PER_OCTAVE))
    return (factors.join(means, F.col("symbol") == F.col("_symbol")).groupBy("symbol", "sign", side.alias("side"), place.alias("place"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("growth")).select("symbol", "n", "growth", "sign"))


def _quantiles(moves: int, paths: int):
    def draw(symbol: str, bins: list) -> dict:
        sign, growth, n = np.array(bins, dtype=np.float64).T       # by sign, then growth; NaN where the sign is 0
        growth, n = np.nan_to_num(growth), n.astype(np.int64)
        ends = np.cumsum(n)
        total = int(ends[-1])
        atoms = np.repeat(np.arange(len(n)), n) if total <= AT_ONCE else None
        rng = np.random.default_rng(zlib.crc32(symbol.encode()))
        logs, signs = np.zeros(paths), np.ones(paths)
        for _ in range(moves):
            one = rng.integers(0, total, paths)
            one = atoms[one] if atoms is not None else np.searchsorted(ends, one, side="right")
            logs += growth[one]
            if sign[0] < 1:          # the smallest
                signs *= sign[one]
        factors = np.sort(signs * np.exp(logs))
        found = {q: factors[int(np.ceil(share * paths)) - 1] for q, share in QUANTILES.items()}
        return {"symbol": symbol, "n": total, **found}

    def draw_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, bins in zip(batch["symbol"], batch["bins"], strict=True):
                yield pd.DataFrame([draw(symbol, [tuple(b.values()) for b in bins])])
    return draw_all


def value_at_risk(price_moves: DataFrame, moves: int = MOVES, paths: int = PATHS) -> DataFrame:
    """Per symbol, quantiles of the growth factor over its next ``moves``
    returns, if each is drawn from its past ones with equal chance.

    Rows that repeat exactly count once, and rows without a finite return not at all;
    ``n`` is the number of those left. Returns of -1 or less are used as they
    are, so factors may be 0 or negative. The draws of a symbol are always the
    same, up to the last digits of its bins' means.
    """
    distinct = price_moves.distinct().where(F.abs("r") < float("inf"))
    columns = ", ".join(f"{q} double" for q in QUANTILES)
    histograms = return_histogram(distinct).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("sign", "growth", "n"))).alias("bins"))
    # Histograms are small but take long, so each task gets few of them.
    tasks = int(price_moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return histograms.repartition(tasks).mapInPandas(_quantiles(moves, paths), f"symbol string, n long, {columns}")
