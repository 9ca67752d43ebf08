"""Pairwise correlation of per-symbol return series, as a blocked Gram job.

Pairing rows minute by minute would emit every symbol pair of every minute.
Instead each symbol's series becomes one row, and symbols are dealt into blocks.
A task gets the series of two blocks and takes the sums of all their pairs from
matrix products over slices of time. First it only counts common minutes; the
other sums are taken where some pair has enough of them. Only the pairs of the
result leave a task. A series holds at most one return per minute of the time
span, and is copied once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.session import new_work_dir

PAIRS_SCHEMA = "symbol_a string, symbol_b string, n long, corr double"

#: Blocks at least, so that all cores have pairs of them; symbols and returns in a block at most.
LEAST_BLOCKS, BLOCK_SYMBOLS, BLOCK_RETURNS = 12, 2048, 4_000_000
#: Times in a slice, and neighbouring symbols whose sums are taken together.
SLICE, TILE = 1024, 128


class _Series:
    """The return series of one block, the longest first, with their returns in
    order of time."""

    def __init__(self, rows: pa.Table):
        length = rows["time"].combine_chunks().value_lengths().to_numpy()
        rows = rows.take(pa.array(np.argsort(-length, kind="stable")))
        times, values = rows["time"].combine_chunks(), rows["ret"].combine_chunks()
        self.symbols = np.array(rows["symbol"].to_pylist(), dtype=object)
        time = times.flatten().to_numpy()
        order = np.argsort(time, kind="stable")
        self.time, self.ret = time[order], values.flatten().to_numpy()[order]
        self.who = np.repeat(np.arange(len(rows)), times.value_lengths().to_numpy())[order]

    def slices(self, times: np.ndarray, kind: type, *columns: np.ndarray | float) -> Iterator[list[np.ndarray]]:
        """For each slice of ``times`` a matrix (time, series) of every column, 0 without a return."""
        own = np.searchsorted(times, self.time)
        known = np.flatnonzero(times[np.minimum(own, len(times) - 1)] == self.time)
        own, who, columns = own[known], self.who[known], [np.broadcast_to(c, self.time.shape)[known] for c in columns]
        for low in range(0, len(times), SLICE):
            i, j = np.searchsorted(own, [low, low + SLICE])
            out = [np.zeros((min(SLICE, len(times) - low), len(self.symbols)), kind) for _ in columns]
            for matrix, column in zip(out, columns, strict=True):
                matrix[own[i:j] - low, who[i:j]] = column[i:j]
            yield out


def _correlations(a: _Series, b: _Series, min_common: int) -> pa.Table:
    times = np.intersect1d(a.time, b.time)
    common = np.zeros((len(a.symbols), len(b.symbols)))
    if len(times):
        for [has_a], [has_b] in zip(a.slices(times, np.float32, 1), b.slices(times, np.float32, 1), strict=True):
            common += has_a.T @ has_b
    wanted = common >= min_common
    if a is b:
        wanted &= a.symbols[:, None] < b.symbols[None, :]
    tiles = [(slice(i, i + TILE), slice(j, j + TILE)) for i in range(0, len(a.symbols), TILE) for j in range(0, len(b.symbols), TILE)
             if wanted[i:i + TILE, j:j + TILE].any()]
    sx, sy, sxx, syy, sxy = sums = np.zeros((5, *common.shape))
    if tiles:
        for (has_a, x), (has_b, y) in zip(a.slices(times, np.float64, 1, a.ret), b.slices(times, np.float64, 1, b.ret), strict=True):
            xx, yy = x * x, y * y
            for i, j in tiles:
                for total, left, right in zip(sums, (x, has_a, xx, has_a, x), (has_b, y, has_b, yy, y), strict=True):
                    total[i, j] += left[:, i].T @ right[:, j]
    i, j = np.nonzero(wanted)
    n, sx, sy, sxx, syy, sxy = (s[i, j] for s in (common, sx, sy, sxx, syy, sxy))
    va, vb = n * sxx - sx * sx, n * syy - sy * sy
    # Rounding leaves a constant series with a variance of a few ulps.
    flat = (va <= 1e-12 * n * sxx) | (vb <= 1e-12 * n * syy)
    corr = np.clip((n * sxy - sx * sy) / np.sqrt(np.where(flat, 1.0, va * vb)), -1.0, 1.0)
    one, other = a.symbols[i], b.symbols[j]
    swap = (one > other).astype(bool)
    return pa.table({"symbol_a": pa.array(np.where(swap, other, one), pa.string()), "symbol_b": pa.array(np.where(swap, one, other), pa.string()),
                     "n": pa.array(n.astype(np.int64)), "corr": pa.array(corr, mask=flat)})


def return_correlation(returns: DataFrame, min_common: int = 30,
                       block_size: int = BLOCK_SYMBOLS) -> DataFrame:
    """Pearson correlation of minute returns for every symbol pair a < b with
    at least ``min_common`` common minutes; NULL when either side is
    constant over them."""
    spark, path = returns.sparkSession, new_work_dir(returns.sparkSession, "return-series")
    point = F.struct(F.unix_timestamp("window_start").alias("time"), "ret")
    # A symbol with fewer returns has no pair with enough common ones.
    (returns.where(F.col("ret").isNotNull() & ~F.isnan("ret") & F.col("symbol").isNotNull()).groupBy("symbol").agg(F.collect_list(point).alias("points"))
     .where(F.size("points") >= min_common).select("symbol", "points.time", "points.ret").write.parquet(path))
    series = spark.read.parquet(path)
    symbols, total = series.agg(F.count("*"), F.coalesce(F.sum(F.size("time")), F.lit(0))).first()
    blocks = max(LEAST_BLOCKS, -(-symbols // block_size), -(-total // BLOCK_RETURNS))
    block, other = F.col("block"), F.col("other")
    paired = (series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
              .select(F.least(block, other).alias("low"), F.greatest(block, other).alias("high"), "block", "symbol", "time", "ret"))

    def correlate(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        a = _Series(rows.filter(pc.equal(rows["block"], low)))
        return _correlations(a, a if low == high else _Series(rows.filter(pc.equal(rows["block"], high))), min_common)

    # Few bytes, much work: a fixed number of partitions is not merged.
    return paired.repartition(blocks * (blocks + 1), "low", "high").groupBy("low", "high").applyInArrow(correlate, PAIRS_SCHEMA)
