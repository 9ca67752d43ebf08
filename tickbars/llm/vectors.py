"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors are projected on random Gaussian directions and cut into cells;
vectors in the same cell of all directions of a table are compared exactly.
Vectors within half the angle of a cell's first vector link with each other
for certain. Such a ball is counted, not compared, however many it holds.
Equal vectors count as one, and buckets are compared in blocks of bounded size,
a pair of blocks at a time, so that no task has to hold a whole bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.graph import components
from tickbars.llm.storage import stored, table

COSINE = 0.9
CELL = 2.0               # cell width on unit vectors
CROWD = 50.0             # unrelated vectors that share a vector's bucket, about
RECALL = 0.97            # chance that a pair just at COSINE shares a bucket
BLOCK = 2048             # vectors of a block, about
PAIRS = 1 << 17          # links whose buckets are compared at once
DEAL = 1 << 14           # vectors of the blocks that a task compares at once, about


def _same_cell(distance: float) -> float:
    """Chance that two points at this distance fall in one cell of a random
    direction (Gaussian projections are 2-stable)."""
    r = CELL / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(rows: int, cosine: float) -> tuple[int, int]:
    """Directions in a table and number of tables for so many vectors."""
    directions = max(1, math.ceil(math.log(max(rows, 1) / CROWD + 1) / -math.log(_same_cell(math.sqrt(2)))))
    hit = _same_cell(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, math.ceil(math.log(1 - RECALL) / math.log(1 - hit)) if hit < 1 else 1


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and these at length 1."""
    rows = column.to_pylist()
    good, units = [], []
    for k, x in enumerate(rows):
        if x is not None and len(x) and None not in x:
            v = np.array(x, dtype=np.float64)
            size = np.linalg.norm(v)
            if np.isfinite(size) and size > 0:
                good.append(k)
                units.append(v / size)
    return np.array(good, dtype=np.int64), units


def _bucketed(directions: int, tables: int):
    """Each vector's bucket in every table."""
    def bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            good, units = _units(batch.column(1))
            keys = np.zeros((len(good), tables), np.int64)
            sizes = np.array([len(u) for u in units], dtype=np.int64)
            for size in np.unique(sizes):
                if size not in plans:
                    rng = np.random.default_rng(int(size))
                    plans[size] = rng.normal(size=(size, directions * tables)), rng.uniform(0, CELL, directions * tables)
                own = np.flatnonzero(sizes == size)
                cells = np.floor((np.stack([units[k] for k in own]) @ plans[size][0] + plans[size][1]) / CELL).astype(np.int64)
                mixed = np.full((len(own), tables), size, np.int64)
                for d in range(directions):
                    mixed = mixed * 1_000_003 + cells[:, d * tables:(d + 1) * tables]
                keys[own] = mixed
            flat = np.concatenate(units) if units else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(good)), batch.column(2).take(pa.array(good)), pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(flat)),
                 pa.ListArray.from_arrays((np.arange(len(good) + 1) * tables).astype(np.int32), pa.array(keys.ravel()))],
                names=["row", "copies", "unit", "keys"])
    return bucket


def _links(cosine: float):
    def links(cut: int, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pairs that link inside one block, or between two: the
        second begins at ``cut``, which is 0 for one block."""
        x, y = np.nonzero((units[:cut] if cut else units) @ units[cut:].T >= cosine)
        y = y + cut
        return x[x < y], y[x < y]
    return links


def _compared(links):
    def compare(deal: pa.Table) -> pa.Table:
        """Links inside blocks (side 0) and between pairs of them (sides 1 and
        2), but for those that an earlier table has and those inside a ball:
        counts by row, and pairs of balls."""
        deal = deal.sort_by([(c, "ascending") for c in ("which", "key", "pair", "side")])
        row, ball, copies, which, key, pair, side = (deal[c].to_numpy() for c in ("row", "ball", "copies", "which", "key", "pair", "side"))
        units, keys = deal["unit"].combine_chunks(), deal["keys"].combine_chunks().flatten().to_numpy().reshape(len(row), -1)
        at, parts = units.offsets.to_numpy(), units.values.to_numpy()
        count, pairs = np.zeros(len(row), np.int64), [np.zeros((0, 2), np.int64)]
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def add() -> None:
            a, b = map(np.concatenate, zip(*found, strict=True))
            found.clear()
            earlier = np.arange(keys.shape[1]) < which[a][:, None]
            new = ~((keys[a] == keys[b]) & earlier).any(axis=1)
            a, b = a[new], b[new]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            pairs.append(np.unique(np.stack([ball[a], ball[b]], axis=1), axis=0))

        new = (which[1:] != which[:-1]) | (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])
        borders, size = np.r_[0, np.flatnonzero(new) + 1, len(row)].tolist(), 0
        for i, j in zip(borders[:-1], borders[1:], strict=True):
            cut = int(np.searchsorted(side[i:j], 2)) if side[i] else 0
            if side[i] and cut in (0, j - i):
                continue        # the other block is empty
            x, y = links(cut, parts[at[i]:at[j]].reshape(j - i, -1))
            apart = ball[x + i] != ball[y + i]
            x, y = x[apart] + i, y[apart] + i
            for k in range(0, len(x), PAIRS):
                found.append((x[k:k + PAIRS], y[k:k + PAIRS]))
                size += len(found[-1][0])
                if size >= PAIRS:
                    add()
                    size = 0
        if found:
            add()
        some, tied = np.flatnonzero(count), np.unique(np.concatenate(pairs), axis=0)
        none, also = np.full(len(some), -1), np.full(len(tied), -1)
        return pa.table({"row": np.r_[row[some], also], "n": np.r_[count[some], also + 1],
                         "one": np.r_[none, tied[:, 0]], "other": np.r_[none, tied[:, 1]]})
    return compare


def _block_pairs(balls: DataFrame) -> DataFrame:
    """Which vectors to compare: (row, which, key, pair, side) for each pair of
    blocks that a vector is in. A ball of more than a block has blocks of its
    own, which are never paired with each other."""
    large = balls.groupBy("ball").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK).select("ball", F.col("ball").alias("crowd"))
    placed = (balls.select("row", "ball", "keys").join(large, "ball", "left")
              .select("row", "ball", F.coalesce("crowd", F.lit(-1)).alias("crowd"), F.posexplode("keys").alias("which", "key")))
    # A bucket within one ball has nothing left to compare.
    crowds = (placed.groupBy("which", "key", "crowd").agg(F.min("ball").alias("low"), F.max("ball").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
              .groupBy("which", "key").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list(F.struct("crowd", "blocks")).alias("crowds"))
              .filter("low < high").select("which", "key", "crowds"))
    own = F.expr("struct(crowd, pmod(xxhash64(row), filter(crowds, c -> c.crowd = crowd)[0].blocks) AS part)")
    others = F.expr("""flatten(transform(filter(crowds, c -> c.crowd <> crowd OR crowd = -1),
                                         c -> transform(sequence(0L, c.blocks - 1), p -> struct(c.crowd AS crowd, p AS part))))""")
    return (placed.join(crowds, ["which", "key"]).select("row", "which", "key", own.alias("own"), F.explode(others).alias("with"))
            .select("row", "which", "key", F.xxhash64(F.least("own", "with"), F.greatest("own", "with")).alias("pair"),
                    F.when(F.col("own") == F.col("with"), 0).when(F.col("own") < F.col("with"), 1).otherwise(2).alias("side")))


def link_vectors(vectors: DataFrame, vector: str, cosine: float = COSINE) -> DataFrame:
    """Add ``n_links`` (other rows at this cosine or above) and ``component``
    (a number that rows joined by links share) to every row.

    NULL, empty and zero vectors and those with NULL or non-finite parts link
    with nothing, nor do vectors of different lengths. Repeated rows link with
    each other. Columns named like a result are replaced.
    """
    names = [c for c in vectors.columns if c not in {"n_links", "component"}]
    rows = stored(vectors.select(*names).withColumn("_row", F.monotonically_increasing_id()), "vectors")
    distinct = stored(rows.groupBy(F.col(vector).alias("vector")).agg(F.min("_row").alias("row"), F.count("*").alias("copies")), "distinct-vectors")
    directions, tables = table_plan(distinct.count(), cosine)
    placed = stored(distinct.select("row", "vector", "copies").mapInArrow(
        _bucketed(directions, tables), "row long, copies long, unit array<double>, keys array<long>"), "vector-buckets")
    centre = placed.groupBy(F.col("keys")[0].alias("key")).agg(F.min("row").alias("centre"))
    centres = centre.join(placed.select(F.col("row").alias("centre"), F.col("unit").alias("middle")), "centre")
    near = F.aggregate(F.zip_with("unit", "middle", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    half = math.cos(math.acos(cosine) / 2) + 1e-9
    balls = (placed.withColumn("key", F.col("keys")[0]).join(centres, "key")
             .select("row", "copies", "unit", "keys", F.when(near >= half, F.col("centre")).otherwise(F.col("row")).alias("ball")))
    balls = stored(balls, "vector-balls")
    compared = stored(_block_pairs(balls), "vector-blocks")
    deals = compared.count() // DEAL + 1
    deal = F.pmod(F.xxhash64("which", "key", "pair"), F.lit(deals))
    found = stored(balls.join(compared, "row").groupBy(deal.alias("deal")).applyInArrow(
        _compared(_links(cosine)), "row long, n long, one long, other long"), "vector-links")
    inside = balls.groupBy("ball").agg((F.sum("copies") - 1).alias("inside"))
    roots = components(found.filter("one >= 0").select("one", "other")).withColumnRenamed("node", "ball")
    counts = found.filter("row >= 0").groupBy("row").agg(F.sum("n").alias("outside"))
    linked = (balls.select("row", "ball").join(inside, "ball").join(roots, "ball", "left").join(counts, "row", "left")
              .select("row", (F.col("inside") + F.coalesce("outside", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "ball").alias("component")))
    linked = distinct.join(linked, "row").select(F.col("vector").alias("_vector"), "n_links", "component")
    return (rows.join(linked, F.col(vector) == F.col("_vector"), "left")
            .select(*names, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "_row").alias("component")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, with the one to keep of each."""
    rows = stored(link_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding").drop("embedding"), "embedding-links")
    first = rows.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return rows.join(first, "component").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
