"""Centroid clustering of vectors with 64 components, in exact integers.

Components are integers from 0 on (after a shift that distances don't notice),
and bit i of all 64 components of a vector is packed into one 64-bit number, its
bit plane i. The dot product of two vectors is then the sum of popcounts of ANDed
planes, each weighted by the values of its two bits. No rounding takes place, so
ties and results are the same for any partitioning.

Vectors never leave their tasks: a round sends the centroids out and gets one
sum per task and centroid back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table

COMPONENTS = 64
SCALE = 1024
LARGEST = 1 << 27            # squared distances of such components fit in 64 bits
RESULTS = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def whole_components(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a column, and floor(scale * x) of theirs."""
    right = np.flatnonzero(column.value_lengths().fill_null(0).to_numpy() == COMPONENTS)
    values = column.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
    values = np.floor(values * scale)
    good = (np.abs(values) < LARGEST).all(axis=1)        # false for NaN, NULL and infinity
    return right[good], values[good].astype(np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Row by row, plane i has bit i of all components."""
    planes = [np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for i in range(bits)]
    return np.concatenate(planes, axis=1)


def dot_products(planes: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Dot product of every row with one centre, both as bit planes."""
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    total = np.zeros(len(planes), np.int64)
    for i, plane in enumerate(centre):
        total += np.bitwise_count(planes & plane) @ weights << i
    return total


def nearest(planes: np.ndarray, squares: np.ndarray, centres: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre (the smaller of equal ones) and the squared distance."""
    packed = bit_planes(centres, bits)
    distances = np.stack([squares - 2 * dot_products(planes, p) + int(c @ c) for p, c in zip(packed, centres, strict=True)])
    cluster = distances.argmin(axis=0)
    return cluster.astype(np.int32), distances[cluster, np.arange(len(cluster))]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sums of the components over all rows."""
    bits = np.unpackbits(planes.view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return (bits.reshape(-1, COMPONENTS) << np.arange(planes.shape[1])[:, None]).sum(axis=0)


def _planes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists, squares = batch.column("_planes"), batch.column("_square").to_numpy()
    return lists.flatten().to_numpy().view(np.uint64).reshape(len(squares), -1), squares


def _moved(packed: DataFrame, centres: list[list[int]], bits: int) -> list[list[int]]:
    """Each centre at the floored mean of its vectors; those without any stay."""
    k = len(centres)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
        for batch in batches:
            planes, squares = _planes(batch)
            cluster, _ = nearest(planes, squares, np.array(centres), bits)
            for c in np.unique(cluster):
                own = planes[cluster == c]
                counts[c] += len(own)
                totals[c] += component_sums(own)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    parts = packed.select("_planes", "_square").mapInArrow(sums, "cluster long, n long, total array<long>").filter("n > 0")
    exact = [F.sum(F.col("total")[i].cast("decimal(20,0)")).alias(f"_{i}") for i in range(COMPONENTS)]
    out = list(centres)
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        out[cluster] = [int(x) // n for x in total]
    return out


def cluster_vectors(vectors: DataFrame, key: str, vector: str, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = SCALE) -> DataFrame:
    """The usable rows of ``vectors`` with their ``cluster`` (from 0), squared
    ``distance`` to its centre, ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all rows) and the ``centroid`` itself.

    A component x counts as floor(scale * x), also in the results. The first
    centres are the vectors whose sha256 of ``seed:key`` is smallest. In each
    round every vector joins its nearest centre (the smaller number of equally
    near ones), and centres move to the floored mean of their vectors; a centre
    without vectors stays. At the end vectors join their nearest centre again.

    Rows are left out if the vector is NULL, hasn't exactly 64 components, or
    has a component that is NULL, not finite or, scaled, 2^27 or more in size.
    With fewer rows than ``clusters`` each is a centre. Repeated rows count each
    time. Columns named like a result are replaced.
    """
    names = [c for c in vectors.columns if c not in RESULTS]
    place = names.index(vector)

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = whole_components(batch.column(0), scale)
            if len(values):
                yield pa.RecordBatch.from_arrays([pa.array([values.min()]), pa.array([values.max()])], names=["low", "high"])

    low, high = vectors.select(vector).mapInArrow(ranges, "low long, high long").agg(F.min("low"), F.max("high")).first()
    low, bits = low or 0, max(1, ((high or 0) - (low or 0)).bit_length())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, values = whole_components(batch.column(place), scale)
            values -= low
            planes = pa.array(bit_planes(values, bits).view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array((np.arange(len(good) + 1) * bits).astype(np.int32)), planes)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(good)).columns, lists, pa.array((values * values).sum(axis=1))], names=[*names, "_planes", "_square"])

    fields = ", ".join(f"`{vectors.schema[c].name}` {vectors.schema[c].dataType.simpleString()}" for c in names)
    packed = stored(vectors.select(*names).mapInArrow(pack, f"{fields}, _planes array<long>, _square long"), "vector-planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    firsts = packed.select("_planes", order.alias("order")).orderBy("order", "_planes").limit(clusters).collect()
    centres = [component_values(r["_planes"]) for r in firsts]
    for _ in range(rounds if centres else 0):
        centres = _moved(packed, centres, bits)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest(*_planes(batch), np.array(centres), bits)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *map(pa.array, found)], names=[*names, "cluster", "distance"])

    assigned = stored(packed.mapInArrow(assign, f"{fields}, cluster int, distance long"), "vector-clusters")
    sums = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    table_of_centres = vectors.sparkSession.createDataFrame(
        [(c, n, sum(sums.values()), [x + low for x in centres[c]]) for c, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table_of_centres), "cluster").select(*names, *RESULTS)


def component_values(planes: list[int]) -> list[int]:
    """The components that bit planes stand for."""
    return component_sums(np.array([planes], dtype=np.int64).view(np.uint64)).tolist()


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings, with a digest of each one's centroid."""
    rows = cluster_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "vec_id", "embedding").drop("embedding")
    return rows.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
