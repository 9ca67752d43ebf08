"""Order-dependent steps that stay parallel under key skew.

A plain ``Window.partitionBy(symbol).orderBy(time)`` sends every row of one
symbol to one task; with one symbol holding a third of all ticks that task
becomes the whole job. These helpers split each key's series into time
buckets: the window runs per (key, bucket), and only one summary row per
(key, bucket) crosses bucket borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the previous row of the same
    ``key`` in ``order`` (NULL on a key's first row).

    ``bucket`` must be monotone in ``order`` (e.g. the minute of the time
    column). Rows that open a bucket take the previous value from the last
    row of the nearest earlier non-empty bucket of the key.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = b.select("*", F.row_number().over(w).alias("_pos"),
                     *[F.lag(v).over(w).alias(prefix + v) for v in values])
    last = F.max(F.struct(*order, *values))
    tails = b.groupBy(key, "_bucket").agg(last.alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry = tails.select(key, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    opens = F.col("_pos") == 1
    source = {prefix + v: v for v in values}
    out = [F.when(opens, F.col("_carry")[source[c]]).otherwise(F.col(c)).alias(c)
           if c in source else F.col(c)
           for c in inner.columns if c not in ("_bucket", "_pos")]
    return inner.join(carry, [key, "_bucket"], "left").select(*out)


def running_product(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                    factor: Column, name: str) -> DataFrame:
    """Add ``name`` = product of ``factor`` over this row and all earlier rows
    of the key, computed per (key, bucket) and scaled by the product of the
    key's earlier buckets."""
    b = df.withColumn("_bucket", bucket).withColumn("_f", factor)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in", F.product("_f").over(w)).withColumn("_n", F.count("*").over(w))
    # The bucket's last running value: another sum of its factors, in another
    # order, could differ in the last digit.
    totals = inner.groupBy(key, "_bucket").agg(F.max_by("_in", "_n").alias("_bp"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(key, "_bucket",
                          F.coalesce(F.product("_bp").over(wb), F.lit(1.0)).alias("_prior"))
    return (inner.join(prior, [key, "_bucket"], "left")
            .withColumn(name, F.col("_in") * F.col("_prior"))
            .drop("_bucket", "_f", "_in", "_n", "_prior"))


def running_max(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                value: Column, name: str) -> DataFrame:
    """Add ``name`` = greatest ``value`` (any orderable type, e.g. a struct)
    over this row and all earlier rows of the key."""
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in", F.max("_v").over(w))
    tops = b.groupBy(key, "_bucket").agg(F.max("_v").alias("_bm"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = tops.select(key, "_bucket", F.max("_bm").over(wb).alias("_prior"))
    return (inner.join(prior, [key, "_bucket"], "left")
            .withColumn(name, F.greatest("_in", "_prior"))
            .drop("_bucket", "_v", "_in", "_prior"))


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``n`` and the exact ``median`` of its non-NULL values (the mean
    of the middle two for an even number), one row per key.

    A sketch first brackets the median. Values outside the bracket are only
    counted, so that what is ordered is some thousandth of a key's rows.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(key).alias("_key"), F.col(value).alias("_v"))
    near = F.percentile_approx("_v", [0.499, 0.501], 10_000)
    bracket = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), near.alias("near")).select(
        F.col("_key").alias("_k"), "n", F.col("near")[0].alias("low"), F.col("near")[1].alias("high"))
    # One row for all values below the bracket, and one per value inside it.
    place = F.when(F.col("_v") >= F.col("low"), F.col("_v"))
    counted = (rows.join(bracket, F.col("_key").eqNullSafe(F.col("_k"))).where(F.col("_v") <= F.col("high"))
               .groupBy("_key", "n", place.alias("_v")).agg(F.count(F.lit(1)).alias("m")))
    upto = F.sum("m").over(Window.partitionBy("_key").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0))
    middle = [F.expr(f"(n + {k}) div 2 BETWEEN upto - m + 1 AND upto").cast("int") for k in (1, 2)]
    return (counted.withColumn("upto", upto).groupBy(F.col("_key").alias(key), "n")
            .agg((F.sum(F.when(middle[0] + middle[1] > 0, F.col("_v") * (middle[0] + middle[1]))) / 2).alias("median")))
