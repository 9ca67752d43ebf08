"""Contiguous shards of nearly equal byte size.

Documents are put in id order by a range shuffle of narrow rows (no text).
Each partition's total, summed over the partitions before it, gives every
document its global byte position; the corpus is cut where that position
passes equal shares of the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickbars.llm.storage import stored, table

ROW_OVERHEAD = 16


def balanced_shards(rows: DataFrame, size: str, order: list[str | Column], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shards are contiguous in ``order``, and each one's sum of ``size`` is
    within one row of the equal share. Rows that tie in ``order`` are placed
    next to each other; NULLs come first; an empty table stays empty. One row
    larger than a share leaves the shards that it covers empty. Columns named
    like a result are replaced.
    """
    names = [c for c in rows.columns if c not in {"shard", "slot"}]
    placed = (rows.select(*names).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    placed = stored(placed, "shards")
    # One row per partition of the range shuffle.
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    totals = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                           F.sum("_bytes").over(W.partitionBy()).alias("_all"))
    inside = W.partitionBy("_part").orderBy("_row").rowsBetween(W.unboundedPreceding, 0)
    middle = F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
    cut = (placed.join(totals, "_part")
           .withColumn("shard", F.least(F.floor(middle * shards / F.greatest("_all", F.lit(1))), F.lit(shards - 1)).cast("int"))
           .withColumn("_place", F.col("_rows_before") + F.row_number().over(W.partitionBy("_part").orderBy("_row"))))
    # At most one row per shard and partition goes into these firsts.
    firsts = cut.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (cut.join(F.broadcast(firsts), "shard")
            .select(*names, "shard", (F.col("_place") - F.col("_first")).cast("long").alias("slot")))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard plan of the whole corpus by text bytes: where each document is to
    be written, with the size and checksum that a writer can verify."""
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    plan = balanced_shards(rows, "size", ["doc_id", "text_crc32"], shards)
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
