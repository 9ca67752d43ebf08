"""Reading tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.session import new_work_dir, table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


#: Stands for a missing document id, and sorts after all others.
NO_ID = (1 << 63) - 1


def document_key(text: str = "text") -> list[Column]:
    """Columns ``doc`` and ``tag`` (a checksum of the text) that tell rows
    apart even where ids are missing or repeat. Rows equal in both are copies
    of one row."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("tag")]


#: Folders that ``stored`` wrote in this process, by the table read from them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared scratch area and read
    it back.

    The lineage ends there, so a lost executor costs at most one stage, and
    the shuffle files behind the result are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with _setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.option("compression", "zstd").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``stored`` that nothing reads any more:
    everything built on them must have been stored itself."""
    for df in tables:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(df))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
