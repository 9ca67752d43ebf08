"""A keyed table that a stream keeps up to date by writing only what changed.

Each batch adds a folder of changed rows; readers take the newest version of
every key. Now and then the changes so far are folded into one version of the
table, so that reading stays cheap. A batch that runs again after a restart
replaces its own folder and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_EVERY = 50


def _last_fold(spark: SparkSession, path: str) -> int:
    """The last batch in the newest complete fold, or -1."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/folded/upto=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(f.getPath().getParent().getName().removeprefix("upto=")) for f in files), default=-1)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key (NULL counts as a value)."""
    fold = _last_fold(spark, path)
    changes = spark.read.parquet(f"{path}/changes").where(F.col("batch") > fold)
    if fold >= 0:
        changes = changes.unionByName(spark.read.parquet(f"{path}/folded/upto={fold}").withColumn("batch", F.lit(fold)))
    columns = [c for c in changes.columns if c != "batch"]
    newest = changes.groupBy(*keys).agg(F.max(F.struct("batch", *columns)).alias("newest"))
    return newest.select(*[F.col("newest")[c].alias(c) for c in columns])


def write_changes(path: str, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """A batch handler that keeps the table under ``path``. Each batch must hold
    a key once at most, as update mode does for grouping keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}")
        spark = batch.sparkSession
        if batch_id % fold_every == fold_every - 1 and _last_fold(spark, path) < batch_id:
            read_latest(spark, path, keys).write.mode("overwrite").parquet(f"{path}/folded/upto={batch_id}")
    return write
