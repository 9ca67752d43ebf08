"""Replaying a stored copy of the log into a streaming job.

A stored log is staged once, partitioned by delivery slice (e.g. the broker
hour), with one parallel write. ``deliver`` then hands the slices one after the
other to a job that keeps running, as a live feed does. ``replay`` restarts the
job for each slice, on the same checkpoint, so that offsets, watermark and open
bars carry over; every restart costs seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tickbars.session import make_dir, move_into, setting
from tickbars.sources.log import stream_stored_log

#: State partitions of a replay. A delivery is a small part of the log, and only
#: bars still open stay in the state, while every partition costs each batch a
#: task and several files.
STATE_PARTITIONS = 8

LISTED_AT_ONCE = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def stage_slices(stored_log: DataFrame, slice_of: Column, stage_dir: str) -> list[str]:
    """Write ``stored_log`` under ``stage_dir`` partitioned by ``slice_of``
    (text that sorts in delivery order); return the slice folders in order.

    Only the distinct slice names reach the driver: one per delivery.
    """
    staged = stored_log.withColumn("slice", slice_of)
    staged.write.partitionBy("slice").parquet(stage_dir)
    names = [r[0] for r in spark_of(stored_log).read.parquet(stage_dir)
             .select("slice").distinct().orderBy("slice").collect()]
    return [f"{stage_dir}/slice={n}" for n in names]


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def hourly_slice(broker_time: str = "broker_time") -> Column:
    """Delivery slice = the UTC hour of the broker time."""
    return F.date_format(F.date_trunc("hour", broker_time), "yyyyMMddHH")


def replay(spark: SparkSession, slices: list[str], schema,
           start: Callable[[DataFrame], StreamingQuery],
           partitions: int = STATE_PARTITIONS) -> list[StreamingQuery]:
    """Run ``start(messages_stream)`` once per slice, in order; ``start``
    must use the same checkpoint every time and a bounded trigger. The state
    has ``partitions`` partitions, which the first run fixes."""
    done = []
    for path in slices:
        with setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
            q = start(stream_stored_log(spark, path, schema))
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"replay of {path} failed: {q.exception()}")
        done.append(q)
    return done


def deliver(spark: SparkSession, slices: list[str], inbox: str, schema,
            start: Callable[[DataFrame], StreamingQuery], partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Run one job, ``start(messages_stream)``, and hand it each of ``slices`` in
    order once it has finished with the one before, and with what the watermark
    closed. ``start`` must not use a bounded trigger. The files move to ``inbox``.

    A slice comes as a whole: its folder is moved in one step.
    """
    make_dir(spark, inbox)
    # One listing finds all slices; above this number Spark would start a job for it each time.
    with setting(spark, "spark.sql.shuffle.partitions", str(partitions)), setting(spark, LISTED_AT_ONCE, str(len(slices) + 1)):
        query = start(stream_stored_log(spark, inbox, StructType([*schema.fields, StructField("slice", StringType())])))
    try:
        for path in slices:
            move_into(spark, path, inbox)
            query.processAllAvailable()
    finally:
        query.stop()
    return query
