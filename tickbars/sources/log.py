"""The tick message log: a Kafka topic, or a stored copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import LOG_MESSAGE

# Columns of a stored copy of the log, in the order of LOG_MESSAGE.
STORED_LOG_COLUMNS = {"key": "msg_key", "value": "msg_value", "topic": "topic",
                      "partition": "kpartition", "offset": "msg_offset",
                      "timestamp": "broker_time"}


def source_kafka(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream.

    Starts from the tail on a first run and from the checkpoint afterwards,
    and carries on past offsets lost to retention. ``min_partitions`` lets a
    one-partition topic still fan out over many tasks.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def messages_from_stored_log(stored: DataFrame) -> DataFrame:
    """A stored copy of the log (``msg_key``, ``msg_value``, ``kpartition``,
    ...) under the Kafka source's column names and types."""
    return stored.select(
        *[F.col(src).alias(dst) for dst, src in STORED_LOG_COLUMNS.items()],
        F.lit(0).cast("int").alias("timestampType"))


def stored_log_columns(messages: DataFrame) -> DataFrame:
    """Kafka-style messages back under the stored log's column names."""
    return messages.select(*[F.col(dst).alias(src) for dst, src in STORED_LOG_COLUMNS.items()])


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored log copy (parquet) as Kafka-style messages."""
    return messages_from_stored_log(spark.read.parquet(path))


def stream_stored_log(spark: SparkSession, path: str, schema=None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored log copy (a parquet file or folder) as Kafka-style
    messages, so the bar job can be replayed without the broker."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    if path.endswith(".parquet") and not path.endswith("/"):
        # A single file: a glob keeps the streaming file source happy.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return messages_from_stored_log(reader.parquet(path))
