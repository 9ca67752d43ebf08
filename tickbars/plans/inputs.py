"""Loading the input tables and the parsed forms every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.wire import parse_ticks
from tickbars.schemas import AGG_BAR, BAR, STORED_TICK
from tickbars.session import table_path, use_utc
from tickbars.sources.log import read_stored_log
from tickbars.sources.text import scan_lines

# Folders of the stored tables, relative to the landing root.
TICK_FOLDER = "landing/ticks/"
BAR_FOLDER = "stream_out/"
AGG_BAR_FOLDER = "warehouse/bars_agg/"



def position_columns() -> list:
    """Log position columns carried next to parsed ticks, under stored names."""
    return [F.col("partition").alias("kpartition"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log as Kafka-style messages."""
    use_utc(spark)
    return read_stored_log(spark, table_path(tables_dir, "tick_messages"))


def ticks(spark: SparkSession, tables_dir: str, with_position: bool = True) -> DataFrame:
    """Every message parsed, with its log position unless told otherwise."""
    return parse_ticks(messages(spark, tables_dir), position_columns() if with_position else ())


def stored_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lines(table(spark, tables_dir, "tick_lines"), STORED_TICK, TICK_FOLDER)


def stored_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lines(table(spark, tables_dir, "bar_lines"), BAR, BAR_FOLDER)


def stored_agg_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lines(table(spark, tables_dir, "bar_lines"), AGG_BAR, AGG_BAR_FOLDER)


def assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "assets")
