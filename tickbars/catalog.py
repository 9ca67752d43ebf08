"""Catalog tables over the stored text folders.

Tables are external (``USING csv LOCATION``): dropping one never touches its
files, so re-registering is safe and repeatable. Reports then find the data
by qualified name, e.g. ``ticks_db.bars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.schemas import AGG_BAR, BAR, STORED_TICK
from tickbars.session import scratch_root
from tickbars.sinks import write_csv
from tickbars.sources.text import CSV_OPTIONS, text_schema

# Table name -> (layout, folder under the landing root).
STORED_TABLES = {"bars": (BAR, "stream_out"), "parsed_ticks": (STORED_TICK, "landing/ticks"),
                 "agg_bars": (AGG_BAR, "warehouse/bars_agg")}


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, name: str = "ticks_db",
                    location: str | None = None) -> DataFrame:
    """Create the namespace when missing; an existing one is left as it is.
    One row: database, existed (before the call)."""
    existed = spark.catalog.databaseExists(name)
    if not existed:
        loc = location or f"{scratch_root(spark)}/warehouse/{name}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)} LOCATION '{loc}'")
    return spark.createDataFrame([(name, existed)], "database string, existed boolean")


def register_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Drop and re-create an external CSV table over ``path``; files stay."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = ", ".join(f"'{k}' '{v}'" for k, v in
                     {**CSV_OPTIONS, "header": "false"}.items()).replace("\\", "\\\\")
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.sql(f"CREATE TABLE {_q(name)} ({cols}) USING csv OPTIONS ({opts}) LOCATION '{path}'")


def register_tables(spark: SparkSession, landing_root: str, database: str = "ticks_db") -> DataFrame:
    """Create the namespace and (re)create the three stored tables over their
    folders; one row per table with its row count as read by name."""
    ensure_database(spark, database)
    rows = []
    for table, (schema, folder) in STORED_TABLES.items():
        name = f"{database}.{table}"
        register_table(spark, name, schema, f"{landing_root.rstrip('/')}/{folder}")
        external = spark.catalog.getTable(name).tableType.upper() == "EXTERNAL"
        rows.append((database, table, external, spark.table(name).count()))
    return spark.createDataFrame(
        rows, "database string, table_name string, is_external boolean, row_count bigint")


def list_tables(spark: SparkSession, database: str = "ticks_db") -> DataFrame:
    """Tables of one namespace; session temporary views are left out."""
    rows = [(database, t.name, bool(t.isTemporary))
            for t in spark.catalog.listTables(database) if not t.isTemporary]
    return spark.createDataFrame(rows, "namespace string, table_name string, is_temporary boolean")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and lower-case Spark SQL types, in declared order."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def compact_table(spark: SparkSession, name: str, new_path: str,
                  max_records: int = 1_000_000, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite a text table's committed files into few large ones of about
    ``file_bytes`` in a new folder, then point the table at it. Fields are copied as text, so every
    row, repeat and NULL survives unchanged; the swap happens only after the
    write has committed."""
    table = spark.table(name)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").where(
        F.col("col_name") == "Location").first()["data_type"]
    text = (spark.read.schema(text_schema(table.schema)).options(**CSV_OPTIONS)
            .option("header", False).csv(location))
    writers = -(-folder_bytes(spark, location) // file_bytes) or 1
    write_csv(text, new_path, writers=writers, max_records=max_records)
    spark.sql(f"ALTER TABLE {_q(name)} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
