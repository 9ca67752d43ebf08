"""Headerless comma-separated text read by position with a fixed schema.

Two entry points share one set of rules:

* :func:`scan_delimited` reads a folder of files with Spark's CSV reader;
  Spark already skips uncommitted (``_``) and hidden (``.``) files there.
* :func:`scan_lines` applies the same rules to a table of text lines
  ``(file_path, line_no, line)``, as landed files are often inventoried.

Fields are read as text by Spark's CSV parser (``from_csv`` for lines), so
quoting, backslash escapes and ``\\N`` behave identically in both, and are
then typed here: numbers with surrounding spaces ignored, anything unreadable
becoming NULL while the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tickbars.functions.wire import number_or_null

CSV_OPTIONS = {"nullValue": "\\N", "escape": "\\", "quote": '"', "sep": ","}

# A path is committed data unless one of its components starts with _ or .
UNCOMMITTED_PATH = r"(^|/)[_.]"
# Lines that are empty or hold only control characters and spaces.
BLANK_LINE = r"^[\x00-\x20]*$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


def _typed(c: Column, data_type) -> Column:
    if isinstance(data_type, StringType):
        return c
    trimmed = F.trim(c)
    if isinstance(data_type, DoubleType):
        return number_or_null(trimmed)
    if isinstance(data_type, (IntegerType, LongType)):
        return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(data_type))
    return c.try_cast(data_type)


def type_fields(text_rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast all-text columns to ``schema``; unreadable values become NULL."""
    return text_rows.select(*[_typed(F.col(f.name), f.dataType).alias(f.name)
                              for f in schema.fields])


def committed_lines(lines: DataFrame, prefix: str = "") -> DataFrame:
    """Non-blank lines of committed files under ``prefix``, repeats kept."""
    path = F.col("file_path")
    cond = ~path.rlike(UNCOMMITTED_PATH) & ~F.col("line").rlike(BLANK_LINE)
    if prefix:
        cond = path.startswith(prefix) & cond
    return lines.where(cond)


def scan_lines(lines: DataFrame, schema: StructType, prefix: str = "") -> DataFrame:
    """Rows of a text table given as lines ``(file_path, line_no, line)``."""
    parsed = F.from_csv(F.col("line"), text_schema(schema).simpleString(), CSV_OPTIONS)
    text_rows = committed_lines(lines, prefix).select(parsed.alias("r")).select("r.*")
    return type_fields(text_rows, schema)


def scan_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a folder of headerless CSV files, by position."""
    text_rows = (spark.read.schema(text_schema(schema)).options(**CSV_OPTIONS)
                 .option("header", False).option("mode", "PERMISSIVE").csv(path))
    return type_fields(text_rows, schema)
