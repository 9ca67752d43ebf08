"""Stored text: quoting, escapes, \\N, short and long lines, committed files."""

import os

from tickbars.schemas import BAR
from tickbars.sources.text import scan_delimited, scan_lines
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

SCHEMA = StructType([StructField("i", IntegerType()), StructField("s", StringType()),
                     StructField("d", DoubleType()), StructField("n", IntegerType())])
LINES = ['1,,,0', '2,"",3.0,1', '3,\\N,\\N,\\N', '4,"a\\"b",x,2.7', '5,S', '6,L,1,2,3', '',
         '7, padded , 2.5 , 99999999999']
EXPECTED = [(1, None, None, 0), (2, "", 3.0, 1), (3, None, None, None), (4, 'a"b', None, None),
            (5, "S", None, None), (6, "L", 1.0, 2), (7, " padded ", 2.5, None)]


def test_lines_follow_csv_rules(spark):
    rows = [("t/part-0.csv", i + 1, v) for i, v in enumerate(LINES)]
    rows += [("t/_temporary/part-9.csv", 1, "8,U,1,1"), ("t/.part-0.csv.crc", 1, "junk")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    assert sorted(scan_lines(lines, SCHEMA, "t/").collect()) == sorted(EXPECTED)


def test_folder_reader_agrees(spark, tmp_path):
    folder = tmp_path / "t"
    os.makedirs(folder / "_temporary")
    (folder / "part-0.csv").write_text("\n".join(LINES) + "\n")
    (folder / "_temporary" / "part-9.csv").write_text("8,U,1,1\n")
    (folder / ".part-0.csv.crc").write_text("junk\n")
    assert sorted(scan_delimited(spark, str(folder), SCHEMA).collect()) == sorted(EXPECTED)


def test_bar_count_is_32_bit(spark):
    lines = spark.createDataFrame(
        [("b/p.csv", 1, "2024-03-01 09:00:00,2024-03-01 09:01:00,A,1.0,1.0,1.0,3000000000"),
         ("b/p.csv", 2, "2024-03-01 09:00:00,2024-03-01 09:01:00,A,1.2345E7,1,1,2")],
        "file_path string, line_no long, line string")
    got = sorted(scan_lines(lines, BAR, "b/").collect(), key=lambda r: r["avg_price"])
    assert got[0]["trade_count"] is None and got[1]["trade_count"] == 2
    assert got[1]["avg_price"] == 12345000.0
