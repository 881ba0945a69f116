"""Building small line tables and staff rows inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A line table (line_id, file_name, line_no, line) from file contents."""
    rows, lid = [], 0
    for name, lines in files.items():
        for no, line in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, no, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def binary_line_table(spark: SparkSession, files: dict[str, list[bytes]]) -> DataFrame:
    rows, lid = [], 0
    for name, lines in files.items():
        for no, raw in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, no, bytearray(raw)))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, raw binary")
