"""The chain of command: how far each staff number is from the top, and who is below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.reach import reachable
from cairn.session import read_table


def reporting_lines(staff: DataFrame) -> DataFrame:
    """One row per staff number of ``staff`` (empno, mgr): its ``level`` below the
    nearest top number, and how many others it leads directly and in all.

    A number is led by every manager on its rows and is a top number if one of
    them names none.  Managers without a row of their own lead nobody here.
    ``level`` is NULL where no top number leads down to it.
    """
    numbers = staff.where("empno IS NOT NULL").groupBy("empno").agg(F.max(F.col("mgr").isNull()).alias("is_top"))
    led = staff.select(F.col("mgr").alias("above"), F.col("empno").alias("below"))
    pairs = reachable(led.join(numbers.select(F.col("empno").alias("above")), "above", "left_semi"))
    reports = pairs.groupBy(F.col("start").alias("empno")).agg(
        F.count_if(F.col("steps") == 1).alias("direct_reports"), F.count(F.lit(1)).alias("all_reports")
    )
    tops = numbers.where("is_top").select(F.col("empno").alias("start"))
    levels = pairs.join(tops, "start", "left_semi").groupBy(F.col("node").alias("empno")).agg(F.min("steps").alias("steps"))
    return numbers.join(reports, "empno", "left").join(levels, "empno", "left").select(
        "empno",
        F.when(F.col("is_top"), 0).otherwise(F.col("steps")).cast("int").alias("level"),
        F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        F.coalesce("all_reports", F.lit(0)).alias("all_reports"),
    )


def emp_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, direct reports and all reports of every staff number."""
    return reporting_lines(read_table(spark, data_dir, "emp"))


EMP_REPORTING_LINES_SQL = """
WITH RECURSIVE numbers AS (SELECT empno, bool_or(mgr IS NULL) AS is_top FROM emp GROUP BY empno),
leads AS (SELECT DISTINCT mgr AS above, empno AS below FROM emp
          WHERE mgr <> empno AND mgr IN (SELECT empno FROM emp)),
reach(start, node) AS (SELECT above, below FROM leads
                       UNION SELECT start, below FROM reach JOIN leads ON node = above),
walk(node, path) AS (SELECT empno, [empno] FROM numbers WHERE is_top
                     UNION ALL SELECT below, list_append(path, below) FROM walk JOIN leads ON node = above
                     WHERE NOT list_contains(path, below))
SELECT empno,
       (SELECT CAST(min(len(path)) - 1 AS INTEGER) FROM walk WHERE node = empno) AS level,
       (SELECT count(*) FROM leads WHERE above = empno) AS direct_reports,
       (SELECT count(*) FROM reach WHERE start = empno AND node <> empno) AS all_reports
FROM numbers
"""
