"""Loading the headerless staff files: bulk load with rejects, an external
table scanned in place, truncate-and-reload, and hire-date parsing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import read_table, reliable_checkpoint, work_database, work_dir
from cairn.sources import staff_load as sl

_log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """Per-line outcome of a load and the two totals, which add up to the lines."""

    lines: DataFrame
    accepted: int
    rejected: int


def load_with_rejects(lines: DataFrame, target_table: str, reject_path: str) -> LoadReport:
    """Append accepted lines to ``target_table`` (by position) and write the
    rejected lines unchanged as text to ``reject_path``."""
    parsed = reliable_checkpoint(sl.parse_staff_lines(lines))
    sl.staff_rows(parsed).write.insertInto(target_table)
    parsed.filter(F.col("reason").isNotNull()).select(F.col("line").alias("value")).write.mode(
        "overwrite"
    ).text(reject_path)
    totals = parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).first()
    outcome = parsed.select(
        "line_id", F.col("reason").isNull().alias("accepted"), *sl.STAFF_FIELDS
    )
    return LoadReport(outcome, int(totals["accepted"]), int(totals["rejected"]))


def _staff_copy(spark: SparkSession, data_dir: str, db: str) -> str:
    table = f"{db}.emp"
    read_table(spark, data_dir, "emp").write.saveAsTable(table)
    return table


def emp_load_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff files into a copy of the staff table; one row per line
    saying whether it was accepted, with its typed values."""
    db = work_database(spark, "staff_load")
    table = _staff_copy(spark, data_dir, db)
    report = load_with_rejects(
        read_table(spark, data_dir, "emp_load_lines"), table, work_dir(spark, "staff_rejects")
    )
    _log.info("%d lines accepted, %d rejected", report.accepted, report.rejected)
    return report.lines


def external_staff_scan(spark: SparkSession, lines_location: str, bad_path: str) -> DataFrame:
    """Query load files in place through a table defined over them (no copy).

    Lines with fewer than 8 fields or failing the typing and width rules are
    skipped, with no limit on their number, and written to ``bad_path``.
    """
    db = work_database(spark, "staff_external")
    spark.sql(f"CREATE TABLE {db}.staff_files USING parquet LOCATION '{lines_location}'")
    parsed = sl.parse_staff_lines(spark.table(f"{db}.staff_files"))
    fits = (F.col("n_fields") >= len(sl.STAFF_FIELDS)) & F.col("reason").isNull()
    parsed.filter(~fits).select(F.col("line").alias("value")).write.mode("overwrite").text(bad_path)
    return parsed.filter(fits).select(*sl.STAFF_FIELDS)


def emp_external_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows read in place from the load files as a typed table; lines that do not fit
    (fewer than 8 fields, bad numbers or dates, overlong names or jobs) are skipped and
    written to a bad-lines folder."""
    return external_staff_scan(
        spark, f"{data_dir.rstrip('/')}/emp_load_lines.parquet", work_dir(spark, "staff_bad_lines")
    )


def emp_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a copy of the staff table (schema kept) and refill it from the
    load files; rejected lines go to a reject file."""
    db = work_database(spark, "staff_reload")
    table = _staff_copy(spark, data_dir, db)
    spark.sql(f"TRUNCATE TABLE {table}")
    load_with_rejects(read_table(spark, data_dir, "emp_load_lines"), table, work_dir(spark, "staff_rejects"))
    return spark.table(table)


def emp_hire_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 4 of each load line read with the strict mask yyyy-MM-dd."""
    lines = read_table(spark, data_dir, "emp_load_lines")
    text = F.nullif(F.get(F.split(F.col("line"), ",", -1), 4), F.lit(""))
    return lines.select("line_id", text.alias("hire_text")).withColumn(
        "hire_date", sl.ymd_to_timestamp(F.col("hire_text"))
    )


# Reference SQL (DuckDB dialect): every load line with its outcome.
STAFF_LINES_SQL_CTE = """
p AS (SELECT line_id, string_split(line, ',') AS f FROM emp_load_lines),
r AS (
  SELECT line_id, len(f) AS n_fields,
         nullif(f[1], '') AS empno, nullif(f[2], '') AS ename, nullif(f[3], '') AS job,
         nullif(f[4], '') AS mgr, nullif(f[5], '') AS hiredate, nullif(f[6], '') AS sal,
         nullif(f[7], '') AS comm, nullif(f[8], '') AS deptno
  FROM p
),
c AS (
  SELECT *,
    (empno IS NULL OR (regexp_full_match(empno, '-?[0-9]+') AND TRY_CAST(empno AS BIGINT) IS NOT NULL))
    AND (ename IS NULL OR length(ename) <= 10)
    AND (job IS NULL OR length(job) <= 9)
    AND (mgr IS NULL OR (regexp_full_match(mgr, '-?[0-9]+') AND TRY_CAST(mgr AS BIGINT) IS NOT NULL))
    AND (hiredate IS NULL OR (regexp_full_match(hiredate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND TRY_CAST(hiredate AS DATE) IS NOT NULL))
    AND (sal IS NULL OR (regexp_full_match(sal, '-?[0-9]+') AND TRY_CAST(sal AS BIGINT) IS NOT NULL
                         AND abs(TRY_CAST(sal AS DECIMAL(20,0))) <= 99999.99))
    AND (comm IS NULL OR (regexp_full_match(comm, '-?[0-9]+') AND TRY_CAST(comm AS BIGINT) IS NOT NULL
                          AND abs(TRY_CAST(comm AS DECIMAL(20,0))) <= 99999.99))
    AND (deptno IS NULL OR (regexp_full_match(deptno, '-?[0-9]+') AND TRY_CAST(deptno AS BIGINT) IS NOT NULL
                            AND length(replace(deptno, '-', '')) <= 2)) AS ok
  FROM r
),
typed AS (
  SELECT line_id, n_fields, ok,
         CASE WHEN ok THEN TRY_CAST(empno AS BIGINT) END AS empno,
         CASE WHEN ok THEN ename END AS ename,
         CASE WHEN ok THEN job END AS job,
         CASE WHEN ok THEN TRY_CAST(mgr AS BIGINT) END AS mgr,
         CASE WHEN ok THEN CAST(TRY_CAST(hiredate AS DATE) AS TIMESTAMP) END AS hiredate,
         CASE WHEN ok THEN TRY_CAST(sal AS DECIMAL(7,2)) END AS sal,
         CASE WHEN ok THEN TRY_CAST(comm AS DECIMAL(7,2)) END AS comm,
         CASE WHEN ok THEN TRY_CAST(deptno AS INTEGER) END AS deptno
  FROM c
)
"""

LOAD_WITH_REJECTS_SQL = "WITH " + STAFF_LINES_SQL_CTE + (
    "SELECT line_id, ok AS accepted, empno, ename, job, mgr, hiredate, sal, comm, deptno FROM typed"
)
EXTERNAL_SCAN_SQL = "WITH " + STAFF_LINES_SQL_CTE + (
    "SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno FROM typed WHERE ok AND n_fields >= 8"
)
TRUNCATE_RELOAD_SQL = "WITH " + STAFF_LINES_SQL_CTE + (
    "SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno FROM typed WHERE ok"
)
HIRE_TEXT_PARSE_SQL = """
SELECT line_id, nullif(string_split(line, ',')[5], '') AS hire_text,
       CASE WHEN regexp_full_match(nullif(string_split(line, ',')[5], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(TRY_CAST(string_split(line, ',')[5] AS DATE) AS TIMESTAMP) END AS hire_date
FROM emp_load_lines
"""
