"""Changes to the staff and department tables, integrity checks, table
definitions, views, export/import and JDBC round trips.

A change returns the table's next version, written to a new folder under the
shared work folder and read back; the source tables are never modified.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.numbers import divide_round_half_up
from cairn.operators import changes as C
from cairn.operators import integrity as I
from cairn.session import read_table, work_database, work_dir, write_version
from cairn.plans.staff import EMP_COLUMNS

_log = logging.getLogger(__name__)

# Largest value of the staff table's money columns, decimal(7,2).
MONEY_MAX = 99999.99


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp")


def _dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dept")


def _fits_money(c: Column, what: str) -> Column:
    return F.when(F.abs(c) > F.lit(MONEY_MAX), F.raise_error(F.lit(f"{what} does not fit decimal(7,2)"))).otherwise(c)


# ----------------------------------------------------------------- updates


def raise_salary(emp: DataFrame, dept: int) -> tuple[DataFrame, int]:
    """Raise one department: sal * 1.1 rounded half up to cents, comm + 100
    (NULL as 0), both from the old row.  Returns the new table and the number
    of rows matched; a value beyond decimal(7,2) fails the whole change."""
    cond = F.col("deptno") == F.lit(dept)
    new_sal = _fits_money(F.round(F.col("sal") * F.lit(1.1).cast("decimal(2,1)"), 2), "raised salary")
    new_comm = _fits_money(F.coalesce(F.col("comm"), F.lit(0)) + F.lit(100), "raised commission")
    return C.update_where(emp, cond, {"sal": new_sal, "comm": new_comm}), C.count_where(emp, cond)


def emp_raise_salary(spark: SparkSession, data_dir: str, dept: int = 30) -> DataFrame:
    """The staff table after raising department ``dept`` (see :func:`raise_salary`),
    written as a new version."""
    updated, matched = raise_salary(_emp(spark, data_dir), dept)
    _log.info("%d staff rows matched", matched)
    return write_version(updated, "emp_raised")


def fill_missing_salary(emp: DataFrame) -> DataFrame:
    """Missing salaries take their department's mean salary (over the table
    before the change), rounded half up to cents exactly."""
    stats = (
        emp.filter(F.col("deptno").isNotNull())
        .groupBy(F.col("deptno").alias("_d"))
        .agg((F.sum("sal") * 100).cast("long").alias("_cents"), F.count("sal").alias("_n"))
    )
    mean = (divide_round_half_up(F.col("_cents"), F.col("_n")).cast("decimal(20,0)") / 100).cast("decimal(7,2)")
    joined = emp.join(stats, F.col("deptno") == F.col("_d"), "left")
    return C.update_where(joined, F.col("sal").isNull() & F.col("deptno").isNotNull(), {"sal": mean}).select(
        *emp.columns
    )


def emp_fill_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table with missing salaries set to their department's mean,
    written as a new version."""
    return write_version(fill_missing_salary(_emp(spark, data_dir)), "emp_filled")


def update_through_view(
    df: DataFrame,
    view_cond: Column,
    cond: Column,
    assignments: Mapping[str, Column],
    check: bool = True,
) -> DataFrame:
    """Update only rows the view shows (view_cond AND cond).  With ``check``,
    refuse the whole change when a changed row would leave the view."""
    marked = df.withColumn("_changed", C.is_true(view_cond & cond))
    updated = C.update_where(marked, F.col("_changed"), assignments)
    if check:
        leaving = updated.filter(F.col("_changed") & ~C.is_true(view_cond)).limit(1).count()
        if leaving:
            raise ValueError("update refused: a changed row would no longer satisfy the view condition")
    return updated.drop("_changed")


def emp_update_through_view(spark: SparkSession, data_dir: str, check: bool = True) -> DataFrame:
    """Through the view deptno = 30: SET sal = sal + 100 WHERE sal < 1500."""
    updated = update_through_view(
        _emp(spark, data_dir),
        F.col("deptno") == 30,
        F.col("sal") < 1500,
        {"sal": F.col("sal") + 100},
        check,
    )
    return write_version(updated, "emp_view_updated")


# ----------------------------------------------------------------- deletes


def emp_delete_where(spark: SparkSession, data_dir: str, limit: float = 500) -> DataFrame:
    """DELETE WHERE sal < limit (rows with a NULL salary stay)."""
    emp, cond = _emp(spark, data_dir), F.col("sal") < F.lit(limit)
    _log.info("%d staff rows removed", removed_count(emp, cond))
    return write_version(C.delete_where(emp, cond), "emp_deleted")


def removed_count(before: DataFrame, cond: Column) -> int:
    """Rows a DELETE with this condition removes."""
    return C.count_where(before, cond)


def emp_delete_by_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """DELETE staff WHERE deptno IN (departments without a location)."""
    gone = _dept(spark, data_dir).filter(F.col("loc").isNull())
    return write_version(I.cascade_delete(_emp(spark, data_dir), "deptno", gone, "deptno"), "emp_deleted")


def _removed_depts(dept: DataFrame) -> DataFrame:
    return dept.filter(F.col("loc").isNull())


def dept_delete_restrict(spark: SparkSession, data_dir: str, extra: Sequence[int] = (40,)) -> DataFrame:
    """Departments chosen for deletion (no location, plus ``extra``): may each
    go, or do staff rows block it?"""
    dept = _dept(spark, data_dir)
    chosen = dept.filter(F.col("loc").isNull() | F.col("deptno").isin(list(extra))).select("deptno")
    return I.split_restricted(chosen, "deptno", _emp(spark, data_dir), "deptno")


def dept_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete departments without a location and all their staff rows."""
    dept = _dept(spark, data_dir)
    gone = _removed_depts(dept)
    write_version(dept.join(gone.select("deptno"), "deptno", "left_anti"), "dept_after_delete")
    return write_version(I.cascade_delete(_emp(spark, data_dir), "deptno", gone, "deptno"), "emp_after_cascade")


def dept_delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete departments without a location and clear their staff's deptno."""
    dept = _dept(spark, data_dir)
    gone = _removed_depts(dept)
    write_version(dept.join(gone.select("deptno"), "deptno", "left_anti"), "dept_after_delete")
    return write_version(I.set_null_on_delete(_emp(spark, data_dir), "deptno", gone, "deptno"), "emp_after_set_null")


# ----------------------------------------------------------------- inserts


def emp_insert_select(spark: SparkSession, data_dir: str, dept: int = 30) -> DataFrame:
    """INSERT INTO emp SELECT empno + 10^15, ... FROM emp WHERE deptno = dept,
    matched by position, into a copy of the staff table."""
    emp = _emp(spark, data_dir)
    db = work_database(spark, "staff_insert")
    table = f"{db}.emp"
    emp.write.saveAsTable(table)
    selected = emp.filter(F.col("deptno") == dept).select(
        (F.col("empno") + F.lit(1_000_000_000_000_000)).alias("empno"), *EMP_COLUMNS[1:]
    )
    selected.write.insertInto(table)
    return spark.table(table)


# ------------------------------------------------- definitions and views


def emp_create_table_as(spark: SparkSession, data_dir: str, deptno: int = 30) -> DataFrame:
    """CREATE TABLE ... AS SELECT empno, ename, sal, hiredate of one department;
    fails if the name is taken.  Returns the stored table."""
    db = work_database(spark, "staff_ctas")
    name = f"{db}.staff_of_dept_{deptno}"
    _emp(spark, data_dir).filter(F.col("deptno") == deptno).select("empno", "ename", "sal", "hiredate").write.mode(
        "errorifexists"
    ).saveAsTable(name)
    return spark.table(name)


def reshape_staff(emp: DataFrame) -> DataFrame:
    """Add email after ename, rename job to title, widen sal, drop comm."""
    return emp.select(
        "empno",
        "ename",
        F.lit(None).cast("string").alias("email"),
        F.col("job").alias("title"),
        "mgr",
        "hiredate",
        F.col("sal").cast("decimal(9,2)").alias("sal"),
        "deptno",
    )


def emp_reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table with columns added, renamed, retyped and dropped (see
    :func:`reshape_staff`), written as a new version."""
    return write_version(reshape_staff(_emp(spark, data_dir)), "emp_reshaped")


STAFF_VIEW = "staff_of_dept_30"


def emp_view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the view of department 30's staff under a name, then query it."""
    # Named by its path, the table is read anew for each query of the view.
    table = f"{data_dir.rstrip('/')}/emp.parquet".replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {STAFF_VIEW} AS "
        f"SELECT empno, ename, sal FROM parquet.`{table}` WHERE deptno = 30"
    )
    return spark.sql(f"SELECT * FROM {STAFF_VIEW} WHERE sal > 2000")


# ------------------------------------------------------------ integrity


def emp_check_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking CHECK (sal > 0); a NULL salary passes."""
    return I.condition_violations(_emp(spark, data_dir), F.col("sal") > 0)


def emp_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff numbers that break a primary key: NULL or held by more than one row."""
    return I.primary_key_violations(_emp(spark, data_dir), "empno")


def emp_check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling deptno (to dept) and mgr (to emp.empno) references."""
    emp = _emp(spark, data_dir)
    return I.dangling_references(emp, "empno", "deptno", _dept(spark, data_dir), "deptno").unionByName(
        I.dangling_references(emp, "empno", "mgr", emp, "empno")
    )


# ------------------------------------------------------- export / import


def _like(name: str, pattern: str) -> bool:
    """SQL's LIKE without an escape character."""
    wild = {"%": ".*", "_": "."}
    return re.fullmatch("".join(wild.get(ch) or re.escape(ch) for ch in pattern), name, re.DOTALL) is not None


def export_import_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    export_path: str,
    target_db: str,
    exclude: str | None = None,
    codec: str = "zstd",
    max_rows: int = 100_000,
) -> DataFrame:
    """Export each table not matching ``exclude`` ('%' and '_' wildcards) as
    compressed Parquet files of at most ``max_rows`` rows, import it into
    ``target_db`` under its own name, and report (table_name, row_count,
    imported_equal)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target_db} LOCATION '{export_path}/_imported'")
    report = []
    for name, df in tables.items():
        if exclude and _like(name, exclude):
            continue
        folder = f"{export_path}/{name}"
        df.write.option("compression", codec).option("maxRecordsPerFile", max_rows).parquet(folder)
        spark.read.parquet(folder).write.saveAsTable(f"{target_db}.{name}")
        imported = spark.table(f"{target_db}.{name}")
        same_schema = [(f.name, f.dataType) for f in imported.schema] == [(f.name, f.dataType) for f in df.schema]
        same_rows = same_schema and imported.exceptAll(df).isEmpty() and df.exceptAll(imported).isEmpty()
        report.append((name, df.count(), bool(same_rows)))
    return spark.createDataFrame(report, "table_name string, row_count long, imported_equal boolean")


def emp_export_import(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("emp", "dept", "salgrade"),
    exclude: str | None = None,
    codec: str = "zstd",
    max_rows: int = 100_000,
    target_db: str | None = None,
) -> DataFrame:
    """Export the named tables compressed into bounded files (leaving out names
    matching ``exclude``), import them into ``target_db`` (a new one by default), and report per table
    its row count and whether the imported rows equal the exported ones."""
    tables = {n: read_table(spark, data_dir, n) for n in names}
    target = target_db or f"imported_{uuid.uuid4().hex[:12]}"
    return export_import_tables(spark, tables, work_dir(spark, "export"), target, exclude, codec, max_rows)


# ------------------------------------------------------------------- JDBC

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def jdbc_round_trip(
    df: DataFrame, url: str, table: str, key: str, partitions: int, properties: Mapping[str, str]
) -> DataFrame:
    """Append ``df`` to a database table over JDBC, then read the table back in
    ``partitions`` parallel ranges of ``key`` (NULL keys fall in the first)."""
    spark = df.sparkSession
    props = dict(properties)
    df.write.jdbc(url, table, mode="append", properties=props)
    bounds = spark.read.jdbc(
        url, f'(SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}) b', properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    back = spark.read.option("preferTimestampNTZ", "true").jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props
    )
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in df.dtypes])


def emp_jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None, partitions: int = 4) -> DataFrame:
    """Round trip through a database reached over JDBC.  Without ``url`` an
    in-memory embedded Derby database is used, which only a local-mode session
    can reach (it lives inside the driver's JVM)."""
    url = url or f"jdbc:derby:memory:cairn_{uuid.uuid4().hex[:12]};create=true"
    return jdbc_round_trip(_emp(spark, data_dir), url, "STAFF", "empno", partitions, {"driver": DERBY_DRIVER})


# Reference SQL (DuckDB dialect) for the change and check queries.
_EMP_COLS = "empno, ename, job, mgr, hiredate, sal, comm, deptno"
EMP_RAISE_SALARY_SQL = """
SELECT empno, ename, job, mgr, hiredate,
       CASE WHEN deptno = 30 THEN CAST(round(sal * 1.1, 2) AS DECIMAL(7,2)) ELSE sal END AS sal,
       CASE WHEN deptno = 30 THEN CAST(coalesce(comm, 0) + 100 AS DECIMAL(7,2)) ELSE comm END AS comm, deptno
FROM emp
"""
EMP_FILL_MISSING_SALARY_SQL = """
WITH s AS (SELECT deptno, CAST(sum(sal) * 100 AS BIGINT) AS cents, count(sal) AS n FROM emp
           WHERE deptno IS NOT NULL GROUP BY deptno)
SELECT e.empno, e.ename, e.job, e.mgr, e.hiredate,
       CASE WHEN e.sal IS NULL AND e.deptno IS NOT NULL AND s.n > 0
            THEN CAST(CAST(sign(s.cents) * ((abs(s.cents) * 2 + s.n) // (2 * s.n)) AS DECIMAL(20,0)) / 100
                      AS DECIMAL(7,2))
            ELSE e.sal END AS sal,
       e.comm, e.deptno
FROM emp e LEFT JOIN s ON e.deptno = s.deptno
"""
EMP_UPDATE_THROUGH_VIEW_SQL = f"""
SELECT empno, ename, job, mgr, hiredate,
       CASE WHEN deptno = 30 AND sal < 1500 THEN CAST(sal + 100 AS DECIMAL(7,2)) ELSE sal END AS sal, comm, deptno
FROM emp
"""
EMP_DELETE_WHERE_SQL = f"SELECT {_EMP_COLS} FROM emp WHERE NOT coalesce(sal < 500, false)"
EMP_DELETE_BY_SUBQUERY_SQL = (
    f"SELECT {_EMP_COLS} FROM emp e WHERE NOT EXISTS "
    "(SELECT 1 FROM dept d WHERE d.loc IS NULL AND d.deptno = e.deptno)"
)
DEPT_DELETE_RESTRICT_SQL = """
SELECT d.deptno, count(e.deptno) AS children, count(e.deptno) = 0 AS allowed
FROM dept d LEFT JOIN emp e ON e.deptno = d.deptno
WHERE d.loc IS NULL OR d.deptno = 40 GROUP BY d.deptno
"""
DEPT_DELETE_CASCADE_SQL = EMP_DELETE_BY_SUBQUERY_SQL
DEPT_DELETE_SET_NULL_SQL = """
SELECT empno, ename, job, mgr, hiredate, sal, comm,
       CASE WHEN deptno IN (SELECT deptno FROM dept WHERE loc IS NULL) THEN NULL ELSE deptno END AS deptno
FROM emp
"""
EMP_INSERT_SELECT_SQL = f"""
SELECT {_EMP_COLS} FROM emp
UNION ALL
SELECT empno + 1000000000000000, ename, job, mgr, hiredate, sal, comm, deptno FROM emp WHERE deptno = 30
"""
EMP_CREATE_TABLE_AS_SQL = "SELECT empno, ename, sal, hiredate FROM emp WHERE deptno = 30"
EMP_RESHAPE_COLUMNS_SQL = """
SELECT empno, ename, CAST(NULL AS VARCHAR) AS email, job AS title, mgr, hiredate,
       CAST(sal AS DECIMAL(9,2)) AS sal, deptno
FROM emp
"""
EMP_VIEW_QUERY_SQL = "SELECT * FROM (SELECT empno, ename, sal FROM emp WHERE deptno = 30) v WHERE sal > 2000"
EMP_CHECK_CONDITION_SQL = f"SELECT {_EMP_COLS} FROM emp WHERE NOT (sal > 0)"
EMP_CHECK_PRIMARY_KEY_SQL = """
SELECT empno, CASE WHEN empno IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS occurrences
FROM emp GROUP BY empno HAVING empno IS NULL OR count(*) > 1
"""
EMP_CHECK_FOREIGN_KEY_SQL = """
SELECT empno, 'deptno' AS column_name, CAST(deptno AS BIGINT) AS ref_value FROM emp e
WHERE deptno IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dept d WHERE d.deptno = e.deptno)
UNION ALL
SELECT empno, 'mgr', mgr FROM emp e
WHERE mgr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM emp p WHERE p.empno = e.mgr)
"""
EMP_EXPORT_IMPORT_SQL = """
SELECT 'emp' AS table_name, (SELECT count(*) FROM emp) AS row_count, true AS imported_equal
UNION ALL SELECT 'dept', (SELECT count(*) FROM dept), true
UNION ALL SELECT 'salgrade', (SELECT count(*) FROM salgrade), true
"""
EMP_JDBC_ROUNDTRIP_SQL = f"SELECT {_EMP_COLS} FROM emp"
