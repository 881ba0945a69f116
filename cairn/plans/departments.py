"""Queries joining staff and departments: joins, semi and anti joins, set
operations on job lists, grouped statistics, rollups and per-department lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.joins import band_join, natural_join
from cairn.operators.numbering import number_rows
from cairn.plans.staff import exact_mean
from cairn.session import read_table


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp")


def _dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dept")


# ------------------------------------------------------------------ joins


def emp_dept_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with their department's name and location (equi-join on deptno,
    one deptno column, as NATURAL or USING would give)."""
    return natural_join(_emp(spark, data_dir), _dept(spark, data_dir).drop("created")).select(
        "empno", "ename", "deptno", "dname", "loc"
    )


def emp_dept_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff with department name and the salary grade whose inclusive band
    holds their salary."""
    staff = _emp(spark, data_dir).join(_dept(spark, data_dir).select("deptno", "dname"), "deptno")
    grades = read_table(spark, data_dir, "salgrade")
    return band_join(staff, grades, F.col("sal"), "losal", "hisal").select(
        "empno", "ename", "dname", "sal", "grade"
    )


def emp_above_named_colleague(spark: SparkSession, data_dir: str, name: str = "OSKAR") -> DataFrame:
    """Pairs (e, j) where j is named ``name`` and earns less than e."""
    emp = _emp(spark, data_dir)
    ref = emp.filter(F.col("ename") == F.lit(name)).select(
        F.col("empno").alias("ref_empno"), F.col("sal").alias("ref_sal")
    )
    return emp.join(ref, F.col("ref_sal") < F.col("sal")).select(
        "empno", "ename", "sal", "ref_empno", "ref_sal"
    )


def dept_emp_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments and staff matched on deptno, keeping departments without staff
    and staff without (or with an unknown) department."""
    d, e = _dept(spark, data_dir), _emp(spark, data_dir)
    # Spark can't split a common department in a full join, but in a left join it can.
    staff = e.join(d, d["deptno"] == e["deptno"], "left").select(
        d["deptno"].alias("dept_deptno"), d["dname"], e["empno"], e["ename"], e["deptno"].alias("emp_deptno")
    )
    alone = dept_without_staff(spark, data_dir).select(F.col("deptno").alias("dept_deptno"), "dname")
    return staff.unionByName(alone, allowMissingColumns=True)


def dept_grade_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of a department with a salary grade (a product
    without a condition)."""
    d = _dept(spark, data_dir).select("deptno", "dname")
    return d.crossJoin(read_table(spark, data_dir, "salgrade")).select("deptno", "dname", "grade", "losal", "hisal")


def dept_with_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments some staff row refers to (EXISTS as a semi join)."""
    return _dept(spark, data_dir).join(_emp(spark, data_dir).select("deptno").distinct(), "deptno", "left_semi")


def dept_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments no staff row refers to (NOT EXISTS as an anti join, so staff
    with a NULL deptno do not matter)."""
    return _dept(spark, data_dir).join(_emp(spark, data_dir).select("deptno").distinct(), "deptno", "left_anti")


def dept_staffing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount of every department, in all and per job in upper case, as of now."""
    emp = _emp(spark, data_dir).filter(F.col("deptno").isNotNull())
    per_job = emp.groupBy("deptno", F.upper("job").alias("job")).agg(F.count(F.lit(1)).alias("n"))
    named = F.when(F.col("job").isNotNull(), F.struct("job", "n"))
    counts = per_job.groupBy("deptno").agg(F.sum("n").alias("staff"), F.map_from_entries(F.collect_list(named)).alias("jobs"))
    return _dept(spark, data_dir).join(counts, "deptno", "left").select(
        "deptno",
        "dname",
        F.coalesce("staff", F.lit(0)).alias("staff"),
        F.coalesce("jobs", F.create_map().cast("map<string,bigint>")).alias("jobs"),
        F.current_timestamp().alias("made_at"),
    )


def emp_sal_in_dept_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose salary equals some department's lowest salary (IN a grouped
    subquery, as a semi join: each staff row at most once)."""
    emp = _emp(spark, data_dir)
    minimums = emp.groupBy("deptno").agg(F.min("sal").alias("_min_sal"))
    return emp.join(minimums, F.col("sal") == F.col("_min_sal"), "left_semi")


def emp_manager_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referenced manager number labelled found, missing or ambiguous."""
    emp = _emp(spark, data_dir)
    wanted = emp.select("mgr").filter(F.col("mgr").isNotNull()).distinct()
    counts = emp.groupBy("empno").agg(F.count(F.lit(1)).alias("_matches"))
    joined = wanted.join(counts, F.col("mgr") == F.col("empno"), "left")
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("long")
    return joined.select(
        "mgr",
        matches.alias("matches"),
        F.when(matches == 1, "found").when(matches == 0, "missing").otherwise("ambiguous").alias("status"),
        (matches > 0).alias("found"),
    )


def emp_above_dept_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff paid above their own department's mean salary, compared exactly
    (sal * n > total), with the mean shown.  The per-department totals are
    joined back; a small totals table is broadcast at run time by adaptive
    execution, so a department holding many staff never lands in one task."""
    emp = _emp(spark, data_dir)
    stats = (
        emp.filter(F.col("deptno").isNotNull())
        .groupBy(F.col("deptno").alias("_d"))
        .agg(F.sum("sal").alias("_total"), F.count("sal").alias("_n"))
    )
    return (
        emp.join(stats, F.col("deptno") == F.col("_d"))
        .filter(F.col("sal") * F.col("_n") > F.col("_total"))
        .select("empno", "ename", "deptno", "sal", (F.col("_total").cast("double") / F.col("_n")).alias("dept_avg"))
    )


# ---------------------------------------------------------- set operations


def _jobs(emp: DataFrame, deptno: int) -> DataFrame:
    return emp.filter(F.col("deptno") == deptno).select("job")


def job_set_union(spark: SparkSession, data_dir: str, a: int = 10, b: int = 20) -> DataFrame:
    """Distinct jobs held in department ``a`` or ``b``."""
    emp = _emp(spark, data_dir)
    return _jobs(emp, a).union(_jobs(emp, b)).distinct()


def job_set_union_all(spark: SparkSession, data_dir: str, a: int = 10, b: int = 20) -> DataFrame:
    """All job entries of departments ``a`` and ``b``, duplicates kept."""
    emp = _emp(spark, data_dir)
    return _jobs(emp, a).unionAll(_jobs(emp, b))


def job_set_intersect(spark: SparkSession, data_dir: str, a: int = 10, b: int = 20) -> DataFrame:
    """Distinct jobs held in both department ``a`` and department ``b``."""
    emp = _emp(spark, data_dir)
    return _jobs(emp, a).intersect(_jobs(emp, b))


def job_set_minus(spark: SparkSession, data_dir: str, a: int = 10, b: int = 20) -> DataFrame:
    """Distinct jobs of ``a`` that ``b`` lacks (MINUS, not EXCEPT ALL)."""
    emp = _emp(spark, data_dir)
    return _jobs(emp, a).subtract(_jobs(emp, b))


def job_set_chained(
    spark: SparkSession, data_dir: str, a: int = 10, b: int = 20, c: int = 30, d: int = 40
) -> DataFrame:
    """(J(a) MINUS (J(b) UNION ALL J(c))) MINUS J(d)."""
    emp = _emp(spark, data_dir)
    return _jobs(emp, a).subtract(_jobs(emp, b).unionAll(_jobs(emp, c))).subtract(_jobs(emp, d))


# ------------------------------------------------------ grouped statistics


def dept_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: staff and commission counts, salary total, exact mean,
    extremes, distinct jobs, and the sample standard deviation and variance."""
    sal = F.col("sal")
    return _emp(spark, data_dir).groupBy("deptno").agg(
        F.count(F.lit(1)).alias("staff"),
        F.count("comm").alias("with_comm"),
        F.sum(sal).cast("decimal(17,2)").alias("total_sal"),
        exact_mean(sal).alias("avg_sal"),
        F.min(sal).alias("min_sal"),
        F.max(sal).alias("max_sal"),
        F.count_distinct("job").alias("distinct_jobs"),
        F.stddev_samp(sal.cast("double")).alias("sal_stddev"),
        F.var_samp(sal.cast("double")).alias("sal_variance"),
    )


def dept_total_having(
    spark: SparkSession, data_dir: str, threshold: float = 100000, excluded_job: str = "PRESIDENT"
) -> DataFrame:
    """Departments whose salary total, without the excluded job, exceeds the
    threshold (WHERE before grouping, HAVING after)."""
    emp = _emp(spark, data_dir)
    kept = emp.filter(F.col("job").isNull() | (F.col("job") != F.lit(excluded_job)))
    totals = kept.groupBy("deptno").agg(F.sum("sal").cast("decimal(17,2)").alias("total_sal"))
    return totals.filter(F.col("total_sal") > F.lit(threshold))


def dept_max_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest per-department mean salary (two aggregation levels)."""
    means = _emp(spark, data_dir).groupBy("deptno").agg(exact_mean(F.col("sal")).alias("_avg"))
    return means.agg(
        F.max("_avg").alias("max_avg"), F.min("_avg").alias("min_avg"), F.count("_avg").alias("groups")
    )


def _level_totals(grouped) -> DataFrame:
    return grouped.agg(
        (F.grouping("deptno") + F.grouping("job")).cast("int").alias("grouping_level"),
        F.sum("sal").cast("decimal(17,2)").alias("total_sal"),
        F.count(F.lit(1)).alias("staff"),
    ).select("deptno", "job", "grouping_level", "total_sal", "staff")


def dept_job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (deptno, job), per deptno and overall in one scan; the level
    tells a subtotal from a group whose own job is NULL."""
    return _level_totals(_emp(spark, data_dir).rollup("deptno", "job"))


def dept_job_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (deptno, job) and per deptno, without a grand total."""
    return _level_totals(_emp(spark, data_dir).groupingSets([["deptno", "job"], ["deptno"]], "deptno", "job"))


# ----------------------------------------------------- positions and lists


def dept_member_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff row's position in its department from both ends.

    Positions come from range-partitioned numbering with the department leading
    the order, so a department with a large share of the staff is spread over
    many tasks instead of one window partition.
    """
    order = ["deptno", "hiredate", "empno", "ename", "job", "mgr", "sal", "comm"]
    numbered = number_rows(_emp(spark, data_dir), order, group_cols=["deptno"])
    i, n = F.col("_group_rn"), F.col("_group_n")
    return numbered.select(
        "empno",
        "ename",
        "deptno",
        "hiredate",
        "sal",
        i.alias("counter"),
        (i - 1).alias("counter0"),
        (n - i + 1).alias("revcounter"),
        (n - i).alias("revcounter0"),
        (i == 1).alias("is_first"),
        (i == n).alias("is_last"),
    )


def dept_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: lower-cased staff names sorted by code point, joined
    with '@', counted, and the first one."""
    names = (
        _emp(spark, data_dir)
        .filter(F.col("deptno").isNotNull())
        .groupBy("deptno")
        .agg(F.sort_array(F.collect_list(F.lower("ename"))).alias("_names"))
    )
    joined = _dept(spark, data_dir).select("deptno").join(names, "deptno", "left")
    lst = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    return joined.select(
        "deptno",
        lst.alias("names"),
        F.array_join(lst, "@").alias("joined"),
        F.size(lst).alias("n_names"),
        F.get(lst, 0).alias("first_name"),
    )


def dept_staff_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department with its staff as (empno, ename, sal) sorted by empno,
    ename, sal with NULLs last; an empty list when it has none."""
    keyed = F.struct(
        F.col("empno").isNull().alias("a"),
        F.col("empno"),
        F.col("ename").isNull().alias("b"),
        F.col("ename"),
        F.col("sal").isNull().alias("c"),
        F.col("sal"),
    )
    lists = (
        _emp(spark, data_dir)
        .filter(F.col("deptno").isNotNull())
        .groupBy("deptno")
        .agg(F.sort_array(F.collect_list(keyed)).alias("_keyed"))
    )
    staff_type = "array<struct<empno:bigint,ename:string,sal:decimal(7,2)>>"
    staff = F.transform(
        F.col("_keyed"),
        lambda s: F.struct(s["empno"].alias("empno"), s["ename"].alias("ename"), s["sal"].alias("sal")),
    )
    return (
        _dept(spark, data_dir)
        .select("deptno", "dname")
        .join(lists, "deptno", "left")
        .select("deptno", "dname", F.coalesce(staff, F.array().cast(staff_type)).cast(staff_type).alias("staff"))
    )


# Reference SQL (DuckDB dialect) for the department queries, used by the tests.
EMP_DEPT_INNER_SQL = "SELECT empno, ename, deptno, dname, loc FROM emp JOIN dept USING (deptno)"
EMP_DEPT_GRADE_SQL = """
SELECT e.empno, e.ename, d.dname, e.sal, g.grade
FROM emp e JOIN dept d ON e.deptno = d.deptno JOIN salgrade g ON e.sal BETWEEN g.losal AND g.hisal
"""
EMP_ABOVE_NAMED_COLLEAGUE_SQL = """
SELECT e.empno, e.ename, e.sal, j.empno AS ref_empno, j.sal AS ref_sal
FROM emp e JOIN emp j ON j.ename = 'OSKAR' AND j.sal < e.sal
"""
DEPT_EMP_FULL_OUTER_SQL = """
SELECT d.deptno AS dept_deptno, d.dname, e.empno, e.ename, e.deptno AS emp_deptno
FROM dept d FULL OUTER JOIN emp e ON d.deptno = e.deptno
"""
DEPT_GRADE_PAIRS_SQL = "SELECT deptno, dname, grade, losal, hisal FROM dept CROSS JOIN salgrade"
DEPT_WITH_STAFF_SQL = "SELECT * FROM dept d WHERE EXISTS (SELECT 1 FROM emp e WHERE e.deptno = d.deptno)"
DEPT_WITHOUT_STAFF_SQL = "SELECT * FROM dept d WHERE NOT EXISTS (SELECT 1 FROM emp e WHERE e.deptno = d.deptno)"
EMP_SAL_IN_DEPT_MINIMUMS_SQL = "SELECT * FROM emp WHERE sal IN (SELECT min(sal) FROM emp GROUP BY deptno)"
EMP_MANAGER_LOOKUP_SQL = """
WITH w AS (SELECT DISTINCT mgr FROM emp WHERE mgr IS NOT NULL),
     c AS (SELECT empno, count(*) AS n FROM emp GROUP BY empno)
SELECT w.mgr, coalesce(c.n, 0) AS matches,
       CASE coalesce(c.n, 0) WHEN 1 THEN 'found' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS status,
       coalesce(c.n, 0) > 0 AS found
FROM w LEFT JOIN c ON w.mgr = c.empno
"""
EMP_ABOVE_DEPT_AVG_SQL = """
SELECT e.empno, e.ename, e.deptno, e.sal,
       (SELECT CAST(sum(sal) AS DOUBLE) / count(sal) FROM emp i WHERE i.deptno = e.deptno) AS dept_avg
FROM emp e
WHERE e.sal * (SELECT count(sal) FROM emp i WHERE i.deptno = e.deptno)
      > (SELECT sum(sal) FROM emp i WHERE i.deptno = e.deptno)
"""
JOB_SET_UNION_SQL = "SELECT job FROM emp WHERE deptno = 10 UNION SELECT job FROM emp WHERE deptno = 20"
JOB_SET_UNION_ALL_SQL = "SELECT job FROM emp WHERE deptno = 10 UNION ALL SELECT job FROM emp WHERE deptno = 20"
JOB_SET_INTERSECT_SQL = "SELECT job FROM emp WHERE deptno = 10 INTERSECT SELECT job FROM emp WHERE deptno = 20"
JOB_SET_MINUS_SQL = "SELECT job FROM emp WHERE deptno = 10 EXCEPT SELECT job FROM emp WHERE deptno = 20"
JOB_SET_CHAINED_SQL = """
(SELECT job FROM emp WHERE deptno = 10
 EXCEPT (SELECT job FROM emp WHERE deptno = 20 UNION ALL SELECT job FROM emp WHERE deptno = 30))
EXCEPT SELECT job FROM emp WHERE deptno = 40
"""
DEPT_SALARY_STATS_SQL = """
SELECT deptno, count(*) AS staff, count(comm) AS with_comm, CAST(sum(sal) AS DECIMAL(17,2)) AS total_sal,
       CAST(sum(sal) AS DOUBLE) / count(sal) AS avg_sal, min(sal) AS min_sal, max(sal) AS max_sal,
       count(DISTINCT job) AS distinct_jobs, stddev_samp(CAST(sal AS DOUBLE)) AS sal_stddev,
       var_samp(CAST(sal AS DOUBLE)) AS sal_variance
FROM emp GROUP BY deptno
"""
DEPT_TOTAL_HAVING_SQL = """
SELECT deptno, CAST(sum(sal) AS DECIMAL(17,2)) AS total_sal FROM emp
WHERE job IS NULL OR job <> 'PRESIDENT' GROUP BY deptno HAVING sum(sal) > 100000
"""
DEPT_MAX_AVG_SALARY_SQL = """
SELECT max(a) AS max_avg, min(a) AS min_avg, count(a) AS groups
FROM (SELECT CAST(sum(sal) AS DOUBLE) / count(sal) AS a FROM emp GROUP BY deptno)
"""
DEPT_JOB_ROLLUP_SQL = """
SELECT deptno, job, CAST(grouping(deptno) + grouping(job) AS INTEGER) AS grouping_level,
       CAST(sum(sal) AS DECIMAL(17,2)) AS total_sal, count(*) AS staff
FROM emp GROUP BY ROLLUP (deptno, job)
"""
DEPT_JOB_SUBTOTALS_SQL = """
SELECT deptno, job, CAST(grouping(deptno) + grouping(job) AS INTEGER) AS grouping_level,
       CAST(sum(sal) AS DECIMAL(17,2)) AS total_sal, count(*) AS staff
FROM emp GROUP BY GROUPING SETS ((deptno, job), (deptno))
"""
DEPT_MEMBER_POSITIONS_SQL = """
SELECT empno, ename, deptno, hiredate, sal,
       row_number() OVER w AS counter, row_number() OVER w - 1 AS counter0,
       count(*) OVER (PARTITION BY deptno) - row_number() OVER w + 1 AS revcounter,
       count(*) OVER (PARTITION BY deptno) - row_number() OVER w AS revcounter0,
       row_number() OVER w = 1 AS is_first,
       row_number() OVER w = count(*) OVER (PARTITION BY deptno) AS is_last
FROM emp
WINDOW w AS (PARTITION BY deptno ORDER BY hiredate NULLS LAST, empno NULLS LAST, ename NULLS LAST,
             job NULLS LAST, mgr NULLS LAST, sal NULLS LAST, comm NULLS LAST)
"""
DEPT_NAME_LISTS_SQL = """
WITH l AS (SELECT deptno, list(lower(ename) ORDER BY lower(ename)) AS names FROM emp
           WHERE deptno IS NOT NULL AND ename IS NOT NULL GROUP BY deptno)
SELECT d.deptno, coalesce(l.names, []) AS names, array_to_string(coalesce(l.names, []), '@') AS joined,
       CAST(len(coalesce(l.names, [])) AS INTEGER) AS n_names, l.names[1] AS first_name
FROM dept d LEFT JOIN l ON d.deptno = l.deptno
"""
DEPT_STAFF_LISTS_SQL = """
WITH l AS (SELECT deptno, list({'empno': empno, 'ename': ename, 'sal': sal}
                                ORDER BY empno NULLS LAST, ename NULLS LAST, sal NULLS LAST) AS staff
           FROM emp WHERE deptno IS NOT NULL GROUP BY deptno)
SELECT d.deptno, d.dname, coalesce(l.staff, []) AS staff FROM dept d LEFT JOIN l ON d.deptno = l.deptno
"""
