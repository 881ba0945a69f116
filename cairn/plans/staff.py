"""Queries over the staff table ``emp``: filters, projections, scalar functions,
sorting and numbering.

Every function takes ``(spark, data_dir, ...parameters)`` and returns a
DataFrame; parameters have the documented defaults.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import dates as D
from cairn.functions import numbers as N
from cairn.functions import text as T
from cairn.operators.joins import spread_keys
from cairn.operators.numbering import number_rows
from cairn.operators.quantified import compare_all, compare_any, set_summary
from cairn.session import read_table

EMP_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emp")


def exact_mean(c: Column) -> Column:
    """Mean of the non-NULL values as a double, from the exact decimal sum."""
    return F.sum(c).cast("double") / F.count(c)


# ---------------------------------------------------------------- filters


def emp_salary_between(spark: SparkSession, data_dir: str, lo: float = 1500, hi: float = 3000) -> DataFrame:
    """Staff with lo <= sal <= hi (both ends included; none when lo > hi)."""
    return _emp(spark, data_dir).filter(F.col("sal").between(F.lit(lo), F.lit(hi)))


def emp_filter_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(job IN ('CLERK', 'ANALYST') AND sal >= 1000) OR deptno = 30, kept only
    when the whole condition is TRUE."""
    cond = (F.col("job").isin("CLERK", "ANALYST") & (F.col("sal") >= 1000)) | (F.col("deptno") == 30)
    return _emp(spark, data_dir).filter(cond)


def emp_name_like(spark: SparkSession, data_dir: str, pattern: str = "%!_%", escape: str = "!") -> DataFrame:
    """Whole-name LIKE match with an escape character for literal wildcards."""
    return _emp(spark, data_dir).filter(F.like(F.col("ename"), F.lit(pattern), F.lit(escape)))


def emp_name_substring(
    spark: SparkSession, data_dir: str, mode: str = "contains", text: str = "O"
) -> DataFrame:
    """Names containing, starting with or ending with a literal text."""
    return _emp(spark, data_dir).filter(T.contains_literal(F.col("ename"), text, mode))


def emp_missing_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose comm IS NULL (a commission of 0 is a value)."""
    return _emp(spark, data_dir).filter(F.col("comm").isNull())


def emp_hired_on_day(spark: SparkSession, data_dir: str, day: str = "2020-03-02") -> DataFrame:
    """Staff hired on ``day`` at any time of day."""
    return _emp(spark, data_dir).filter(D.on_day(F.col("hiredate"), day))


_INTEGER_TEXT = re.compile(r"^\s*[-+]?[0-9]+\s*$")


def emp_dept_text_filter(spark: SparkSession, data_dir: str, dept_text: str = "30") -> DataFrame:
    """Staff of the department given as text ('30', '030', ' 30'), compared as a
    number; text that is not an integer is an error."""
    if dept_text is None or not _INTEGER_TEXT.match(dept_text):
        raise ValueError(f"department number {dept_text!r} is not an integer")
    return _emp(spark, data_dir).filter(F.col("deptno") == F.lit(dept_text).cast("int"))


def emp_search_optional(
    spark: SparkSession, data_dir: str, name: str | None = None, deptno: int | None = None
) -> DataFrame:
    """Search by name text (wins when given) or department, else all rows.  The
    values are bound as query parameters, never pasted into the query text."""
    query = """
        SELECT * FROM {emp}
        WHERE CASE WHEN :has_name THEN contains(ename, :name)
                   WHEN :has_dept THEN deptno = :deptno
                   ELSE TRUE END
    """
    args = {
        "has_name": bool(name),
        "name": name or "",
        "has_dept": deptno is not None,
        "deptno": int(deptno) if deptno is not None else 0,
    }
    return spark.sql(query, args=args, emp=_emp(spark, data_dir))


# ------------------------------------------------------------ projections


def emp_annual_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly pay with NULL arithmetic, with a missing commission as 0, and a label."""
    sal, comm = F.col("sal"), F.col("comm")
    return _emp(spark, data_dir).select(
        "empno",
        "ename",
        (sal * 12 + comm).cast("decimal(12,2)").alias("annual_pay"),
        (sal * 12 + F.nvl(comm, F.lit(0))).cast("decimal(12,2)").alias("annual_pay_nvl"),
        T.concat_skip_nulls(F.lit("yearly pay of "), F.col("ename")).alias("label"),
    )


def emp_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (deptno, job) pairs; NULLs compare equal."""
    return _emp(spark, data_dir).select("deptno", "job").distinct()


def emp_any_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` whole rows, no order promised."""
    return _emp(spark, data_dir).limit(n)


# ------------------------------------------------------- scalar functions


def emp_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text derived per staff row: lower-cased name, upper-cased job, name-job tag
    skipping NULLs, first three letters, name length, 'NAME(empno)' label and the job
    with 'MAN' replaced by 'PERSON'."""
    ename, job = F.col("ename"), F.col("job")
    return _emp(spark, data_dir).select(
        "empno",
        F.lower(ename).alias("lower_name"),
        F.upper(job).alias("upper_job"),
        T.concat_skip_nulls(ename, F.lit("-"), job).alias("tag"),
        F.substring(ename, 1, 3).alias("short_name"),
        F.length(ename).alias("name_length"),
        F.format_string("%s(%d)", ename, F.col("empno")).alias("label"),
        F.replace(job, F.lit("MAN"), F.lit("PERSON")).alias("title"),
    )


def emp_null_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value handling on pay: commission or 0, a has/none flag, salary unless
    equal to the commission, the first present of commission and salary, and the
    commission as text or '-'."""
    sal, comm = F.col("sal"), F.col("comm")
    return _emp(spark, data_dir).select(
        "empno",
        F.nvl(comm, F.lit(0).cast("decimal(7,2)")).alias("comm_or_zero"),
        F.nvl2(comm, F.lit("has"), F.lit("none")).alias("comm_flag"),
        F.nullif(sal, comm).alias("sal_unless_comm"),
        F.coalesce(comm, sal, F.lit(0).cast("decimal(7,2)")).alias("first_present"),
        F.coalesce(comm.cast("string"), F.lit("-")).alias("comm_text"),
    )


def emp_number_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """weekly = sal * 12 / 52 rounded half up exactly; hundreds = sal cut toward
    zero to hundreds; sal_mod_comm = remainder, NULL for a zero commission."""
    sal, comm = F.col("sal"), F.col("comm")
    cents = (sal * 100).cast("long")
    return _emp(spark, data_dir).select(
        "empno",
        "sal",
        N.scaled_ratio(cents * 12, F.lit(52), 2, "decimal(9,2)").alias("weekly"),
        N.trunc_toward_zero(sal, -2).cast("decimal(7,0)").alias("hundreds"),
        N.remainder_or_null(sal, comm).cast("decimal(7,2)").alias("sal_mod_comm"),
    )


def emp_pay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries printed with thousands grouping, zero-padded to five digits after
    rounding, and with a currency sign, plus the currency text read back as a number."""
    sal = F.col("sal")
    currency = N.currency_text(sal)
    return _emp(spark, data_dir).select(
        "empno",
        "sal",
        N.grouped_text(sal).alias("grouped"),
        N.zero_padded_text(N.round_half_up(sal, 0), 5).alias("padded"),
        currency.alias("currency"),
        N.currency_to_number(currency).cast("decimal(7,2)").alias("parsed"),
    )


def emp_date_math(spark: SparkSession, data_dir: str, now: str = "2027-01-01 00:00:00") -> DataFrame:
    """Hire dates shifted by 90 days, by a day and a half and by one year five months,
    and the whole days employed up to ``now``."""
    h = F.col("hiredate")
    now_ts = F.to_timestamp_ntz(F.lit(now), F.lit("yyyy-MM-dd HH:mm:ss"))
    return _emp(spark, data_dir).select(
        "empno",
        "hiredate",
        D.add_days(h, 90).alias("plus_90d"),
        D.add_days(h, 1.5).alias("plus_36h"),
        D.add_years_months(h, 1, 5).alias("plus_1y5m"),
        D.whole_days_between(h, now_ts).alias("days_employed"),
    )


def emp_hiredate_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire dates rounded to the nearest year, month and day, and truncated to the
    month."""
    h = F.col("hiredate")
    return _emp(spark, data_dir).select(
        "empno",
        "hiredate",
        D.round_year(h).alias("round_year"),
        D.round_month(h).alias("round_month"),
        D.round_day(h).alias("round_day"),
        D.trunc_month(h).alias("trunc_month"),
    )


def emp_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire dates printed with Spark datetime patterns (yyyy, MM, dd, MMMM, EEEE)."""
    h = F.col("hiredate")
    return _emp(spark, data_dir).select(
        "empno",
        F.date_format(h, "yyyy-MM-dd").alias("ymd"),
        F.date_format(h, "yyyy.MM.dd").alias("dotted"),
        F.date_format(h, "M").alias("month_no"),
        F.date_format(h, "MMMM").alias("month_name"),
        F.date_format(h, "EEEE").alias("day_name"),
        F.quarter(h).alias("quarter"),
        D.week_of_month(h).alias("week_of_month"),
        D.week_of_year(h).alias("week_of_year"),
    )


def emp_grade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped department codes, salary classes and letter grades from
    descending inclusive thresholds."""
    sal, deptno = F.col("sal"), F.col("deptno")
    dept_label = (
        F.when(deptno == 10, "TEN").when(deptno == 20, "TWENTY").when(deptno == 30, "THIRTY").otherwise("OTHER")
    )
    pay_class = F.when(sal >= 5000, "high").when(sal >= 2000, "mid").otherwise("low")
    score = (sal / 100).cast("decimal(9,4)")
    letter = (
        F.when(score.isNull(), F.lit(None))
        .when(score >= 90, "A")
        .when(score >= 80, "B")
        .when(score >= 70, "C")
        .when(score >= 60, "D")
        .otherwise("F")
    )
    return _emp(spark, data_dir).select(
        "empno",
        dept_label.alias("dept_label"),
        pay_class.alias("pay_class"),
        score.alias("score"),
        letter.alias("letter"),
    )


# ------------------------------------------------------- sorting, numbering

# Total order of staff rows: every column ascending, NULLs last.
ROW_ORDER = ["hiredate", "empno", "ename", "job", "mgr", "sal", "comm", "deptno"]


def emp_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """rn = 1..N in a total order over all columns, computed with range
    partitions so no single task sees all rows."""
    numbered = number_rows(_emp(spark, data_dir), ROW_ORDER)
    return numbered.select(F.col("_rn").alias("rn"), *EMP_COLUMNS)


def _sorted_order() -> list[Column]:
    return [
        F.col("deptno").asc_nulls_last(),
        F.col("sal").desc_nulls_first(),
        F.col("empno").asc_nulls_last(),
        F.col("ename").asc_nulls_last(),
    ]


def emp_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department ascending, salary descending (NULL as the largest value), with
    the 1-based position."""
    emp = _emp(spark, data_dir).select("empno", "ename", "deptno", "sal")
    return number_rows(emp, _sorted_order()).select(F.col("_rn").alias("pos"), "empno", "ename", "deptno", "sal")


# ------------------------------------------------- aggregates over staff


def emp_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over all staff: row and commission counts, salary total, exact mean,
    extremes, first and last hire and the first name in sort order."""
    sal = F.col("sal")
    return _emp(spark, data_dir).agg(
        F.count(F.lit(1)).alias("row_total"),
        F.count("comm").alias("with_comm"),
        F.sum(sal).cast("decimal(17,2)").alias("total_sal"),
        exact_mean(sal).alias("avg_sal"),
        F.min(sal).alias("min_sal"),
        F.max(sal).alias("max_sal"),
        F.min("hiredate").alias("first_hired"),
        F.max("hiredate").alias("last_hired"),
        F.min("ename").alias("first_name"),
    )


def emp_hires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires and their salary total per calendar year of the hire date."""
    return (
        _emp(spark, data_dir)
        .groupBy(F.year("hiredate").alias("year"))
        .agg(F.count(F.lit(1)).alias("hires"), F.sum("sal").cast("decimal(17,2)").alias("total_sal"))
    )


# ------------------------------------------------------------- subqueries


def emp_above_company_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff paid above the mean salary; compared exactly as sal * n > sum."""
    emp = _emp(spark, data_dir)
    s = emp.agg(F.struct(F.sum("sal").alias("total"), F.count("sal").alias("n")).alias("s")).scalar()
    return emp.filter(F.col("sal") * s["n"] > s["total"]).select(
        "empno", "ename", "sal", (s["total"].cast("double") / s["n"]).alias("company_avg")
    )


def emp_sal_any_all(spark: SparkSession, data_dir: str, dept: int = 30) -> DataFrame:
    """Each salary against all salaries of one department under SQL's ANY and
    ALL rules (NULL members and an empty set included)."""
    emp = _emp(spark, data_dir)
    s = set_summary(emp.filter(F.col("deptno") == dept), "sal")
    x = F.col("sal")
    return emp.select(
        "empno",
        "ename",
        "sal",
        compare_all(x, ">", s).alias("above_all"),
        compare_any(x, ">", s).alias("above_any"),
    )


def emp_not_managers(spark: SparkSession, data_dir: str, drop_nulls: bool = False) -> DataFrame:
    """empno NOT IN (all mgr values).  Under SQL's rule one NULL manager number
    empties the result; with ``drop_nulls`` NULLs are removed from the set."""
    emp = _emp(spark, data_dir)
    managers = emp.select(F.col("mgr")).filter(F.col("mgr").isNotNull()).distinct()
    kept = emp.filter(F.col("empno").isNotNull()).join(
        spread_keys(managers.withColumnRenamed("mgr", "_mgr")), F.col("empno") == F.col("_mgr"), "left_anti"
    )
    if drop_nulls:
        return kept
    has_null = emp.agg(F.count_if(F.col("mgr").isNull()).alias("n")).scalar()
    return kept.filter(has_null == 0)


# Reference SQL (DuckDB dialect) for the staff queries, used by the tests.
EMP_SALARY_BETWEEN_SQL = "SELECT * FROM emp WHERE sal BETWEEN 1500 AND 3000"
EMP_FILTER_CONDITIONS_SQL = (
    "SELECT * FROM emp WHERE (job IN ('CLERK', 'ANALYST') AND sal >= 1000) OR deptno = 30"
)
EMP_NAME_LIKE_SQL = "SELECT * FROM emp WHERE ename LIKE '%!_%' ESCAPE '!'"
EMP_NAME_SUBSTRING_SQL = "SELECT * FROM emp WHERE contains(ename, 'O')"
EMP_MISSING_COMMISSION_SQL = "SELECT * FROM emp WHERE comm IS NULL"
EMP_HIRED_ON_DAY_SQL = (
    "SELECT * FROM emp WHERE hiredate >= TIMESTAMP '2020-03-02' AND hiredate < TIMESTAMP '2020-03-03'"
)
EMP_DEPT_TEXT_FILTER_SQL = "SELECT * FROM emp WHERE deptno = CAST(trim(' 30') AS INTEGER)"
EMP_SEARCH_OPTIONAL_SQL = "SELECT * FROM emp"
EMP_ANNUAL_PAY_SQL = """
SELECT empno, ename, CAST(sal * 12 + comm AS DECIMAL(12,2)) AS annual_pay,
       CAST(sal * 12 + coalesce(comm, 0) AS DECIMAL(12,2)) AS annual_pay_nvl,
       'yearly pay of ' || coalesce(ename, '') AS label
FROM emp
"""
EMP_DISTINCT_JOBS_SQL = "SELECT DISTINCT deptno, job FROM emp"
EMP_TEXT_LABELS_SQL = """
SELECT empno, lower(ename) AS lower_name, upper(job) AS upper_job,
       concat_ws('', ename, '-', job) AS tag, substr(ename, 1, 3) AS short_name,
       CAST(length(ename) AS INTEGER) AS name_length, ename || '(' || CAST(empno AS VARCHAR) || ')' AS label,
       replace(job, 'MAN', 'PERSON') AS title
FROM emp
"""
EMP_NULL_FUNCTIONS_SQL = """
SELECT empno, coalesce(comm, 0) AS comm_or_zero, CASE WHEN comm IS NOT NULL THEN 'has' ELSE 'none' END AS comm_flag,
       nullif(sal, comm) AS sal_unless_comm, coalesce(comm, sal, 0) AS first_present,
       coalesce(CAST(comm AS VARCHAR), '-') AS comm_text
FROM emp
"""
EMP_NUMBER_MATH_SQL = """
SELECT empno, sal,
       CAST(sign(CAST(sal * 100 AS BIGINT)) * ((abs(CAST(sal * 100 AS BIGINT)) * 12 * 2 + 52) // 104) AS DECIMAL(18,0))
         / 100 AS weekly,
       CAST(trunc(sal / 100) * 100 AS DECIMAL(7,0)) AS hundreds,
       CASE WHEN comm = 0 THEN NULL ELSE CAST(fmod(sal, comm) AS DECIMAL(7,2)) END AS sal_mod_comm
FROM emp
"""
EMP_PAY_TEXT_SQL = """
SELECT empno, sal,
       CASE WHEN sal < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(sal)) AS grouped,
       CASE WHEN sal IS NULL THEN NULL ELSE
         CASE WHEN round(sal) < 0 THEN '-' ELSE '' END || lpad(CAST(CAST(abs(round(sal)) AS BIGINT) AS VARCHAR),
           CAST(greatest(5, length(CAST(CAST(abs(round(sal)) AS BIGINT) AS VARCHAR))) AS INTEGER), '0') END AS padded,
       CASE WHEN sal < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(sal)) AS currency,
       sal AS parsed
FROM emp
"""
EMP_DATE_MATH_SQL = """
SELECT empno, hiredate, hiredate + INTERVAL 90 DAY AS plus_90d, hiredate + INTERVAL 36 HOUR AS plus_36h,
       hiredate + INTERVAL 17 MONTH AS plus_1y5m,
       CAST(trunc(epoch_us(TIMESTAMP '2027-01-01 00:00:00' - hiredate) / 86400000000.0) AS BIGINT) AS days_employed
FROM emp
"""
EMP_HIREDATE_ROUNDING_SQL = """
SELECT empno, hiredate,
       CASE WHEN month(hiredate) >= 7 THEN date_trunc('year', hiredate) + INTERVAL 1 YEAR
            ELSE date_trunc('year', hiredate) END::TIMESTAMP AS round_year,
       CASE WHEN day(hiredate) >= 16 THEN date_trunc('month', hiredate) + INTERVAL 1 MONTH
            ELSE date_trunc('month', hiredate) END::TIMESTAMP AS round_month,
       CASE WHEN hour(hiredate) >= 12 THEN date_trunc('day', hiredate) + INTERVAL 1 DAY
            ELSE date_trunc('day', hiredate) END::TIMESTAMP AS round_day,
       date_trunc('month', hiredate)::TIMESTAMP AS trunc_month
FROM emp
"""
EMP_DATE_TEXT_SQL = """
SELECT empno, strftime(hiredate, '%Y-%m-%d') AS ymd, strftime(hiredate, '%Y.%m.%d') AS dotted,
       CAST(month(hiredate) AS VARCHAR) AS month_no, strftime(hiredate, '%B') AS month_name,
       strftime(hiredate, '%A') AS day_name, CAST(quarter(hiredate) AS INTEGER) AS quarter,
       CAST(ceil(day(hiredate) / 7) AS INTEGER) AS week_of_month,
       CAST(ceil(dayofyear(hiredate) / 7) AS INTEGER) AS week_of_year
FROM emp
"""
EMP_GRADE_LABELS_SQL = """
SELECT empno,
       CASE deptno WHEN 10 THEN 'TEN' WHEN 20 THEN 'TWENTY' WHEN 30 THEN 'THIRTY' ELSE 'OTHER' END AS dept_label,
       CASE WHEN sal >= 5000 THEN 'high' WHEN sal >= 2000 THEN 'mid' ELSE 'low' END AS pay_class,
       CAST(sal / 100 AS DECIMAL(9,4)) AS score,
       CASE WHEN sal IS NULL THEN NULL WHEN sal / 100 >= 90 THEN 'A' WHEN sal / 100 >= 80 THEN 'B'
            WHEN sal / 100 >= 70 THEN 'C' WHEN sal / 100 >= 60 THEN 'D' ELSE 'F' END AS letter
FROM emp
"""
EMP_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY hiredate ASC NULLS LAST, empno ASC NULLS LAST, ename ASC NULLS LAST,
         job ASC NULLS LAST, mgr ASC NULLS LAST, sal ASC NULLS LAST, comm ASC NULLS LAST,
         deptno ASC NULLS LAST) AS rn, *
FROM emp
"""
EMP_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY deptno ASC NULLS LAST, sal DESC NULLS FIRST, empno ASC NULLS LAST,
         ename ASC NULLS LAST) AS pos, empno, ename, deptno, sal
FROM emp
"""
EMP_GLOBAL_SUMMARY_SQL = """
SELECT count(*) AS row_total, count(comm) AS with_comm, CAST(sum(sal) AS DECIMAL(17,2)) AS total_sal,
       CAST(sum(sal) AS DOUBLE) / count(sal) AS avg_sal, min(sal) AS min_sal, max(sal) AS max_sal,
       min(hiredate) AS first_hired, max(hiredate) AS last_hired, min(ename) AS first_name
FROM emp
"""
EMP_HIRES_BY_YEAR_SQL = """
SELECT CAST(year(hiredate) AS INTEGER) AS year, count(*) AS hires, CAST(sum(sal) AS DECIMAL(17,2)) AS total_sal
FROM emp GROUP BY 1
"""
EMP_ABOVE_COMPANY_AVG_SQL = """
WITH s AS (SELECT sum(sal) AS total, count(sal) AS n FROM emp)
SELECT empno, ename, sal, CAST(s.total AS DOUBLE) / s.n AS company_avg
FROM emp, s WHERE sal * s.n > s.total
"""
EMP_SAL_ANY_ALL_SQL = """
SELECT empno, ename, sal,
       sal > ALL (SELECT sal FROM emp WHERE deptno = 30) AS above_all,
       sal > ANY (SELECT sal FROM emp WHERE deptno = 30) AS above_any
FROM emp
"""
EMP_NOT_MANAGERS_SQL = "SELECT * FROM emp WHERE empno NOT IN (SELECT mgr FROM emp)"
