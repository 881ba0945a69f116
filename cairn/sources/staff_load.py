"""Headerless staff load files in table order:
``empno,ename,job,mgr,hiredate(yyyy-mm-dd),sal,comm,deptno``.

Fields are split on every comma, without quoting or trimming.  An empty or
missing field is NULL; fields after the eighth are ignored.  A line is rejected
when a number field is present but not an integer, the hire date is present but
not a real yyyy-mm-dd day, ename is over 10 or job over 9 characters, sal or comm
is above 99999.99 in absolute value, or deptno has more than two digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.sources.lines import field, first_failure, is_int64_text, split_every_comma, with_fields

STAFF_FIELDS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
STAFF_TYPES = {
    "empno": "bigint",
    "ename": "string",
    "job": "string",
    "mgr": "bigint",
    "hiredate": "timestamp_ntz",
    "sal": "decimal(7,2)",
    "comm": "decimal(7,2)",
    "deptno": "int",
}
# Column widths of the staff table.
ENAME_WIDTH, JOB_WIDTH = 10, 9
MONEY_LIMIT = 99999.99
_YMD = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def ymd_to_timestamp(text: Column) -> Column:
    """Text in the exact mask yyyy-MM-dd to that day at midnight; NULL unless it
    names a real calendar day."""
    parts = [F.regexp_extract(text, _YMD, i).try_cast("int") for i in (1, 2, 3)]
    ok = F.coalesce(text.rlike(_YMD), F.lit(False))
    return F.when(ok, F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], F.lit(0), F.lit(0), F.lit(0)))


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def parse_staff_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``n_fields``, its typed columns and ``reason`` (NULL if the
    line is accepted).  Typed columns are NULL on rejected lines."""
    body = lines.select("line_id", "line")
    parsed = with_fields(body, split_every_comma(F.col("line")))
    raw = {name: F.nullif(field(F.col("_f"), i), F.lit("")) for i, name in enumerate(STAFF_FIELDS)}

    def integer_ok(name: str) -> Column:
        c = raw[name]
        return ~_present(c) | is_int64_text(c)

    def money_ok(name: str) -> Column:
        c = raw[name]
        return ~_present(c) | (F.abs(c.try_cast("decimal(20,0)")) <= F.lit(MONEY_LIMIT))

    hired = ymd_to_timestamp(raw["hiredate"])
    reason = first_failure(
        (integer_ok("empno"), "bad_empno"),
        (F.coalesce(F.length(raw["ename"]) <= ENAME_WIDTH, F.lit(True)), "ename_too_long"),
        (F.coalesce(F.length(raw["job"]) <= JOB_WIDTH, F.lit(True)), "job_too_long"),
        (integer_ok("mgr"), "bad_mgr"),
        (~_present(raw["hiredate"]) | hired.isNotNull(), "bad_hiredate"),
        (integer_ok("sal"), "bad_sal"),
        (money_ok("sal"), "sal_too_large"),
        (integer_ok("comm"), "bad_comm"),
        (money_ok("comm"), "comm_too_large"),
        (integer_ok("deptno"), "bad_deptno"),
        (~_present(raw["deptno"]) | (F.length(F.regexp_replace(raw["deptno"], "^-", "")) <= 2), "deptno_too_wide"),
    )
    ok = reason.isNull()

    def typed(name: str) -> Column:
        value = hired if name == "hiredate" else raw[name].try_cast(STAFF_TYPES[name])
        return F.when(ok, value).alias(name)

    return parsed.select(
        "line_id",
        "line",
        F.size("_f").alias("n_fields"),
        *[typed(n) for n in STAFF_FIELDS],
        reason.alias("reason"),
    )


def staff_rows(parsed: DataFrame) -> DataFrame:
    """The accepted lines as staff-table rows."""
    return parsed.filter(F.col("reason").isNull()).select(*STAFF_FIELDS)
