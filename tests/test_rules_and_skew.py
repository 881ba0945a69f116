"""Rules on odd input, tables stored as folders, and joins on very common keys."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cairn.plans import departments, lineitems, members, staff, staff_changes
from cairn.sources.lines import is_int32_text, split_quoted
from cairn.sources.staff_load import ymd_to_timestamp
from cairn.streaming import running, sessions

EMP = "empno long, ename string, job string, mgr long, hiredate timestamp, sal decimal(7,2), comm decimal(7,2), deptno int"


@pytest.fixture
def staff_tables(spark, tmp_path):
    """Made-up staff: two managers, a day with hires and names to search for."""
    rows = [(1, "Ada", "HEAD", 1, "2020-03-02 09:30:00", 900, None, 10), (2, "Ben", "COOK", 1, "2020-03-02 00:00:00", 700, 5, 20), (3, "Adam", "COOK", 2, "2020-03-03 00:00:00", 300, 0, 20), (4, "Cy", "COOK", 9, "2020-03-01 23:59:59", 2500, 0, None)]
    emp = spark.createDataFrame(rows, EMP.replace("timestamp", "string").replace("decimal(7,2)", "int"))
    emp.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in EMP.split(", ")]).write.parquet(f"{tmp_path}/emp.parquet")
    spark.createDataFrame([(10, "Office", "Oslo"), (20, "Kitchen", None), (30, "Cellar", "Bonn")], "deptno int, dname string, loc string").withColumn("created", F.lit(None).cast("timestamp")).write.parquet(f"{tmp_path}/dept.parquet")
    return str(tmp_path)


def test_staff_questions_have_the_stated_answers(spark, staff_tables):
    numbers = lambda df: sorted(r["empno"] for r in df.collect())
    assert numbers(staff.emp_not_managers(spark, staff_tables)) == [3, 4]
    assert numbers(staff.emp_hired_on_day(spark, staff_tables, "2020-03-02")) == [1, 2]
    assert numbers(departments.emp_above_named_colleague(spark, staff_tables, "Ben")) == [1, 4]
    assert sorted(r["deptno"] for r in departments.dept_with_staff(spark, staff_tables).collect()) == [10, 20]
    assert [r["deptno"] for r in departments.dept_without_staff(spark, staff_tables).collect()] == [30]
    outer = departments.dept_emp_full_outer(spark, staff_tables).collect()
    assert {(r["dept_deptno"], r["empno"], r["emp_deptno"]) for r in outer} == {(10, 1, 10), (20, 2, 20), (20, 3, 20), (None, 4, None), (30, None, None)}


def test_staffing_report_counts_all_departments(spark, staff_tables):
    rows = {r["deptno"]: r for r in departments.dept_staffing_report(spark, staff_tables).collect()}
    assert {k: (r["staff"], r["jobs"]) for k, r in rows.items()} == {10: (1, {"HEAD": 1}), 20: (2, {"COOK": 2}), 30: (0, {})}
    assert len({r["made_at"] for r in rows.values()}) == 1


def test_number_bounds_round_half_away_from_zero(spark, tmp_path):
    values = [99.99, 99.994, 99.995, -99.995, None, float("nan"), float("inf"), 1e30, 0.0]
    rows = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)], "l_orderkey long, l_linenumber int, x double")
    rows.write.parquet(f"{tmp_path}/lineitem.parquet")
    found = lambda p, s: sorted(r["l_orderkey"] for r in lineitems.lineitem_check_number_bounds(spark, str(tmp_path), {"x": (p, s)}).collect())
    assert found(4, 2) == [2, 3, 5, 6, 7]
    assert found(2, -2) == [5, 6, 7]
    assert found(2, 4) == [0, 1, 2, 3, 5, 6, 7]


def test_a_null_manager_empties_not_in(spark, staff_tables):
    emp = spark.read.parquet(f"{staff_tables}/emp.parquet")
    emp.limit(1).withColumn("mgr", F.lit(None).cast("long")).write.mode("append").parquet(f"{staff_tables}/emp.parquet")
    assert staff.emp_not_managers(spark, staff_tables).isEmpty()
    assert not staff.emp_not_managers(spark, staff_tables, drop_nulls=True).isEmpty()


def test_view_shows_later_rows(spark, staff_tables):
    more = spark.read.parquet(f"{staff_tables}/emp.parquet").filter("empno = 4").withColumn("deptno", F.lit(30))
    assert staff_changes.emp_view_query(spark, staff_tables).isEmpty()
    more.write.mode("append").parquet(f"{staff_tables}/emp.parquet")
    spark.catalog.refreshByPath(f"{staff_tables}/emp.parquet")
    assert spark.table(staff_changes.STAFF_VIEW).count() == 1


def test_excluded_names_follow_like():
    assert staff_changes._like("emp", "e%") and staff_changes._like("emp", "e_p")
    assert not staff_changes._like("emp", "*") and not staff_changes._like("emp", "[e]mp")


def test_very_long_quoted_lines_split(spark):
    fields = [f'"a,{i}"' for i in range(50_000)] + ['"' + "x" * 200_000 + '"', "plain", ""]
    (row,) = spark.createDataFrame([(",".join(fields),)], "line string").select(split_quoted(F.col("line")).alias("f")).collect()
    assert row["f"] == [f.replace('"', "") for f in fields]


def test_values_before_a_line_end_do_not_pass(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-3",)], "t string")
    assert [r[0] for r in df.select(is_int32_text(F.col("t"))).collect()] == [True, False, False, True]
    df = spark.createDataFrame([("2020-01-02",), ("2020-01-02\n",)], "t string")
    assert [r[0] is None for r in df.select(ymd_to_timestamp(F.col("t"))).collect()] == [False, True]


def test_any_white_space_is_blank(spark):
    df = spark.createDataFrame([("",), (" \t",), ("　",), (" ",), ("a",), (None,)], "t string")
    assert [r[0] for r in df.select(members._blank(F.col("t"))).collect()] == [True, True, True, True, False, True]


def test_streams_read_a_folder_like_a_file(spark, data_root, tmp_path):
    hits = f"{data_root}/sf0.001/board_hits.parquet"
    (tmp_path / "file").mkdir()
    shutil.copy(hits, tmp_path / "file" / "board_hits.parquet")
    spark.read.parquet(hits).repartition(3).write.parquet(f"{tmp_path}/folder/board_hits.parquet")
    for query in (running.board_running_views, sessions.board_hit_sessions):
        one, many = (sorted(map(str, query(spark, f"{tmp_path}/{kind}").collect())) for kind in ("file", "folder"))
        assert one and one == many


def test_a_very_common_key_is_split(spark):
    """Half the rows share a key; broadcasts are off and the thresholds low."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 2 == 0, -7).otherwise(F.col("id")).alias("l_orderkey"), F.rand(1).alias("x"))
        found = lineitems.repeated_keys(rows)
        assert len(found.collect()) == 100_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
