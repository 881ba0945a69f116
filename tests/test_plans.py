"""Plan shape: filters and column pruning reach the scan, no row-at-a-time
Python UDF runs, and no unintended products appear."""

from __future__ import annotations

import pytest

from cairn.plans import activity, board, departments, flights, lineitems, staff, words
from cairn.plans import cases as case_plans
from cairn.sources import flights as fl
from cairn.session import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_scan_prunes_and_pushes(spark, sf):
    df = fl.monthly_delays(fl.valid_flights(read_table(spark, sf, "flight_lines")), "departure")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in text
    assert "ReadSchema: struct<line_id:bigint,file_name:string,line_no:bigint,line:string>" not in text
    assert "Generate" in text  # the split happens once per line


@pytest.mark.parametrize(
    "query",
    [staff.emp_sorted, staff.emp_sal_any_all, departments.dept_member_positions, words.char_frequency,
     lineitems.lineitem_key_frequency, board.board_text_cleanup, departments.emp_dept_grade,
     activity.events_sessions_by_user, flights.flight_delays_by_carrier, board.board_page_after],
)
def test_no_python_udf_or_product(spark, sf, query):
    text = plan_text(query(spark, sf))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_only_the_decoder_uses_python(spark, sf):
    text = plan_text(case_plans.cases_by_month(spark, sf))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_top_k_is_planned_as_top_k(spark, sf):
    text = plan_text(board.board_latest_top_k(spark, sf).drop("place"))
    assert "TakeOrderedAndProject" in text or "TopK" in text or "Limit" in text


def test_repeated_keys_is_aggregate_and_join(spark, sf):
    text = plan_text(lineitems.lineitem_repeated_keys(spark, sf))
    assert "HashAggregate" in text and "Window" not in text


def test_frequent_keys_are_shuffled_once_before_they_are_joined(spark, sf):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(lineitems.lineitem_repeated_keys(spark, sf))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("Exchange ") == 3  # the rows, the counts and the keys found frequent


def test_keyset_page_filter_reaches_the_scan(spark, sf):
    text = plan_text(board.board_page_after(spark, sf, after_seq=100).drop("place"))
    assert "LessThan(seq,100)" in text
    assert "TakeOrderedAndProject" in text


def test_carrier_counts_combine_before_the_shuffle(spark, sf):
    text = plan_text(flights.flight_delays_by_carrier(spark, sf))
    assert "partial_count" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_session_stretch_reaches_the_scan(spark, tmp_path):
    import datetime as dt

    from cairn.streaming import sessions

    # Made-up events in two stored batches.
    base = str(tmp_path)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for b in (0, 1):
        rows = [(b * 10 + i, 1, "c", t0 + dt.timedelta(hours=b, minutes=i)) for i in range(3)]
        spark.createDataFrame(rows, "hit_id long, seq long, client_id string, ts timestamp").write.parquet(
            f"{base}/events/batch_id={b}"
        )
    windows = spark.createDataFrame([("c", 1767225600000000, 1767229200000000)], "client_id string, _wlo long, _whi long")
    text = plan_text(sessions.read_stretch(spark, base, 1, windows))
    assert "PartitionFilters: [isnotnull(batch_id" in text
    assert "GreaterThanOrEqual(ts," in text and "LessThanOrEqual(ts," in text


def test_session_stretch_reads_the_rows_inside_each_window(spark, tmp_path):
    import datetime as dt

    from cairn.streaming import sessions

    # Made-up events of two clients in one stored batch, one outside the window.
    base = str(tmp_path)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1, "c" if i % 2 else "d", t0 + dt.timedelta(minutes=10 * i)) for i in range(12)]
    rows.append((99, 1, "c", None))
    spark.createDataFrame(rows, "hit_id long, seq long, client_id string, ts timestamp").write.parquet(
        f"{base}/events/batch_id=0"
    )
    start = 1767225600000000
    windows = spark.createDataFrame(
        [("c", start, start + 3_600_000_000), ("d", start, start + 1_800_000_000)], "client_id string, _wlo long, _whi long"
    )
    read = sorted(r["hit_id"] for r in sessions.read_stretch(spark, base, 0, windows).collect())
    assert read == [0, 1, 2, 3, 5, 99]
