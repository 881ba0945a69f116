"""Operators: distributed numbering, ANY/ALL against DuckDB, joins, changes,
integrity rules and change history."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.operators import changes as C
from cairn.operators import history as H
from cairn.operators import integrity as I
from cairn.operators.joins import band_join
from cairn.operators import numbering
from cairn.operators.numbering import number_rows, number_segments, previous_in_order
from cairn.operators.quantified import compare_all, compare_any, set_summary


def test_numbering_ignores_partitioning(spark):
    rows = [(i % 7 if i % 11 else None, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    results = []
    for parts in (1, 5, 13):
        numbered = number_rows(df.repartition(parts), ["g", "v", "id"], group_cols=["g"], num_ranges=parts + 2)
        results.append(sorted((r["id"], r["_rn"], r["_group_rn"], r["_group_n"]) for r in numbered.collect()))
    assert results[0] == results[1] == results[2]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    rn = {r[2]: i + 1 for i, r in enumerate(expected)}
    assert all(rn[i] == n for i, n, _, _ in results[0])
    assert sorted(n for _, n, _, _ in results[0]) == list(range(1, 501))


def test_numbering_spreads_a_hot_group(spark):
    # One group holds most rows; its positions must still be 1..n.
    df = spark.createDataFrame([(0 if i % 10 else 1, i) for i in range(2000)], "g int, id int")
    numbered = number_rows(df, ["g", "id"], group_cols=["g"], num_ranges=8)
    hot = sorted(r["_group_rn"] for r in numbered.filter("g = 0").collect())
    assert hot == list(range(1, 1801))


def test_numbering_with_more_groups_than_are_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([(i % 50 if i % 3 else None, i) for i in range(600)], "g int, id int")
    read = lambda: sorted((r["id"], r["_rn"], r["_group_rn"], r["_group_n"]) for r in number_rows(df, ["g", "id"], group_cols=["g"], num_ranges=7).collect())
    few = read()
    monkeypatch.setattr(numbering, "_BROADCAST_ROWS", 0)
    assert read() == few


def test_segments_continue_over_ranges_and_batches(spark):
    # Runs of one key in which neighbours are at most 3 apart; one key holds most rows.
    rows = sorted(("hot" if i % 8 else f"k{i % 5}", (i * i) % 4001) for i in range(1200))
    expected, segment = [], 0
    for before, row in zip([None, *rows], rows):
        segment += before is None or before[0] != row[0] or row[1] - before[1] > 3
        expected.append((*row, segment))
    opens = lambda prev: (prev["k"] != F.col("k")) | (F.col("t") - prev["t"] > 3)
    df = spark.createDataFrame(rows, "k string, t int")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    try:
        for ranges, size in ((1, 7), (9, 50), (40, 10_000)):
            spark.conf.set(batch, size)
            got = number_segments(df.repartition(5), ["k", "t"], ["k", "t"], opens, num_ranges=ranges)
            assert sorted(tuple(r) for r in got.collect()) == expected
    finally:
        spark.conf.set(batch, usual)


def test_previous_rows_are_found_without_a_second_shuffle(spark):
    df = spark.createDataFrame([(i % 3, i, "x" * 9) for i in range(90)], "g int, t int, body string")
    plan = previous_in_order(df, ["g", "t"], ["t"], num_ranges=4)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if "Window" in line]
    assert len(windows) == 1 and "_last" in windows[0]  # over one row per range


def test_previous_in_order_across_ranges(spark):
    # Most rows in one group; more ranges than distinct values leaves some empty.
    rows = [("hot" if i % 9 else None, i // 3, float(i)) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    expected_order = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    expected = {}
    for i, r in enumerate(expected_order):
        expected[r[2]] = expected_order[i - 1] if i else None
    for parts in (1, 4, 50):
        got = previous_in_order(df.repartition(parts), ["g", "t", "v"], ["g", "v"], num_ranges=parts)
        for r in got.collect():
            prev = expected[r["v"]]
            assert r["_has_prev"] == (prev is not None)
            if prev is not None:
                assert (r["_prev_g"], r["_prev_v"]) == (prev[0], prev[2])


values = st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=5)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, s=values)
def test_any_all_match_duckdb(spark, xs, s):
    left = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x int")
    right = spark.createDataFrame([(v,) for v in s], "v int")
    summary = set_summary(right, "v")
    ops = [">", ">=", "<", "<="]
    got = left.select(
        "i", *[compare_all(F.col("x"), op, summary).alias(f"all{k}") for k, op in enumerate(ops)],
        *[compare_any(F.col("x"), op, summary).alias(f"any{k}") for k, op in enumerate(ops)],
    )
    got_rows = sorted(tuple(r) for r in got.collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE l (i INTEGER, x INTEGER)")
    con.execute("CREATE TABLE r (v INTEGER)")
    if xs:
        con.executemany("INSERT INTO l VALUES (?, ?)", list(enumerate(xs)))
    if s:
        con.executemany("INSERT INTO r VALUES (?)", [(v,) for v in s])
    cols = [f"x {op} ALL (SELECT v FROM r)" for op in ops] + [f"x {op} ANY (SELECT v FROM r)" for op in ops]
    want = sorted(tuple(r) for r in con.execute(f"SELECT i, {', '.join(cols)} FROM l").fetchall())
    assert got_rows == want


def test_band_join_includes_both_bounds(spark):
    bands = spark.createDataFrame([(g, g * 100.0, g * 100.0 + 99.99) for g in range(10)], "grade int, lo double, hi double")
    values = spark.createDataFrame([(v,) for v in (0.0, 99.99, 100.0, 555.5, 999.99, 1000.0, None)], "x double")
    inner = band_join(values, bands, F.col("x"), "lo", "hi").select("x", "grade").collect()
    assert sorted(map(tuple, inner)) == [(0.0, 0), (99.99, 0), (100.0, 1), (555.5, 5), (999.99, 9)]
    left = band_join(values, bands, F.col("x"), "lo", "hi", "left")
    assert left.count() == 7 and left.filter("grade IS NULL").count() == 2
    assert band_join(values, bands.filter("false"), F.col("x"), "lo", "hi").isEmpty()


def test_update_and_delete_follow_sql_nulls(spark):
    df = spark.createDataFrame([(1, 100), (2, None), (3, 900)], "k int, v int")
    updated = C.update_where(df, F.col("v") < 500, {"v": F.col("v") + 1, "k": F.col("v")})
    assert sorted(tuple(r) for r in updated.collect()) == [(2, None), (3, 900), (100, 101)]
    kept = C.delete_where(df, F.col("v") < 500)
    assert sorted(r["k"] for r in kept.collect()) == [2, 3]
    assert C.count_where(df, F.col("v") < 500) == 1


def test_merge_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    source = spark.createDataFrame([(2, "b"), (2, "c")], "id int, v string")
    with pytest.raises(ValueError):
        C.merge_upsert(target, source, ["id"], ["v"])
    merged = C.merge_upsert(target, spark.createDataFrame([(1, "z"), (3, "y")], "id int, v string"), ["id"], ["v"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "z"), (3, "y")]


def test_integrity_rules(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", None), (None, "c", -1), (2, None, 0)], "k int, s string, n int")
    pk = {tuple(r) for r in I.primary_key_violations(df, "k").collect()}
    assert pk == {(None, "null", 1), (1, "repeated", 2)}
    assert [r["s"] for r in I.condition_violations(df, F.col("n") >= 0).collect()] == ["c"]
    assert [tuple(r) for r in I.null_violations(df, "k", ["s"]).collect()] == [(2, "s")]
    widths = I.width_violations(spark.createDataFrame([(1, "가나")], "k int, s string"), "k", {"s": 5})
    assert [tuple(r) for r in widths.collect()] == [(1, "s", 6, 5)]


def test_state_at_breaks_ties_and_deletes(spark):
    t = dt.datetime(2025, 1, 1)
    base = spark.createDataFrame([(1, "a", t), (2, "b", t)], "id long, v string, at timestamp_ntz")
    log = spark.createDataFrame(
        [(10, "update", 1, "a2", t), (11, "delete", 2, None, t), (11, "delete", 2, None, t),
         (12, "update", 2, "b3", t + dt.timedelta(days=1))],
        "log_id long, op string, member_id long, v string, changed_at timestamp_ntz",
    )
    events = H.change_events(base, log, "id", "at", "member_id", "changed_at", ["v"])
    at_t = sorted(tuple(r) for r in H.state_at(events, "id", ["v"], F.lit(t).cast("timestamp_ntz")).collect())
    assert at_t == [(1, "a2")]  # the log row wins a tie with the base row; 2 is deleted
    assert sorted(tuple(r) for r in H.state_at(events, "id", ["v"]).collect()) == [(1, "a2"), (2, "b3")]


def test_natural_join_checks_types(spark):
    from cairn.operators.joins import natural_join

    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(1, 2.0)], "k int, v double")
    assert natural_join(a, b).columns == ["k", "s", "v"]
    with pytest.raises(ValueError):
        natural_join(a, spark.createDataFrame([("1",)], "k string"))


def test_read_line_files(spark, tmp_path):
    from cairn.sources.lines import read_line_files

    # Made-up text files with a header line each.
    (tmp_path / "a.txt").write_text("head a\nx1\n\nx3\n")
    (tmp_path / "b.txt").write_text("head b\ny1\n")
    rows = read_line_files(spark, str(tmp_path)).collect()
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in rows)
    assert got == [("a.txt", 1, "head a"), ("a.txt", 2, "x1"), ("a.txt", 3, ""), ("a.txt", 4, "x3"),
                   ("b.txt", 1, "head b"), ("b.txt", 2, "y1")]
    by_id = [(r["file_name"], r["line_no"]) for r in sorted(rows, key=lambda r: r["line_id"])]
    assert sorted(r["line_id"] for r in rows) == list(range(1, len(rows) + 1))
    assert by_id == sorted(by_id)


def test_sessions_of_a_hot_client_span_ranges(spark):
    import datetime as _dt

    from cairn.streaming.sessions import sessionize

    # Made-up hits: one client with most events, gaps exactly at and above the limit.
    base = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
    rows, t, hid = [], base, 0
    for i in range(600):
        t += _dt.timedelta(seconds=1800 if i % 50 == 0 else (1801 if i % 77 == 0 else 60))
        hid += 1
        rows.append((hid, i % 7, "hot", t))
    for j in range(30):
        hid += 1
        rows.append((hid, 1, f"c{j % 3}", base + _dt.timedelta(hours=j)))
    df = spark.createDataFrame(rows, "hit_id long, seq long, client_id string, ts timestamp")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        got = sorted((r["client_id"], r["session_start"], r["events"]) for r in sessionize(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want, by_client = [], {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        by_client.setdefault(r[2], []).append(r)
    for client, evs in by_client.items():
        start, n, prev = None, 0, None
        for e in evs:
            if prev is None or (e[3] - prev).total_seconds() > 1800:
                if start is not None:
                    want.append((client, start, n))
                start, n = e[3], 0
            n += 1
            prev = e[3]
        want.append((client, start, n))
    def norm(v):
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v

    assert [(c, norm(s), n) for c, s, n in got] == sorted((c, norm(s), n) for c, s, n in want)


def test_decimal_bounds(spark):
    df = spark.createDataFrame([(1, 99999.994), (2, 99999.995), (3, None), (4, -100000.0)], "k int, v double")
    got = sorted(r["k"] for r in I.decimal_bound_violations(df, "k", {"v": (7, 2)}).collect())
    assert got == [2, 4]


def test_inactivity_sessions_match_brute_force(spark):
    import datetime as _dt

    from cairn.operators.sessions import inactivity_sessions

    # Made-up events: a hot user, a NULL user, untimed events, a repeated
    # event, and gaps exactly at and just above the limit.
    base = _dt.datetime(2024, 1, 1)
    rows, t, eid = [], base, 0
    for i in range(500):
        t += _dt.timedelta(seconds=600 if i % 40 == 0 else (601 if i % 63 == 0 else 30))
        eid += 1
        rows.append((eid, t, 7, ["view", "click"][i % 2]))
    for j in range(20):
        eid += 1
        rows.append((eid, base + _dt.timedelta(minutes=7 * j), None if j % 2 else 8, "view"))
    rows += [(9001, None, 7, "error"), (9002, None, 7, "view"), (9003, None, None, "view")]
    rows += [rows[5], (rows[6][0], rows[6][1], 7, "other")]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    got = sorted(
        (r["user_id"] is None, r["user_id"] or 0, r["session_start"] or base, r["events"], r["event_types"])
        for r in inactivity_sessions(
            df.repartition(5), "user_id", "ts", "event_id", 600, [("event_type", "event_types")]
        ).collect()
    )

    want, by_user = [], {}
    for r in rows:
        by_user.setdefault(r[2], []).append(r)
    for user, evs in by_user.items():
        timed = sorted((e for e in evs if e[1] is not None), key=lambda e: (e[1], e[0]))
        groups, prev = [], None
        for e in timed:
            if prev is None or (e[1] - prev).total_seconds() > 600:
                groups.append([])
            groups[-1].append(e)
            prev = e[1]
        untimed = [e for e in evs if e[1] is None]
        for g in groups:
            want.append((user is None, user or 0, g[0][1], len({e[0] for e in g}), len({e[3] for e in g})))
        if untimed:
            want.append((user is None, user or 0, base, len({e[0] for e in untimed}), len({e[3] for e in untimed})))
    assert got == sorted(want)
    assert sum(r[3] for r in got) >= len({r[0] for r in rows})


def test_keyset_page_follows_numbered_pages(spark, data_root):
    from cairn.plans import board

    for sub in ("sf0.001", "odd"):
        data = f"{data_root}/{sub}"
        last = None
        for page in (1, 2, 3):
            by_number = [tuple(r)[1:] for r in board.board_page(spark, data, page=page, size=7).orderBy("rn").collect()]
            by_key = [tuple(r)[1:] for r in board.board_page_after(spark, data, last, size=7).orderBy("place").collect()]
            assert by_key == by_number
            last = by_key[-1][0]
        smallest = board._board(spark, data).agg({"seq": "min"}).collect()[0][0]
        assert board.board_page_after(spark, data, smallest, size=7).count() == 0


def test_deep_pages_match_top_k_pages(spark, data_root, monkeypatch):
    from cairn.plans import board

    data = f"{data_root}/sf0.001"
    shallow = [
        sorted(tuple(r) for r in board.board_page(spark, data, page=4, size=9).collect()),
        sorted(tuple(r) for r in board.board_slice_offset(spark, data, offset=17, n=6).collect()),
        board.board_page(spark, data, page=10_000, size=9).count(),
    ]
    monkeypatch.setattr(board, "TOP_K_DEPTH_LIMIT", 0)
    deep = [
        sorted(tuple(r) for r in board.board_page(spark, data, page=4, size=9).collect()),
        sorted(tuple(r) for r in board.board_slice_offset(spark, data, offset=17, n=6).collect()),
        board.board_page(spark, data, page=10_000, size=9).count(),
    ]
    assert deep == shallow
    assert len(shallow[0]) == 9 and len(shallow[1]) == 6 and shallow[2] == 0


def test_max_before_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from cairn.operators.numbering import max_before

    # Made-up rows: key "h" holds most of them; values jump around, some NULL.
    rows = [("h" if i % 10 else f"k{i % 7}", i, None if i % 13 == 0 else (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {
        (r["k"], r["t"]): (r["_max_before"]["k"], r["_max_before"]["v"]) if r["_max_before"] else None
        for r in max_before(df, ["k", "t"], F.struct("k", "v"), num_ranges=9).collect()
    }
    want, best = {}, None
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(k, t)] = best
        cur = (k, v)
        # Struct order: by key, then value, NULL value lowest.
        if best is None or (cur[0], -1 if cur[1] is None else cur[1]) > (best[0], -1 if best[1] is None else best[1]):
            best = cur
    assert got == want


def test_any_rows_take_whole_rows_within_their_multiplicity(spark, data_root):
    import collections

    from cairn.plans import staff

    for sub in ("odd", "sf0.001"):
        data = f"{data_root}/{sub}"
        table = collections.Counter(tuple(r) for r in staff._emp(spark, data).collect())
        total = sum(table.values())
        for n in (0, 1, 10, total + 5):
            got = collections.Counter(tuple(r) for r in staff.emp_any_rows(spark, data, n=n).collect())
            assert sum(got.values()) == min(n, total)
            assert all(got[row] <= table[row] for row in got)


def test_inactivity_session_options(spark):
    import datetime as _dt

    from pyspark.sql import functions as F

    from cairn.operators.sessions import inactivity_sessions

    # Made-up events with unique ids: two sessions for "u", one for "v".
    base = _dt.datetime(2024, 1, 1)
    rows = [(i, "u", base + _dt.timedelta(minutes=m), m % 3) for i, m in enumerate([0, 5, 9, 50, 52])]
    rows += [(10, "v", base, 7)]
    df = spark.createDataFrame(rows, "event_id long, user_id string, ts timestamp_ntz, flag long")

    def run(**kw):
        out = inactivity_sessions(df, "user_id", "ts", "event_id", 600, **kw)
        return sorted(tuple(r) for r in out.collect())

    assert run() == run(unique_ids=True)
    with_max = run(extra_aggs=[F.max("flag").alias("top_flag")], carry=["flag"])
    assert [(r[0], r[3], r[4]) for r in with_max] == [("u", 3, 2), ("u", 2, 2), ("v", 1, 7)]
