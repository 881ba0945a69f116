"""Changes that must refuse bad input, and streams that must equal their batch
form across a stop and a restart."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cairn.plans import board, staff_changes
from cairn.session import read_table
from cairn.streaming import running, session_changes, sessions
from cairn.streaming.common import file_stream
from tests.compare import assert_matches_sql

EMP_SCHEMA = (
    "empno long, ename string, job string, mgr long, hiredate timestamp_ntz, "
    "sal decimal(7,2), comm decimal(7,2), deptno int"
)


def test_raise_fails_when_a_value_no_longer_fits(spark):
    emp = spark.createDataFrame([(1, "A", None, None, None, Decimal("99999.00"), None, 30)], EMP_SCHEMA)
    updated, matched = staff_changes.raise_salary(emp, 30)
    assert matched == 1
    with pytest.raises(Exception):
        updated.collect()


def test_update_through_view_refuses_leaving_rows(spark):
    emp = spark.createDataFrame([(1, "A", None, None, None, Decimal("100.00"), None, 30)], EMP_SCHEMA)
    with pytest.raises(ValueError):
        staff_changes.update_through_view(emp, F.col("deptno") == 30, F.col("sal") < 1500, {"deptno": F.lit(20)})
    done = staff_changes.update_through_view(
        emp, F.col("deptno") == 30, F.col("sal") < 1500, {"deptno": F.lit(20)}, check=False
    )
    assert done.first()["deptno"] == 20


def test_insert_posts_numbers_and_refuses_nulls(spark, odd):
    posts = read_table(spark, odd, "board")
    # Made-up new posts for the test.
    batch = spark.createDataFrame(
        [("u1", "n1", "s1", "c1", 2), ("u2", "n2", "s2", "c2", 1)],
        "id string, name string, subject string, content string, o int",
    )
    now = F.to_timestamp_ntz(F.lit("2026-07-01 00:00:00"))
    out = board.insert_posts(posts, batch, ["o"], now)
    top = posts.agg(F.max("seq")).first()[0]
    new = {r["id"]: r for r in out.filter(F.col("seq") > top).collect()}
    assert new["u2"]["seq"] == top + 1 and new["u1"]["seq"] == top + 2 and new["u1"]["hit"] == 0
    bad = batch.union(spark.createDataFrame([(None, "n", "s", "c", 3)], batch.schema))
    with pytest.raises(ValueError):
        board.insert_posts(posts, bad, ["o"], now)


def _split_hits(spark, data_dir, folder, parts):
    """Write the hit table as ``parts`` files in arrival order; repeat one hit in
    a later file, as a redelivery."""
    hits = read_table(spark, data_dir, "board_hits")
    ordered = hits.orderBy("arrived_at", "hit_id").collect()
    size = len(ordered) // parts + 1
    chunks = [ordered[i * size:(i + 1) * size] for i in range(parts)]
    chunks[-1] = chunks[-1] + chunks[0][:3]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"hits_{i:03d}.parquet")
        spark.createDataFrame(chunk, hits.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return hits.schema


def test_streams_survive_restart(spark, data_root):
    data = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="cairn-stream-")
    staging, source = os.path.join(root, "staging"), os.path.join(root, "source")
    os.makedirs(source)
    schema = _split_hits(spark, data, staging, 3)
    parts = sorted(os.listdir(staging))

    def publish(name):
        for f in os.listdir(os.path.join(staging, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, name, f), os.path.join(source, f"{name}-{f}"))

    for arrived in (parts[:2], parts[2:]):  # run, then restart from the checkpoint after new files arrive
        for name in arrived:
            publish(name)
        q1 = running.start_running_totals(
            file_stream(spark, source, schema), f"{root}/totals", f"{root}/ck_totals"
        )
        q2 = sessions.start_sessions(file_stream(spark, source, schema), f"{root}/sessions", f"{root}/ck_sessions")
        q1.awaitTermination()
        q2.awaitTermination()
    assert_matches_sql(running.current_totals(spark, f"{root}/totals"), running.BOARD_RUNNING_VIEWS_SQL, data)
    assert_matches_sql(sessions.current_sessions(spark, f"{root}/sessions"), sessions.BOARD_HIT_SESSIONS_SQL, data)


def _publish_parts(staging, source):
    """Link every part file of the staged tables into ``source``, named so
    that they sort in staging order."""
    os.makedirs(source, exist_ok=True)
    for name in sorted(os.listdir(staging)):
        for f in sorted(os.listdir(os.path.join(staging, name))):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, name, f), os.path.join(source, f"{name}-{f}"))


def test_sessions_over_many_small_batches(spark, data_root):
    data = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="cairn-stream-")
    staging, source = os.path.join(root, "staging"), os.path.join(root, "source")
    schema = _split_hits(spark, data, staging, 6)
    _publish_parts(staging, source)
    hits = file_stream(spark, source, schema, files_per_batch=1)
    sessions.start_sessions(hits, f"{root}/s", f"{root}/ck").awaitTermination()
    assert spark.read.parquet(f"{root}/s/sessions").select("batch_id").distinct().count() == 6
    assert_matches_sql(sessions.current_sessions(spark, f"{root}/s"), sessions.BOARD_HIT_SESSIONS_SQL, data)


def test_late_events_widen_and_merge_sessions(spark):
    import datetime as dt

    # Made-up hits: client "a" is busy every 20 minutes for three days (one
    # long session) and has an event without a time; client "b" has two
    # sessions 50 minutes apart.  The second file brings late events: one
    # inside a's session, one bridging b's two, and more untimed events.
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first = [(i, 1, "a", base + dt.timedelta(minutes=20 * i)) for i in range(216)]
    first += [(1000, 2, "b", base), (1001, 3, "b", base + dt.timedelta(minutes=50))]
    first += [(3000, 7, "a", None)]
    second = [(2000, 4, "a", base + dt.timedelta(minutes=20 * 100 + 7)), (2001, 5, "b", base + dt.timedelta(minutes=25)),
              (2002, 6, "c", None), (3001, 8, "a", None)]
    schema = "hit_id long, seq long, client_id string, ts timestamp"
    root = tempfile.mkdtemp(prefix="cairn-stream-")
    staging, source = os.path.join(root, "staging"), os.path.join(root, "source")
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(staging, f"hits_{i}.parquet"))
    _publish_parts(staging, source)
    hits = file_stream(spark, source, spark.createDataFrame([], schema).schema, files_per_batch=1)
    sessions.start_sessions(hits, f"{root}/s", f"{root}/ck").awaitTermination()
    got = sorted(
        (r["client_id"], r["events"], r["posts"]) for r in sessions.current_sessions(spark, f"{root}/s").collect()
    )
    assert got == [("a", 2, 2), ("a", 217, 2), ("b", 3, 3), ("c", 1, 1)]
    rounds = spark.read.parquet(f"{root}/s/work/batch_id=1").select("round").distinct().count()
    assert rounds > 2  # the late event's stretch had to grow to reach the ends of a's session
    closed = sessions.closed_sessions(spark, f"{root}/s").collect()
    assert [r["client_id"] for r in closed] == ["b"]


def test_session_changes_survive_restarts_inside_a_week(spark, data_root):
    data = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="cairn-stream-")
    staging, source = os.path.join(root, "staging"), os.path.join(root, "source")
    schema = _split_hits(spark, data, staging, 3)
    _publish_parts(staging, source)
    for part in range(3):  # each run sees one more file; two weeks are cut in the middle
        hits = file_stream(spark, source, schema, name_glob=f"hits_00[0-{part}]*")
        session_changes.start_session_changes(hits, f"{root}/c", f"{root}/ck").awaitTermination()
    assert spark.read.parquet(f"{root}/c/hits").select("batch_id").distinct().count() == 3
    feed = session_changes.session_changes(spark, f"{root}/c")
    assert_matches_sql(feed, session_changes.BOARD_HIT_SESSION_CHANGES_SQL, data)
    latest = feed.groupBy("client_id", "session_start").agg(F.max_by(F.struct("change_kind", "session_end", "events", "posts"), "batch_start").alias("s"))
    standing = latest.where("s.change_kind <> 'removed'").select("client_id", "session_start", "s.session_end", "s.events", "s.posts")
    assert_matches_sql(standing, sessions.BOARD_HIT_SESSIONS_SQL, data)


def test_a_late_hit_takes_back_the_session_it_joins_to_another(spark):
    import datetime as dt

    # Made-up hits of one client: two sessions 50 minutes apart, and eight days
    # later a late hit between them, a redelivered one, and a session of its own.
    start = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    week = 7 * 1440
    rows = [(1, 7, "a", at(0), at(0)), (2, 8, "a", at(50), at(50)), (3, 7, "a", at(25), at(8 * 1440)), (2, 8, "a", at(50), at(50)), (4, 9, "a", at(week), at(week)), (5, 9, None, at(0), at(0))]
    root = tempfile.mkdtemp(prefix="cairn-stream-")
    schema = "hit_id long, seq long, client_id string, ts timestamp, arrived_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/hits")
    hits = file_stream(spark, f"{root}/hits", spark.read.parquet(f"{root}/hits").schema)
    session_changes.start_session_changes(hits, f"{root}/c", f"{root}/ck").awaitTermination()
    feed = session_changes.session_changes(spark, f"{root}/c").withColumns({c: F.unix_seconds(c) for c in ("batch_start", "session_start", "session_end")})
    zero = int(start.timestamp())
    got = sorted((r.batch_start - zero + 36000, (r.session_start - zero) // 60, r.change_kind, (r.session_end - zero) // 60, r.events, r.posts) for r in feed.collect())
    assert got == [
        (0, 0, "added", 0, 1, 1), (0, 50, "added", 50, 1, 1),
        (week * 60, 0, "changed", 50, 3, 2), (week * 60, 50, "removed", 50, 1, 1), (week * 60, week, "added", week, 1, 1),
    ]
