"""Client sessions over board hits, split by inactivity, fed by a stream.

A session is a run of one client's events (ordered by event time) in which no
two neighbours are more than ``gap`` apart; exactly ``gap`` apart stays in the
session.  Events may arrive late by any amount and none is dropped, so a late
event can extend or merge sessions already published.

The stream drops redelivered events by ``hit_id`` (seen ids kept in the state
store) and hands each micro-batch N of new events to a batch step that

1. appends them to an event store (``<base>/events/batch_id=N``), sorted by
   event time, and notes the batch's time span;
2. re-sessionises, for each client with new events, only the stretch of its
   history around them: the span of its new events widened by twice the gap,
   widened again (fourfold) for any client whose changed sessions come within
   a gap of the stretch's edge, until every changed session is whole.  A whole
   session is a session of all the events, so it is kept as soon as it is
   found and a wider stretch only has to settle the rest.  The
   stretches' time range is pushed into the Parquet scan, where row-group
   statistics skip the rest of the store, so the data a batch reads follows
   its new events, not the size of the store;
3. publishes the changed sessions (those holding a new event) as
   ``<base>/sessions/batch_id=N``.

Adding events only ever extends or merges sessions, so a session published
later that overlaps an earlier one contains it.  The current sessions are the
published ones that no later publication covers, found in one pass over the
publications in (client, start) order that spreads a very active client over
many tasks.  A session is closed once the newest event time seen is more than
the gap past its end: no event in time order can extend it any more (an event
arriving later with an old time still can, and the session is then
republished).  Replaying a batch after a failure rewrites the same folders,
and the checkpoint keeps the source position, so restarts neither lose nor
double-count events.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.numbering import max_before
from cairn.operators.sessions import inactivity_sessions
from cairn.streaming.common import table_stream, use_disk_backed_state

SESSION_COLUMNS = ["client_id", "session_start", "session_end", "events", "posts"]
# A client's stretch of history starts as its new events' span plus this many
# gaps on each side, and grows by the factor below while a changed session
# reaches within a gap of its edge.
_FIRST_MARGIN_GAPS = 2
_WIDEN = 4
_MICROS = 1_000_000


def sessionize(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Batch sessions per client: first and last event time, distinct events
    and distinct posts (see :func:`cairn.operators.sessions.inactivity_sessions`,
    which keeps a client with a very large share of the events spread over
    many tasks)."""
    return inactivity_sessions(events, "client_id", "ts", "hit_id", gap_seconds, [("seq", "posts")]).select(
        *SESSION_COLUMNS
    )


def _rewrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what a failed attempt of the same
    batch left there) and read it back, so later steps see fixed rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stretch(spark: SparkSession, base: str, batch_id: int, windows: DataFrame) -> DataFrame:
    """Stored events (up to ``batch_id``) of each client in ``windows`` with a
    time inside its window (``_wlo`` .. ``_whi`` in microseconds), plus its
    untimed events.  The windows' overall time range is a literal filter that
    reaches the Parquet scan."""
    lo, hi = windows.agg(F.min("_wlo"), F.max("_whi")).first()
    stored = spark.read.parquet(f"{base}/events").filter(
        (F.col("batch_id") <= batch_id)
        & (F.col("ts").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))) | F.col("ts").isNull())
    )
    return stored.join(windows, "client_id").filter(
        F.unix_micros("ts").between(F.col("_wlo"), F.col("_whi")) | F.col("ts").isNull()
    )


def publish_batch(new: DataFrame, batch_id: int, base: str, gap_seconds: int) -> None:
    """Store micro-batch ``batch_id`` of new events and publish the sessions
    it changed (steps 1-3 of the module text)."""
    spark = new.sparkSession
    gap = gap_seconds * _MICROS
    batch_dir, work = f"{base}/events/batch_id={batch_id}", f"{base}/work/batch_id={batch_id}"
    # Sorted by time, so each row group of the batch's files covers a narrow
    # span and a time filter on the store skips the rest by its statistics.
    new.sortWithinPartitions("ts").write.mode("overwrite").parquet(batch_dir)
    fresh = spark.read.parquet(batch_dir)
    if fresh.isEmpty():
        return
    fresh.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).write.mode("overwrite").parquet(
        f"{base}/marks/batch_id={batch_id}"
    )
    marks = spark.read.parquet(f"{base}/marks").filter(F.col("batch_id") <= batch_id)
    first, last, batches = marks.agg(
        F.unix_micros(F.min("first_ts")), F.unix_micros(F.max("last_ts")), F.count(F.lit(1))
    ).first()
    if batches == 1:
        # The store holds only this batch: every session is new and whole.
        whole_history = inactivity_sessions(
            fresh, "client_id", "ts", "hit_id", gap_seconds, [("seq", "posts")], unique_ids=True
        )
        whole_history.select(*SESSION_COLUMNS).write.mode("overwrite").parquet(f"{base}/sessions/batch_id={batch_id}")
        return

    # Derived from the batch as stored, so every round sees the same clients.
    todo = fresh.groupBy("client_id").agg(
        F.unix_micros(F.min("ts")).alias("_lo"),
        F.unix_micros(F.max("ts")).alias("_hi"),
        F.lit(_FIRST_MARGIN_GAPS * gap + _MICROS).alias("_margin"),
    )
    finished = []
    for round_no in itertools.count():
        windows = todo.select(
            "client_id", (F.col("_lo") - F.col("_margin")).alias("_wlo"), (F.col("_hi") + F.col("_margin")).alias("_whi")
        )
        stretch = read_stretch(spark, base, batch_id, windows)
        changed = inactivity_sessions(
            stretch,
            "client_id",
            "ts",
            "hit_id",
            gap_seconds,
            [("seq", "posts")],
            extra_aggs=[F.max(F.col("batch_id") == F.lit(batch_id)).alias("_new")],
            carry=["batch_id"],
            unique_ids=True,
        ).filter(F.col("_new"))
        whole = ((F.unix_micros("session_start") - F.col("_wlo") > gap) | (F.col("_wlo") <= first)) & (
            (F.col("_whi") - F.unix_micros("session_end") > gap) | (F.col("_whi") >= last)
        )
        # A client's untimed events form one session of their own, whole as read.
        checked = changed.join(windows, "client_id").withColumn(
            "_whole", F.coalesce(whole, F.col("session_start").isNull())
        )
        if finished:
            # A whole session is a session of all the events, so a wider stretch
            # finds it again unchanged; it was published in an earlier round.
            done = finished[0].select("client_id", "session_start")
            for part in finished[1:]:
                done = done.unionByName(part.select("client_id", "session_start"))
            done = done.select(F.col("client_id").alias("_c"), F.col("session_start").alias("_s"))
            checked = checked.join(
                done,
                (F.col("client_id") == F.col("_c")) & F.col("session_start").eqNullSafe(F.col("_s")),
                "left_anti",
            )
        checked = _rewrite(checked.select(*SESSION_COLUMNS, "_whole"), f"{work}/round={round_no}/sessions")
        finished.append(checked.filter(F.col("_whole")).select(*SESSION_COLUMNS))
        redo = checked.filter(~F.col("_whole")).select("client_id").distinct()
        if redo.isEmpty():
            break
        todo = _rewrite(
            todo.join(redo, "client_id", "left_semi").withColumn("_margin", F.col("_margin") * _WIDEN),
            f"{work}/round={round_no + 1}/todo",
        )
    published = finished[0]
    for part in finished[1:]:
        published = published.unionByName(part)
    published.write.mode("overwrite").parquet(f"{base}/sessions/batch_id={batch_id}")


def start_sessions(
    hits: DataFrame, base_path: str, checkpoint_path: str, gap_seconds: int = 1800, available_now: bool = True
):
    """Start the sessions stream over ``hits`` (see the module text)."""
    use_disk_backed_state(hits.sparkSession)

    def step(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.select("hit_id", "seq", "client_id", "ts"), batch_id, base_path, gap_seconds)

    writer = (
        hits.dropDuplicates(["hit_id"])
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_sessions(spark: SparkSession, base_path: str) -> DataFrame:
    """The sessions as they stand: every published session that no later
    publication covers.  In (client, start, end descending, batch descending)
    order a session is current exactly when no earlier row of its client
    reaches its start.  A client's untimed session sorts after its timed ones
    and is current when it is the client's first untimed row (the latest)."""
    published = spark.read.parquet(f"{base_path}/sessions")
    if spark.read.parquet(f"{base_path}/marks").count() == 1:
        # One batch with events published once: nothing can be covered.
        return published.select(*SESSION_COLUMNS)
    order = [
        F.col("client_id").asc_nulls_last(),
        F.col("session_start").asc_nulls_last(),
        F.col("session_end").desc_nulls_last(),
        F.col("batch_id").desc(),
    ]
    start = F.col("session_start")
    reach = F.struct(
        F.col("client_id").alias("c"), start.isNull().alias("untimed"), F.col("session_end").alias("end")
    )
    prev = F.col("_max_before")
    covered = prev["c"].eqNullSafe(F.col("client_id")) & F.when(start.isNull(), prev["untimed"]).otherwise(
        prev["end"] >= start
    )
    current = max_before(published, order, reach).filter(prev.isNull() | ~covered)
    return current.select(*SESSION_COLUMNS)


def closed_sessions(spark: SparkSession, base_path: str, gap_seconds: int = 1800) -> DataFrame:
    """Current sessions that no event in time order can extend any more: they
    ended more than the gap before the newest event time seen."""
    newest = spark.read.parquet(f"{base_path}/marks").agg(F.max("last_ts")).scalar()
    limit = newest - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    return current_sessions(spark, base_path).filter(F.col("session_end") < limit)


def _run_over_hits(spark: SparkSession, data_dir: str, gap_seconds: int) -> str:
    """Run the sessions stream over the hit files until it has read them all;
    returns the folder it published to."""
    from cairn.session import work_dir

    base = work_dir(spark, "hit_sessions")
    hits = table_stream(spark, data_dir, "board_hits")
    start_sessions(hits, base, f"{base}/checkpoint", gap_seconds).awaitTermination()
    return base


def board_hit_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Every client's sessions after the stream has read all hit files."""
    return current_sessions(spark, _run_over_hits(spark, data_dir, gap_seconds))


def board_hit_sessions_closed(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """The sessions no event in time order can extend any more once the stream
    has read all hit files: those that ended more than the gap before the
    newest event time."""
    return closed_sessions(spark, _run_over_hits(spark, data_dir, gap_seconds), gap_seconds)


BOARD_HIT_SESSIONS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) hit_id, seq, client_id, ts FROM board_hits),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY client_id ORDER BY ts, hit_id) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY client_id ORDER BY ts, hit_id) > INTERVAL 1800 SECOND
                     THEN 1 ELSE 0 END AS brk FROM h),
s AS (SELECT *, sum(brk) OVER (PARTITION BY client_id ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT hit_id) AS events,
       count(DISTINCT seq) AS posts
FROM s GROUP BY client_id, sid
"""

BOARD_HIT_SESSIONS_CLOSED_SQL = (
    "WITH sessions AS (" + BOARD_HIT_SESSIONS_SQL + ") "
    "SELECT * FROM sessions WHERE session_end < (SELECT max(ts) FROM board_hits) - INTERVAL 1800 SECOND"
)
