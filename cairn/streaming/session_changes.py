"""A feed of what each week's hits change in the clients' sessions.

Sessions are those of :mod:`cairn.streaming.sessions`: runs of one client's hits with
no more than ``gap`` between neighbours.  Hits may come late by any amount, so a week
can add sessions, change them, or join several into one; the feed then takes back the
ones that are gone.

The feed is its own memory.  The latest row of each session gives the sessions as they
stand, and row-group statistics of its Parquet files skip sessions far from a week's
hits in time.  Beside it lies, for each row, which posts the session holds, so no hit
has to be read again once its week is published::

    <base>/hits/batch_id=N/week=W     hits as read from the stream
    <base>/changes/week=W             the feed
    <base>/posts/week=W               posts of the sessions that week W touched

W is the Monday 00:00 UTC in seconds.  Hits without a client, time or arrival are left out.  A replayed micro-batch, or more hits for a week
that is already published, rewrite the folders of that week and the later ones from the
weeks before them, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import work_dir
from cairn.streaming.common import table_stream, use_disk_backed_state

_WEEK = 7 * 86400
_FIRST_MONDAY = 4 * 86400  # 1970-01-05
_MICROS = 1_000_000
_SESSION = ["session_end", "events", "posts"]


def _parts_of_sessions(hits: DataFrame, gap: int) -> DataFrame:
    """Hits summed up in cells of time as wide as the gap.  The hits of a cell always
    share a session, so however many hits a client has, few rows are left to order."""
    cell = F.floor(F.unix_micros("ts") / F.lit(max(gap, 1))).alias("cell")
    return hits.groupBy("client_id", cell).agg(F.unix_micros(F.min("ts")).alias("start"), F.unix_micros(F.max("ts")).alias("end"), F.count(F.lit(1)).alias("events"))


def sessions_before(spark: SparkSession, base: str, week: int, since: int, until: int) -> DataFrame:
    """Sessions as they stood before ``week`` that reach into ``since`` .. ``until`` (microseconds)."""
    near = (F.col("session_end") >= F.timestamp_micros(F.lit(since))) & (F.col("session_start") <= F.timestamp_micros(F.lit(until)))
    feed = spark.read.parquet(f"{base}/changes").where(F.col("week") < week).where(near)
    latest = feed.groupBy("client_id", "session_start").agg(F.max_by(F.struct("change_kind", *_SESSION, "week"), "week").alias("last"))
    return latest.select("client_id", "session_start", "last.*").where("change_kind <> 'removed'")


def publish_week(spark: SparkSession, base: str, week: int, gap_seconds: int) -> None:
    """Write the changes that the stored hits of ``week`` make to the sessions before it."""
    gap, work = gap_seconds * _MICROS, work_dir(spark, "session-changes")
    hits = spark.read.parquet(f"{base}/hits").where(F.col("week") == week)
    first, last = hits.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    before = sessions_before(spark, base, week, first - gap, last + gap)
    old = before.select("client_id", F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"), "events", F.struct(*_SESSION, "week").alias("old"))
    parts = _parts_of_sessions(hits, gap).unionByName(old, allowMissingColumns=True)
    # a part opens a session if it starts more than the gap after all earlier parts end
    reach = "max(end) OVER (PARTITION BY client_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    opened = parts.withColumn("opens", F.coalesce(F.col("start") - F.expr(reach) > gap, F.lit(True)))
    joined = opened.withColumn("session", F.expr("max(CASE WHEN opens THEN start END) OVER (PARTITION BY client_id ORDER BY start, end ROWS UNBOUNDED PRECEDING)"))
    touched = joined.withColumn("touched", F.expr("max(cell IS NOT NULL) OVER (PARTITION BY client_id, session)")).where("touched")
    touched.drop("opens", "touched").write.parquet(work)
    parts = spark.read.parquet(work)

    cell = F.floor(F.unix_micros("ts") / F.lit(max(gap, 1))).alias("cell")
    seen = hits.select("client_id", cell, "seq").distinct().join(parts.where("cell IS NOT NULL").select("client_id", "cell", "session"), ["client_id", "cell"])
    seen = seen.select("client_id", "session", "seq")
    known = parts.where("cell IS NULL").select("client_id", F.timestamp_micros("start").alias("session_start"), F.col("old.week").alias("week"), "session")
    oldest, newest = known.agg(F.min("session_start"), F.max("session_start")).first()
    if oldest is not None:  # the range reaches the Parquet scan
        held = spark.read.parquet(f"{base}/posts").where((F.col("week") < week) & F.col("session_start").between(oldest, newest))
        seen = seen.unionByName(held.join(known, ["client_id", "session_start", "week"]).select("client_id", "session", "seq"))
    posts = seen.distinct().select("client_id", F.timestamp_micros("session").alias("session_start"), "seq")
    posts.sortWithinPartitions("session_start").write.mode("overwrite").parquet(f"{base}/posts/week={week}")
    posts = spark.read.parquet(f"{base}/posts/week={week}").groupBy("client_id", "session_start").agg(F.count("seq").alias("posts"))

    session = parts.groupBy("client_id", F.timestamp_micros("session").alias("session_start")).agg(F.timestamp_micros(F.max("end")).alias("session_end"), F.sum("events").alias("events"))
    now = session.join(posts, ["client_id", "session_start"]).select("client_id", "session_start", F.struct(*_SESSION).alias("now"))
    was = parts.where("old IS NOT NULL").select("client_id", F.timestamp_micros("start").alias("session_start"), F.struct(*[f"old.{c}" for c in _SESSION]).alias("was"))
    kind = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").when(F.col("now") != F.col("was"), "changed")
    changes = now.join(was, ["client_id", "session_start"], "full").select("client_id", "session_start", kind.alias("change_kind"), F.coalesce("now", "was").alias("s"))
    changes = changes.where("change_kind IS NOT NULL").select("client_id", "session_start", "change_kind", "s.*")
    # in order of time, so that later weeks skip what is far from their hits
    changes.sortWithinPartitions("session_end").write.mode("overwrite").parquet(f"{base}/changes/week={week}")


def start_session_changes(hits: DataFrame, base: str, checkpoint_path: str, gap_seconds: int = 1800, available_now: bool = True):
    """Start the feed over the stream ``hits`` (see the module text)."""
    if gap_seconds < 0:
        raise ValueError("gap_seconds must not be negative")
    spark = hits.sparkSession
    use_disk_backed_state(spark)
    # An empty first week gives both folders a schema.
    session = "client_id string, session_start timestamp"
    spark.createDataFrame([], f"{session}, change_kind string, session_end timestamp, events long, posts long").write.mode("overwrite").parquet(f"{base}/changes/week=0")
    spark.createDataFrame([], f"{session}, seq long").write.mode("overwrite").parquet(f"{base}/posts/week=0")
    week = F.floor((F.unix_seconds("arrived_at") - _FIRST_MONDAY) / _WEEK) * _WEEK + _FIRST_MONDAY

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("client_id IS NOT NULL AND ts IS NOT NULL AND arrived_at IS NOT NULL").select("hit_id", "seq", "client_id", "ts", week.alias("week"))
        new.repartition("week").write.mode("overwrite").partitionBy("week").parquet(f"{base}/hits/batch_id={batch_id}")
        stored = spark.read.schema("hit_id long, seq long, client_id string, ts timestamp, batch_id long, week long").parquet(f"{base}/hits")
        weeks = {row.week: row.newest for row in stored.groupBy("week").agg(F.max("batch_id").alias("newest")).collect()}
        touched = [w for w, newest in weeks.items() if newest == batch_id]
        for w in sorted(w for w in weeks if touched and w >= min(touched)):
            publish_week(spark, base, w, gap_seconds)

    writer = hits.dropDuplicates(["hit_id"]).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def session_changes(spark: SparkSession, base: str) -> DataFrame:
    """The feed so far: one row for each week and session that it added, changed or removed."""
    feed = spark.read.parquet(f"{base}/changes")
    return feed.select(F.timestamp_seconds("week").alias("batch_start"), "client_id", "session_start", "change_kind", *_SESSION)


def board_hit_session_changes(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """What each week's hits add to, change in or remove from the clients' sessions,
    read as a stream from the hit files."""
    base = work_dir(spark, "session_changes")
    hits = table_stream(spark, data_dir, "board_hits")
    start_session_changes(hits, base, f"{base}/checkpoint", gap_seconds).awaitTermination()
    return session_changes(spark, base)


BOARD_HIT_SESSION_CHANGES_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) hit_id, seq, client_id, ts, date_trunc('week', arrived_at) AS week FROM board_hits),
weeks AS (SELECT week AS batch_start, lead(week) OVER (ORDER BY week) AS next_start FROM (SELECT DISTINCT week FROM h)),
f AS (SELECT batch_start, next_start, h.*, coalesce(ts - lag(ts) OVER w > INTERVAL 1800 SECOND, true) AS opens
      FROM weeks JOIN h ON week <= batch_start WINDOW w AS (PARTITION BY batch_start, client_id ORDER BY ts, hit_id)),
n AS (SELECT *, count_if(opens) OVER (PARTITION BY batch_start, client_id ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS sid FROM f),
s AS (SELECT batch_start, next_start, client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
             count(DISTINCT seq) AS posts FROM n GROUP BY batch_start, next_start, client_id, sid),
d AS (SELECT coalesce(a.batch_start, b.next_start) AS batch_start, coalesce(a.client_id, b.client_id) AS client_id,
             coalesce(a.session_start, b.session_start) AS session_start,
             CASE WHEN b.client_id IS NULL THEN 'added' WHEN a.client_id IS NULL THEN 'removed'
                  WHEN (a.session_end, a.events, a.posts) <> (b.session_end, b.events, b.posts) THEN 'changed' END AS change_kind,
             coalesce(a.session_end, b.session_end) AS session_end, coalesce(a.events, b.events) AS events,
             coalesce(a.posts, b.posts) AS posts
      FROM s a FULL JOIN (SELECT * FROM s WHERE next_start IS NOT NULL) b
      ON a.batch_start = b.next_start AND a.client_id = b.client_id AND a.session_start = b.session_start)
SELECT * FROM d WHERE change_kind IS NOT NULL
"""
