"""User activity over the generic ``events`` table: inactivity sessions.

A session is a run of one user's events, in time order, with no quiet spell
longer than the gap between neighbours; the batch counterpart of the board's
streaming hit sessions, over any event log with a user, a time and an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators.sessions import inactivity_sessions
from cairn.session import read_table


def events_sessions_by_user(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per user, sessions split where more than ``gap_seconds`` pass between
    successive events: first and last event time, distinct event ids and
    distinct event types.  A NULL user is one user of its own; a user's events
    without a time form one session with NULL start and end."""
    events = read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type")
    sessions = inactivity_sessions(events, "user_id", "ts", "event_id", gap_seconds, [("event_type", "event_types")])
    return sessions.select("user_id", "session_start", "session_end", "events", "event_types")


# Reference SQL (DuckDB dialect): a break before each event that is its user's
# first, or more than the gap after the previous event; untimed events share
# one session per user.
EVENTS_SESSIONS_BY_USER_SQL = """
WITH f AS (
  SELECT *, row_number() OVER w AS rn, lag(ts) OVER w AS pts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST)
),
g AS (
  SELECT *, CASE WHEN rn = 1 THEN 1
                 WHEN ts IS NULL AND pts IS NULL THEN 0
                 WHEN ts IS NULL OR pts IS NULL THEN 1
                 WHEN ts - pts > INTERVAL 1800 SECOND THEN 1 ELSE 0 END AS brk
  FROM f
),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST
                           ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_type) AS event_types
FROM s GROUP BY user_id, sid
"""
