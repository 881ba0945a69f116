"""Inactivity sessions: runs of one key's events in time order in which no two
neighbours are more than a gap apart.

Events are ordered by (key, time, event id) over range partitions (see
:func:`cairn.operators.numbering.number_segments`); an event opens a session
when the previous event in that order belongs to another key or lies more than
the gap before it.  Exactly the gap apart stays in the session.  Because the
order is cut into balanced ranges, a key holding a large share of all events
(one very busy user) is still spread over many tasks.

NULL keys form one key of their own, as in a GROUP BY.  Events without a time
cannot be placed between others, so each key's untimed events form one extra
session with NULL start and end; every event is counted in exactly one
session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.numbering import number_segments


def inactivity_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    event_id: str,
    gap_seconds: int,
    distinct_counts: Sequence[tuple[str, str]] = (),
    extra_aggs: Sequence[Column] = (),
    carry: Sequence[str] = (),
    unique_ids: bool = False,
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end`` (first
    and last event time), ``events`` (distinct event ids, so a redelivered
    event counts once) and, for each ``(column, name)`` in ``distinct_counts``,
    the number of distinct non-NULL values of ``column`` as ``name``.
    ``extra_aggs`` are further aggregates over the session's events, reading
    the columns named in ``carry``.  With ``unique_ids`` the caller promises
    that no event id repeats, and events are counted without a distinct
    aggregate."""
    if gap_seconds < 0:
        raise ValueError("gap_seconds must not be negative")
    gap_micros = F.lit(gap_seconds * 1_000_000)

    def opens(prev: Column) -> Column:
        same_key = prev[key].eqNullSafe(F.col(key))
        both_untimed = prev[ts].isNull() & F.col(ts).isNull()
        within_gap = F.timestamp_diff("MICROSECOND", prev[ts], F.col(ts)) <= gap_micros
        return ~(same_key & (both_untimed | F.coalesce(within_gap, F.lit(False))))

    order = [F.col(key).asc_nulls_last(), F.col(ts).asc_nulls_last(), F.col(event_id).asc_nulls_last()]
    columns = [key, ts, event_id, *[c for c, _ in distinct_counts], *carry]
    numbered = number_segments(events.select(*dict.fromkeys(columns)), order, [key, ts], opens)
    return numbered.groupBy(key, "_segment").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        (F.count(event_id) if unique_ids else F.count_distinct(event_id)).alias("events"),
        *[F.count_distinct(c).alias(name) for c, name in distinct_counts],
        *extra_aggs,
    ).drop("_segment")
