"""Table states rebuilt from a base table and a change log.

Every key's events are its base row (at its own time) and its log rows (at
their change times).  The state at time t is, per key, the latest event at or
before t -- by time, then log id, with the base row first on ties -- unless that
event is a deletion.  The latest event is picked with ``max_by`` over an order
struct, an aggregate with a map-side partial step, so keys with long histories
are combined across tasks before they meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def change_events(
    base: DataFrame,
    log: DataFrame,
    key: str,
    base_time: str,
    log_key: str,
    log_time: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Base rows and log rows as one event table
    (key, _time, _is_log, _log_id, _op, values...).  Repeated log rows (equal
    log ids) count once."""
    base_ev = base.select(
        F.col(key),
        F.col(base_time).alias("_time"),
        F.lit(0).alias("_is_log"),
        F.lit(None).cast("long").alias("_log_id"),
        F.lit("base").alias("_op"),
        *value_cols,
    )
    log_ev = log.dropDuplicates(["log_id"]).select(
        F.col(log_key).alias(key),
        F.col(log_time).alias("_time"),
        F.lit(1).alias("_is_log"),
        F.col("log_id").alias("_log_id"),
        F.col("op").alias("_op"),
        *value_cols,
    )
    return base_ev.unionByName(log_ev)


def state_at(events: DataFrame, key: str, value_cols: Sequence[str], ts: Column | None = None) -> DataFrame:
    """Per key, the values of its latest event at or before ``ts`` (all events
    when ``ts`` is None), keys whose latest event is a 'delete' left out."""
    if ts is not None:
        events = events.filter(F.col("_time") <= ts)
    order = F.struct("_time", "_is_log", "_log_id")
    picked = events.groupBy(key).agg(F.max_by(F.struct("_op", *value_cols), order).alias("_last"))
    return picked.filter(F.col("_last._op") != F.lit("delete")).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in value_cols]
    )


def restore_deleted(now: DataFrame, past: DataFrame, key: str) -> DataFrame:
    """Rows present now, plus rows present in ``past`` but gone now with their
    past values; ``restored`` tells them apart."""
    gone = past.join(now.select(key), key, "left_anti")
    return now.withColumn("restored", F.lit(False)).unionByName(gone.withColumn("restored", F.lit(True)))


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed (NULL equal to NULL) between two states;
    values are taken from ``after`` (NULL for removed keys)."""
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in value_cols], F.lit(True).alias("_in_b"))
    a = after.select(key, *value_cols, F.lit(True).alias("_in_a"))
    joined = b.join(a, key, "full")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    kind = (
        F.when(F.col("_in_b").isNull(), "added")
        .when(F.col("_in_a").isNull(), "removed")
        .when(~same, "changed")
    )
    return joined.select(key, kind.alias("change_kind"), *value_cols).filter(F.col("change_kind").isNotNull())
