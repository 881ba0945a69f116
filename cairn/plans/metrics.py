"""Change between successive samples of cumulative metrics (``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.numbering import previous_in_order
from cairn.session import read_table


def counter_deltas(samples: DataFrame, metric: str, ts: str, reading: str, tie_cols: list[str]) -> DataFrame:
    """Per metric, each sample's reading minus the previous sample's.

    The previous sample comes from a range-partitioned order over (metric, ts,
    ties...), so a metric holding most of the samples is spread over many
    balanced ranges instead of one window partition.  A predecessor from
    another metric means the row is its metric's first sample.
    """
    order = [metric, ts, *tie_cols]
    with_prev = previous_in_order(samples, order, [metric, reading])
    same_metric = F.col("_has_prev") & F.col(f"_prev_{metric}").eqNullSafe(F.col(metric))
    delta = F.when(same_metric, F.col(reading) - F.col(f"_prev_{reading}"))
    return with_prev.withColumn("delta", delta)


def events_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type read as a cumulative metric, each sample's change from the
    previous sample in time order (see :func:`counter_deltas`)."""
    events = read_table(spark, data_dir, "events").select(
        "event_id", F.col("event_type").alias("metric"), "ts", F.col("value").alias("reading"), "user_id", "props"
    )
    deltas = counter_deltas(events, "metric", "ts", "reading", ["event_id", "user_id", "reading", "props"])
    return deltas.select("event_id", "metric", "ts", "reading", "delta")


EVENTS_COUNTER_DELTAS_SQL = """
SELECT event_id, event_type AS metric, ts, value AS reading,
       value - lag(value) OVER (PARTITION BY event_type ORDER BY ts NULLS LAST, event_id NULLS LAST,
                                user_id NULLS LAST, value NULLS LAST, props NULLS LAST) AS delta
FROM events
"""
