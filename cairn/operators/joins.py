"""Joins that need more than a call: band (range) joins, natural joins and joins
against a column of unique keys that may be very common on the other side.

No side is broadcast by a hint: Spark does that by its own size threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets per band of a band join.
_BUCKETS_PER_BAND = 4


def band_join(df: DataFrame, bands: DataFrame, value: Column, lo: str, hi: str, how: str = "inner") -> DataFrame:
    """Join each row of ``df`` to the bands with ``lo <= value <= hi``.

    The value range is cut into fixed-width buckets: each band is exploded into
    the buckets it overlaps, each row looks up its own bucket with an equi-join,
    and the inclusive bounds are checked after.
    """
    if how not in ("inner", "left"):
        raise ValueError("band_join supports inner and left joins")
    n, span = bands.agg(F.count(F.lit(1)), (F.max(hi) - F.min(lo)).cast("double")).first()
    w = F.lit(max((span or 1.0) / (max(n, 1) * _BUCKETS_PER_BAND), 1e-9))
    exploded = bands.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / w).cast("long"), F.floor(F.col(hi) / w).cast("long"))),
    )
    keyed = df.withColumn("_bucket", F.floor(value / w).cast("long"))
    cond = (keyed["_bucket"] == exploded["_bucket"]) & value.between(F.col(lo), F.col(hi))
    return keyed.join(exploded, cond, how).drop("_bucket")


def spread_keys(keys: DataFrame) -> DataFrame:
    """Have a join deal out a side of unique keys anew.

    A grouped side is already partitioned by its key, so a join would reuse that
    partitioning, and Spark could not split a key that is very common on the
    other side.  Coalescing to as many partitions as a shuffle makes moves no rows,
    but the join can't rely on the old partitioning any more.
    """
    return keys.coalesce(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share, each shared column once
    in the output.  Shared columns of different types are an error."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("the two sides share no column name")
    lt, rt = dict(left.dtypes), dict(right.dtypes)
    differing = [c for c in shared if lt[c] != rt[c]]
    if differing:
        raise ValueError(f"shared columns with different types: {differing}")
    return left.join(right, shared, how)
