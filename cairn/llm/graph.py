"""Connected components of an edge table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir


def _stored(edges: DataFrame, name: str) -> DataFrame:
    path = work_dir(edges.sparkSession, name)
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for edges (a, b) of long node ids.

    Each round ties every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars around the smallest node of
    each component are left.  Edges are stored between rounds, so lost executors cost
    one round at most.
    """
    down = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    signature = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    now = _stored(down(edges), "edges")
    before = signature(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        large = _stored(down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), "edges")
        least = _stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        now = _stored(down(small), "edges")
        after = signature(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
