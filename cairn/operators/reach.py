"""Who can be reached from whom along directed edges, circles included."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir


def reachable(edges: DataFrame) -> DataFrame:
    """Every pair (``start``, ``node``) joined by one or more edges (``above``,
    ``below``), with the fewest ``steps`` between them; no node reaches itself.

    Each round takes the pairs found last one edge further and keeps those not
    met before, so a circle ends once it has been walked round.  The pairs of a
    round are stored as a folder of their own: a lost executor costs that round
    at most, and no round repeats an earlier one.  The number of rounds is the
    longest distance, and the rows are as many as there are pairs.
    """
    spark = edges.sparkSession
    path = work_dir(spark, "reach")
    edges = edges.where("above <> below").select("above", "below").distinct()
    edges.write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    edges.select(F.col("above").alias("start"), F.col("below").alias("node")).write.parquet(f"{path}/pairs/steps=1")
    for steps in itertools.count(2):
        known = spark.read.parquet(f"{path}/pairs")
        last = known.where(F.col("steps") == steps - 1)
        if last.isEmpty():
            return known
        further = last.join(edges, F.col("node") == F.col("above")).select("start", F.col("below").alias("node"))
        new = further.where("start <> node").distinct().join(known, ["start", "node"], "left_anti")
        new.write.parquet(f"{path}/pairs/steps={steps}")
