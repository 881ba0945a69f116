"""Posts that the same clients viewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.together import shared_groups
from cairn.session import read_table, work_dir

# Scores are ordered as whole numbers of this size, which keeps any two different
# fractions of up to a thousand million clients apart.
_SCORE_UNIT = "CAST(1000000000000000000 AS DECIMAL(19, 0))"


def related_posts(views: DataFrame, k: int = 5) -> DataFrame:
    """For each post of ``views`` (client_id, seq; repeats count once) the ``k``
    posts that share most of their clients with it: the clients that viewed both,
    divided by those that viewed at least one."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = views.sparkSession
    path = work_dir(spark, "related-posts")
    views.where("client_id IS NOT NULL").select("client_id", "seq").distinct().write.parquet(path)
    viewed = spark.read.parquet(path)
    pairs = shared_groups(viewed, "client_id", "seq", k)
    scored = pairs.select(F.col("first").alias("seq"), F.col("second").alias("related_seq"), "shared", "either", F.expr(f"({_SCORE_UNIT} * shared) DIV either").alias("_order"))
    ranked = scored.withColumn("place", F.expr("row_number() OVER (PARTITION BY seq ORDER BY _order DESC, related_seq)"))
    return ranked.where(F.col("place") <= k).select(
        "seq", F.col("place").cast("long").alias("place"), "related_seq", F.col("shared").alias("clients"), (F.col("shared") / F.col("either")).alias("score")
    )


def board_related_posts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` posts most viewed by the same clients, for every board post."""
    posts = read_table(spark, data_dir, "board").select("seq")
    views = read_table(spark, data_dir, "board_hits").where("kind = 'view'").select("client_id", "seq")
    return related_posts(views.join(posts, "seq", "left_semi"), k)


BOARD_RELATED_POSTS_SQL = """
WITH v AS (SELECT DISTINCT client_id, seq FROM board_hits WHERE kind = 'view' AND seq IN (SELECT seq FROM board)),
n AS (SELECT seq, count(*) AS n FROM v GROUP BY seq),
p AS (SELECT a.seq, b.seq AS related_seq, count(*) AS clients FROM v a JOIN v b USING (client_id)
      WHERE a.seq <> b.seq GROUP BY ALL),
s AS (SELECT p.*, clients / (x.n + y.n - clients) AS score FROM p JOIN n x ON x.seq = p.seq JOIN n y ON y.seq = related_seq)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY score DESC, related_seq) AS place, related_seq, clients, score
FROM s QUALIFY place <= 5
"""
