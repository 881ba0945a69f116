"""Running view and vote totals per post, kept up to date as hit events arrive.

The stream drops redelivered events by ``hit_id`` (the seen ids are kept in the
state store, so copies are recognised however far apart they arrive), then
keeps a count per post and kind.  Each micro-batch publishes only the posts
whose totals changed, tagged with its batch id; a post's current totals are
its row from the latest batch.  Progress and state live in the checkpoint, so a
restarted query resumes where it stopped without losing or double-counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.streaming.common import table_stream, use_disk_backed_state


def running_totals(hits: DataFrame) -> DataFrame:
    """Streaming totals of distinct view and vote events per post."""
    unique = hits.dropDuplicates(["hit_id"])
    return unique.groupBy("seq").agg(
        F.count_if(F.col("kind") == "view").alias("views"),
        F.count_if(F.col("kind") == "vote").alias("votes"),
    )


def start_running_totals(hits: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the streaming query; changed totals go to
    ``<output>/batch_id=N`` (rewritten whole if batch N is replayed)."""
    use_disk_backed_state(hits.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (
        running_totals(hits)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Each post's totals from the latest batch that published it."""
    updates = spark.read.parquet(output_path)
    latest = updates.groupBy("seq").agg(F.max_by(F.struct("views", "votes"), F.col("batch_id")).alias("t"))
    return latest.select("seq", F.col("t.views").alias("views"), F.col("t.votes").alias("votes"))


def board_running_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals stream over the hit files until it has read them all."""
    from cairn.session import work_dir

    base = work_dir(spark, "running_views")
    hits = table_stream(spark, data_dir, "board_hits")
    query = start_running_totals(hits, f"{base}/totals", f"{base}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{base}/totals")


BOARD_RUNNING_VIEWS_SQL = """
SELECT seq, count(DISTINCT hit_id) FILTER (WHERE kind = 'view') AS views,
       count(DISTINCT hit_id) FILTER (WHERE kind = 'vote') AS votes
FROM board_hits GROUP BY seq
"""
