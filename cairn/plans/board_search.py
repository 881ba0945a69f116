"""A stored index of the words of all board posts, and searches that read only their part of it.

The index is a table of postings, one for each word and post.  It lies in folders by
hash of the word, and is sorted by word inside them, so a search opens the folders of
its words alone and skips most of what they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import TAG
from cairn.operators.joins import spread_keys
from cairn.session import read_table, work_dir

# A word: letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Folders of an index.
BUCKETS = 64


def searched_words(text: Column) -> Column:
    """All words of a text in lower case, its markup tags left out."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), TAG, " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), F.lower)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_search_index(posts: DataFrame, path: str) -> None:
    """Index the words of ``posts`` (seq, subject, content) in the new folder ``path``.

    A posting's ``weight`` is its ``occurrences`` times the logarithm of all posts
    over the posts with the word, so a word that every post has weighs nothing.
    """
    spark = posts.sparkSession
    words = F.concat(searched_words(F.col("subject")), searched_words(F.col("content")))
    counted = work_dir(spark, "post-words")
    posts.select("seq", F.explode(words).alias("word")).groupBy("word", "seq").agg(F.count(F.lit(1)).alias("occurrences")).write.parquet(counted)
    postings = spark.read.parquet(counted)
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("_posts"))
    weight = F.col("occurrences") * F.ln(F.lit(posts.count()) / F.col("_posts"))
    weighed = postings.join(spread_keys(holding), "word").select("word", "seq", "occurrences", weight.alias("weight"), _bucket(F.col("word")).alias("bucket"))
    # ranges of postings, so that a very common word fills many files rather than one task
    weighed.repartitionByRange("bucket", "word", "seq").sortWithinPartitions("bucket", "word", "seq").write.partitionBy("bucket").parquet(path)


def word_postings(spark: SparkSession, index_path: str, words: list[str]) -> DataFrame:
    """The postings of ``words`` (as :func:`searched_words` gives them), read from
    their folders of the index only."""
    buckets = {row.b for row in spark.createDataFrame([(w,) for w in words], "w string").select(_bucket(F.col("w")).alias("b")).collect()}
    stored = spark.read.parquet(index_path)
    return stored.where(F.col("bucket").isin(*buckets) & F.col("word").isin(*words)).drop("bucket")


def search_posts(spark: SparkSession, index_path: str, text: str, k: int = 10) -> DataFrame:
    """The ``k`` posts that match the words of ``text`` best: (seq, words, relevance),
    the sum of the weights first, then the smaller post number."""
    words = spark.range(1).select(F.array_distinct(searched_words(F.lit(text))).alias("w")).first().w
    found = word_postings(spark, index_path, words).groupBy("seq")
    return found.agg(F.count(F.lit(1)).alias("words"), F.sum("weight").alias("relevance")).orderBy(F.desc("relevance"), "seq").limit(k)


def board_search_index(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Index the words of all board posts and return the stored postings."""
    path = index_path or work_dir(spark, "board-search")
    write_search_index(read_table(spark, data_dir, "board"), path)
    return spark.read.parquet(path).drop("bucket")


BOARD_SEARCH_INDEX_SQL = r"""
WITH t AS (SELECT seq, regexp_replace(coalesce(subject, ''), '<[^>]*>', ' ', 'g') || ' '
                       || regexp_replace(coalesce(content, ''), '<[^>]*>', ' ', 'g') AS text FROM board),
w AS (SELECT seq, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM t),
c AS (SELECT word, seq, count(*) AS occurrences FROM w GROUP BY ALL)
SELECT word, seq, occurrences,
       occurrences * ln((SELECT count(*) FROM board) / count(*) OVER (PARTITION BY word)) AS weight FROM c
"""
