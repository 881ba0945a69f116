"""Test items inside documents, found by MinHash containment search and confirmed exactly.

The smallest shingle of an item under a random order is any of its shingles with equal
chance, so a document that contains a share of the item's shingles also holds that one
with the same chance, however long the document is.  Each item is known by its smallest
shingles under several orders; how many, and how many of them a document must hold,
depends on the item's size class.  Pairs found that way are then counted in full.

Everything is DataFrame operations.  Words are runs of characters other than space and
\\x09-\\x0D, with A-Z in lower case; shingles are five words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir

SHINGLE_WORDS = 5
_SPACES = "\t\n\x0b\x0c\r"
#: Size classes of items: shingles below which the class ends, orders used, and smallest
#: shingles a document must hold.  At a containment of 0.8 a class misses fewer than one
#: pair in 100,000.
_CLASSES = ((16, 8, 1), (64, 16, 4), (2**31, 32, 8))


def _shingles(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``shingles`` (hashes, with repeats) of each row's text; none for a text of fewer than five words."""
    plain = F.translate("text", string.ascii_uppercase + _SPACES, string.ascii_lowercase + " " * len(_SPACES))
    words = texts.select(key, F.explode(F.array(F.filter(F.split(plain, " ", -1), lambda word: word != ""))).alias("words"))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0)))

    def shingle(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get("words", i + k) for k in range(1, SHINGLE_WORDS)])

    return words.select(key, F.transform(starts, shingle).alias("shingles"))


def find_test_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item most of whose shingles the document holds.

    ``docs``: doc_id, text; ``items``: item_id, text.  Returns doc_id, item_id,
    n_shingles (of the item), n_found and containment, from ``containment`` up.  Items or
    documents without an id, or with fewer than five words, match nothing; rows with equal
    ids count as one text.
    """
    spark = docs.sparkSession
    at = work_dir(spark, "test-items")
    # stored, so that Spark knows their sizes when it chooses how to join them
    store = lambda df, name: (df.write.parquet(f"{at}/{name}"), spark.read.parquet(f"{at}/{name}"))[1]
    own = _shingles(items.where("item_id IS NOT NULL"), "item_id").select("item_id", F.explode("shingles").alias("shingle"))
    own = store(own.distinct(), "items")
    classes = F.lit(None)
    for below, orders, least in reversed(_CLASSES):
        classes = F.when(F.col("n_shingles") < below, F.struct(F.lit(orders).alias("orders"), F.lit(least).alias("least"))).otherwise(classes)
    smallest = [F.min_by("shingle", F.xxhash64("shingle", F.lit(i))).alias(f"s{i}") for i in range(_CLASSES[-1][1])]
    sizes = own.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles"), F.array(*smallest).alias("smallest")).withColumn("size_class", classes)
    known_by = sizes.select("item_id", "size_class.least", F.posexplode(F.slice("smallest", F.lit(1), F.col("size_class.orders"))).alias("order", "shingle"))
    known_by = store(known_by, "signatures")

    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    held = _shingles(docs, "doc_id").select("doc_id", F.explode("shingles").alias("shingle"))
    hits = held.join(known_by, "shingle").groupBy("doc_id", "item_id").agg(F.count_distinct("order").alias("hits"), F.first("least").alias("least"))
    likely = store(hits.where("hits >= least").select("doc_id", "item_id"), "likely")

    again = _shingles(docs.join(likely.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id")
    found = again.select("doc_id", F.explode(F.array_distinct("shingles")).alias("shingle")).join(own, "shingle")
    counted = found.groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("n_found")).join(likely, ["doc_id", "item_id"], "left_semi")
    share = (F.col("n_found") / F.col("n_shingles")).alias("containment")
    return counted.join(sizes.select("item_id", "n_shingles"), "item_id").select("doc_id", "item_id", "n_shingles", "n_found", share).where(F.col("containment") >= containment)
