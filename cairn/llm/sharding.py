"""Shards of bounded size by extendible hashing.

A shard holds the rows whose hash begins with the shard's bits.  It starts with all
rows and no bits; only shards above the byte limit split on their next bit, so a shard
is no deeper than its own size asks for.  The directory lists the shards by prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir

#: Bits after the expected depth that the first pass over the rows sums up.
_BITS_AHEAD = 6
#: Shards that one task writes, on average, where there are more than shuffle partitions.
_SHARDS_A_TASK = 4


def _prefix(key: Column, bits: int, of: int = 64) -> Column:
    """The first ``bits`` of a key of ``of`` bits."""
    return F.shiftrightunsigned(key, of - bits) if bits else F.lit(0).cast("long")


def build_directory(sizes: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Shards for rows of (key: 64-bit hash, n_bytes), and the bits of the directory.

    Returns slot (the directory's prefix), key, shard, depth, and the shard's n_rows and
    n_bytes.  A slot whose rows need more bits than the directory has is listed key by
    key; elsewhere key is null and stands for all rows of the slot.  ``sizes`` must be a
    stored table.  Rows with equal keys can't be split, so such a shard may exceed the
    limit, as may a single larger row.
    """
    spark = sizes.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(62, (total // max_bytes).bit_length() + _BITS_AHEAD)
    rows = sizes.withColumn("slot", _prefix(F.col("key"), bits))
    summed = [F.sum("n_bytes").alias("slot_bytes"), F.count(F.lit(1)).alias("slot_rows")]
    waiting = stored(rows.groupBy("slot").agg(F.lit(None).cast("long").alias("key"), *summed), "slots")
    shards = None
    for depth in range(65):
        prefix = _prefix(F.col("slot"), depth, bits) if depth <= bits else _prefix(F.col("key"), depth)
        own = waiting.withColumn("prefix", prefix)
        sums = own.groupBy("prefix").agg(F.sum("slot_bytes").alias("n_bytes"), F.sum("slot_rows").alias("n_rows"), F.count("key").alias("n_keys"))
        level = stored(own.join(sums, "prefix").withColumn("fits", (F.col("n_bytes") <= max_bytes) | (F.col("n_keys") == 1)), f"depth-{depth}")
        name = F.concat(F.lpad(F.bin("prefix"), depth, "0"), F.lit("-" if depth else "all"))
        done = level.where("fits").select("slot", "key", name.alias("shard"), F.lit(depth).alias("depth"), "n_rows", "n_bytes")
        shards = done if shards is None else shards.unionByName(done)
        waiting = level.where("NOT fits").select("slot", "key", "slot_bytes", "slot_rows")
        if waiting.isEmpty():
            break
        if depth == bits:
            waiting = stored(rows.join(waiting.select("slot"), "slot").groupBy("slot", "key").agg(*summed), "keys")
    return shards, bits


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write ``docs`` to ``path`` as a Parquet folder ``shard=...`` per shard; returns the directory.

    Texts count with their bytes, a missing one as empty, and 8 bytes more for each row.
    Rows are placed by doc_id and text together, so a repeated id doesn't fill a shard.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "text")
    sizes = docs.select(key.alias("key"), (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8).cast("long")).alias("n_bytes"))
    sizes.write.parquet(f"{path}/sizes")
    shards, bits = build_directory(spark.read.parquet(f"{path}/sizes"), max_bytes)
    shards.write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), directory.select("shard").distinct().count() // _SHARDS_A_TASK)
    row = docs.select(F.struct(*docs.columns).alias("row"), _prefix(key, bits).alias("row_slot"), key.alias("row_key"))
    own = (F.col("row_slot") == F.col("slot")) & (F.col("key").isNull() | (F.col("row_key") == F.col("key")))
    placed = row.join(directory.select("slot", "key", "shard"), own).repartition(tasks, "shard")
    placed.select("shard", "row").write.partitionBy("shard").parquet(f"{path}/shards")
    return directory
