"""Near-duplicate documents, found with an LSH forest and confirmed on whole texts.

A document is the set of its distinct five-word shingles.  Documents with equal sets
form a class, and one of each class goes on.  A class is named by the sum of its shingle
hashes, so rows that share a doc_id but not their text stay apart.  The forest holds several trees; each
sorts all documents by a MinHash signature of its own, so that similar sets lie side
by side and share a long prefix.  Documents that share a prefix are one region.
Regions that share a document are joined, and where the result is large, it is cut anew
along longer prefixes, in so many more trees that similar documents stay together as
surely as before.  In what is left, whole sets decide.

No task holds a large region whole.  Its documents are dealt into blocks, each with the
region's smallest document beside them.  Near copies of one text reach that document
within their own block; only what doesn't is compared with the other blocks as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import connected_components
from cairn.llm.words import mix, text_slices, word_hashes
from cairn.session import work_dir

SHINGLE_WORDS = 5
#: Two documents at the threshold of 0.85 share no prefix of 4 in any of 16 trees with a chance below 1 in 100,000.
TREES, LEAST_DEPTH, MOST_DEPTH = 16, 4, 8
#: Documents of a region from which prefixes get longer, and those compared at a time.
REGION_SIZE, BLOCK_SIZE = 20_000, 2_000
#: Shingles for which a document counts once more in its block, so that long texts share it with fewer others.
UNIT_SHINGLES = 2_000
#: Bits of the filter for texts with a neighbour: 16 MB at any input size.
FILTER_BITS = 1 << 27
_SKETCH = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("signature", pa.binary())])


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    hashes, counts = word_hashes(texts)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(hashes) - words + 1 + k] if len(joined) else joined
    joined, sets, a = mix(joined), [], 0
    for n in counts.tolist():
        if n >= words:
            sets.append(np.unique(joined[a : a + n - words + 1]))
        else:
            sets.append(np.array([hash_sequence(hashes[a : a + n])] if n else [], np.uint64))
        a += n
    return sets


def hash_sequence(hashes: np.ndarray) -> int:
    """Hash of a sequence shorter than a shingle."""
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * 0xA0761D6478BD642F + h) % 2**64
    return value


def trees_for(depth: int, per_cent: int) -> int:
    """Trees in which documents at the threshold share a prefix of ``depth`` as surely as one of the least depth in ``TREES``."""
    alike = min(per_cent, 99) / 100
    return math.ceil(TREES * math.log1p(-(alike**LEAST_DEPTH)) / math.log1p(-(alike**depth)))


def _sketcher(trees: int, depth: int):
    """Sizes and sums of the shingle sets, and ``depth`` MinHash values for each tree."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([depth, 7])
        factors = (random.integers(0, 2**31, trees * depth) * 2 + 1).astype(np.uint32)
        shifts = random.integers(0, 2**32, trees * depth).astype(np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                sets = shingle_sets(part["text"])
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                signatures = np.zeros((len(sets), trees * depth), ">u4")
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    shingles = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for i, (factor, shift) in enumerate(zip(factors, shifts)):
                        signatures[full, i] = np.minimum.reduceat(short * factor + shift, starts)
                    sums[0, full] = np.add.reduceat(shingles, starts)
                    sums[1, full] = np.add.reduceat(mix(shingles), starts)
                columns = [part["doc_id"], part["text_hash"], sizes, sums[0].view(np.int64), sums[1].view(np.int64), [row.tobytes() for row in signatures]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _SKETCH.types)], schema=_SKETCH)

    return sketch


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From nodes in the order of their prefixes: each tied to the first one that shares its prefix.

    The first and the last prefix of a partition may go on in its neighbours, so they
    come with a row of their own (``key``, ``a``).
    """
    first = last = None  # prefix and first node
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, names = batch["node"].to_numpy(), batch["key"].to_pylist()
        keys = np.frombuffer(b"".join(names), np.uint8).reshape(len(nodes), -1)
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        heads = nodes[starts]
        if last and last[0] == names[0]:
            heads[0] = last[1]
        first, last = first or (names[0], heads[0]), (names[-1], heads[-1])
        least = np.repeat(heads, np.diff(np.append(starts, len(nodes))))
        tied = nodes != least
        yield pa.RecordBatch.from_arrays([pa.nulls(int(tied.sum()), pa.binary()), pa.array(nodes[tied]), pa.array(least[tied])], names=["key", "a", "b"])
    if first:
        keys, nodes = zip(first, last)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(nodes, pa.int64()), pa.nulls(2, pa.int64())], names=["key", "a", "b"])


def _regions(sketches: DataFrame, trees: int, depth: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node``, region (depth and smallest node) and the region's count, for documents that share a prefix with others."""
    width = 4 * depth
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.substring("signature", tree * width + 1, F.lit(width)))
    forest = sketches.select("node", F.explode(prefixes).alias("key")).repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    ties = store(forest.mapInArrow(_ties, "key binary, a long, b long"), f"ties-{depth}")
    across = ties.where("key IS NOT NULL").select("a", F.expr("min(a) OVER (PARTITION BY key)").alias("b"))  # two rows a partition
    found = store(connected_components(ties.where("key IS NULL").select("a", "b").unionByName(across)), f"found-{depth}")
    sizes = found.groupBy("component").count()
    return store(found.join(sizes, "component").select("node", F.struct(F.lit(depth).alias("depth"), "component").alias("region"), "count"), f"regions-{depth}")


def _linker(per_cent: int):
    def link(key: tuple, rows: pa.Table) -> pa.Table:
        """Smallest node that each one can reach over links between whole sets."""
        sets = [s for part in text_slices(rows.combine_chunks().to_batches()[0], "text") for s in shingle_sets(part["text"])]
        found = dict(zip(rows["node"].to_pylist(), sets))
        docs = np.array(sorted(found), np.int64)
        sets = [found[node] for node in docs.tolist()]
        sizes = np.array([len(s) for s in sets])
        shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(flat, np.cumsum(sizes)[:-1])
        label, reached = np.zeros(len(docs), np.int64), np.zeros(len(docs), bool)
        left = np.arange(len(docs))  # not reached yet; flat and starts hold their sets
        starts, held = np.cumsum(sizes) - sizes, np.zeros(len(shingles), bool)
        for first in range(len(docs)):
            if reached[first]:
                continue
            label[first], reached[first], waiting = docs[first], True, [first]
            while waiting and len(left):
                at = waiting.pop()
                held[own[at]] = True
                both = np.add.reduceat(held[flat], starts)
                held[own[at]] = False
                linked = (100 * both >= per_cent * (sizes[left] + sizes[at] - both)) & ~reached[left]
                waiting.extend(left[linked].tolist())
                label[left[linked]], reached[left[linked]] = docs[first], True
                if (unreached := ~reached[left]).sum() < 0.7 * len(left):
                    left = left[unreached]
                    if len(left):
                        flat = np.concatenate([own[i] for i in left])
                        starts = np.cumsum(sizes[left]) - sizes[left]
        return pa.table({"node": pa.array(docs, pa.int64()), "component": pa.array(label, pa.int64())})

    return link


def _link_regions(regions: DataFrame, texts: DataFrame, per_cent: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``component`` for nodes linked with a smaller one of their region.

    ``regions``: node, doc_id, text_hash, region (with its smallest node as ``component``), units and blocks.
    """
    row = ["node", "doc_id", "text_hash", "region"]

    def compare(dealt: DataFrame, name: str) -> DataFrame:
        linked = texts.join(dealt, ["doc_id", "text_hash"]).groupBy("region", "block", "part").applyInArrow(_linker(per_cent), "node long, component long")
        return store(linked.where("node <> component"), name)

    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    dealt = regions.select(*row, F.explode(F.when(F.col("node") == F.col("region.component"), every_block).otherwise(own_block)).alias("block"))
    labels = compare(dealt.withColumn("part", F.lit(0).cast("long")), "labels")

    apart = F.coalesce("component", "node") != F.col("region.component")
    rest = store(regions.where("blocks > 1").join(labels, "node", "left").where(apart).drop("component"), "rest")
    if rest.isEmpty():
        return labels
    parts = store(rest.groupBy("region").agg(F.ceil(F.sum("units") / BLOCK_SIZE).alias("parts")), "parts")
    given = rest.join(parts, "region").select(*row, F.explode(every_block).alias("block"), F.pmod(F.xxhash64("node", F.lit(1)), "parts").alias("part"))
    others = dealt.join(parts, "region").select(*row, "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    again = compare(store(given.unionByName(others).distinct(), "dealt-again"), "labels-of-rest")
    return connected_components(labels.unionByName(again).select(F.col("node").alias("a"), F.col("component").alias("b")))


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``texts`` that share doc_id and text_hash with ``wanted``, and few others.

    Keys set bits of a broadcast bitmap of fixed size, so the other texts needn't be
    shuffled.  The fuller the bitmap, the more of them pass; none that is wanted is lost.
    """
    slot = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(FILTER_BITS))
    bucket, at = F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot)
    marks = wanted.select(bucket, at.alias("at")).groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.withColumn("bucket", bucket).join(F.broadcast(marks), "bucket").where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*texts.columns)


def near_duplicate_groups(docs: DataFrame, per_cent: int = 80) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (doc_id, text).

    Two documents are linked if their shingle sets share ``per_cent`` or more of their
    union; groups are what links connect.  Returns doc_id, n_shingles, component_id (the
    group's smallest doc_id), kept (whether the document is that one) and text_hash (the
    xxhash64 of its text).  Texts without words are linked with nothing; rows without a
    doc_id are kept and linked with nothing.  Rows that share a doc_id are judged by
    their own texts; rows that repeat both share one verdict.
    """
    spark = docs.sparkSession
    at = work_dir(spark, "near-duplicates")
    store = lambda df, name: (df.write.parquet(f"{at}/{name}"), spark.read.parquet(f"{at}/{name}"))[1]
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketch = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary"
    sketches = store(texts.mapInArrow(_sketcher(TREES, LEAST_DEPTH), sketch), "sketches")

    same = ["n_shingles", "set_a", "set_b"]
    classes = store(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(*same, "first.*"), "classes")
    chosen = sketches.join(classes, ["doc_id", "text_hash", *same], "left_semi").dropDuplicates(["set_a"]).withColumnRenamed("set_a", "node")

    regions = _regions(chosen, TREES, LEAST_DEPTH, store)
    large = F.col("count") > REGION_SIZE
    named = classes.select(F.col("set_a").alias("node"), "doc_id", "text_hash", F.ceil(F.col("n_shingles") / UNIT_SHINGLES).alias("units")).dropDuplicates(["node"])
    inside = regions.where(large).select("node").join(named, "node")
    if not inside.isEmpty():
        trees = trees_for(MOST_DEPTH, per_cent)
        again = store(texts.join(inside, ["doc_id", "text_hash"], "left_semi").mapInArrow(_sketcher(trees, MOST_DEPTH), sketch), "sketches-of-large")
        again = again.withColumnRenamed("set_a", "node").join(inside, ["node", "doc_id"], "left_semi").dropDuplicates(["node"])
        regions = regions.where(~large).unionByName(_regions(again, trees, MOST_DEPTH, store))
    regions = store(regions.join(named, "node").select(*named.columns, "region"), "members")
    regions = store(regions.join(regions.groupBy("region").agg(F.ceil(F.sum("units") / BLOCK_SIZE).alias("blocks")), "region"), "regions")
    # an inner join, as Spark would move a semi join below the filter
    wanted = _likely(texts, regions).join(regions.select("doc_id", "text_hash"), ["doc_id", "text_hash"])
    wanted = store(wanted.groupBy("doc_id", "text_hash").agg(F.first("text").alias("text")), "texts")
    labels = _link_regions(regions, wanted, per_cent, store)

    labelled = store(classes.join(labels.withColumnRenamed("node", "set_a"), "set_a", "left").withColumn("component", F.coalesce("component", "set_a")), "labelled")
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labelled = store(labelled.join(least, "component").select(*same, "component_id"), "named")
    grouped = sketches.join(labelled, same, "left").select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
    grouped = grouped.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
