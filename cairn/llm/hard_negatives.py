"""Finds hard negatives: rows of another label that score close to an anchor's positives.

Vectors are stored in blocks, dimension by dimension, with the least and greatest value
of each dimension.  An anchor reads a block's dimensions in the order of its own largest
components.  What the dimensions not yet read can add to a score lies between two sums of
such extremes, so after every few dimensions all rows leave whose score can no longer be
wanted.  Scores of the rows that stay to the end are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir

#: Rows of a block, and anchors that search it in one task.
BLOCK_ROWS = 16_384
CHUNK_ANCHORS = 4_096
#: Dimensions read between two looks at which rows can go.
_STRIDE = 16
_STORED = "block long, ids binary, labels binary, anchors binary, vectors binary, kind string"
_STORED_SCHEMA = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("anchors", pa.binary()), ("vectors", pa.binary()), ("kind", pa.string())])
_ANCHOR = "anchor long, anchor_id long, label long, vector array<long>"
_ANCHOR_SCHEMA = pa.schema([("anchor", pa.int64()), ("anchor_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64()))])
_POSITIVE = pa.schema([("anchor", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
_NEGATIVE = pa.schema([("anchor", pa.int64()), ("place", pa.int32()), ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _to_blocks(scale: int):
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                sizes = part["vector"].value_lengths().to_numpy()
                values = np.floor(part["vector"].flatten().to_numpy().astype(np.float64) * scale)
                if np.abs(values).max(initial=0) >= 2**53:
                    raise OverflowError("vector components are too large for whole-number scores")
                vectors = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
                vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = values  # shorter vectors end in zeros
                order = np.argsort(part["label"].to_numpy(), kind="stable")
                kind = np.promote_types(np.min_scalar_type(vectors.min(initial=0)), np.min_scalar_type(-vectors.max(initial=0) - 1)).str
                columns = [part["id"].to_numpy(), part["label"].to_numpy(), part["anchor"].to_numpy(zero_copy_only=False)]
                row = [number, *(c[order].tobytes() for c in columns), vectors[order].T.astype(kind).tobytes(), kind]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _STORED_SCHEMA.types)], schema=_STORED_SCHEMA)
                number += 1

    return store


class _Block:
    """Rows of a stored block in the order of their labels, with a row of values for each dimension."""

    def __init__(self, row: dict):
        self.first = row["block"] << 20  # number of the first row
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.labels = np.frombuffer(row["labels"], np.int64)
        self.anchors = np.flatnonzero(np.frombuffer(row["anchors"], bool))
        self.vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(-1, len(self.ids))
        self.low, self.high = (f(self.vectors, axis=1).astype(np.int64) for f in (np.min, np.max))

    def prepare(self, largest: np.ndarray) -> None:
        """Hold values in the fastest type that keeps scores of anchors up to ``largest`` exact."""
        n = min(len(largest), len(self.vectors))
        bound = sum(int(a) * max(-int(b), int(c)) for a, b, c in zip(largest[:n], self.low, self.high))
        if bound >= 2**63:
            raise OverflowError("scores don't fit in 64 bits")
        self.vectors = self.vectors.astype(np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64)

    def search(self, anchor: np.ndarray, rows: np.ndarray, stay: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that ``stay`` when told the bounds of their scores, and their scores."""
        n = min(len(anchor), len(self.vectors))
        order = np.argsort(-np.abs(anchor[:n]), kind="stable")
        ends = np.stack([anchor[:n] * self.low[:n], anchor[:n] * self.high[:n]])[:, order]
        rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        weights, scores = anchor[order].astype(self.vectors.dtype), np.zeros(len(rows), self.vectors.dtype)
        for a in range(0, n, _STRIDE):
            dims, b = order[a : a + _STRIDE], min(a + _STRIDE, n)
            read = self.vectors[dims] if len(rows) == len(self.ids) else self.vectors[dims[:, None], rows]
            scores = scores + weights[a:b] @ read
            exact = scores.astype(np.int64)
            kept = stay(exact + rest_low[b], exact + rest_high[b])
            if not kept.all():
                rows, scores = rows[kept], scores[kept]
            if not len(rows):
                break
        return rows, scores.astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = _Block(batch.slice(i, 1).to_pylist()[0])
            at = block.anchors
            columns = [block.first + at, block.ids[at], block.labels[at], block.vectors[:, at].T.astype(np.int64).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ANCHOR_SCHEMA.types)], schema=_ANCHOR_SCHEMA)


def _opened(blocks: pa.Table, anchors: pa.Table) -> tuple[_Block, np.ndarray] | None:
    """A block and its anchors' vectors, one a row."""
    if not blocks.num_rows or not anchors.num_rows:
        return None
    block, lists = _Block(blocks.to_pylist()[0]), anchors["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    block.prepare(np.abs(vectors).max(axis=0, initial=0))
    return block, vectors


def _first(ids: np.ndarray, scores: np.ndarray, n: int | None = None) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def _table(found: list[tuple], schema: pa.Schema) -> pa.Table:
    """One table from tuples of equally long columns."""
    if not found:
        return schema.empty_table()
    return pa.table([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), schema.types)], schema=schema)


def _find_positives(most: int):
    def find(key: tuple, blocks: pa.Table, anchors: pa.Table) -> pa.Table:
        if (opened := _opened(blocks, anchors)) is None:
            return _POSITIVE.empty_table()
        block, vectors = opened

        def could_lead(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
            if len(least) <= most:
                return np.ones(len(least), bool)
            return greatest >= np.partition(least, len(least) - most)[len(least) - most]

        found = []
        for number, label, vector in zip(anchors["anchor"].to_pylist(), anchors["label"].to_pylist(), vectors):
            rows = np.arange(np.searchsorted(block.labels, label), np.searchsorted(block.labels, label, "right"))
            rows, scores = block.search(vector, rows[rows != number - block.first], could_lead)
            top = _first(block.ids[rows], scores, most)
            found.append((np.full(len(top), number), block.ids[rows[top]], scores[top]))
        return _table(found, _POSITIVE)

    return find


def _find_negatives(most: int, least_percent: int, most_percent: int):
    def find(key: tuple, blocks: pa.Table, anchors: pa.Table) -> pa.Table:
        if (opened := _opened(blocks, anchors)) is None:
            return _NEGATIVE.empty_table()
        block, vectors = opened
        found = []
        for number, label, positives, vector in zip(anchors["anchor"].to_pylist(), anchors["label"].to_pylist(), anchors["scores"].to_pylist(), vectors):
            # whole scores within both bounds of a positive; none below a negative one
            windows = [(-(-least_percent * s // 100), most_percent * s // 100) for s in positives]
            lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)
            a, b = np.searchsorted(block.labels, label), np.searchsorted(block.labels, label, "right")
            rows = np.concatenate([np.arange(a), np.arange(b, len(block.ids))])
            rows, scores = block.search(vector, rows, lambda least, greatest: (greatest >= lowest) & (least <= highest))
            order = _first(block.ids[rows], scores)
            ids, scores = block.ids[rows[order]], scores[order]
            for place, (low, high) in enumerate(windows):
                start = np.searchsorted(-scores, -high)
                stop = min(start + most, np.searchsorted(-scores, -low, "right"))
                if start < stop:
                    found.append((np.full(stop - start, number), np.full(stop - start, place), ids[start:stop], scores[start:stop]))
        return _table(found, _NEGATIVE)

    return find


def hard_negatives(rows: DataFrame, scale: int = 256, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of the rows of ``rows`` (id, vector, label, anchor) that are marked ``anchor``.

    Components become whole numbers, ``floor(scale * x)``; a score is the inner product
    of two such vectors, higher ones come first, and of equals the smaller id.  An
    anchor's positives are the first rows of its label other than itself.  For each of
    them, its negatives are the first rows of other labels that score from
    ``least_percent`` to ``most_percent`` of what the positive scores.  All rows are
    compared with each anchor, and scores are exact.

    Rows without id, label or vector take no part, nor do vectors with a missing or
    non-finite component.  A shorter vector counts as ending in zeros.  Rows that repeat
    an id are rows of their own.  Scores beyond 64 bits are an error.
    """
    spark = rows.sparkSession
    at = work_dir(spark, "hard-negatives")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL").where(finite)
    columns = [F.col("id").cast("long"), F.col("label").cast("long"), F.coalesce("anchor", F.lit(False)).alias("anchor"), F.col("vector").cast("array<double>").alias("vector")]
    usable.select(*columns).mapInArrow(_to_blocks(scale), _STORED).write.parquet(f"{at}/blocks")
    blocks = spark.read.parquet(f"{at}/blocks")
    blocks.mapInArrow(_anchors, _ANCHOR).write.parquet(f"{at}/anchors")
    anchors = spark.read.parquet(f"{at}/anchors")
    chunks = 1 + anchors.count() // CHUNK_ANCHORS
    chunk = F.pmod(F.xxhash64("anchor"), F.lit(chunks))
    tiles = blocks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>"))).groupBy("block", "chunk")
    # one number for each BLOCK_ROWS rows
    numbers = F.array_remove(F.split(F.lit(",".join(str(row.block) for row in blocks.select("block").collect())), ","), "").cast("array<long>")

    def searched(searching: DataFrame, find: Callable, schema: str) -> DataFrame:
        everywhere = searching.withColumns({"chunk": chunk, "block": F.explode(numbers)})
        return tiles.cogroup(everywhere.groupBy("block", "chunk")).applyInArrow(find, schema)

    near = searched(anchors, _find_positives(positives), "anchor long, positive_id long, positive_score long")
    ranked = near.withColumn("place", F.expr("row_number() OVER (PARTITION BY anchor ORDER BY positive_score DESC, positive_id) - 1"))
    ranked.where(F.col("place") < positives).write.parquet(f"{at}/positives")
    chosen = spark.read.parquet(f"{at}/positives")
    scores = chosen.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    found = searched(anchors.join(scores, "anchor"), _find_negatives(negatives, least_percent, most_percent), "anchor long, place int, negative_id long, negative_score long")
    best = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY anchor, place ORDER BY negative_score DESC, negative_id)")).where(F.col("rank") <= negatives)
    named = chosen.join(anchors.select("anchor", "anchor_id"), "anchor")
    return best.join(named, ["anchor", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
