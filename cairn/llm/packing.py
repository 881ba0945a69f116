"""Packing documents into fixed-length training sequences, with a proven bound.

Documents are cut into pieces of at most one sequence.  Full pieces are sequences
of their own; the others are dealt at random into groups, and each group is packed
best-fit decreasing.  Dual-feasible functions give a number of sequences that no
packing can go below.  While the sequences exceed that bound, groups hand over the
documents of their sequences with gaps, which are dealt anew and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tokens import encoder
from cairn.session import work_dir

_PIECE = pa.schema(
    [("item", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
)
#: Documents that one task packs at a time.
GROUP_SIZE = 8192


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each row of ``docs`` (doc_id, text).

    A document's ids end with ``end_id``; a missing text is an empty one.  Only
    documents that don't fit are cut, and only the first piece may then be shorter
    than ``capacity``.  ``item`` numbers the pieces; ``ids`` (little-endian unsigned
    32-bit) is null unless asked for.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        item = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                first = (len(ids) // 4 - 1) % capacity + 1
                bounds = [0, *range(first * 4, len(ids) + 1, capacity * 4)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[a:b]
                    rows.append((item, doc_id, piece, a // 4, (b - a) // 4, zlib.crc32(part), part if with_ids else None))
                    item += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    return docs.select("doc_id", "text").mapInArrow(cut, "item long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, place in the bin and the bin's final gap, for each length (1 to ``capacity``)."""
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps: list[int] = []
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g is set if a bin has a gap of g
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := open_gaps >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = with_gap[gap].pop()
            if not with_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, chosen = capacity, len(gaps)
            gaps.append(capacity)
        bins[i], places[i] = chosen, capacity - gap
        gaps[chosen] = gap = gap - length
        if gap:
            with_gap[gap].append(chosen)
            open_gaps |= 1 << gap
    return bins, places, np.array(gaps, np.int64)[bins]


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below; ``counts[i]`` items have length i.

    Each dual-feasible function maps lengths so that whatever fits one bin still
    fits one; the mapped total then bounds the number of bins.
    """
    sizes = np.arange(capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    for small in range(1, capacity // 2 + 1):  # leave out what is small, count as full what only that could join
        mapped = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int(counts @ mapped) // capacity))
    for k in range(1, 21):  # round to k-ths of a bin
        scaled = (k + 1) * sizes
        mapped = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ mapped) // (k * capacity)))
    return best


def _packer(capacity: int, turn: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        bins, places, gaps = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        first = (turn << 56) + (int(key[0]) << 24)
        return pd.DataFrame({"item": rows["item"], "length": rows["length"], "sequence_id": first + bins, "offset": places, "gap": gaps})

    return pack


def place_pieces(pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for pieces (item, length) of 1 to ``capacity``.

    Sequences have no gaps between pieces.  ``pieces`` must be a stored table, as it
    is read more than once.
    """
    spark = pieces.sparkSession
    waiting = pieces.where(F.col("length") < capacity).select("item", "length")
    placed = [pieces.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    previous, in_use = None, None
    for turn in range(64):
        counts = np.zeros(capacity + 1, np.int64)
        for length, n in waiting.groupBy("length").count().collect():  # a row for each length below the capacity
            counts[length] = n
        bound = fewest_bins(counts, capacity)
        if in_use is not None and in_use <= bound or not counts.any():
            break
        groups = -(-int(counts.sum()) // group_size)

        path = work_dir(spark, "packed")
        dealt = waiting.select("item", "length", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(groups)).alias("part"))
        dealt.groupBy("part").applyInPandas(_packer(capacity, turn), "item long, length long, sequence_id long, offset long, gap long").write.parquet(path)
        packed = spark.read.parquet(path)
        now = packed.where("offset = 0").count()
        if in_use is not None and now >= in_use:
            break  # dealing anew saved nothing: the sequences stay as they were
        placed.append(packed.where("gap = 0").select("item", "sequence_id", "offset"))
        previous = packed.where("gap > 0")
        waiting = previous.select("item", "length")
        in_use = previous.where("offset = 0").count()
    if previous is not None:
        placed.append(previous.select("item", "sequence_id", "offset"))
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Every piece of ``docs`` (see ``cut_documents``) with its sequence and its offset there."""
    spark = docs.sparkSession
    path = work_dir(spark, "pieces")
    cut_documents(docs, tokenizer, end_id, capacity, with_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    return pieces.join(place_pieces(pieces, capacity), "item").drop("item")
