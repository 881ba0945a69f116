"""Scores texts with a bigram language model learnt from the corpus itself.

The model is a backoff automaton.  Its states are the words seen in training and a
root; reading a word moves to that word's state.  A pair of words seen in training is
an arc with the pair's smoothed probability; any other word first takes the failure
arc to the root, which costs log10(1 - pair_weight), and then the root's arc for it::

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | v) = pair_weight * c(v w) / c(v) + (1 - pair_weight) * p(w)

Each text is walked once from left to right, starting behind an end mark and ending
with one.  As a state is just the word read last, a block of texts is walked at once.

Nothing holds the whole model.  Texts are stored as blocks of word numbers; each block
asks, for every word and pair in it, how often training texts hold it.  The questions
are dealt out by hash, where each word or pair comes once per block at most however
common it is, and the answers are the part of the automaton that the block needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import join_hashes, text_slices, word_hashes
from cairn.session import work_dir

#: Tokens of a block, and keys that one task counts at a time.
BLOCK_TOKENS = 2_000_000
#: Hash of the end mark, which no word is equal to.
_END = np.uint64(0x5851F42D4C957F2D)
_BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary()), ("n_tokens", pa.int64()), ("train_tokens", pa.int64())]
)
_BLOCK_SQL = "block long, doc_ids array<long>, training array<boolean>, sizes array<long>, words binary, tokens binary, n_tokens long, train_tokens long"
_QUESTION = pa.schema([("bucket", pa.int32()), ("pairs", pa.bool_()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWER = pa.schema([("block", pa.int64()), ("pairs", pa.bool_()), ("bucket", pa.int32()), ("counts", pa.binary()), ("types", pa.int64())])
_SCORE = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compress far better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, n_held = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        nonlocal number, held, n_held
        ids, training, sizes, hashes = zip(*held)
        sizes, training = np.concatenate(sizes), np.concatenate(training)
        words, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # common words get small numbers
        numbers = np.empty(len(words), "<u4")
        numbers[order] = np.arange(len(words))
        row = [number, [i for part in ids for i in part], training.tolist(), sizes.tolist(), words[order].tobytes(), _pack(numbers[tokens]), len(tokens), int(sizes[training].sum())]
        number, held, n_held = number + 1, [], 0
        return pa.RecordBatch.from_pylist([dict(zip(_BLOCK.names, row))], schema=_BLOCK)

    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, counts = word_hashes(part["text"])
            held.append((part["doc_id"].to_pylist(), part["training"].to_numpy(zero_copy_only=False).astype(bool), counts + 1, np.insert(hashes, np.cumsum(counts), _END)))
            n_held += len(hashes) + len(counts)
            if n_held >= BLOCK_TOKENS:
                yield block()
    if held:
        yield block()


class _Block:
    """The words and pairs of a stored block, each sorted by hash, and where tokens have them."""

    def __init__(self, row: dict):
        self.sizes = np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.training = np.repeat(np.array(row["training"], bool), self.sizes)
        self.words, places = np.unique(np.frombuffer(row["words"], np.uint64), return_inverse=True)
        self.tokens = places[_unpack(row["tokens"], "<u4")]
        self.before = np.roll(self.tokens, 1)
        self.before[self.starts] = self.tokens[-1]  # a text begins behind an end mark
        self.pairs, self.pair_of = np.unique(join_hashes(self.words[self.before], self.words[self.tokens]), return_inverse=True)


def _questions(buckets: int):
    edges = (np.arange(1, buckets) * (2**64 / buckets)).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (values,) = batch.slice(row, 1).to_pylist()
                block = _Block(values)
                for pairs, keys, of in ((False, block.words, block.tokens), (True, block.pairs, block.pair_of)):
                    counts = np.bincount(of[block.training], minlength=len(keys)).astype("<u4")
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    rows = [(i, pairs, values["block"], _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _QUESTION.types)], schema=_QUESTION)

    return ask


def _answer(key: tuple, asked: pa.Table) -> pa.Table:
    """How often training texts hold each key that a block asked for, in the block's order."""
    keys = [np.cumsum(_unpack(k.as_py(), "<u8"), dtype=np.uint64) for k in asked["keys"]]
    found, of = np.unique(np.concatenate(keys), return_inverse=True)
    given = np.concatenate([_unpack(c.as_py(), "<u4") for c in asked["counts"]])
    totals = np.bincount(of, given, len(found)).astype("<i8")
    cuts = np.cumsum([0, *map(len, keys)])
    counts = [_pack(totals[of[a:b]]) for a, b in zip(cuts, cuts[1:])]
    types = [int(np.count_nonzero(totals)), *[0] * (len(keys) - 1)]
    return pa.table([asked["block"], asked["pairs"], asked["bucket"], pa.array(counts, pa.binary()), pa.array(types, pa.int64())], schema=_ANSWER)


def _scorer(n: int, v: int, pair_weight: float):
    def score(key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = blocks.to_pylist()
        block, counts = _Block(row), {}
        for answer in sorted(answers.to_pylist(), key=lambda x: x["bucket"]):
            counts.setdefault(answer["pairs"], []).append(_unpack(answer["counts"], "<i8"))
        seen, seen_pairs = np.concatenate(counts[False]), np.concatenate(counts[True])
        root = (seen + 1) / (n + v + 1)
        base = np.log10(root)[block.tokens]
        before = seen[block.before]
        pair = seen_pairs[block.pair_of]
        arc = np.log10(pair_weight * pair / np.maximum(before, 1) + (1 - pair_weight) * root[block.tokens])
        steps = np.where(before == 0, base, np.where(pair > 0, arc, np.log10(1 - pair_weight) + base))
        total = lambda x: np.add.reduceat(x, block.starts)
        columns = [row["doc_ids"], block.sizes, total((seen > 0)[block.tokens].astype(np.int64)), np.full(len(block.sizes), n), total(base), total(steps)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, _SCORE.types)], schema=_SCORE)

    return score


def score_texts(docs: DataFrame, pair_weight: float = 0.3) -> DataFrame:
    """log10 probabilities of all texts of ``docs`` (doc_id, text, training).

    Learns from the rows marked ``training``.  A missing text is an empty one, whose
    only token is the end mark.  ``n_known`` counts tokens that training texts hold,
    ``train_tokens`` all tokens of those; ``base_score`` uses words without context.
    """
    spark = docs.sparkSession
    at = work_dir(spark, "scoring")
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("training", F.lit(False)).alias("training"))
    marked.mapInArrow(_to_blocks, _BLOCK_SQL).write.option("compression", "zstd").parquet(f"{at}/blocks")
    blocks = spark.read.parquet(f"{at}/blocks")
    tokens, n = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    buckets = -(-(tokens or 1) // BLOCK_TOKENS)
    asked = blocks.mapInArrow(_questions(buckets), "bucket int, pairs boolean, block long, keys binary, counts binary")
    answers = asked.groupBy("bucket", "pairs").applyInArrow(_answer, "block long, pairs boolean, bucket int, counts binary, types long")
    answers.write.option("compression", "zstd").parquet(f"{at}/answers")
    answers = spark.read.parquet(f"{at}/answers")
    v = answers.where("NOT pairs").agg(F.sum("types")).first()[0]
    scored = blocks.groupBy("block").cogroup(answers.drop("types").groupBy("block"))
    return scored.applyInArrow(_scorer(n or 0, v or 0, pair_weight), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
