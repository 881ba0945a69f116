"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Each batch of changes is reduced to signed sums per group and stored once; totals
are the sum over committed batches, so documents are never counted again.  A batch
is written under a new attempt and then committed with a one-row file.  Repeating a
batch, also after a crash half way, changes nothing: one attempt of each batch counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tokens import encoder
from cairn.session import work_dir

GROUP = ("source", "lang", "tokenizer_version")


def count_tokens(docs: DataFrame, tokenizer: str, tokenizer_version: str) -> DataFrame:
    """Source, language and number of tokens of each row of ``docs``; a missing text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            tokens = pa.array([len(encode(text.as_py())) // 4 for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["lang"], tokens], names=["doc_id", "source", "lang", "tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer_version", F.lit(tokenizer_version))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Documents and tokens that each change adds to its group, negative if it takes away.

    ``changes``: the group's columns, ``op`` (insert, delete or revise), ``tokens``
    and, for revise, ``old_tokens``.  A document that moves between groups is a
    delete and an insert.  Unknown ops fail; missing counts are 0.
    """
    tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    known = lambda insert, delete, revise: (
        F.when(F.col("op") == "insert", insert).when(F.col("op") == "delete", delete).when(F.col("op") == "revise", revise)
        .otherwise(F.raise_error(F.concat(F.lit("unknown op: "), F.coalesce("op", F.lit("null")))))
    )
    return changes.select(*GROUP, known(F.lit(1), F.lit(-1), F.lit(0)).cast("long").alias("documents"), known(tokens, -tokens, tokens - old).cast("long").alias("tokens"))


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> None:
    """Add a batch of changes to the rollup at ``path``, unless it is already there."""
    attempt = uuid.uuid4().hex
    sums = signed_changes(changes).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{path}/deltas/attempt={attempt}")
    commit = changes.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def apply_batches(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Totals of a new rollup after batches of changes, each given with its id, in turn."""
    path = work_dir(spark, "token-totals")
    for batch_id, changes in batches:
        commit_batch(changes, path, batch_id)
    return totals(spark, path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of each group over all committed batches; groups without documents are left out."""
    valid = spark.read.parquet(f"{path}/commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    sums = spark.read.parquet(f"{path}/deltas").join(valid, "attempt").groupBy(*GROUP)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
