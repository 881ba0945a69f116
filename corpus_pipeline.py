"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with
the columns of the documents table; the last one returns the sequences.  Run it with::

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import decontamination, near_duplicates, packing, quality
from cairn.llm.jobs import END_ID, SEQUENCE_LENGTH, TOKENIZER
from cairn.llm.tokens import tokenizer_file
from cairn.session import read_table, work_dir


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are too short, repetitive or mostly failing lines."""
    kept = quality.assess(docs, [c for c in docs.columns if c not in ("text", "n_chars")]).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose shingle sets overlap by 80 % or more.

    Rows without a doc_id or words stay.  Of rows that share a doc_id, each is judged by its text.
    """
    dropped = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = (docs["doc_id"] == dropped["id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    found = decontamination.find_test_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_LENGTH).drop("ids")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_test_items),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    path, docs = work_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
