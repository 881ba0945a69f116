"""The training-data operators applied to whole tables, with production settings.

Each job takes ``(spark, data_dir)`` and returns a row for each document, page or
finding, with digests of what the operator produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import archives, decontamination, divergence, hard_negatives, languages, licenses, near_duplicates, packing, quality, records, rollups, scoring, sharding
from cairn.llm.tokens import tokenizer_file
from cairn.session import read_table, work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024
SHARD_BYTES = 16_000_000


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and checksum of each."""
    path = work_dir(spark, "token-records")
    records.write_token_records(read_table(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER), END_ID, id_bytes=2)
    return records.read_token_records(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens: where each piece lies."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_LENGTH).drop("ids")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents into a new rollup by source, language and tokenizer version."""
    counts = rollups.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), TOKENIZER.removesuffix(".json"))
    return rollups.apply_batches(spark, [("documents", counts.withColumns({"op": F.lit("insert"), "old_tokens": F.lit(0)}))])


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    columns = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scoring.score_texts(docs).withColumn("held_out", held_out).select(*columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose shingle sets overlap by 85 % or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), per_cent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of line-first cleaning for all documents."""
    columns = ("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return quality.assess(read_table(spark, data_dir, "documents")).select(*columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items of the benchmark table in all documents."""
    return decontamination.find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence notices in all documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as captured now, and read them back through the merged index."""
    path = work_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages").withColumn("captured_at", F.current_timestamp())
    index = archives.write_archives(pages.select("page_id", "url", "captured_at", "html"), path)
    return archives.read_captures(spark, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of 16 MB at most and read back where each one lies."""
    path = work_dir(spark, "shards")
    directory = sharding.write_shards(read_table(spark, data_dir, "documents"), path, SHARD_BYTES)
    shards = directory.select("shard", "depth", F.col("n_bytes").alias("shard_bytes")).distinct()
    placed = spark.read.parquet(f"{path}/shards").select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).alias("text_bytes"), "shard")
    return placed.join(shards, "shard").select("doc_id", "shard", "depth", "text_bytes", "shard_bytes")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all of them."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), label.alias("label"))
    return hard_negatives.hard_negatives(rows.withColumn("anchor", F.col("id") % 100 == 0))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in vocabulary, over all documents."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of all documents, having learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    named = languages.name_languages(docs, languages.learn_languages(docs.where(~held_out)))
    return named.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "language")
