"""Pieces shared by the streaming jobs: file-stream sources and state settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# State store that keeps large state on local disk instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state (seen event ids, running totals) in RocksDB unless
    the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(
    spark: SparkSession, folder: str, schema, name_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files that appear in ``folder`` (only names
    matching ``name_glob`` when given), oldest first, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stream of the files of a stored table, whether that is one file or a folder."""
    from cairn.session import read_table

    # A pattern, because Spark takes a plain path to be a folder.
    return file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", read_table(spark, data_dir, name).schema)
