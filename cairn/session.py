"""Session-level helpers: where jobs write, and how tables are read."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...),
    so it is read from the session.  Only a local-mode session without the
    setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to write to"
            )
        root = tempfile.mkdtemp(prefix="cairn-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cairn/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two passes must see exactly the same rows and partitions even if
    executors are lost and tasks re-run.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_database(spark: SparkSession, name: str) -> str:
    """Create a new, empty database whose tables live under a fresh work folder."""
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work_dir(spark, db)}'")
    return db


def write_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table version (a fresh Parquet folder under the
    shared work folder) and return the version read back; the log
    names its folder.  Earlier versions
    stay readable until the caller replaces them."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    _log.info("%s written to %s", name, path)
    return spark.read.parquet(path)
