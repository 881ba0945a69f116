"""Token ids as length-delimited binary records with a separate offset index.

A record file is a run of frames, each holding the ids of one document::

    length   8 bytes, unsigned little-endian: bytes of the ids
    check    4 bytes: masked CRC-32 of the length
    ids      unsigned little-endian integers, 2 or 4 bytes each
    check    4 bytes: masked CRC-32 of the ids

The index is a Parquet table with a row for each frame, so that readers can take
records in any order.  It also commits the write: a task that is run again writes
a new file, and only files named in the index count.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.tokens import encoder

_INDEX = "doc_id long, part int, file string, offset long, n_bytes long, id_bytes int, n_tokens long, part_start long"
_RECORD = "doc_id long, start long, ids binary"


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum stored in checked data stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    length = struct.pack("<Q", len(ids))
    return b"".join((length, struct.pack("<I", masked_crc(length)), ids, struct.pack("<I", masked_crc(ids))))


def unframe(data: bytes) -> bytes:
    """The ids of one frame; raises ValueError if a length or checksum is wrong."""
    if len(data) < 16 or struct.unpack_from("<I", data, 8)[0] != masked_crc(data[:8]):
        raise ValueError("damaged record length")
    ids = data[12:-4]
    if struct.unpack_from("<Q", data)[0] != len(ids) or struct.unpack_from("<I", data, len(data) - 4)[0] != masked_crc(ids):
        raise ValueError("damaged record")
    return ids


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_bytes: int = 4) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``; a missing text is an empty one.  With
    ``id_bytes=2`` ids must be below 65,536.  Rows with equal doc_id keep a record
    each; those without one come first.  Returns the index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        file, offset, start = f"{path}/records/part-{part:06d}-{uuid.uuid4().hex}.bin", 0, 0
        encode, kind, end = encoder(tokenizer).encode, f"<u{id_bytes}", np.array([end_id], "<u4").tobytes()
        out = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError("an id does not fit 2 bytes")
                data = frame(ids.astype(kind).tobytes())
                if out is None:
                    store, name = fs.FileSystem.from_uri(file)
                    store.create_dir(name.rpartition("/")[0])
                    out = store.open_output_stream(name)
                out.write(data)
                rows.append((doc_id, part, file, offset, len(data), id_bytes, len(ids), start))
                offset, start = offset + len(data), start + len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _INDEX_TYPES)], names=_INDEX_NAMES)
        if out is not None:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


_INDEX_NAMES = [column.split()[0] for column in _INDEX.split(", ")]
_INDEX_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[column.split()[1]] for column in _INDEX.split(", ")]


def read_token_records(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """Records of ``path`` as doc_id, start (ids of all records before it) and ids
    (little-endian unsigned 32-bit integers).

    ``index`` picks records: any rows of the path's index.
    """
    whole = spark.read.parquet(f"{path}/index")
    # a row for each file, so small enough to send to every executor
    before = whole.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["file"] != opened:
                    store, name = fs.FileSystem.from_uri(opened := row["file"])
                    source = store.open_input_file(name)
                source.seek(row["offset"])
                ids = np.frombuffer(unframe(source.read(row["n_bytes"])), f"<u{row['id_bytes']}").astype("<u4").tobytes()
                rows.append((row["doc_id"], row["start"], ids))
                size += len(ids)
                if size > 16_000_000:
                    yield _records(rows)
                    rows, size = [], 0
            yield _records(rows)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    picked = (whole if index is None else index).join(F.broadcast(before), "part")
    return (
        picked.select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "part", "file", "offset", "n_bytes", "id_bytes")
        .repartition(tasks, "file")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, _RECORD)
    )


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())], names=["doc_id", "start", "ids"]
    )
