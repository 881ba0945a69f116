"""Web archives: WARC files, and one index of all captures in the order of their URLs.

Every task writes the captures it holds to a WARC file of its own, sorted, with a sorted
run of index entries.  The runs are then merged: each task takes one range of keys from
all runs and merges those pieces with a loser tree, so the index parts follow one
another in global order and show the history of each URL.

Equal payloads are stored once; the other captures are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_ENTRY = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("run", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("n_bytes", pa.int64())])
_ENTRY_SQL = "url_key string, captured_at string, page_id long, run int, file string, offset long, n_bytes long"
_CAPTURE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_CAPTURE_SQL = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of a URL: ``org,example)/path?query``, in lower case and without scheme, port or fragment."""
    parts = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]*)(?::\d+)?([^#]*)"
    lower = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_replace(F.regexp_extract(lower, parts, 1), r"^www\d*\.", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(lower, parts, 2))


def merge_runs(runs: Sequence[Sequence[Any]]) -> Iterator[Any]:
    """Merge sorted sequences with a loser tree: an item takes log2(runs) comparisons.

    Equal items come in the order of their runs.
    """
    k, at = len(runs), [0] * len(runs)
    losers = [-1] * k  # at each inner node who lost there; at 0 the winner of all

    def first(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (a < b and not y < x)

    def play(run: int) -> None:
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return
            if first(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        losers[0] = run

    for run in range(k):
        play(run)
    while k and at[losers[0]] < len(runs[losers[0]]):
        winner = losers[0]
        yield runs[winner][at[winner]]
        at[winner] += 1
        play(winner)


def _record(row: dict) -> bytes:
    """A capture as one gzip member."""
    revisit, payload = row["refers_to"] is not None, row["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": row["captured_at"],
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(text.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _parse(data: bytes) -> tuple:
    """A capture from its gzip member; raises ValueError if the payload isn't what was written."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if fields[name] == "<urn:page:None>" else int(fields[name][10:-1])
    digest, revisit = fields["WARC-Payload-Digest"][5:], fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To") if revisit else None, size, digest, None if revisit else payload


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, captured_at, html) under ``path``; returns the merged index.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    largest page_id keeps the payload.  A missing html is an empty payload.  The index's
    files follow one another by URL key, time and page_id.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    date = F.date_format(F.coalesce("captured_at", F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    own = pages.select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("url_key"), date.alias("captured_at"), html.alias("payload"), F.sha1(html).alias("digest"))
    repeated = own.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
    repeated.where("n > 1 AND keeper IS NOT NULL").drop("n").write.parquet(f"{path}/repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    marked = own.join(spark.read.parquet(f"{path}/repeated"), "digest", "left").withColumn("refers_to", refers_to).drop("keeper")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId()
        file, offset, out = f"{path}/warc/{run:06d}-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                data = _record(row)
                if out is None:
                    store, name = fs.FileSystem.from_uri(file)
                    store.create_dir(name.rpartition("/")[0])
                    out = store.open_output_stream(name, compression=None)
                out.write(data)
                rows.append((row["url_key"], row["captured_at"], row["page_id"], run, file, offset, len(data)))
                offset += len(data)
            yield _batch(rows, _ENTRY)
        if out is not None:
            out.close()

    order = ("url_key", "captured_at", "page_id")
    marked.sortWithinPartitions(*order).mapInArrow(write, _ENTRY_SQL).write.parquet(f"{path}/runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key = (row[0].encode(), row[1], row[2] is not None, row[2] or 0)
                runs.setdefault(row[3], []).append((key, row))
        for run in runs.values():
            run.sort()  # a shuffle may deliver a run's stretches in any order; sorting joins them in linear time
        merged = [row for _, row in merge_runs([runs[number] for number in sorted(runs)])]
        yield _batch(merged, _ENTRY)

    spark.read.parquet(f"{path}/runs").repartitionByRange(*order).mapInArrow(merge, _ENTRY_SQL).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_captures(spark: SparkSession, index: DataFrame) -> DataFrame:
    """The captures of any rows of an index, read from the archives and checked.

    ``payload`` is null for revisits; payload_bytes and payload_digest (SHA-1 in base 32)
    always describe the whole payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            rows, size = [], 0
            for file, offset, n_bytes in zip(*(column.to_pylist() for column in batch.columns)):
                if file != opened:
                    store, name = fs.FileSystem.from_uri(file)
                    opened, source = file, store.open_input_file(name)
                source.seek(offset)
                rows.append(_parse(source.read(n_bytes)))
                size += rows[-1][4]
                if size > 16_000_000:
                    yield _batch(rows, _CAPTURE)
                    rows, size = [], 0
            yield _batch(rows, _CAPTURE)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return index.select("file", "offset", "n_bytes").repartition(tasks, "file").sortWithinPartitions("file", "offset").mapInArrow(read, _CAPTURE_SQL)
