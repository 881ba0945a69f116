"""Board (posts) jobs: paging, top-k, slices, text cleanup, width checks,
inserts and hit counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import text as T
from cairn.operators import changes as C
from cairn.operators import integrity as I
from cairn.operators.numbering import number_rows
from cairn.session import read_table, write_version

# Column limits of the board table in bytes of UTF-8.
BOARD_WIDTHS = {"id": 30, "name": 30, "subject": 255, "content": 4000}
BOARD_COLUMNS = ["seq", "id", "name", "subject", "content", "hit", "logtime"]
REQUIRED = ["id", "name", "subject", "content"]


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "board")


def board_check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board values longer than their column's width in UTF-8 bytes, one row per
    post and column."""
    return I.width_violations(_board(spark, data_dir), "seq", BOARD_WIDTHS)


# Deepest position a page is cut from with a top-k plan, where every task keeps
# that many rows.  Deeper pages number the whole order over range partitions
# instead, which needs no task to hold more than its own range.
TOP_K_DEPTH_LIMIT = 100_000


def _ranked(top: DataFrame, order: list[Column], name: str, start: int) -> DataFrame:
    """Number the rows of a small, already limited result (top-k or one page)."""
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1)).cast("long"))


def _cut(df: DataFrame, order: list[Column], start: int, size: int, name: str, base: int) -> DataFrame:
    """The rows at 0-based positions ``start`` .. ``start + size - 1`` of
    ``order``, with ``name`` = position + ``base``."""
    if start + size <= TOP_K_DEPTH_LIMIT:
        return _ranked(df.orderBy(*order).offset(start).limit(size), order, name, start + base)
    numbered = number_rows(df, order)
    return (
        numbered.filter(F.col("_rn").between(start + 1, start + size))
        .withColumn(name, (F.col("_rn") - 1 + base).cast("long"))
        .drop("_rn")
    )


def board_latest_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most recent posts (logtime descending, NULL first; then seq
    descending).  Planned as a top-k: each task keeps k rows."""
    order = [F.col("logtime").desc_nulls_first(), F.col("seq").desc()]
    top = _board(spark, data_dir).select("seq", "subject", "logtime").orderBy(*order).limit(k)
    return _ranked(top, order, "place", 1).select("place", "seq", "subject", "logtime")


def board_slice_offset(spark: SparkSession, data_dir: str, offset: int = 10, n: int = 5) -> DataFrame:
    """Posts at 0-based positions offset..offset+n-1 in posting order."""
    if offset < 0 or n < 0:
        raise ValueError("offset and n must not be negative")
    order = [F.col("logtime").asc_nulls_last(), F.col("seq").asc()]
    posts = _board(spark, data_dir).select("seq", "subject", "logtime")
    return _cut(posts, order, offset, n, "pos", 0).select("pos", "seq", "subject", "logtime")


def board_page(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the list, newest post number first, rows
    (page-1)*size+1 .. page*size."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    order = [F.col("seq").desc()]
    start = (page - 1) * size
    return _cut(_board(spark, data_dir), order, start, size, "rn", 1).select(
        "rn", "seq", "id", "name", "subject", "content", "hit",
        F.date_format("logtime", "yyyy.MM.dd").alias("logtime_text"),
    )


def board_page_after(spark: SparkSession, data_dir: str, after_seq: int | None = None, size: int = 10) -> DataFrame:
    """One page of the list, newest post number first, chosen by the last post
    number already shown (keyset paging): the ``size`` posts with the largest
    ``seq`` below ``after_seq``; without ``after_seq`` the first page.

    Unlike a page number, the key filter reaches the Parquet scan (row groups
    wholly above it are skipped) and each task keeps only ``size`` rows, so a
    deep page costs no more than the first one."""
    if size < 1:
        raise ValueError("size must be at least 1")
    order = [F.col("seq").desc()]
    posts = _board(spark, data_dir)
    if after_seq is not None:
        posts = posts.filter(F.col("seq") < F.lit(after_seq))
    rows = posts.orderBy(*order).limit(size)
    return _ranked(rows, order, "place", 1).select(
        "place", "seq", "id", "name", "subject", "content", "hit",
        F.date_format("logtime", "yyyy.MM.dd").alias("logtime_text"),
    )


def board_page_index(spark: SparkSession, data_dir: str, page: int = 1, size: int = 10, block: int = 3) -> DataFrame:
    """Page count and the block of page numbers around ``page``; an empty board
    has one page."""
    if min(page, size, block) < 1:
        raise ValueError("page, size and block must be at least 1")
    total = F.count(F.lit(1))
    block_start = ((page - 1) // block) * block + 1
    counted = _board(spark, data_dir).agg(total.alias("total_rows"))
    pages = (F.col("total_rows") - 1 - (F.col("total_rows") - 1) % size) / size + 1
    return counted.select(
        "total_rows",
        pages.cast("long").alias("total_pages"),
        F.lit(block_start).cast("long").alias("block_start"),
        F.least(F.lit(block_start + block - 1), pages).cast("long").alias("block_end"),
    )


def board_text_cleanup(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per post: the subject with markup characters escaped, the content with tags
    stripped, and a summary of its first ``n`` words."""
    content_text = T.strip_tags(F.col("content"))
    return _board(spark, data_dir).select(
        "seq",
        T.escape_html(F.col("subject")).alias("subject_escaped"),
        content_text.alias("content_text"),
        T.truncate_words(content_text, n).alias("summary"),
    )


def insert_posts(board: DataFrame, batch: DataFrame, order: list[Column | str], now: Column) -> DataFrame:
    """Append a batch of new posts: seq = largest seq + place in the batch,
    hit = 0 and logtime = ``now`` for the omitted columns.  A NULL in a
    required column fails the whole append before anything is written."""
    bad = batch.filter(F.greatest(*[F.col(c).isNull() for c in REQUIRED])).limit(1).count()
    if bad:
        raise ValueError("new post with a NULL required column; nothing appended")
    top = board.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("m")).scalar()
    numbered = number_rows(batch, order)
    new_rows = numbered.select(
        (top + F.col("_rn")).cast("long").alias("seq"),
        *REQUIRED,
        F.lit(0).cast("long").alias("hit"),
        now.cast("timestamp_ntz").alias("logtime"),
    )
    return board.select(*BOARD_COLUMNS).unionByName(new_rows)


def board_hit_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold distinct view events into each post's hit counter.

    Views are reduced to distinct (seq, hit_id) pairs before counting, so a
    redelivered event counts once and a post with very many views is counted
    by many tasks before its single total is formed."""
    hits = read_table(spark, data_dir, "board_hits")
    views = hits.filter(F.col("kind") == "view").select("seq", "hit_id").distinct()
    updated = C.add_counts(_board(spark, data_dir), views, "seq", "hit", "new_hit")
    written = write_version(updated.select(*BOARD_COLUMNS, "new_hit"), "board_hits_folded")
    return written.select("seq", "hit", "new_hit")


# Reference SQL (DuckDB dialect) for the board jobs.
BOARD_CHECK_WIDTHS_SQL = """
SELECT seq, 'id' AS column_name, CAST(octet_length(encode(id)) AS INTEGER) AS bytes, 30 AS max_bytes
FROM board WHERE octet_length(encode(id)) > 30
UNION ALL SELECT seq, 'name', CAST(octet_length(encode(name)) AS INTEGER), 30 FROM board
WHERE octet_length(encode(name)) > 30
UNION ALL SELECT seq, 'subject', CAST(octet_length(encode(subject)) AS INTEGER), 255 FROM board
WHERE octet_length(encode(subject)) > 255
UNION ALL SELECT seq, 'content', CAST(octet_length(encode(content)) AS INTEGER), 4000 FROM board
WHERE octet_length(encode(content)) > 4000
"""
BOARD_LATEST_TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY logtime DESC NULLS FIRST, seq DESC) AS place, seq, subject, logtime
FROM board ORDER BY logtime DESC NULLS FIRST, seq DESC LIMIT 5
"""
BOARD_SLICE_OFFSET_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY logtime ASC NULLS LAST, seq ASC) - 1 AS pos, seq, subject, logtime
               FROM board) WHERE pos >= 10 AND pos < 15
"""
BOARD_PAGE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY seq DESC) AS rn, seq, id, name, subject, content, hit,
                      strftime(logtime, '%Y.%m.%d') AS logtime_text FROM board) WHERE rn BETWEEN 1 AND 10
"""
BOARD_PAGE_AFTER_SQL = """
SELECT row_number() OVER (ORDER BY seq DESC) AS place, seq, id, name, subject, content, hit,
       strftime(logtime, '%Y.%m.%d') AS logtime_text
FROM board ORDER BY seq DESC LIMIT 10
"""
BOARD_PAGE_INDEX_SQL = """
SELECT count(*) AS total_rows, CAST(trunc((count(*) - 1) / 10) + 1 AS BIGINT) AS total_pages,
       CAST(1 AS BIGINT) AS block_start, CAST(least(3, trunc((count(*) - 1) / 10) + 1) AS BIGINT) AS block_end
FROM board
"""
BOARD_TEXT_CLEANUP_SQL = """
WITH t AS (SELECT seq, replace(replace(replace(replace(replace(subject, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                  '"', '&quot;'), '''', '&#x27;') AS subject_escaped,
                  regexp_replace(content, '<[^>]*>', '', 'g') AS content_text FROM board),
w AS (SELECT *, list_filter(regexp_split_to_array(content_text, '\\s+'), lambda x: x <> '') AS words FROM t)
SELECT seq, subject_escaped, content_text,
       array_to_string(words[1:10], ' ') || CASE WHEN len(words) > 10 THEN ' …' ELSE '' END AS summary
FROM w
"""
BOARD_HIT_INCREMENTS_SQL = """
WITH v AS (SELECT seq, count(DISTINCT hit_id) AS n FROM board_hits WHERE kind = 'view' GROUP BY seq)
SELECT b.seq, b.hit, CASE WHEN coalesce(v.n, 0) > 0 THEN coalesce(b.hit, 0) + v.n ELSE b.hit END AS new_hit
FROM board b LEFT JOIN v ON b.seq = v.seq
"""
