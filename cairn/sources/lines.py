"""Raw text files as line tables, and the field rules shared by their parsers.

A line table has one row per line of a source file: ``line_id`` (unique row id),
``file_name``, ``line_no`` (1-based within the file) and the line itself.  The
parsers in this package work on such tables, so one scan serves every job and the
file header is simply ``line_no = 1``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import read_table, reliable_checkpoint

# An integer as the jobs accept it: an optional minus sign, then ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A non-negative integer: ASCII digits only.
UNSIGNED_TEXT = r"^[0-9]+\z"


def body_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file (its header)."""
    return lines.filter(F.col("line_no") != 1)


def with_fields(df: DataFrame, fields: Column, name: str = "_f") -> DataFrame:
    """Add the split fields of each line as one array column, computed once.

    The array comes out of a generator over a one-element array.  Filters on
    the fields therefore stay above it; otherwise the optimizer pushes them
    below the projection and inlines the split into every field test, which
    re-splits the line once per test.
    """
    return df.select("*", F.explode(F.array(fields)).alias(name))


def split_every_comma(line: Column) -> Column:
    """Split on every comma, keeping empty and trailing fields; no quoting."""
    return F.split(line, ",", -1)


# A comma and the field after it: quoted stretches, which may hold commas, and
# plain ones.  Nothing is tried twice, so long lines cost no more per character.
_COMMA_AND_FIELD = ',((?:"[^"]*+"|[^,"]++)*+)'


def split_quoted(line: Column) -> Column:
    """Split a line of double-quoted fields on the commas outside quotes, then
    remove the quote characters.  Nothing is trimmed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.replace(f, F.lit('"'), F.lit("")))


def field(fields: Column, i: int) -> Column:
    """0-based field ``i``; NULL when the line is shorter."""
    return F.get(fields, i)


def is_int32_text(c: Column) -> Column:
    """True when ``c`` is an optional '-' and digits that fit a 32-bit integer."""
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def is_int64_text(c: Column) -> Column:
    """True when ``c`` is an optional '-' and digits that fit a 64-bit integer."""
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("long").isNotNull(), F.lit(False))


def is_uint32_text(c: Column) -> Column:
    """True when ``c`` is ASCII digits only and fits a 32-bit integer."""
    return F.coalesce(c.rlike(UNSIGNED_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failed check, or NULL when all pass."""
    expr = None
    for ok, reason in checks:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` as a line table.

    ``line_no`` is the position within the file, and ``line_id`` the position in
    (file, line) order over all files, so ids are unique and dense.  Nothing is
    sorted: Spark reads a file in blocks, and the lines of a block come one after
    another, so a line's place is its distance from the block's first line plus the
    lines of all blocks before.  Only the table of blocks, with a row for each, is put
    in order.  The lines are stored first, so that both passes see the same blocks.
    """
    raw = reliable_checkpoint(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = "coalesce(sum(_n) OVER ({} ORDER BY _path, _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    placed = blocks.select("_path", "_block", "_first", F.expr(before.format("")).alias("_in_all"), F.expr(before.format("PARTITION BY _path")).alias("_in_file"))
    within = F.col("_pos") - F.col("_first") + 1
    return raw.join(placed, ["_path", "_block"]).select(
        (F.col("_in_all") + within).alias("line_id"), "file_name", (F.col("_in_file") + within).alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The line table ``<data_dir>/<name>.parquet`` or, where there is none, the lines
    of all text files in the folder ``<data_dir>/<name>``."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_line_files(spark, f"{data_dir.rstrip('/')}/{name}")
