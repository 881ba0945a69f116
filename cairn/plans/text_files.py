"""Replacing a text in all files of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import work_dir
from cairn.sources.lines import read_line_files, read_lines


def substitute(lines: DataFrame, old: str, new: str, every: bool = False, first_line: int = 1, last_line: int | None = None) -> DataFrame:
    """Replace ``old`` by ``new`` in the lines ``first_line`` to ``last_line`` of each
    file of a line table: the first match of a line, or with ``every`` all of them,
    found from left to right.  Both are literal and case matters.

    Returns the lines as ``text`` with the number of replacements, ``replaced``.
    """
    if not old:
        raise ValueError("the text to replace must not be empty")
    line, within = F.col("line"), F.col("line_no") >= first_line
    if last_line is not None:
        within = within & (F.col("line_no") <= last_line)
    if every:
        text = F.replace(line, F.lit(old), F.lit(new))
        found = (F.length(line) - F.length(F.replace(line, F.lit(old), F.lit("")))) / len(old)
    else:
        at = F.instr(line, old)
        text = F.when(at > 0, F.concat(F.substring(line, F.lit(1), at - 1), F.lit(new), F.substring(line, at + len(old), F.length(line)))).otherwise(line)
        found = F.when(at > 0, 1)
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        F.when(within, text).otherwise(line).alias("text"),
        F.coalesce(F.when(within, found).cast("long"), F.lit(0)).alias("replaced"),
    )


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write the ``text`` of each source file to a folder ``file_name=...`` of its own.
    Its part files hold the lines in order, so a large file is written by many tasks."""
    ordered = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.select("file_name", F.coalesce("text", F.lit("")).alias("text")).write.partitionBy("file_name").text(path)


def substitute_in_folder(spark: SparkSession, input_path: str, output_path: str, old: str, new: str, **options) -> DataFrame:
    """:func:`substitute` over all text files under ``input_path``, written to the new
    folder ``output_path``."""
    changed = substitute(read_line_files(spark, input_path), old, new, **options)
    write_text_files(changed, output_path)
    return changed


def text_files_substitute(
    spark: SparkSession, data_dir: str, old: str = "apple", new: str = "orange", every: bool = False,
    first_line: int = 1, last_line: int | None = None, output_path: str | None = None,
) -> DataFrame:
    """Replace a text in all word files and write them to a new folder."""
    changed = substitute(read_lines(spark, data_dir, "word_lines"), old, new, every, first_line, last_line)
    write_text_files(changed, output_path or work_dir(spark, "text-files"))
    return changed


TEXT_FILES_SUBSTITUTE_SQL = """
SELECT line_id, file_name, line_no,
       CASE WHEN contains(line, 'apple') THEN line[:instr(line, 'apple') - 1] || 'orange' || line[instr(line, 'apple') + 5:]
            ELSE line END AS text,
       CAST(coalesce(contains(line, 'apple'), false) AS BIGINT) AS replaced
FROM word_lines
"""
