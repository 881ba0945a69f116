"""Word count and character counts over free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import read_table, reliable_checkpoint, work_dir
from cairn.sources.lines import read_lines
from cairn.sources.sinks import write_key_value_text

# Token separators: runs of space, tab, newline, carriage return and form feed.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"


def tokens(text: Column) -> Column:
    """The non-empty tokens of a line, compared later exactly as written."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def count_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """(word, occurrences) over all lines; the aggregation combines map-side, so
    a very common word costs one partial count per task."""
    return (
        lines.select(text_col)
        .select(F.explode(tokens(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def word_count(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Occurrences of every token of the word files, written as 'word<TAB>n'."""
    result = reliable_checkpoint(count_words(read_lines(spark, data_dir, "word_lines")))
    write_key_value_text(result, ["word"], "occurrences", output_path or work_dir(spark, "word_count"))
    return result


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text`` (0 for NULL)."""
    if len(ch) != 1:
        raise ValueError("ch must be exactly one character")
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit(""))), F.lit(0))


def char_frequency(spark: SparkSession, data_dir: str, ch: str = "M") -> DataFrame:
    """Total occurrences of ``ch`` over all staff names, case-sensitive."""
    emp = read_table(spark, data_dir, "emp")
    return emp.agg(F.coalesce(F.sum(count_char(F.col("ename"), ch)), F.lit(0)).cast("long").alias("occurrences"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM word_lines)
WHERE word <> ''
GROUP BY word
"""

CHAR_FREQUENCY_SQL = """
SELECT CAST(coalesce(sum(length(ename) - length(replace(ename, 'M', ''))), 0) AS BIGINT) AS occurrences FROM emp
"""
