"""Case counts over EUC-KR case files (the ``case_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.session import read_table, reliable_checkpoint, work_dir
from cairn.sources import cases
from cairn.sources.sinks import write_parsed_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_lines")


def cases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid case lines per integer (year, month) of the confirmation date."""
    return (
        cases.valid_cases(_lines(spark, data_dir))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def cases_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid case lines per area exactly as decoded ('' is an area of its own)."""
    return cases.valid_cases(_lines(spark, data_dir)).groupBy("area").agg(F.count(F.lit(1)).alias("cases"))


def cases_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases, running total and seven-day mean for every area and calendar day
    from the first to the last one with a case anywhere, quiet days included."""
    dated = cases.valid_cases(_lines(spark, data_dir)).where("confirmed_on IS NOT NULL")
    daily = reliable_checkpoint(dated.groupBy("area", F.col("confirmed_on").alias("day")).agg(F.count(F.lit(1)).alias("new_cases")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = daily.select("area").distinct().select("area", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    filled = days.join(daily, ["area", "day"], "left").select("area", "day", F.coalesce("new_cases", F.lit(0)).alias("new_cases"))
    in_time = Window.partitionBy("area").orderBy("day")
    return filled.withColumns({
        "total_cases": F.sum("new_cases").over(in_time),
        "week_avg": F.sum("new_cases").over(in_time.rowsBetween(-6, 0)) / 7,
    })


def case_lines_transcode(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every line decoded from EUC-KR, written as UTF-8 text files with one
    folder per source file; returns the decoded lines."""
    out = output_path or work_dir(spark, "cases_utf8")
    decoded = cases.decoded_case_lines(_lines(spark, data_dir))
    (
        decoded.select(F.col("file_name").alias("source"), F.col("text").alias("value"))
        .write.mode("overwrite")
        .partitionBy("source")
        .text(out)
    )
    return decoded


def case_lines_parse(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed UTF-8 case rows as a table; other lines with a reason in
    ``<output>/outcome=quarantine``.  Returns the typed rows read back."""
    out = output_path or work_dir(spark, "case_rows")
    parsed = cases.with_calendar_reason(cases.parse_case_lines(_lines(spark, data_dir)))
    return write_parsed_lines(parsed, cases.CASE_COLUMNS, out, line="text")
