"""Case files: EUC-KR lines of 14 or more comma-separated fields, header first.

Field 1 is the confirmation date: three integers joined by '-', padding optional
('2021-3-7').  Field 5 is the area, kept exactly as decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.sources.encodings import decode_euc_kr
from cairn.sources.lines import body_lines, field, first_failure, split_every_comma, with_fields

MIN_FIELDS = 14
_DATE_PARTS = r"^([0-9]+)-([0-9]+)-([0-9]+)\z"
# 0-based positions of the text fields kept by the parse.
TEXT_FIELDS = {"area": 5, "travel": 6, "contact": 7, "status": 9, "registered": 11, "modified": 12, "exposure": 13}

CASE_COLUMNS = ["line_id", "confirmed_on", *TEXT_FIELDS]


def decoded_case_lines(lines: DataFrame) -> DataFrame:
    """All lines, header included, with ``text`` decoded from ``raw``."""
    return lines.select("line_id", "file_name", "line_no", decode_euc_kr(F.col("raw")).alias("text"))


def parse_case_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its fields, date parts and ``reason``.

    ``reason`` is NULL when the line has enough fields and its date is three
    integers; ``confirmed_on`` is NULL unless they also name a real day.
    """
    text = decoded_case_lines(body_lines(lines))
    parsed = with_fields(text.select("line_id", "file_name", "text"), split_every_comma(F.col("text")))

    def g(i: int) -> Column:
        return field(F.col("_f"), i)

    date_text = g(1)
    parts = [F.regexp_extract(date_text, _DATE_PARTS, i).try_cast("int") for i in (1, 2, 3)]
    shaped = F.coalesce(date_text.rlike(_DATE_PARTS), F.lit(False)) & parts[0].isNotNull() & parts[
        1
    ].isNotNull() & parts[2].isNotNull()
    day = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], F.lit(0), F.lit(0), F.lit(0)).cast("date")
    reason = first_failure(
        (F.size("_f") >= MIN_FIELDS, "too_few_fields"),
        (shaped, "bad_date"),
    )
    return parsed.select(
        "line_id",
        "file_name",
        "text",
        parts[0].alias("year"),
        parts[1].alias("month"),
        day.alias("confirmed_on"),
        *[g(i).alias(name) for name, i in TEXT_FIELDS.items()],
        reason.alias("reason"),
    )


def valid_cases(lines: DataFrame) -> DataFrame:
    """Lines with enough fields and a three-integer date (a case each)."""
    return parse_case_lines(lines).filter(F.col("reason").isNull())


def with_calendar_reason(parsed: DataFrame) -> DataFrame:
    """Parsed lines, where a date that is no real calendar day is a reason too."""
    no_day = F.when(F.col("confirmed_on").isNull(), F.lit("not_a_calendar_day"))
    return parsed.withColumn("reason", F.coalesce("reason", no_day))
