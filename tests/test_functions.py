"""Scalar helpers against stated values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cairn.functions import dates as D
from cairn.functions import numbers as N
from cairn.functions import text as T


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_round_and_truncate(spark):
    x = F.lit(Decimal("45.923")).cast("decimal(7,3)")
    assert one(spark, N.round_half_up(x, 2)) == Decimal("45.92")
    assert one(spark, N.trunc_toward_zero(x, -1)) == Decimal("40")
    assert one(spark, N.trunc_toward_zero(F.lit(Decimal("-150")).cast("decimal(7,2)"), -2)) == Decimal("-100")
    assert one(spark, N.trunc_toward_zero(F.lit(Decimal("2975.50")).cast("decimal(7,2)"), -2)) == Decimal("2900")
    # 1 cent * 12 / 52 = 0.2307... cents: exact half-up rounding on whole units.
    assert one(spark, N.scaled_ratio(F.lit(2975_50 * 12), F.lit(52), 2, "decimal(9,2)")) == Decimal("686.65")
    assert one(spark, N.divide_round_half_up(F.lit(-5), F.lit(2))) == -3
    assert one(spark, N.remainder_or_null(F.lit(5), F.lit(0))) is None


def test_pay_text(spark):
    v = F.lit(Decimal("-12345.50")).cast("decimal(7,2)")
    assert one(spark, N.grouped_text(v)) == "-12,345.50"
    assert one(spark, N.currency_text(v)) == "-$12,345.50"
    assert one(spark, N.currency_to_number(N.currency_text(v))) == Decimal("-12345.50")
    assert one(spark, N.zero_padded_text(F.lit(2976), 5)) == "02976"
    assert one(spark, N.zero_padded_text(F.lit(-5), 5)) == "-00005"
    assert one(spark, N.zero_padded_text(F.lit(1234567), 5)) == "1234567"


def test_date_rounding_stated_values(spark):
    ts = F.to_timestamp_ntz(F.lit("2021-04-10 16:33:03"))
    assert one(spark, D.round_year(ts)) == dt.datetime(2021, 1, 1)
    assert one(spark, D.round_month(ts)) == dt.datetime(2021, 4, 1)
    assert one(spark, D.round_day(ts)) == dt.datetime(2021, 4, 11)
    assert one(spark, D.round_year(D.add_days(ts, 90))) == dt.datetime(2022, 1, 1)
    assert one(spark, D.round_year(F.to_timestamp_ntz(F.lit("2021-07-09 00:00:00")))) == dt.datetime(2022, 1, 1)


def test_date_arithmetic(spark):
    ts = F.to_timestamp_ntz(F.lit("2020-01-31 10:00:00"))
    assert one(spark, D.add_years_months(ts, 0, 1)) == dt.datetime(2020, 2, 29, 10)
    assert one(spark, D.add_days(ts, 1.5)) == dt.datetime(2020, 2, 1, 22)
    later = F.to_timestamp_ntz(F.lit("2020-02-01 09:59:59.999999"))
    assert one(spark, D.whole_days_between(ts, later)) == 0
    assert one(spark, D.whole_days_between(later, ts)) == 0
    day = F.to_timestamp_ntz(F.lit("2020-03-02 23:59:59.999999"))
    assert one(spark, D.on_day(day, "2020-03-02")) is True
    assert one(spark, D.week_of_month(F.to_timestamp_ntz(F.lit("2020-03-07 00:00:00")))) == 1
    assert one(spark, D.week_of_month(F.to_timestamp_ntz(F.lit("2020-03-08 00:00:00")))) == 2


def test_text_helpers(spark):
    assert one(spark, T.escape_html(F.lit("<a href=\"x\">'&'</a>"))) == (
        "&lt;a href=&quot;x&quot;&gt;&#x27;&amp;&#x27;&lt;/a&gt;"
    )
    assert one(spark, T.strip_tags(F.lit("a <b>bold</b> c < d"))) == "a bold c < d"
    assert one(spark, T.truncate_words(F.lit("  one two\tthree  "), 2)) == "one two …"
    assert one(spark, T.truncate_words(F.lit("one two"), 2)) == "one two"
    assert one(spark, T.concat_skip_nulls(F.lit("SMITH"), F.lit("-"), F.lit(None).cast("string"))) == "SMITH-"
    assert one(spark, T.utf8_bytes(F.lit("가a"))) == 4
    assert one(spark, T.contains_literal(F.lit("50%_off"), "%_", "contains")) is True
