"""Date and time helpers for timestamps without a time zone.

Day arithmetic is done in whole time units (seconds, microseconds), so a
fraction of a day is exact and the time of day is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _ntz(year: Column, month: Column, day: Column, hour: Column | None = None) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(year, month, day, hour if hour is not None else zero, zero, zero)


def add_days(ts: Column, days: float) -> Column:
    """``ts`` plus a whole or fractional number of days (1.5 is 36 hours)."""
    micros = round(days * _MICROS_PER_DAY)
    return F.timestamp_add("MICROSECOND", F.lit(micros), ts)


def add_years_months(ts: Column, years: int, months: int) -> Column:
    """``ts`` plus a year-month interval; a day past the target month's end
    becomes its last day (2020-01-31 + 1 month is 2020-02-29)."""
    return ts + F.make_ym_interval(F.lit(years), F.lit(months))


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed days from ``start`` to ``end``, fractions cut toward zero."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    # The remainder takes the sign of the dividend, so removing it truncates
    # toward zero and the division is exact.
    whole = micros - micros % F.lit(_MICROS_PER_DAY)
    return (whole / F.lit(_MICROS_PER_DAY)).cast("long")


def trunc_year(ts: Column) -> Column:
    return _ntz(F.year(ts), F.lit(1), F.lit(1))


def trunc_month(ts: Column) -> Column:
    return _ntz(F.year(ts), F.month(ts), F.lit(1))


def trunc_day(ts: Column) -> Column:
    return _ntz(F.year(ts), F.month(ts), F.dayofmonth(ts))


def round_year(ts: Column) -> Column:
    """1 January of the year, or of the next year from 1 July 00:00 on."""
    start = trunc_year(ts)
    return F.when(F.month(ts) >= 7, add_years_months(start, 1, 0)).otherwise(start)


def round_month(ts: Column) -> Column:
    """The 1st of the month, or of the next month from the 16th 00:00 on."""
    start = trunc_month(ts)
    return F.when(F.dayofmonth(ts) >= 16, add_years_months(start, 0, 1)).otherwise(start)


def round_day(ts: Column) -> Column:
    """Midnight of the day, or of the next day from 12:00:00 on."""
    start = trunc_day(ts)
    return F.when(F.hour(ts) >= 12, F.timestamp_add("DAY", F.lit(1), start)).otherwise(start)


def on_day(ts: Column, day: str) -> Column:
    """``ts`` falls on the calendar day ``day`` ('yyyy-MM-dd'), any time of day,
    as a range on the bare column so file statistics can skip row groups."""
    start = F.to_timestamp_ntz(F.lit(day), F.lit("yyyy-MM-dd"))
    return (ts >= start) & (ts < F.timestamp_add("DAY", F.lit(1), start))


def week_of_month(ts: Column) -> Column:
    """7-day blocks from the 1st: days 1-7 are week 1."""
    return F.ceil(F.dayofmonth(ts) / F.lit(7)).cast("int")


def week_of_year(ts: Column) -> Column:
    """7-day blocks from 1 January: days 1-7 are week 1."""
    return F.ceil(F.dayofyear(ts) / F.lit(7)).cast("int")
