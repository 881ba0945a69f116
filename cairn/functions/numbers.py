"""Number helpers: exact rounding, truncation toward zero, safe remainders and
printing with grouping, padding and a currency sign."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, scale: int = 0) -> Column:
    """Round to ``scale`` places, halves away from zero (Spark's decimal rounding)."""
    return F.round(c, scale)


def divide_round_half_up(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero, computed
    exactly on whole numbers (no intermediate decimal scale)."""
    n, d = numerator.cast("long"), denominator.cast("long")
    magnitude = (F.abs(n) * 2 + F.abs(d)).cast("long")
    rounded = F.floor(magnitude / (F.abs(d) * 2)).cast("long")
    return F.when(d == 0, F.lit(None)).otherwise(F.signum(n) * F.signum(d) * rounded).cast("long")


def scaled_ratio(numerator_units: Column, denominator: Column, scale: int, type_: str) -> Column:
    """``numerator_units / denominator`` where the numerator counts units of
    10^-scale, rounded half away from zero to that scale, exactly."""
    units = divide_round_half_up(numerator_units, denominator)
    return (units.cast("decimal(38,0)") / F.lit(10**scale)).cast(type_)


def trunc_toward_zero(c: Column, scale: int = 0) -> Column:
    """Cut to ``scale`` places toward zero; a negative scale cuts to tens,
    hundreds, ... (2975.50 at -2 gives 2900; -150 gives -100)."""
    return F.when(c >= 0, F.floor(c, scale)).otherwise(F.ceil(c, scale))


def remainder_or_null(a: Column, b: Column) -> Column:
    """Remainder with the sign of ``a``; NULL when ``b`` is NULL or zero."""
    return F.try_mod(a, b)


def grouped_text(c: Column, decimals: int = 2) -> Column:
    """Comma between each group of three integer digits, fixed decimals, a
    leading '-' for negatives: '12,345.50', '800.00'."""
    return F.format_number(c, decimals)


def zero_padded_text(c: Column, digits: int) -> Column:
    """A whole number with at least ``digits`` digits, zero-filled, '-' first
    when negative: 2976 -> '02976', -5 -> '-00005'."""
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, F.format_string(f"%0{digits}d", F.abs(c).cast("long"))))


def currency_text(c: Column, symbol: str = "$", decimals: int = 2) -> Column:
    """'$12,345.50'; negatives put the '-' before the sign: '-$800.00'."""
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, F.lit(symbol), F.format_number(F.abs(c), decimals)))


def currency_to_number(text: Column, mask: str = "S$999,999,999.99") -> Column:
    """Read text printed by :func:`currency_text` back as a decimal."""
    return F.try_to_number(text, F.lit(mask))
