"""SQL ``x op ANY (S)`` and ``x op ALL (S)`` with SQL's three-valued logic.

Spark has no syntax for them.  The set S is reduced once to a one-row summary
(size, number of non-NULL members, minimum, maximum) carried as a scalar
subquery, so the comparison is a plain expression on every row: no join, no
shuffle of the compared table, and the summary is computed with a partial
aggregate however large S is.

Rules for ``>`` (the others mirror them):

* ``x > ALL S``: TRUE if S is empty; else FALSE if x <= max; else NULL if x or a
  member is NULL; else TRUE.
* ``x > ANY S``: FALSE if S is empty; else TRUE if x > min; else NULL if x or a
  member is NULL; else FALSE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_summary(values: DataFrame, col: str) -> Column:
    """A struct scalar subquery ``(n, n_present, lo, hi)`` over ``values[col]``."""
    c = F.col(col)
    return values.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count(c).alias("n_present"),
            F.min(c).alias("lo"),
            F.max(c).alias("hi"),
        ).alias("s")
    ).scalar()




def _decided(x: Column, s: Column, empty: bool, decisive: Column, outcome: bool) -> Column:
    undecided = x.isNull() | (s["n_present"] < s["n"])
    return (
        F.when(s["n"] == 0, F.lit(empty))
        .when(decisive, F.lit(outcome))
        .when(undecided, F.lit(None).cast("boolean"))
        .otherwise(F.lit(not outcome))
    )


def compare_all(x: Column, op: str, s: Column) -> Column:
    """``x op ALL (S)`` for op in >, >=, <, <= given :func:`set_summary` ``s``."""
    fails = {
        ">": x <= s["hi"],
        ">=": x < s["hi"],
        "<": x >= s["lo"],
        "<=": x > s["lo"],
    }
    if op not in fails:
        raise ValueError(f"unsupported operator {op!r}")
    return _decided(x, s, True, fails[op], False)


def compare_any(x: Column, op: str, s: Column) -> Column:
    """``x op ANY (S)`` for op in >, >=, <, <= given :func:`set_summary` ``s``."""
    holds = {
        ">": x > s["lo"],
        ">=": x >= s["lo"],
        "<": x < s["hi"],
        "<=": x <= s["hi"],
    }
    if op not in holds:
        raise ValueError(f"unsupported operator {op!r}")
    return _decided(x, s, False, holds[op], True)
