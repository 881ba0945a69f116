"""Integrity rules checked as jobs that return the violating rows.

Parquet tables enforce no constraints, so each rule is a query: NOT NULL,
UNIQUE, PRIMARY KEY, CHECK, FOREIGN KEY and column widths.  NULL handling
follows SQL: UNIQUE and CHECK accept NULL; a NULL reference is never dangling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import spread_keys


def null_violations(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """One row (key, column_name) per row and required column that is NULL."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.select(key, F.explode(F.array_compact(checks)).alias("column_name"))


def repeated_values(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) > 1)
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Repeated keys ('repeated') and NULL keys ('null', one row) in one pass."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    problem = F.when(F.col(key).isNull(), "null").when(F.col("occurrences") > 1, "repeated")
    return counts.select(key, problem.alias("problem"), "occurrences").filter(F.col("problem").isNotNull())


def condition_violations(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which the rule is FALSE; an unknown (NULL) result passes."""
    return df.filter(~cond)


def dangling_references(
    child: DataFrame, child_key: str, ref_col: str, parent: DataFrame, parent_key: str, label: str | None = None
) -> DataFrame:
    """(child_key, column_name, ref_value) for non-NULL references with no
    parent row.  The anti join can be split by adaptive skew handling when
    one referenced value is very common."""
    parents = parent.select(F.col(parent_key).alias("_parent")).filter(F.col("_parent").isNotNull()).distinct()
    return (
        child.filter(F.col(ref_col).isNotNull())
        .join(spread_keys(parents), F.col(ref_col) == F.col("_parent"), "left_anti")
        .select(child_key, F.lit(label or ref_col).alias("column_name"), F.col(ref_col).cast("long").alias("ref_value"))
    )


def width_violations(df: DataFrame, key: str, max_bytes: Mapping[str, int]) -> DataFrame:
    """(key, column_name, bytes, max_bytes) for values longer than their limit
    in bytes of UTF-8; NULL values pass."""
    checks = F.array(
        *[
            F.when(
                F.octet_length(F.col(c)) > limit,
                F.struct(F.lit(c).alias("column_name"), F.octet_length(F.col(c)).alias("bytes"),
                         F.lit(limit).alias("max_bytes")),
            )
            for c, limit in max_bytes.items()
        ]
    )
    return df.select(key, F.explode(F.array_compact(checks)).alias("_v")).select(
        key, "_v.column_name", "_v.bytes", "_v.max_bytes"
    )


def split_restricted(parents: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """For parents chosen for deletion: (key, children, allowed) where children
    blocks the deletion.  Child rows are counted with a partial aggregate."""
    counts = child.filter(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_children")
    )
    joined = parents.join(counts, parents[parent_key] == counts["_k"], "left")
    children = F.coalesce(F.col("_children"), F.lit(0)).cast("long")
    return joined.select(parent_key, children.alias("children"), (children == 0).alias("allowed"))


def cascade_delete(child: DataFrame, child_key: str, removed: DataFrame, removed_key: str) -> DataFrame:
    """Child rows left after their removed parents take them along."""
    return child.join(removed.select(F.col(removed_key).alias("_gone")), F.col(child_key) == F.col("_gone"), "left_anti")


def set_null_on_delete(child: DataFrame, child_key: str, removed: DataFrame, removed_key: str) -> DataFrame:
    """Child rows with the reference cleared where it named a removed parent."""
    gone = removed.select(F.col(removed_key).alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(gone, F.col(child_key) == F.col("_gone"), "left")
    return joined.withColumn(
        child_key, F.when(F.col("_hit"), F.lit(None)).otherwise(F.col(child_key)).cast(dict(child.dtypes)[child_key])
    ).select(*child.columns)


def decimal_bound_violations(df: DataFrame, key: str, bounds: Mapping[str, tuple[int, int]]) -> DataFrame:
    """(key, column_name, value) for numbers that do not fit NUMBER(p, s):
    rounded to s places, their magnitude reaches 10^(p - s).  NULL passes."""
    checks = F.array(
        *[
            F.when(
                F.abs(F.round(F.col(c).cast("decimal(38,10)"), s)) >= F.lit(10 ** (p - s)),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, (p, s) in bounds.items()
        ]
    )
    return df.select(key, F.explode(F.array_compact(checks)).alias("_v")).select(key, "_v.column_name", "_v.value")
