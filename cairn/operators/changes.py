"""Table changes as DataFrame-to-DataFrame transformations.

Parquet tables cannot be updated in place, so a change produces the table's
next version; the caller writes it to a new location (see
:func:`cairn.session.write_version`).  Conditions follow SQL: a row changes or
goes only where the condition is TRUE, never where it is NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """SET col = expr WHERE cond.  Every expression reads the old row, and each
    column keeps its type (a value that no longer fits fails the job)."""
    types = dict(df.dtypes)
    hit = is_true(cond)
    return df.withColumns(
        {c: F.when(hit, expr.cast(types[c])).otherwise(F.col(c)) for c, expr in assignments.items()}
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """DELETE WHERE cond: rows whose condition is unknown stay."""
    return df.filter(~is_true(cond))


def count_where(df: DataFrame, cond: Column) -> int:
    """Number of rows a change with this condition touches."""
    return int(df.agg(F.count_if(is_true(cond)).alias("n")).first()["n"])


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key occurs twice in ``source`` (a merge would be ambiguous)."""
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"source holds key {dup[0][:len(keys)]} more than once")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """MERGE: target rows whose key is in ``source`` take the source's
    ``update_cols`` (other columns kept); source keys not in the target are
    added, with ``insert_values`` for columns the source lacks.  One full outer
    join on the key; source keys must be unique."""
    require_unique_keys(source, keys)
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_cols], F.lit(True).alias("_in_src"),
                        *[v.alias(f"_ins_{k}") for k, v in (insert_values or {}).items()])
    tgt = target.withColumn("_in_tgt", F.lit(True))
    joined = tgt.join(src, list(keys), "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_src"), F.col(f"_src_{c}")).otherwise(F.col(c)).cast(dict(target.dtypes)[c]).alias(c))
        elif insert_values and c in insert_values:
            out.append(F.when(F.col("_in_tgt"), F.col(c)).otherwise(F.col(f"_ins_{c}")).cast(dict(target.dtypes)[c]).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def add_counts(df: DataFrame, events: DataFrame, key: str, counter: str, new_col: str) -> DataFrame:
    """Fold per-key event counts into a counter: ``counter + n`` where n > 0 (a
    NULL counter counting as 0), unchanged otherwise.  Events are counted with a
    partial aggregate before the join, so a hot key adds one row per task."""
    counts = events.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    joined = df.join(counts, df[key] == counts["_k"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.withColumn(
        new_col, F.when(n > 0, F.coalesce(F.col(counter), F.lit(0)) + n).otherwise(F.col(counter))
    ).drop("_k", "_n")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last row per key in the given order (ties broken by the order only).

    Implemented as ``max_by`` over a struct of the order columns, an aggregate
    with a map-side partial step, so a key with very many rows costs one
    partial row per task instead of one large window partition.
    """
    cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_struct).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])

