"""Row numbers and previous-row lookups in a total order, without single-task
windows.

``row_number()`` or ``lag()`` over a window with no partition (or one hot
partition) moves every row of it into one task.  Here rows are
range-partitioned on the order instead, sorted inside each range, and
checkpointed so the ranges are fixed.  Each range is then a balanced unit of
work:

* a row's number is its index inside its range plus the size of all earlier
  ranges;
* a row's predecessor is the previous row of its range, or, for a range's first
  row, the last row of the nearest earlier non-empty range.

Values that follow from the rows before (the previous row, a running count) are
added in a pass over each range as it is stored, so full rows are shuffled only
once, when they are dealt into ranges.  That pass hands rows to Python in Arrow
batches; their columns must be of types that Arrow can hold.

The only data that meets in one place is one small row per range (or per range
and group).  Group positions put the group columns first in the order;
statistics are gathered per (range, group), so a group holding a large share
of all rows is spread over many ranges and tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cairn.session import reliable_checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
#: Rows of per-range and per-group statistics up to which they are broadcast.
_BROADCAST_ROWS = 100_000


def _sort_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def ranged_rows(df: DataFrame, order: Sequence[Column | str], num_ranges: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, checkpointed, with
    ``_pid`` (range index, in order) and ``_local`` (0-based index in range)."""
    spark = df.sparkSession
    exprs = _sort_exprs(order)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(n, *exprs).sortWithinPartitions(*exprs))
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    ).drop("_mid")


def _in_stored_order(df: DataFrame, name: str, step: Callable[[pa.Array, pa.Array | None], tuple[pa.Array, pa.Array]]) -> DataFrame:
    """``df`` with column ``name`` rewritten along the rows of each partition.

    ``step`` gets the column's next values and what it handed on from those before
    (None at first), and returns as many new values and what to hand on.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handed_on = None
        for batch in batches:
            if batch.num_rows:
                at = batch.schema.get_field_index(name)
                values, handed_on = step(batch.column(at), handed_on)
                yield batch.set_column(at, pa.field(name, values.type), values)

    fields = [StructField(f.name, f.dataType, f.nullable or f.name == name) for f in df.schema]
    return df.mapInArrow(rewrite, StructType(fields))


def _one_row_later(values: pa.Array, before: pa.Array | None) -> tuple[pa.Array, pa.Array]:
    first = pa.nulls(1, values.type) if before is None else before
    return pa.concat_arrays([first, values[:-1]]), values[-1:]


def _running_total(values: pa.Array, before: pa.Array | None) -> tuple[pa.Array, pa.Array]:
    totals = pc.cumulative_sum(values, start=None if before is None else before[0])
    return totals, totals[-1:]


def _with_previous(rows: DataFrame, carry: Sequence[str]) -> DataFrame:
    """``rows`` of :func:`ranged_rows` with ``_prev``: the previous row's ``carry`` columns as a struct."""
    carried = F.struct(*[F.col(c) for c in carry])
    last = rows.groupBy("_pid").agg(F.max_by(carried, F.col("_local")).alias("_last"))
    boundary = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_before"))
    inside = _in_stored_order(rows.withColumn("_lag", carried), "_lag", _one_row_later)
    prev = F.when(F.col("_local") == 0, F.col("_before")).otherwise(F.col("_lag"))
    return inside.join(F.broadcast(boundary), "_pid", "left").withColumn("_prev", prev).drop("_before", "_lag")


def _range_offsets(per_range: DataFrame) -> DataFrame:
    """(_pid, _offset): rows in all earlier ranges, from one row per range."""
    return per_range.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``_rn``: 1..N in the given order (names sort ascending, NULLs last).

    With ``group_cols``, which must lead ``order``, also add ``_group_rn``
    (1-based position inside the group) and ``_group_n`` (group size).
    The numbers do not depend on how the input is partitioned.  The ranged
    rows are read twice: once for the per-range statistics, once for output.
    With more than ``_BROADCAST_ROWS`` groups and ranges, rows are shuffled once
    more to meet their group's statistics.
    """
    rows = ranged_rows(df, order, num_ranges)
    keys = list(group_cols or [])
    # One pass: per (range, group) size and first local index.
    per_range_group = rows.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n_in_range"), F.min("_local").alias("_first_local")
    )
    sizes = per_range_group.groupBy("_pid").agg(F.sum("_n_in_range").alias("_size"))
    offsets = _range_offsets(sizes)
    if not keys:
        numbered = rows.join(F.broadcast(offsets), "_pid")
        return numbered.withColumn("_rn", F.col("_offset") + F.col("_local") + F.lit(1)).drop(
            "_pid", "_local", "_offset"
        )

    stats = per_range_group.join(F.broadcast(offsets), "_pid").withColumn(
        "_first_rn", F.col("_offset") + F.col("_first_local") + F.lit(1)
    )
    per_group = stats.groupBy(*keys).agg(
        F.min("_first_rn").alias("_group_first"), F.sum("_n_in_range").alias("_group_n")
    )
    g = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_group_first", "_group_n")
    stats = stats.join(g, [stats[k].eqNullSafe(g[f"_g_{k}"]) for k in keys]).select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        "_offset",
        "_group_first",
        "_group_n",
    )
    stats = reliable_checkpoint(stats)
    if stats.count() <= _BROADCAST_ROWS:
        stats = F.broadcast(stats)
    cond = [rows["_pid"] == stats["_s_pid"]] + [rows[k].eqNullSafe(stats[f"_s_{k}"]) for k in keys]
    out = (
        rows.join(stats, cond)
        .withColumn("_rn", F.col("_offset") + F.col("_local") + F.lit(1))
        .withColumn("_group_rn", F.col("_rn") - F.col("_group_first") + F.lit(1))
    )
    return out.drop("_pid", "_s_pid", "_local", "_offset", "_group_first", *[f"_s_{k}" for k in keys])


def previous_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    carry: Sequence[str],
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``_prev_<c>`` for each ``c`` in ``carry``: the value on the previous
    row in the total order, and ``_has_prev`` (false only for the first row).

    Inside a range the previous row is the one stored before (ranges are balanced
    by construction).  A range's first row takes the last row of the nearest
    earlier non-empty range from a table with one row per range, which is
    broadcast.
    """
    rows = _with_previous(ranged_rows(df, order, num_ranges), carry)
    prev = F.col("_prev")
    return rows.select(*df.columns, prev.isNotNull().alias("_has_prev"), *[prev[c].alias(f"_prev_{c}") for c in carry])


def number_segments(
    df: DataFrame,
    order: Sequence[Column | str],
    carry: Sequence[str],
    starts: Callable[[Column], Column],
    num_ranges: int | None = None,
) -> DataFrame:
    """Split the total order into runs and add ``_segment``, the run's number.

    ``starts(prev)`` receives the previous row's ``carry`` columns as a struct
    (NULL for the first row) and returns whether the current row opens a new
    run.  Runs are numbered by a running count of starts: inside a range along
    its stored rows, plus the number of starts in earlier ranges from a
    one-row-per-range table.  A run spanning many ranges (a very active key) is
    handled by many tasks.
    """
    rows = _with_previous(ranged_rows(df, order, num_ranges), carry)
    flagged = rows.select(*df.columns, "_pid", F.coalesce(starts(F.col("_prev")), F.lit(True)).cast("long").alias("_start"))
    offsets = _range_offsets(flagged.groupBy("_pid").agg(F.sum("_start").alias("_size")))
    return (
        _in_stored_order(flagged, "_start", _running_total)
        .join(F.broadcast(offsets), "_pid")
        .select(*df.columns, (F.col("_offset") + F.col("_start")).alias("_segment"))
    )


def max_before(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``_max_before``: the largest ``value`` over all earlier rows in the
    total order (NULL for the first row).

    Inside a range it is a running maximum over that range only; earlier
    ranges contribute the running maximum of one summary row per range, which
    is broadcast.  With ``value`` a struct led by a key that also leads the
    order, the result's key tells whether any earlier row had the same key.
    """
    rows = ranged_rows(df, order, num_ranges).withColumn("_v", value)
    w = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.max("_v").over(w))
    per_range = rows.groupBy("_pid").agg(F.max("_v").alias("_range_max"))
    earlier = per_range.select(
        F.col("_pid").alias("_b_pid"),
        F.max("_range_max").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    joined = inside.join(F.broadcast(earlier), inside["_pid"] == earlier["_b_pid"], "left")
    return joined.select(*df.columns, F.greatest("_inside", "_before").alias("_max_before"))
