"""Key-frequency queries over ``lineitem``: the rows whose order key occurs
more than n times, and each row's key frequency.

Both are a per-key count joined back to the rows, not a correlated subquery or
a window: the count combines map-side, and the join back can be split by
adaptive skew handling when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.joins import spread_keys
from cairn.session import read_table


def _key_counts(lineitem: DataFrame) -> DataFrame:
    known = lineitem.filter(F.col("l_orderkey").isNotNull())
    return known.groupBy(F.col("l_orderkey").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))


def repeated_keys(lineitem: DataFrame, n: int = 2) -> DataFrame:
    frequent = _key_counts(lineitem).filter(F.col("_n") > n).select("_k")
    return lineitem.join(spread_keys(frequent), F.col("l_orderkey") == F.col("_k"), "left_semi")


def lineitem_repeated_keys(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Line items whose order key occurs more than ``n`` times in the table."""
    return repeated_keys(read_table(spark, data_dir, "lineitem"), n)


def lineitem_key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line item with the number of rows sharing its order key."""
    lineitem = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
    joined = lineitem.join(spread_keys(_key_counts(lineitem)), F.col("l_orderkey") == F.col("_k"), "left")
    return joined.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", F.coalesce(F.col("_n"), F.lit(0)).alias("key_count")
    )


#: Digits in all and decimal places of the number columns that line items are stored in.
NUMBER_COLUMNS = {"l_quantity": (4, 2), "l_extendedprice": (7, 2), "l_discount": (4, 2), "l_tax": (4, 2)}


def lineitem_check_number_bounds(
    spark: SparkSession, data_dir: str, columns: Mapping[str, tuple[int, int]] = NUMBER_COLUMNS
) -> DataFrame:
    """Values too large for a number column of p digits with s decimal places.

    A value is rounded half away from zero to s places first.  NULL fits; NaN and
    infinite values don't.
    """

    def too_large(name: str, p: int, s: int) -> Column:
        with localcontext(prec=38):
            most = Decimal(10**p - 1).scaleb(-s)
        # room for all digits before the point; NULL where a value has more
        number = f"decimal(38,{min(18, 38 - (p - s)) if s <= 18 else s})"
        exact = F.col(name).cast("string").try_cast(number)
        fits = F.coalesce(F.abs(F.round(exact, s)) <= F.lit(str(most)).cast(number), F.lit(False))
        found = F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), F.lit(float(most)).alias("max_value"))
        return F.when(F.col(name).isNotNull() & ~fits, found)

    checks = F.array_compact(F.array(*[too_large(name, p, s) for name, (p, s) in columns.items()]))
    return read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", F.inline(checks))


# Reference SQL (DuckDB dialect): the correlated-count form of the repeated-key query
# and the window form of the key frequency.
LINEITEM_REPEATED_KEYS_SQL = """
SELECT * FROM lineitem a WHERE 2 < (SELECT count(*) FROM lineitem b WHERE b.l_orderkey = a.l_orderkey)
"""
LINEITEM_KEY_FREQUENCY_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, count(l_orderkey) OVER (PARTITION BY l_orderkey) AS key_count
FROM lineitem
"""
