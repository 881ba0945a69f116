"""Yearly flight files: typed rows, quarantine, and the delay-count jobs.

Each non-header line is split on every comma (no quoting, no trimming).  A line
is valid when it has at least 19 fields, fields 0 and 1 (year, month) are
integers, and fields 14 (arrival delay), 15 (departure delay) and 18 (distance)
are each exactly ``NA`` (missing) or an integer.  A flight is delayed when its
delay is present and strictly above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.sources.lines import (
    body_lines,
    field,
    first_failure,
    is_int32_text,
    split_every_comma,
    with_fields,
)

MIN_FIELDS = 19
# 0-based positions of the fields the jobs read.
YEAR, MONTH, CARRIER, ARR_DELAY, DEP_DELAY, DISTANCE = 0, 1, 8, 14, 15, 18

# Which field each direction of the delay job reads.
DELAY_FIELD = {"departure": "dep_delay", "arrival": "arr_delay"}


def _int_or_na(c: Column) -> Column:
    return (c == F.lit("NA")) | is_int32_text(c)


def _na_int(c: Column) -> Column:
    return F.when(c == F.lit("NA"), F.lit(None).cast("int")).otherwise(c.try_cast("int"))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its typed fields and ``reason`` (NULL if valid)."""
    body = body_lines(lines).select("line_id", "file_name", "line")
    parsed = with_fields(body, split_every_comma(F.col("line")))

    def g(i: int) -> Column:
        return field(F.col("_f"), i)

    reason = first_failure(
        (F.size("_f") >= MIN_FIELDS, "too_few_fields"),
        (is_int32_text(g(YEAR)), "bad_year"),
        (is_int32_text(g(MONTH)), "bad_month"),
        (_int_or_na(g(ARR_DELAY)), "bad_arr_delay"),
        (_int_or_na(g(DEP_DELAY)), "bad_dep_delay"),
        (_int_or_na(g(DISTANCE)), "bad_distance"),
    )
    return parsed.select(
        "line_id",
        "file_name",
        "line",
        g(YEAR).try_cast("int").alias("year"),
        g(MONTH).try_cast("int").alias("month"),
        g(CARRIER).alias("carrier"),
        _na_int(g(ARR_DELAY)).alias("arr_delay"),
        _na_int(g(DEP_DELAY)).alias("dep_delay"),
        _na_int(g(DISTANCE)).alias("distance"),
        reason.alias("reason"),
    )


FLIGHT_COLUMNS = ["line_id", "file_name", "year", "month", "carrier", "arr_delay", "dep_delay", "distance"]


def valid_flights(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid lines only."""
    return parse_flight_lines(lines).filter(F.col("reason").isNull()).select(*FLIGHT_COLUMNS)


def monthly_delays(flights: DataFrame, direction: str) -> DataFrame:
    """(year, month, delayed) for months with at least one delayed flight."""
    if direction not in DELAY_FIELD:
        raise ValueError(f"unknown work type {direction!r}; expected 'departure' or 'arrival'")
    return (
        flights.filter(F.col(DELAY_FIELD[direction]) > 0)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("delayed"))
    )


def carrier_monthly_delays(flights: DataFrame) -> DataFrame:
    """(carrier, year, month, flights, departure_delayed, arrival_delayed) for
    every carrier and month with at least one valid flight, from one pass.
    Counts are combined map-side, so a carrier flying a large share of all
    flights costs no more in the shuffle than any other."""
    return flights.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.count_if(F.col(col) > 0).alias(f"{direction}_delayed") for direction, col in DELAY_FIELD.items()],
    )


def monthly_class_counts(flights: DataFrame) -> DataFrame:
    """Per (year, month): delayed, on-time, early and missing counts of both
    directions.  One pass over the flights yields everything the monthly delay
    outputs and the job-wide counters need."""
    aggs = []
    for direction, col in DELAY_FIELD.items():
        c = F.col(col)
        aggs += [
            F.count_if(c > 0).alias(f"{direction}_delayed"),
            F.count_if(c == 0).alias(f"{direction}_on_time"),
            F.count_if(c < 0).alias(f"{direction}_early"),
            F.count_if(c.isNull()).alias(f"{direction}_missing"),
        ]
    return flights.groupBy("year", "month").agg(*aggs)


def status_counters(class_counts: DataFrame) -> DataFrame:
    """Job-wide totals per direction from the per-month class counts."""
    classes = ["delayed", "on_time", "early", "missing"]
    totals = class_counts.agg(
        *[
            F.coalesce(F.sum(f"{d}_{k}"), F.lit(0)).cast("long").alias(f"{d}_{k}")
            for d in DELAY_FIELD
            for k in classes
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(d).alias("direction"), *[F.col(f"{d}_{k}").alias(k) for k in classes])
            for d in DELAY_FIELD
        ]
    )
    return totals.select(F.inline(rows))


def delays_by_kind(flights: DataFrame) -> DataFrame:
    """(kind, year, month, delayed) for both directions from one pass: each flight
    adds to none, one or both kinds."""
    kinds = F.array(
        *[
            F.when(F.col(col) > 0, F.lit(kind))
            for kind, col in DELAY_FIELD.items()
        ]
    )
    return (
        flights.select("year", "month", F.explode(F.array_compact(kinds)).alias("kind"))
        .groupBy("kind", "year", "month")
        .agg(F.count(F.lit(1)).alias("delayed"))
    )
