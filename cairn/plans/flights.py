"""Flight delay jobs over the yearly flight files (the ``flight_lines`` table).

All jobs share one parse (:mod:`cairn.sources.flights`).  The monthly jobs write
'year,month<TAB>delayed' lines and return the written result read back.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import reliable_checkpoint, work_dir
from cairn.sources import flights as fl
from cairn.sources.lines import read_line_files, read_lines
from cairn.sources.sinks import (
    read_key_value_text,
    write_key_value_text,
    write_named_key_value_text,
    write_parsed_lines,
)

_KEYS = [("year", "int"), ("month", "int")]
_VALUE = ("delayed", "long")


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all flight files, from a table or a folder of text files."""
    return read_lines(spark, data_dir, "flight_lines")


def run_delay_count_job(
    spark: SparkSession, work_type: str | None, lines: DataFrame, output_path: str
) -> DataFrame:
    """Count delayed flights per (year, month) for one direction and write them.

    ``work_type`` is checked before any input is read.  The output folder is
    replaced.  Returns the written counts read back.
    """
    if work_type not in fl.DELAY_FIELD:
        raise ValueError(f"work type must be 'departure' or 'arrival', got {work_type!r}")
    counts = fl.monthly_delays(fl.valid_flights(lines), work_type)
    write_key_value_text(counts, ["year", "month"], "delayed", output_path)
    return read_key_value_text(spark, output_path, _KEYS, _VALUE)


def flight_departure_delays(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Flights that left late (departure delay > 0), per year and month."""
    out = output_path or work_dir(spark, "departure_delays")
    return run_delay_count_job(spark, "departure", flight_lines(spark, data_dir), out)


def flight_arrival_delays(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Flights that arrived late (arrival delay > 0), per year and month."""
    out = output_path or work_dir(spark, "arrival_delays")
    return run_delay_count_job(spark, "arrival", flight_lines(spark, data_dir), out)


def flight_delay_count_job(
    spark: SparkSession, data_dir: str, work_type: str = "departure", output_path: str | None = None
) -> DataFrame:
    """The delay-count job with its work type as an argument."""
    if work_type not in fl.DELAY_FIELD:
        raise ValueError(f"work type must be 'departure' or 'arrival', got {work_type!r}")
    out = output_path or work_dir(spark, f"{work_type}_delay_count")
    return run_delay_count_job(spark, work_type, flight_lines(spark, data_dir), out)


def flight_status_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-wide delayed / on-time / early / missing totals per direction.

    The per-month class counts are computed in one pass and checkpointed; the
    monthly delay outputs and these counters are both derived from that small
    table, so the counters agree with the monthly counts by construction and
    stay exact when tasks are retried (unlike accumulators in a map stage).
    """
    classes = reliable_checkpoint(fl.monthly_class_counts(fl.valid_flights(flight_lines(spark, data_dir))))
    return fl.status_counters(classes)


def flight_delays_both(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Departure and arrival monthly delay counts from one read of the input,
    written to the named outputs ``kind=departure`` and ``kind=arrival``."""
    out = output_path or work_dir(spark, "delays_by_kind")
    counts = fl.delays_by_kind(fl.valid_flights(flight_lines(spark, data_dir)))
    write_named_key_value_text(counts, "kind", ["year", "month"], "delayed", out)
    back = read_key_value_text(spark, out, _KEYS, _VALUE)
    return back.select(F.col("kind").cast("string"), "year", "month", "delayed")


def flight_delays_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flights and delayed departures and arrivals per carrier, year and
    month: the delay-count job keyed by the airline as well."""
    return fl.carrier_monthly_delays(fl.valid_flights(flight_lines(spark, data_dir)))


def flight_lines_parse(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed flight rows written as a table, invalid lines written with their
    reason to ``<output>/outcome=quarantine``.  Returns the typed rows read back."""
    out = output_path or work_dir(spark, "flight_rows")
    return write_parsed_lines(fl.parse_flight_lines(flight_lines(spark, data_dir)), fl.FLIGHT_COLUMNS, out)


def main(argv: list[str]) -> int:
    """``python -m cairn.plans.flights WORK_TYPE INPUT OUTPUT_FOLDER``, where INPUT is
    a line table (a path ending in ``.parquet``) or a folder of text files.

    Returns 0 on success and 1 on any failure, including a bad work type.
    """
    if len(argv) != 3:
        print("usage: WORK_TYPE INPUT OUTPUT_FOLDER", file=sys.stderr)
        return 1
    work_type, input_path, output_path = argv
    if work_type not in fl.DELAY_FIELD:
        print(f"unknown work type {work_type!r}", file=sys.stderr)
        return 1
    spark = SparkSession.builder.appName(f"delay-count-{work_type}").getOrCreate()
    try:
        lines = spark.read.parquet(input_path) if input_path.endswith(".parquet") else read_line_files(spark, input_path)
        run_delay_count_job(spark, work_type, lines, output_path)
    except Exception as exc:  # report any stage failure as a failed job
        print(f"delay count failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))


# Reference SQL (DuckDB dialect) for the flight jobs, used by the tests.
# Valid non-header flight lines with their typed fields.
VALID_FLIGHTS_SQL_CTE = """
parsed AS (
  SELECT line_id, file_name, string_split(line, ',') AS f FROM flight_lines WHERE line_no <> 1
),
flights AS (
  SELECT line_id, file_name,
         TRY_CAST(f[1] AS INTEGER) AS year, TRY_CAST(f[2] AS INTEGER) AS month, f[9] AS carrier,
         CASE WHEN f[15] = 'NA' THEN NULL ELSE TRY_CAST(f[15] AS INTEGER) END AS arr_delay,
         CASE WHEN f[16] = 'NA' THEN NULL ELSE TRY_CAST(f[16] AS INTEGER) END AS dep_delay,
         CASE WHEN f[19] = 'NA' THEN NULL ELSE TRY_CAST(f[19] AS INTEGER) END AS distance
  FROM parsed
  WHERE len(f) >= 19
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND (f[15] = 'NA' OR (regexp_full_match(f[15], '-?[0-9]+') AND TRY_CAST(f[15] AS INTEGER) IS NOT NULL))
    AND (f[16] = 'NA' OR (regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS INTEGER) IS NOT NULL))
    AND (f[19] = 'NA' OR (regexp_full_match(f[19], '-?[0-9]+') AND TRY_CAST(f[19] AS INTEGER) IS NOT NULL))
)
"""

DEPARTURE_DELAYS_SQL = (
    "WITH " + VALID_FLIGHTS_SQL_CTE
    + "SELECT year, month, CAST(count(*) AS BIGINT) AS delayed FROM flights WHERE dep_delay > 0 GROUP BY year, month"
)

ARRIVAL_DELAYS_SQL = (
    "WITH " + VALID_FLIGHTS_SQL_CTE
    + "SELECT year, month, CAST(count(*) AS BIGINT) AS delayed FROM flights WHERE arr_delay > 0 GROUP BY year, month"
)

DELAYS_BY_KIND_SQL = (
    "WITH " + VALID_FLIGHTS_SQL_CTE
    + """SELECT 'departure' AS kind, year, month, CAST(count(*) AS BIGINT) AS delayed
         FROM flights WHERE dep_delay > 0 GROUP BY year, month
         UNION ALL
         SELECT 'arrival' AS kind, year, month, CAST(count(*) AS BIGINT) AS delayed
         FROM flights WHERE arr_delay > 0 GROUP BY year, month"""
)

STATUS_COUNTERS_SQL = (
    "WITH " + VALID_FLIGHTS_SQL_CTE
    + """SELECT 'departure' AS direction,
                CAST(count(*) FILTER (WHERE dep_delay > 0) AS BIGINT) AS delayed,
                CAST(count(*) FILTER (WHERE dep_delay = 0) AS BIGINT) AS on_time,
                CAST(count(*) FILTER (WHERE dep_delay < 0) AS BIGINT) AS early,
                CAST(count(*) FILTER (WHERE dep_delay IS NULL) AS BIGINT) AS missing
         FROM flights
         UNION ALL
         SELECT 'arrival',
                CAST(count(*) FILTER (WHERE arr_delay > 0) AS BIGINT),
                CAST(count(*) FILTER (WHERE arr_delay = 0) AS BIGINT),
                CAST(count(*) FILTER (WHERE arr_delay < 0) AS BIGINT),
                CAST(count(*) FILTER (WHERE arr_delay IS NULL) AS BIGINT)
         FROM flights"""
)

CARRIER_DELAYS_SQL = (
    "WITH " + VALID_FLIGHTS_SQL_CTE
    + """SELECT carrier, year, month, CAST(count(*) AS BIGINT) AS flights,
                CAST(count(*) FILTER (WHERE dep_delay > 0) AS BIGINT) AS departure_delayed,
                CAST(count(*) FILTER (WHERE arr_delay > 0) AS BIGINT) AS arrival_delayed
         FROM flights GROUP BY carrier, year, month"""
)

FLIGHT_ROWS_SQL = (
    "WITH " + VALID_FLIGHTS_SQL_CTE
    + "SELECT line_id, file_name, year, month, carrier, arr_delay, dep_delay, distance FROM flights"
)
