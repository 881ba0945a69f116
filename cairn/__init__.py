"""cairn: batch and streaming data jobs written with the Spark DataFrame API.

Subpackages:

* ``sources``   -- reading raw line files (CSV-like, quoted, EUC-KR), loading with
  rejects, external scans, JDBC, exports, and the text sinks the jobs write.
* ``functions`` -- ``Column -> Column`` helpers for numbers, dates, text and NULLs.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks Spark has no single
  call for: quantified comparisons, distributed numbering and running maxima,
  inactivity sessions, band joins and checked products, table changes,
  integrity checks and change-history snapshots.
* ``plans``     -- the jobs and queries themselves, each a function of
  ``(spark, data_dir, ...)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs over event tables.
"""

__version__ = "0.1.0"
