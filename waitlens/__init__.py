"""waitlens: queue wait-time analytics on Apache Spark.

A collector polls each park's live feed and lands one JSON response per poll.
waitlens turns those responses, in batch or as a stream, into an append-only
observation log and reports on it: the current board of open rides, local-time
trends, slot-by-slot timetables, hour-of-day heatmaps and summary statistics.

Every operator is a lazy DataFrame transformation, so the same code serves one
park or years of history from many.

Sub-packages:

* ``functions`` - column expressions (local time, slots, bands, JSON fields).
* ``sources``   - readers and writers for the log, landed polls and dimensions.
* ``operators`` - reusable relational building blocks (snapshot, catalog,
  history, aggregates, ordered-series analytics, data quality, ingestion).
* ``plans``     - end-to-end reports composed from the operators.
* ``streaming`` - Structured Streaming versions of ingestion and the reports.
* ``jobs``      - one entry per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
