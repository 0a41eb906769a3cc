"""The observation log: stored layout, typed view and period scans.

The stored log keeps the collector's layout: ``obs_id, attraction_id,
attraction_name, wait_minutes, status, fetched_at`` with the poll time as
``yyyy-MM-dd HH:mm:ss`` UTC text.  :func:`typed_log` gives the typed view every
operator works on::

    obs_id BIGINT, entity_id STRING, entity_name STRING, wait_minutes INT,
    status STRING, observed_at TIMESTAMP_NTZ, obs_date DATE

Period filters are applied to the stored text as well as to the parsed time.
The text layout sorts like the time it spells, so the text predicate reaches
the Parquet reader (row-group skipping) while the parsed one keeps the result
exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.functions import time as tf

#: Layout of the stored log as the collector wrote it.
STORED_LOG_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("attraction_id", T.StringType()),
    T.StructField("attraction_name", T.StringType()),
    T.StructField("wait_minutes", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
])

#: The typed observation schema shared by batch and streaming code.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("wait_minutes", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("obs_date", T.DateType()),
])

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log with its fixed schema (no inference)."""
    return spark.read.schema(STORED_LOG_SCHEMA).parquet(path)


def typed_log(stored: DataFrame) -> DataFrame:
    """Typed view of a stored log: ids and names unchanged, time parsed, UTC date added."""
    observed_at = tf.parse_fetched_at("fetched_at")
    return stored.select(
        F.col("obs_id").cast("bigint").alias("obs_id"),
        F.col("attraction_id").alias("entity_id"),
        F.col("attraction_name").alias("entity_name"),
        F.col("wait_minutes").cast("int").alias("wait_minutes"),
        F.col("status"),
        observed_at.alias("observed_at"),
        tf.date_of(observed_at).alias("obs_date"),
    )


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that the planner knows to be empty, so that joins with it cost nothing."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows at ``path``; empty when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return no_rows(spark, schema)


def restrict_stored_period(stored: DataFrame, start: dt.datetime | None = None,
                           end: dt.datetime | None = None, end_inclusive: bool = True) -> DataFrame:
    """Keep stored rows with start <= fetched_at <= end (or < end), compared on the text.

    The comparison is on whole seconds; callers that need sub-second bounds
    also filter the parsed time.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("fetched_at") >= F.lit(tf.as_text_bound(start)))
    if end is not None:
        bound = F.lit(tf.as_text_bound(end))
        # The text has whole seconds: with a fraction in the end, its own second is still inside.
        cond = cond & ((F.col("fetched_at") <= bound) if end_inclusive or end.microsecond else (F.col("fetched_at") < bound))
    return stored.where(cond)


def scan_log(spark: SparkSession, path: str, start: dt.datetime | None = None,
             end: dt.datetime | None = None, end_inclusive: bool = True) -> DataFrame:
    """Typed log rows with observed_at in [start, end] (or [start, end)), pushed to the scan."""
    stored = restrict_stored_period(read_stored_log(spark, path), start, end, end_inclusive)
    log = typed_log(stored)
    if start is not None:
        log = log.where(F.col("observed_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        bound = F.lit(end).cast("timestamp_ntz")
        log = log.where((F.col("observed_at") <= bound) if end_inclusive else (F.col("observed_at") < bound))
    return log


def scan_local_days(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date,
                    offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Typed log rows whose local date lies in first_day..last_day."""
    start, end = tf.local_day_bounds_utc(first_day, last_day, offset_hours)
    return scan_log(spark, path, start, end, end_inclusive=False)


def scan_chosen_days(spark: SparkSession, path: str, days: list[dt.date], offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Typed log rows whose local date is one of ``days``; neighbouring days make one range for the scan."""
    ranges: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if ranges and day - ranges[-1][1] == dt.timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    wanted = F.lit(False)
    for first, last in ranges:
        start, end = map(tf.as_text_bound, tf.local_day_bounds_utc(first, last, offset_hours))
        wanted = wanted | ((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
    return typed_log(read_stored_log(spark, path).where(wanted))
