"""The stored observation table and materialised reports.

The log is a Parquet table that grows by whole loads (see :mod:`waitlens.sources.loads`): readers see
all rows of a load or none.  Within a load it is partitioned by ``obs_date`` (UTC date), so period
reports read only the partitions they cover.  An append to the table never deduplicates.

Daily reports are written partitioned by ``local_date`` with dynamic partition
overwrite, so rerunning a report for some days replaces those days and leaves
the others alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.functions import time as tf
from waitlens.operators import aggregates as agg
from waitlens.operators.enrich import labelled_readings
from waitlens.operators.ingest import POLL_OUTCOMES_CTE, counts_from, observations_from, poll_outcomes, rejected_from
from waitlens.plans import heatmap, timetable
from waitlens.session import run_together
from waitlens.sources.loads import LOAD, Folder, new_load_name, publish, publish_in_parts, read_in_parts
from waitlens.sources.log import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, read_or_empty

#: Column telling stored-log rows ('log') from rows ingested from polls ('poll').
SOURCE_COLUMN = "source"

#: Whether a new table's partitions are listed in the catalog (then a load would appear date by date) or found in its folder.
CATALOG_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def create_log_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the observation table if it does not exist; an existing table keeps its rows."""
    before = spark.conf.get(CATALOG_PARTITIONS)
    spark.conf.set(CATALOG_PARTITIONS, "false")
    try:
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (
              obs_id BIGINT, entity_id STRING, entity_name STRING, wait_minutes INT, status STRING,
              observed_at TIMESTAMP_NTZ, {SOURCE_COLUMN} STRING, {LOAD} STRING, obs_date DATE)
            USING parquet
            PARTITIONED BY ({LOAD}, obs_date)
            LOCATION '{location}'""")
    finally:
        spark.conf.set(CATALOG_PARTITIONS, before)


#: Order of rows inside written files: by date, ride and time, so each row group
#: covers few rides and Parquet statistics can skip the rest on single-ride reads.
CLUSTER_COLUMNS = ("entity_id", "observed_at")


def table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def append_to_log(spark: SparkSession, rows: DataFrame, table: str, source: str, load: str | None = None) -> None:
    """Append typed observation rows (without deduplication) as one load, which readers see whole or not at all.

    Giving a load the name of one that the table holds already adds nothing.
    """
    out = rows.withColumn(SOURCE_COLUMN, F.lit(source))
    if "obs_date" not in rows.columns:
        out = out.withColumn("obs_date", tf.date_of("observed_at"))
    out = out.select(*[c for c in spark.table(table).columns if c != LOAD]).sortWithinPartitions("obs_date", *CLUSTER_COLUMNS)
    publish(out, table_location(spark, table), load or new_load_name(), "obs_date")
    spark.catalog.refreshTable(table)


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*OBSERVATION_COLUMNS, SOURCE_COLUMN)


def load_log(spark: SparkSession, typed: DataFrame, table: str, location: str) -> DataFrame:
    """Create the table if absent, load the typed log once, create again; return the table."""
    create_log_table(spark, table, location)
    append_to_log(spark, typed, table, "log")
    create_log_table(spark, table, location)
    return spark.table(table).select(*OBSERVATION_COLUMNS)


def append_polls_to_log(spark: SparkSession, typed: DataFrame, outcomes: DataFrame, table: str,
                        location: str) -> DataFrame:
    """Load the stored log, then append the rows ingested from polls with ids above every stored id.

    Poll rows keep the ingestion order of their keys, shifted past the largest
    stored obs_id so the combined table has unique keys.  The largest key of the loaded rows
    is noted while they are written, so only rows that the table held before are read for it.
    """
    create_log_table(spark, table, location)
    held = spark.table(table).agg(F.max("obs_id")).first()[0]
    loaded = Observation()
    append_to_log(spark, typed.observe(loaded, F.max("obs_id").alias("top")), table, "log")
    base = max((top for top in (held, loaded.get.get("top")) if top is not None), default=-1) + 1
    polled = observations_from(outcomes).withColumn("obs_id", F.col("obs_id") + F.lit(base))
    append_to_log(spark, polled.select(*OBSERVATION_COLUMNS[:-1]), table, "poll")
    return read_log_table(spark, table)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are ordered within each task by the partition column and, where
    present, by ride and time (see ``CLUSTER_COLUMNS``).
    """
    order = [partition_col, *[c for c in CLUSTER_COLUMNS if c in df.columns]]
    (df.sortWithinPartitions(*order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def daily_reports(spark: SparkSession, readings: DataFrame, out_dir: str,
                  minutes: int = agg.DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Write timetable, heatmap and summary of every local day in ``readings``; return the summary."""
    tables = {
        "timetable": timetable.timetable_report(readings, minutes),
        "heatmap": heatmap.heatmap_report(readings),
        "summary": agg.daily_summary(readings),
    }
    schemas = {}
    for name, df in tables.items():
        write_partitioned(df, f"{out_dir}/{name}", "local_date")
        schemas[name] = df.schema
    return read_partitioned(spark, f"{out_dir}/summary", schemas["summary"])


def write_clean_log(spark: SparkSession, cleaned: DataFrame, path: str) -> DataFrame:
    """Write a (de-duplicated) typed log partitioned by obs_date and read it back."""
    write_partitioned(cleaned, path, "obs_date")
    return read_partitioned(spark, path, OBSERVATION_SCHEMA)


LOAD_LOG_SQL = """
SELECT obs_id, attraction_id AS entity_id, attraction_name AS entity_name, wait_minutes, status,
       CAST(fetched_at AS TIMESTAMP) AS observed_at, CAST(CAST(fetched_at AS TIMESTAMP) AS DATE) AS obs_date
FROM wait_log
"""


#: Layout of observation rows written by poll ingestion (the log columns plus their poll key).
INGESTED_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    *OBSERVATION_SCHEMA.fields,
])

#: Polls whose outcome is stored lie in parts of so many consecutive poll numbers.
POLLS_IN_PART = 10_000
POLL_PART = "poll_part"

REJECTED_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("feed_id", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("reason", T.StringType()), T.StructField("rejected", T.BooleanType())])

COUNTS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("feed_id", T.StringType()), T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("saved", T.LongType()), T.StructField("operating", T.LongType())])


def values_of(rows: DataFrame, value: Column) -> list:
    """The distinct values of a coarse column, such as the dates of a batch."""
    return sorted(r[0] for r in rows.select(value).distinct().collect())


def without_held(rows: DataFrame, path: str, load: str, column: str, values: list) -> DataFrame:
    """``rows`` without the polls that other loads have stored already, looked up in the given parts only.

    Parts and loads make many small files, so each task reads its share of them all.
    """
    spark, schema = rows.sparkSession, T.StructType([T.StructField("poll_id", T.LongType())])
    held = read_in_parts(spark, path, schema, column, values).where(F.col(LOAD) != load).select("poll_id")
    held = held.coalesce(spark.sparkContext.defaultParallelism).distinct()
    return rows.join(held, "poll_id", "left_anti").select(*rows.columns)


def ingest_polls(spark: SparkSession, polls: DataFrame, out_dir: str, load: str | None = None) -> list[dt.date]:
    """Append landed polls to ``out_dir/log`` (by obs_date), ``rejected`` and, last, ``poll_counts`` (by poll number).

    Polls with a count are done, and a later copy of them adds nothing; only the parts that hold the
    batch's own poll numbers and dates are read for that.  Outcomes are stored in a hidden folder of their own while
    the outputs are written, so responses are decoded once, and a small batch is read back in few tasks.
    Readers see all of a poll's rows or none.  After a run that stopped halfway, the next one over the same polls
    adds what is missing.  Returns the UTC dates of ``polls``.
    """
    load = load or new_load_name()
    part = F.floor(F.col("poll_id") / POLLS_IN_PART).cast("long").alias(POLL_PART)
    found = polls.select(part, tf.date_of("received_at").alias("date")).distinct().collect()
    parts, dates = ({row[i] for row in found} for i in (0, 1))
    fresh = without_held(polls, f"{out_dir}/poll_counts", load, POLL_PART, parts)
    folder, staged = Folder(spark, out_dir), f"_outcomes-{new_load_name()}"
    try:
        decoded = poll_outcomes(fresh)
        decoded.write.parquet(f"{out_dir}/{staged}")
        outcomes = spark.read.schema(decoded.schema).parquet(f"{out_dir}/{staged}")
        rows = observations_from(outcomes).withColumn("obs_date", tf.date_of("observed_at")).select(*INGESTED_SCHEMA.fieldNames())
        rows = without_held(rows, f"{out_dir}/log", load, "obs_date", dates).hint("rebalance", "obs_date")
        rejected = without_held(rejected_from(outcomes), f"{out_dir}/rejected", load, POLL_PART, parts)

        def publish_by_poll(outcome: DataFrame, name: str) -> None:
            publish_in_parts(outcome.withColumn(POLL_PART, part).repartition(POLL_PART), f"{out_dir}/{name}", load, POLL_PART)

        run_together(spark,
                     lambda: publish_in_parts(rows.sortWithinPartitions("obs_date", *CLUSTER_COLUMNS), f"{out_dir}/log", load, "obs_date"),
                     lambda: publish_by_poll(rejected, "rejected"))
        publish_by_poll(counts_from(outcomes), "poll_counts")
    finally:
        folder.remove(staged)
    return sorted(dates)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Observation rows of all accepted polls."""
    return read_or_empty(spark, f"{out_dir}/log", INGESTED_SCHEMA).select(*INGESTED_SCHEMA.fieldNames())


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected polls with the reason; polls that were merely empty are left out."""
    return read_or_empty(spark, f"{out_dir}/rejected", REJECTED_SCHEMA).select(*REJECTED_SCHEMA.fieldNames()).where("rejected").drop("rejected")


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Saved and operating counts of every poll."""
    return read_or_empty(spark, f"{out_dir}/poll_counts", COUNTS_SCHEMA).select(*COUNTS_SCHEMA.fieldNames())


#: Stored rows, then poll rows keyed past the largest stored obs_id.
APPEND_POLLS_TO_LOG_SQL = POLL_OUTCOMES_CTE + """
, stored AS (
  SELECT obs_id, attraction_id AS entity_id, attraction_name AS entity_name, wait_minutes, status,
         CAST(fetched_at AS TIMESTAMP) AS observed_at
  FROM wait_log)
, base AS (SELECT COALESCE(max(obs_id) + 1, 0) AS b FROM stored)
SELECT obs_id, entity_id, entity_name, wait_minutes, status, observed_at, CAST(observed_at AS DATE) AS obs_date,
       'log' AS source
FROM stored
UNION ALL
SELECT (SELECT b FROM base) + (o.poll_id << 20) + f.item_pos, f.entity_id, f.entity_name, f.wait_minutes, f.status,
       date_trunc('second', o.received_at), CAST(date_trunc('second', o.received_at) AS DATE), 'poll'
FROM fields f JOIN outcomes o ON o.poll_id = f.poll_id
WHERE o.reason IS NULL AND f.kept
"""


def scan_table_local_days(spark: SparkSession, path: str, first_day, last_day,
                          offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Rows of a stored observation table (partitioned by obs_date) on local dates first_day..last_day.

    The UTC bounds of the local days are applied to ``observed_at`` and the UTC
    dates they span to ``obs_date``, so only those partitions are listed and read.
    """
    start, end = tf.local_day_bounds_utc(first_day, last_day, offset_hours)
    rows = spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    return rows.where(F.col("obs_date").between(F.lit(start.date()), F.lit(end.date()))
                      & (F.col("observed_at") >= F.lit(start).cast("timestamp_ntz"))
                      & (F.col("observed_at") < F.lit(end).cast("timestamp_ntz"))).select(*OBSERVATION_COLUMNS)


def split_outliers(spark: SparkSession, marked: DataFrame, out_dir: str) -> DataFrame:
    """Write implausible waits to ``out_dir/quarantine`` and all other rows to ``out_dir/log``; return the former.

    ``marked`` is :func:`waitlens.operators.quality.with_wait_limits` of a log.  Both tables are
    partitioned by UTC date, and the folder must not hold them yet.
    """
    columns = [*OBSERVATION_COLUMNS, "upper_limit"]
    for name, rows in (("quarantine", marked.where("outlier").select(*columns)),
                       ("log", marked.where("not outlier").select(*OBSERVATION_COLUMNS))):
        (rows.hint("rebalance", "obs_date").sortWithinPartitions("obs_date", *CLUSTER_COLUMNS)
         .write.partitionBy("obs_date").parquet(f"{out_dir}/{name}"))
    schema = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("upper_limit", T.LongType())])
    return read_partitioned(spark, f"{out_dir}/quarantine", schema)


def nightly_refresh(spark: SparkSession, older: Callable[[list[dt.date]], DataFrame], polls: DataFrame, labels: DataFrame,
                    out_dir: str) -> DataFrame:
    """Ingest landed polls into the tables below ``out_dir`` and renew the summaries of the days they touch.

    The stored log is the rows of all polls ingested so far and an older log, which stays as it is; ``older`` reads given local
    days of it.  No other day is read.  Touched days are those of ``polls`` whether or not an
    earlier run already took them in, so a run can be repeated after a crash.
    """
    dates = ingest_polls(spark, polls, out_dir)
    ingested = read_in_parts(spark, f"{out_dir}/log", INGESTED_SCHEMA, "obs_date", dates)
    touched = values_of(ingested.join(polls.select("poll_id").distinct(), "poll_id", "left_semi"), tf.local_date("observed_at"))
    spanned = {(dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=h - tf.LOCAL_OFFSET_HOURS)).date() for day in touched for h in (0, 23)}
    known = read_in_parts(spark, f"{out_dir}/log", OBSERVATION_SCHEMA, "obs_date", spanned).select(*OBSERVATION_COLUMNS)
    readings = labelled_readings(older(touched).select(*OBSERVATION_COLUMNS).union(known), labels)
    summary = agg.daily_summary(readings.where(F.col("local_date").isin(touched)))
    write_partitioned(summary, f"{out_dir}/summary", "local_date")
    return read_partitioned(spark, f"{out_dir}/summary", summary.schema).where(F.col("local_date").isin(touched))


NIGHTLY_REFRESH_SQL = POLL_OUTCOMES_CTE + """
, fresh AS (
  SELECT f.entity_name, f.wait_minutes, date_trunc('second', o.received_at) AS observed_at
  FROM fields f JOIN outcomes o ON o.poll_id = f.poll_id WHERE o.reason IS NULL AND f.kept)
, combined AS (
  SELECT * FROM fresh UNION ALL SELECT attraction_name, wait_minutes, CAST(fetched_at AS TIMESTAMP) FROM wait_log)
, stats AS (
  SELECT CAST(c.observed_at + INTERVAL 9 HOUR AS DATE) AS local_date, COALESCE(l.label, c.entity_name) AS label,
         round_even(avg(c.wait_minutes), 1) AS mean_wait, max(c.wait_minutes) AS max_wait,
         min(c.wait_minutes) AS min_wait, count(*) AS readings
  FROM combined c LEFT JOIN name_labels l ON l.entity_name = c.entity_name
  WHERE c.wait_minutes IS NOT NULL GROUP BY ALL)
SELECT local_date, CAST(row_number() OVER (PARTITION BY local_date ORDER BY mean_wait DESC, label) AS INTEGER) AS position,
       label, mean_wait, max_wait, min_wait, readings
FROM stats WHERE local_date IN (SELECT CAST(observed_at + INTERVAL 9 HOUR AS DATE) FROM fresh)
"""
