"""Aggregates over labelled readings.

Inputs are the frames of :func:`waitlens.operators.enrich.labelled_readings`
(non-NULL waits with ``label``, ``local_ts``, ``local_date`` and ``hour``) or the
typed log itself.  All aggregates here are algebraic (count, sum, min, max,
mean, sketches), so Spark combines them map-side before the shuffle and a hot
ride or label costs one partial row per task, not one task holding its rows.

Means are rounded half to even, as the reports show them (12.5 -> 12,
12.25 -> 12.2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.functions import time as tf
from waitlens.operators.enrich import TYPED_LOG_CTE, ranked, with_local_time

#: Default timetable slot width in minutes.
DEFAULT_SLOT_MINUTES = 10

#: Relative-accuracy setting of the percentile sketch (rank error about n / accuracy).
PERCENTILE_ACCURACY = 10_000

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _stats(digits: int):
    return [
        bands.round_half_even(F.avg("wait_minutes"), digits).alias("mean_wait"),
        F.max("wait_minutes").alias("max_wait"),
        F.min("wait_minutes").alias("min_wait"),
        F.count(F.lit(1)).alias("readings"),
    ]


def with_slot(readings: DataFrame, minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Add ``slot``: local time floored to ``minutes`` from local midnight."""
    if minutes not in tf.SLOT_WIDTHS_MINUTES:
        raise ValueError(f"slot width must be one of {tf.SLOT_WIDTHS_MINUTES}")
    return readings.withColumn("slot", tf.floor_to_minutes("local_ts", minutes))


def slot_means(readings: DataFrame, minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Mean wait (0 decimals) and reading count per local date, slot and label."""
    return (with_slot(readings, minutes).groupBy("local_date", "slot", "label")
            .agg(bands.round_half_even(F.avg("wait_minutes"), 0).alias("mean_wait"),
                 F.count(F.lit(1)).alias("readings")))


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean wait (1 decimal) and count per label and local hour, all days together."""
    return (readings.groupBy("label", F.col("hour").cast("int").alias("hour"))
            .agg(bands.round_half_even(F.avg("wait_minutes"), 1).alias("mean_wait"),
                 F.count(F.lit(1)).alias("readings")))


def entity_stats(readings: DataFrame) -> DataFrame:
    """Mean (1 decimal), longest, shortest and count per label, highest mean first."""
    stats = readings.groupBy("label").agg(*_stats(1))
    out = ranked(stats, [F.col("mean_wait").desc(), "label"])
    return out.select("position", "label", "mean_wait", "max_wait", "min_wait", "readings")


def daily_summary(readings: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Per local day (and ``extra_keys``) and label: mean, max, min, count, ranked by mean."""
    keys = [*extra_keys, "local_date"]
    stats = readings.groupBy(*keys, "label").agg(*_stats(1))
    out = ranked(stats, [F.col("mean_wait").desc(), "label"], partition_cols=keys)
    return out.select(*keys, "position", "label", "mean_wait", "max_wait", "min_wait", "readings")


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Mean wait (1 decimal) and count per label, ISO weekday of the local date and local hour."""
    return (readings.groupBy("label", tf.iso_weekday("local_date").cast("int").alias("weekday"),
                             F.col("hour").cast("int").alias("hour"))
            .agg(bands.round_half_even(F.avg("wait_minutes"), 1).alias("mean_wait"),
                 F.count(F.lit(1)).alias("readings")))


def band_share_daily(readings: DataFrame) -> DataFrame:
    """Readings per local day and label in the low (<20), medium (20-44) and high (45+) bands."""
    low, mid = bands.WAIT_BAND_LIMITS
    w = F.col("wait_minutes")
    return readings.groupBy("local_date", "label").agg(
        F.count_if(w < low).alias("low"),
        F.count_if((w >= low) & (w < mid)).alias("medium"),
        F.count_if(w >= mid).alias("high"),
    )


def daily_uptime(log: DataFrame, offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Share of each ride's rows per local day whose status is exactly OPERATING."""
    days = log.withColumn("local_date", tf.local_date("observed_at", offset_hours))
    counts = days.groupBy("local_date", "entity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == "OPERATING").alias("operating_rows"))
    return counts.withColumn("uptime", F.col("operating_rows") / F.col("rows"))


def top_waits_daily(readings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` labels with the highest (unrounded) mean wait per local day; ties by label."""
    means = readings.groupBy("local_date", "label").agg(F.avg("wait_minutes").alias("mean_wait"))
    top = ranked(means, [F.col("mean_wait").desc(), "label"], name="rank", partition_cols=["local_date"])
    return top.where(F.col("rank") <= k).select("local_date", "rank", "label", "mean_wait")


def daily_peak_slot(readings: DataFrame, minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Per local day and label, the slot with the largest rounded slot mean (earliest on ties)."""
    means = slot_means(readings, minutes)
    return means.groupBy("local_date", "label").agg(
        F.min_by("slot", F.struct((-F.col("mean_wait")).alias("m"), F.col("slot").alias("s"))).alias("peak_slot"),
        F.max("mean_wait").alias("peak_mean"))


def approx_wait_percentiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and sketched median and 90th percentile of readings per label and local hour."""
    q = F.percentile_approx("wait_minutes", [0.5, 0.9], accuracy)
    return (readings.groupBy("label", F.col("hour").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("label", "hour", "readings",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))


def approx_distinct_daily(log: DataFrame, rsd: float = DISTINCT_RSD,
                          offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Sketched number of distinct ride ids and names per local day."""
    days = log.withColumn("local_date", tf.local_date("observed_at", offset_hours))
    return days.groupBy("local_date").agg(
        F.approx_count_distinct("entity_id", rsd).alias("ids"),
        F.approx_count_distinct("entity_name", rsd).alias("names"))


def data_availability(log: DataFrame, offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per local day from the first to the last: rows, readings and which of the three states holds."""
    days = with_local_time(log.select("observed_at", "wait_minutes"), offset_hours)
    counts = days.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("wait_minutes").alias("readings"))
    # Each day brings the days without rows that follow it; there is one row per day by now.
    following = F.lead("local_date").over(Window.orderBy("local_date"))
    spanned = counts.where(F.col("local_date").isNotNull()).withColumn("last", F.coalesce(F.date_sub(following, 1), "local_date")).withColumn(
        "day", F.explode(F.sequence("local_date", "last")))
    has_rows = F.col("day") == F.col("local_date")
    full = spanned.select(F.col("day").alias("local_date"), *[F.when(has_rows, F.col(c)).otherwise(0).alias(c) for c in ("rows", "readings")])
    state = (F.when(F.col("rows") == 0, F.lit("no_rows"))
             .when(F.col("readings") == 0, F.lit("only_null_waits"))
             .otherwise(F.lit("has_readings")))
    return full.withColumn("state", state)


#: DuckDB statement of readings with their 10-minute local slot.
SLOTTED_READINGS_CTE = """
, slotted AS (
  SELECT *, CAST(local_date AS TIMESTAMP)
            + to_minutes(CAST(floor((hour(local_ts) * 60 + minute(local_ts)) / 10) * 10 AS BIGINT)) AS slot
  FROM readings)
"""

SLOT_MEANS_SQL = TYPED_LOG_CTE + SLOTTED_READINGS_CTE + """
SELECT local_date, slot, label, round_even(avg(wait_minutes), 0) AS mean_wait, count(*) AS readings
FROM slotted GROUP BY local_date, slot, label
"""

HOURLY_PROFILE_SQL = TYPED_LOG_CTE + """
SELECT label, hour, round_even(avg(wait_minutes), 1) AS mean_wait, count(*) AS readings
FROM readings GROUP BY label, hour
"""

ENTITY_STATS_SQL = TYPED_LOG_CTE + """
, stats AS (
  SELECT label, round_even(avg(wait_minutes), 1) AS mean_wait, max(wait_minutes) AS max_wait,
         min(wait_minutes) AS min_wait, count(*) AS readings
  FROM readings GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY mean_wait DESC, label) AS INTEGER) AS position,
       label, mean_wait, max_wait, min_wait, readings
FROM stats
"""

SUMMARY_REPORT_SQL = TYPED_LOG_CTE + """
, stats AS (
  SELECT local_date, label, round_even(avg(wait_minutes), 1) AS mean_wait, max(wait_minutes) AS max_wait,
         min(wait_minutes) AS min_wait, count(*) AS readings
  FROM readings GROUP BY local_date, label)
SELECT local_date,
       CAST(row_number() OVER (PARTITION BY local_date ORDER BY mean_wait DESC, label) AS INTEGER) AS position,
       label, mean_wait, max_wait, min_wait, readings
FROM stats
"""

WEEKDAY_HOUR_PROFILE_SQL = TYPED_LOG_CTE + """
SELECT label, CAST(isodow(local_date) AS INTEGER) AS weekday, hour,
       round_even(avg(wait_minutes), 1) AS mean_wait, count(*) AS readings
FROM readings GROUP BY label, weekday, hour
"""

BAND_SHARE_DAILY_SQL = TYPED_LOG_CTE + """
SELECT local_date, label,
       count(*) FILTER (WHERE wait_minutes < 20) AS low,
       count(*) FILTER (WHERE wait_minutes >= 20 AND wait_minutes < 45) AS medium,
       count(*) FILTER (WHERE wait_minutes >= 45) AS high
FROM readings GROUP BY local_date, label
"""

DAILY_UPTIME_SQL = TYPED_LOG_CTE + """
SELECT local_date, entity_id, count(*) AS rows,
       count(*) FILTER (WHERE status = 'OPERATING') AS operating_rows,
       CAST(count(*) FILTER (WHERE status = 'OPERATING') AS DOUBLE) / count(*) AS uptime
FROM labelled GROUP BY local_date, entity_id
"""

TOP_WAITS_DAILY_SQL = TYPED_LOG_CTE + """
, means AS (SELECT local_date, label, avg(wait_minutes) AS mean_wait FROM readings GROUP BY local_date, label)
, ranked AS (
  SELECT local_date, CAST(row_number() OVER (PARTITION BY local_date ORDER BY mean_wait DESC, label) AS INTEGER) AS rank,
         label, mean_wait
  FROM means)
SELECT * FROM ranked WHERE rank <= 5
"""

DAILY_PEAK_SLOT_SQL = TYPED_LOG_CTE + SLOTTED_READINGS_CTE + """
, means AS (
  SELECT local_date, slot, label, round_even(avg(wait_minutes), 0) AS mean_wait FROM slotted
  GROUP BY local_date, slot, label)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY local_date, label ORDER BY mean_wait DESC, slot) AS rn FROM means)
SELECT local_date, label, slot AS peak_slot, mean_wait AS peak_mean FROM ranked WHERE rn = 1
"""

DATA_AVAILABILITY_SQL = TYPED_LOG_CTE + """
, counts AS (SELECT local_date, count(*) AS rows, count(wait_minutes) AS readings FROM labelled GROUP BY local_date)
, calendar AS (
  SELECT CAST(d AS DATE) AS local_date
  FROM (SELECT min(local_date) AS lo, max(local_date) AS hi FROM counts) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL)
SELECT c.local_date, COALESCE(n.rows, 0) AS rows, COALESCE(n.readings, 0) AS readings,
       CASE WHEN COALESCE(n.rows, 0) = 0 THEN 'no_rows'
            WHEN COALESCE(n.readings, 0) = 0 THEN 'only_null_waits' ELSE 'has_readings' END AS state
FROM calendar c LEFT JOIN counts n ON n.local_date = c.local_date
"""

WATCH_LIST_SUMMARY_SQL = TYPED_LOG_CTE + """
, lists AS (SELECT DISTINCT list_id, entity_name FROM watch_lists)
, stats AS (
  SELECT w.list_id, r.local_date, r.label, round_even(avg(r.wait_minutes), 1) AS mean_wait,
         max(r.wait_minutes) AS max_wait, min(r.wait_minutes) AS min_wait, count(*) AS readings
  FROM readings r JOIN lists w ON w.entity_name = r.entity_name
  GROUP BY w.list_id, r.local_date, r.label)
SELECT list_id, local_date,
       CAST(row_number() OVER (PARTITION BY list_id, local_date ORDER BY mean_wait DESC, label) AS INTEGER) AS position,
       label, mean_wait, max_wait, min_wait, readings
FROM stats
"""
