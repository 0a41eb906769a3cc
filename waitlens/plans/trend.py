"""Local-time wait series: resampled buckets with gaps shown as NULL.

A series runs from its first to its last bucket holding any row (a NULL wait
extends the range but adds no value); empty buckets inside it are NULL, never
interpolated.  Buckets align to local midnight.  Empty buckets are generated
from the populated bucket before them, so each generated array spans one gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.functions import time as tf
from waitlens.operators.catalog import canonical_names, watched_ids
from waitlens.operators.enrich import TYPED_LOG_CTE, with_labels, with_local_time
from waitlens.sources.dims import bounded_broadcast

#: Widths a resampled trend may use, in seconds.
TREND_WIDTHS = (1_800, 3_600, 10_800, 86_400)


def _step(seconds: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))


def fill_gaps(means: DataFrame, keys: list, width_seconds: int) -> DataFrame:
    """Add NULL buckets between the populated buckets of each series.

    ``means`` has ``keys``, ``bucket_start`` and ``mean_wait``.  Each populated
    bucket emits itself and the empty buckets up to the series' next populated
    bucket, found with ``lead`` over the series' populated buckets (at most the
    span divided by the width), so the means are never joined back.
    """
    step = _step(width_seconds)
    w = means.withColumn("_next", F.lead("bucket_start").over(Window.partitionBy(*keys).orderBy("bucket_start")))
    stop = F.when(F.col("_next").isNull(), F.col("bucket_start")).otherwise(F.col("_next") - step)
    filled = F.transform(F.sequence(F.col("bucket_start"), stop, step), lambda t: F.struct(
        t.alias("bucket_start"), F.when(t == F.col("bucket_start"), F.col("mean_wait")).alias("mean_wait")))
    return w.select(*keys, F.explode(filled).alias("b")).select(*keys, "b.*")


def bucket_sums(rows: DataFrame, keys: list, width_seconds: int) -> DataFrame:
    """Exact sum and count of non-NULL waits per ``keys`` and bucket; buckets of NULL waits only are kept."""
    return (rows.withColumn("bucket_start", tf.floor_to_width("local_ts", width_seconds))
            .groupBy(*keys, "bucket_start")
            .agg(F.sum("wait_minutes").cast("bigint").alias("_sum"), F.count("wait_minutes").alias("_n")))


def _mean_of_sums(total, count):
    return bands.round_half_even(F.when(count > 0, total / count), 1).alias("mean_wait")


def resample(rows: DataFrame, keys: list, width_seconds: int) -> DataFrame:
    """Mean of non-NULL waits (1 decimal) per ``keys`` and bucket, gaps inside each series as NULL.

    ``rows`` carries ``keys``, ``local_ts`` and ``wait_minutes`` (NULL allowed).
    """
    sums = bucket_sums(rows, keys, width_seconds)
    means = sums.select(*keys, "bucket_start", _mean_of_sums(F.col("_sum"), F.col("_n")))
    return fill_gaps(means, keys, width_seconds)


def resample_trend(log: DataFrame, labels: DataFrame, width_seconds: int = 3_600) -> DataFrame:
    """Every labelled series over the whole log in buckets of ``width_seconds``."""
    if width_seconds not in TREND_WIDTHS:
        raise ValueError(f"width must be one of {TREND_WIDTHS} seconds")
    rows = with_labels(with_local_time(log.select("entity_name", "wait_minutes", "observed_at")), labels)
    return resample(rows, ["label"], width_seconds).select("label", "bucket_start", "mean_wait")


def trend_report(log: DataFrame, period_log: DataFrame, watch_lists: DataFrame, labels: DataFrame,
                 first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per saved selection, the series of its rides over local dates first_day..last_day.

    ``log`` is the whole log (it decides which ids a list's names lead to and
    each id's series name: the label of its smallest name); ``period_log`` is
    the log restricted to the period (see ``scan_local_days``).  The width
    follows the period's length; up to one day the readings pass through.

    Bucketed trends sum and count the period's readings per ride and bucket
    first, so only that small table meets the per-list id table; readings of a
    ride listed several times are not copied before aggregation.
    """
    days = (last_day - first_day).days + 1
    width, caption = tf.choose_granularity(days)
    ids = watched_ids(log, watch_lists)
    series = with_labels(canonical_names(log), labels, name_col="canonical_name", out_col="series") \
        .select("entity_id", "series")
    local = with_local_time(period_log.select("entity_id", "wait_minutes", "observed_at"))
    if width is None:
        out = (local.join(ids, "entity_id", "inner").join(series, "entity_id", "inner")
               .select("list_id", "series", F.col("local_ts").alias("bucket_start"),
                       F.col("wait_minutes").cast("double").alias("mean_wait")))
    else:
        sums = bucket_sums(local, ["entity_id"], width).join(ids, "entity_id", "inner").join(series, "entity_id")
        means = sums.groupBy("list_id", "series", "bucket_start").agg(
            _mean_of_sums(F.sum("_sum"), F.sum("_n")))
        out = fill_gaps(means, ["list_id", "series"], width)
    return out.select("list_id", "series", "bucket_start", "mean_wait").withColumn("granularity", F.lit(caption))


RESAMPLE_TREND_SQL = TYPED_LOG_CTE + """
, b AS (
  SELECT label, CAST(local_date AS TIMESTAMP) + to_hours(CAST(hour AS BIGINT)) AS bucket_start, wait_minutes FROM labelled)
, means AS (SELECT label, bucket_start, round_even(avg(wait_minutes), 1) AS mean_wait FROM b GROUP BY ALL)
, axis AS (
  SELECT label, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start
  FROM means GROUP BY label)
SELECT a.label, a.bucket_start, m.mean_wait
FROM axis a LEFT JOIN means m ON m.label = a.label AND m.bucket_start = a.bucket_start
"""

#: The whole logged period (first to last local date) decides the width.
TREND_REPORT_SQL = TYPED_LOG_CTE + """
, period AS (SELECT datediff('day', min(local_date), max(local_date)) + 1 AS days FROM labelled)
, width AS (
  SELECT CASE WHEN days <= 1 THEN 0 WHEN days <= 3 THEN 1800 WHEN days <= 7 THEN 3600
              WHEN days <= 30 THEN 10800 ELSE 86400 END AS w,
         CASE WHEN days <= 1 THEN 'raw' WHEN days <= 3 THEN '30 min' WHEN days <= 7 THEN '1 h'
              WHEN days <= 30 THEN '3 h' ELSE '1 day' END AS g
  FROM period)
, lists AS (SELECT DISTINCT list_id, entity_name FROM watch_lists)
, ids AS (
  SELECT DISTINCT w.list_id, p.entity_id
  FROM lists w JOIN (SELECT DISTINCT entity_id, entity_name FROM log) p ON p.entity_name = w.entity_name)
, series AS (
  SELECT c.entity_id, COALESCE(nl.label, c.name) AS series
  FROM (SELECT entity_id, min(entity_name) AS name FROM log GROUP BY entity_id) c
  LEFT JOIN name_labels nl ON nl.entity_name = c.name)
, rows AS (
  SELECT i.list_id, s.series, l.local_ts, l.wait_minutes,
         CAST(l.local_date AS TIMESTAMP)
           + to_seconds(CAST(floor((hour(l.local_ts) * 3600 + minute(l.local_ts) * 60 + second(l.local_ts))
                                   / (SELECT w FROM width)) * (SELECT w FROM width) AS BIGINT)) AS bucket_start
  FROM labelled l JOIN ids i ON i.entity_id = l.entity_id JOIN series s ON s.entity_id = l.entity_id
  WHERE (SELECT w FROM width) > 0)
, means AS (SELECT list_id, series, bucket_start, round_even(avg(wait_minutes), 1) AS mean_wait FROM rows GROUP BY ALL)
, axis AS (
  SELECT list_id, series,
         unnest(generate_series(min(bucket_start), max(bucket_start), to_seconds((SELECT w FROM width)))) AS bucket_start
  FROM means GROUP BY list_id, series)
SELECT a.list_id, a.series, a.bucket_start, m.mean_wait, (SELECT g FROM width) AS granularity
FROM axis a LEFT JOIN means m ON m.list_id = a.list_id AND m.series = a.series AND m.bucket_start = a.bucket_start
UNION ALL
SELECT i.list_id, s.series, l.local_ts, CAST(l.wait_minutes AS DOUBLE), 'raw'
FROM labelled l JOIN ids i ON i.entity_id = l.entity_id JOIN series s ON s.entity_id = l.entity_id
WHERE (SELECT w FROM width) = 0
"""
