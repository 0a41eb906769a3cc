"""The heatmap: a ride-by-hour table of mean waits per local day.

Long form (one row per (day, label, hour) cell) is the primary output.  A day's
hour axis holds only hours with at least one reading; it is collected per day
(at most 24 values) and each label's cells per (day, label) (at most 24), then
exploded, so the grid never comes from a join of two large sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.operators.enrich import TYPED_LOG_CTE
from waitlens.plans.timetable import list_labels, list_readings
from waitlens.sources.dims import bounded_broadcast


def _cell_means(readings: DataFrame, keys: list) -> DataFrame:
    return readings.groupBy(*keys, "label", F.col("hour").cast("int").alias("hour")).agg(
        bands.round_half_even(F.avg("wait_minutes"), 1).alias("mean_wait"))


def _label_cells(means: DataFrame, keys: list) -> DataFrame:
    """Per (keys, label): the group's hours with readings (at most 24) and the label's hour -> mean map."""
    hours = F.array_sort(F.collect_set("hour").over(Window.partitionBy(*keys)))
    return (means.withColumn("_hours", hours)
            .groupBy(*keys, "label")
            .agg(F.first("_hours").alias("_hours"),
                 F.map_from_entries(F.collect_list(F.struct("hour", "mean_wait"))).alias("_cells")))


def heatmap_report(readings: DataFrame) -> DataFrame:
    """Every local day: labels with readings x hours with readings, mean wait or NULL."""
    return heatmap_of(_cell_means(readings, ["local_date"]))


def heatmap_of(means: DataFrame) -> DataFrame:
    """The heatmap of hourly means (local_date, label, hour, mean_wait) that are known already."""
    cells = _label_cells(means, ["local_date"])
    return cells.select("local_date", "label", F.explode("_hours").alias("hour"), "_cells").select(
        "local_date", "label", "hour", F.element_at("_cells", F.col("hour")).alias("mean_wait"))


def watch_list_heatmap(log: DataFrame, watch_lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Per saved selection and local day: a row for every label of the list, empty ones included."""
    keys = ["list_id", "local_date"]
    cells = _label_cells(_cell_means(list_readings(log, watch_lists, labels), keys), keys)
    days = cells.select(*keys, "_hours").dropDuplicates(keys)
    rows = bounded_broadcast(list_labels(watch_lists, labels).select("list_id", "label"))
    grid = days.join(rows, "list_id").join(cells.drop("_hours"), [*keys, "label"], "left")
    return grid.select(*keys, "label", F.explode("_hours").alias("hour"), "_cells").select(
        "list_id", "local_date", "label", "hour", F.element_at("_cells", F.col("hour")).alias("mean_wait"))


def hourly_pivot(day_heatmap: DataFrame) -> DataFrame:
    """One day of :func:`heatmap_report` as a wide table: a row per label, a column per hour.

    Hour columns are the hours with a reading that day, ascending (at most 24,
    the only values collected).
    """
    hours = sorted(r["hour"] for r in day_heatmap.select("hour").distinct().collect())
    wide = day_heatmap.groupBy("label").pivot("hour", hours).agg(F.first("mean_wait"))
    return wide.select("label", *[F.col(f"`{h}`").alias(f"h{h:02d}") for h in hours]).orderBy("label")


HEATMAP_REPORT_SQL = TYPED_LOG_CTE + """
, means AS (SELECT local_date, label, hour, round_even(avg(wait_minutes), 1) AS mean_wait FROM readings GROUP BY ALL)
, grid AS (
  SELECT r.local_date, r.label, unnest(h.hours) AS hour
  FROM (SELECT DISTINCT local_date, label FROM means) r
  JOIN (SELECT local_date, list(DISTINCT hour) AS hours FROM means GROUP BY local_date) h ON h.local_date = r.local_date)
SELECT g.local_date, g.label, g.hour, m.mean_wait
FROM grid g LEFT JOIN means m ON m.local_date = g.local_date AND m.label = g.label AND m.hour = g.hour
"""

WATCH_LIST_HEATMAP_SQL = TYPED_LOG_CTE + """
, lists AS (SELECT DISTINCT list_id, entity_name FROM watch_lists)
, kept AS (SELECT w.list_id, r.* FROM readings r JOIN lists w ON w.entity_name = r.entity_name)
, means AS (
  SELECT list_id, local_date, label, hour, round_even(avg(wait_minutes), 1) AS mean_wait FROM kept GROUP BY ALL)
, list_rows AS (
  SELECT DISTINCT w.list_id, COALESCE(nl.label, w.entity_name) AS label
  FROM watch_lists w LEFT JOIN name_labels nl ON nl.entity_name = w.entity_name)
, grid AS (
  SELECT h.list_id, h.local_date, r.label, unnest(h.hours) AS hour
  FROM (SELECT list_id, local_date, list(DISTINCT hour) AS hours FROM means GROUP BY ALL) h
  JOIN list_rows r ON r.list_id = h.list_id)
SELECT g.list_id, g.local_date, g.label, g.hour, m.mean_wait
FROM grid g LEFT JOIN means m
  ON m.list_id = g.list_id AND m.local_date = g.local_date AND m.label = g.label AND m.hour = g.hour
"""
