"""Performances of shows, as the feeds last announced them for each local day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.functions import payload as pf
from waitlens.functions import time as tf
from waitlens.operators.ingest import POLL_OUTCOMES_CTE, poll_outcomes

SHOW = "SHOW"


def announced_times(item: Column) -> Column:
    """Start and end (UTC) of every element of a show's showtimes; NULL for items of other types."""
    times = F.try_variant_get(item, "$.showtimes", "array<variant>")
    return F.when(pf.text(item, "entityType") == SHOW, F.transform(times, lambda time: F.struct(
        tf.parse_zoned(pf.text(time, "startTime")).alias("start_at"), tf.parse_zoned(pf.text(time, "endTime")).alias("end_at"))))


def show_schedule(polls: DataFrame, offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row per show and start: for each local day, the newest accepted poll that announces any of its performances counts.

    Elements without a readable start announce nothing.  Of several ends of one start the latest counts, and
    of several names the smallest.
    """
    items = poll_outcomes(polls, {"times": announced_times}).where(F.col("reason").isNull()).select(
        "received_at", "poll_id", F.explode("items").alias("item"))
    announced = items.select("received_at", "poll_id", "item.entity_id", "item.entity_name", F.explode("item.times").alias("time")).select(
        "received_at", "poll_id", "entity_id", "entity_name", tf.to_local("time.start_at", offset_hours).alias("start_at"),
        tf.to_local("time.end_at", offset_hours).alias("end_at")).where("start_at is not null")
    by_poll = announced.groupBy("entity_id", tf.date_of("start_at").alias("local_date"), "received_at", "poll_id").agg(
        F.collect_set(F.struct("start_at", "end_at", "entity_name")).alias("shows"))
    newest = by_poll.groupBy("entity_id", "local_date").agg(F.max_by("shows", F.struct("received_at", "poll_id")).alias("shows"))
    return newest.select("entity_id", "local_date", F.inline("shows")).groupBy("entity_id", "local_date", "start_at").agg(
        F.max("end_at").alias("end_at"), F.min("entity_name").alias("entity_name"))


SHOW_SCHEDULE_SQL = POLL_OUTCOMES_CTE + """
, times AS (
  SELECT o.received_at, o.poll_id, f.entity_id, f.entity_name, unnest(json_extract(i.item, '$.showtimes[*]')) AS time
  FROM items i JOIN fields f ON f.poll_id = i.poll_id AND f.item_pos = i.item_pos JOIN outcomes o ON o.poll_id = i.poll_id
  WHERE o.reason IS NULL AND json_extract_string(i.item, '$.entityType') = 'SHOW' AND json_type(i.item, '$.showtimes') = 'ARRAY')
, announced AS (
  SELECT *, TRY_CAST(json_extract_string(time, '$.startTime') AS TIMESTAMP) + INTERVAL 9 HOUR AS start_at,
         TRY_CAST(json_extract_string(time, '$.endTime') AS TIMESTAMP) + INTERVAL 9 HOUR AS end_at FROM times)
, ranked AS (
  SELECT *, CAST(start_at AS DATE) AS local_date,
         rank() OVER (PARTITION BY entity_id, CAST(start_at AS DATE) ORDER BY received_at DESC, poll_id DESC) AS age
  FROM announced WHERE start_at IS NOT NULL)
SELECT entity_id, local_date, start_at, max(end_at) AS end_at, min(entity_name) AS entity_name
FROM ranked WHERE age = 1 GROUP BY entity_id, local_date, start_at
"""
