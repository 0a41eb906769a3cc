"""Newest observation per ride and first/last sightings.

The snapshot keeps *every* row at a ride's newest time (ties and repeated
readings included) and rides that left the feed long ago.  Each ride's newest time
is found first and then looked up in a second scan, so no task sorts the log,
and even a ride holding a third of it sends a handful of rows across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.operators.enrich import TYPED_LOG_CTE, ranked


def latest_rows(log: DataFrame) -> DataFrame:
    """All rows at each entity's largest observed_at (no status test, ties kept)."""
    newest = log.groupBy(F.col("entity_id").alias("_id")).agg(F.max("observed_at").alias("_newest"))
    at_newest = F.col("entity_id").eqNullSafe(F.col("_id")) & F.col("observed_at").eqNullSafe(F.col("_newest"))
    return log.join(F.broadcast(newest), at_newest, "left_semi")


def latest_snapshot(log: DataFrame) -> DataFrame:
    """The snapshot ordered longest wait first (NULL last), then name, id and row key."""
    snap = latest_rows(log)
    out = ranked(snap, [F.col("wait_minutes").desc_nulls_last(), "entity_name", "entity_id", "obs_id"])
    return out.select("position", "obs_id", "entity_id", "entity_name", "wait_minutes", "status", "observed_at")


def last_seen(log: DataFrame) -> DataFrame:
    """First and last time each ride was observed, and its row count."""
    return log.groupBy("entity_id").agg(
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        F.count(F.lit(1)).alias("rows"),
    )


LATEST_SNAPSHOT_SQL = TYPED_LOG_CTE + """
, newest AS (SELECT entity_id, max(observed_at) AS observed_at FROM log GROUP BY entity_id)
SELECT CAST(row_number() OVER (ORDER BY l.wait_minutes DESC NULLS LAST, l.entity_name, l.entity_id, l.obs_id) AS INTEGER) AS position,
       l.obs_id, l.entity_id, l.entity_name, l.wait_minutes, l.status, l.observed_at
FROM log l JOIN newest n ON l.entity_id = n.entity_id AND l.observed_at = n.observed_at
"""

LAST_SEEN_SQL = TYPED_LOG_CTE + """
SELECT entity_id, min(observed_at) AS first_observed, max(observed_at) AS last_observed, count(*) AS rows
FROM log GROUP BY entity_id
"""

LATEST_ROWS_SQL = TYPED_LOG_CTE + """
, newest AS (SELECT entity_id, max(observed_at) AS observed_at FROM log GROUP BY entity_id)
SELECT l.obs_id, l.entity_id, l.entity_name, l.wait_minutes, l.status, l.observed_at
FROM log l JOIN newest n ON l.entity_id = n.entity_id AND l.observed_at = n.observed_at
"""
