"""The current board: open rides with their newest wait, label and band.

Status is tested *after* picking each ride's newest time, so a ride whose newest
row is CLOSED is absent even if it was open a minute earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.functions.payload import OPERATING
from waitlens.operators.catalog import watched_names
from waitlens.operators.enrich import TYPED_LOG_CTE, ranked, with_labels
from waitlens.operators.snapshot import latest_rows
from waitlens.sources.dims import bounded_broadcast

BOARD_ORDER = ["wait_minutes", "label", "entity_id", "obs_id"]


def open_rows(log: DataFrame) -> DataFrame:
    """Newest rows per ride that are OPERATING and report a wait."""
    return open_in_snapshot(latest_rows(log))


def open_in_snapshot(snapshot: DataFrame) -> DataFrame:
    """Rows of a newest-row snapshot that are OPERATING and report a wait."""
    return snapshot.where((F.col("status") == OPERATING) & F.col("wait_minutes").isNotNull())


def _decorate(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return with_labels(rows, labels).withColumn("band", bands.wait_band("wait_minutes"))


def current_board(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Open rides, shortest wait first; tied newest rows of one ride all appear."""
    return board_from_snapshot(latest_rows(log), labels)


def board_from_snapshot(snapshot: DataFrame, labels: DataFrame) -> DataFrame:
    """The board of a newest-row snapshot (batch or kept current by a stream)."""
    board = ranked(_decorate(open_in_snapshot(snapshot), labels), BOARD_ORDER)
    return board.select("position", "obs_id", "entity_id", "label", "wait_minutes", "band")


def board_kpis(board: DataFrame) -> DataFrame:
    """Open count, longest wait and mean wait (0 decimals, halves to even) of a board."""
    return board.agg(
        F.count(F.lit(1)).alias("open_count"),
        F.max("wait_minutes").cast("int").alias("max_wait"),
        bands.round_half_even(F.avg("wait_minutes"), 0).alias("mean_wait"))


def watch_list_board(log: DataFrame, watch_lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The board restricted to each saved selection's feed names (matched before labelling)."""
    names = bounded_broadcast(watched_names(watch_lists))
    rows = open_rows(log).join(names, "entity_name", "inner")
    board = ranked(_decorate(rows, labels), BOARD_ORDER, partition_cols=["list_id"])
    return board.select("list_id", "position", "obs_id", "entity_id", "label", "wait_minutes", "band")


#: DuckDB statement of the open newest rows, labelled and banded.
OPEN_ROWS_CTE = """
, newest AS (SELECT entity_id, max(observed_at) AS observed_at FROM log GROUP BY entity_id)
, board AS (
  SELECT l.obs_id, l.entity_id, l.entity_name, COALESCE(nl.label, l.entity_name) AS label, l.wait_minutes,
         CASE WHEN l.wait_minutes < 20 THEN 'low' WHEN l.wait_minutes < 45 THEN 'medium' ELSE 'high' END AS band
  FROM log l JOIN newest n ON l.entity_id = n.entity_id AND l.observed_at = n.observed_at
  LEFT JOIN name_labels nl ON nl.entity_name = l.entity_name
  WHERE l.status = 'OPERATING' AND l.wait_minutes IS NOT NULL)
"""

CURRENT_BOARD_SQL = TYPED_LOG_CTE + OPEN_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY wait_minutes, label, entity_id, obs_id) AS INTEGER) AS position,
       obs_id, entity_id, label, wait_minutes, band
FROM board
"""

BOARD_KPIS_SQL = TYPED_LOG_CTE + OPEN_ROWS_CTE + """
SELECT count(*) AS open_count, max(wait_minutes) AS max_wait, round_even(avg(wait_minutes), 0) AS mean_wait FROM board
"""

WATCH_LIST_BOARD_SQL = TYPED_LOG_CTE + OPEN_ROWS_CTE + """
, lists AS (SELECT DISTINCT list_id, entity_name FROM watch_lists)
SELECT w.list_id,
       CAST(row_number() OVER (PARTITION BY w.list_id ORDER BY b.wait_minutes, b.label, b.entity_id, b.obs_id) AS INTEGER)
         AS position,
       b.obs_id, b.entity_id, b.label, b.wait_minutes, b.band
FROM board b JOIN lists w ON w.entity_name = b.entity_name
"""
