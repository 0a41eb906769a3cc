"""Reports, comparisons and alerts that follow landed polls as they arrive.

Each job takes a micro-batch of polls into the log first and then renews only what the new observations
change.  What it needs of the past comes from kept tables, never from the whole log.
Polls may land in any order and more than once; the stored results end up the same.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from waitlens.functions import bands
from waitlens.functions import time as tf
from waitlens.functions.payload import OPERATING
from waitlens.operators.catalog import watched_names
from waitlens.operators.enrich import with_local_time
from waitlens.operators.ingest import POLL_OUTCOMES_CTE
from waitlens.plans import board, heatmap, kept, timetable
from waitlens.plans.store import INGESTED_SCHEMA, values_of, write_partitioned
from waitlens.session import run_together
from waitlens.sources.dims import bounded_broadcast
from waitlens.sources.loads import publish, publish_in_parts, read_in_parts
from waitlens.sources.log import read_or_empty
from waitlens.sources.polls import stream_polls
from waitlens.streaming.ingest import POLL_INTERVAL, load_name, start_batches, take_in

#: Name of the load that holds the summaries of an older log.
HISTORY = "history"

TIMETABLE_SCHEMA = T.StructType([
    T.StructField("local_date", T.DateType()), T.StructField("slot", T.TimestampNTZType()), T.StructField("label", T.StringType()),
    T.StructField("is_footer", T.BooleanType()), T.StructField("mean_wait", T.DoubleType())])


def renew_reports(spark: SparkSession, out_dir: str, labels: DataFrame, days: list[dt.date]) -> None:
    """Write the board, and timetable, heatmap and summary of some local days, anew from kept tables; no other day's slots are read.

    Each report sums the parts of its slots by itself, so they need not be merged and held first.
    """
    slots = kept.read_parts(spark, out_dir, kept.SLOTS).where(F.col("local_date").isin(days))
    reports = {"timetable": timetable.timetable_of(kept.slot_means(slots, labels)),
               "heatmap": heatmap.heatmap_of(kept.hourly_means(slots, labels, "local_date")),
               "summary": kept.label_stats(slots, labels, "local_date")}
    open_now = board.board_from_snapshot(kept.snapshot_rows(kept.read_parts(spark, out_dir, kept.NEWEST)), labels)
    run_together(spark, lambda: open_now.write.mode("overwrite").parquet(f"{out_dir}/reports/board"),
                 *[partial(write_partitioned, report, f"{out_dir}/reports/{name}", "local_date") for name, report in reports.items()])


def start_live_reports(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, older: DataFrame, labels: DataFrame,
                       available_now: bool = False, trigger: str = POLL_INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Take in polls and renew the board and the reports of every local day that they touch.

    ``older`` is a typed log from before the first poll; it is summarised once, by the first start.
    """
    tables = (kept.NEWEST, kept.SLOTS)
    kept.keep(older, out_dir, HISTORY, tables)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        added = take_in(batch, batch_id, out_dir)
        kept.keep(added, out_dir, load_name(batch, batch_id), tables)
        days = values_of(added, tf.local_date("observed_at"))
        if days:
            renew_reports(batch.sparkSession, out_dir, labels, days)

    return start_batches(stream_polls(spark, landing_dir, max_files_per_trigger), refresh, f"{checkpoint_dir}/live_reports", available_now, trigger)


USUAL_SCHEMA = T.StructType([T.StructField("entity_id", T.StringType()), T.StructField("weekday", T.IntegerType()),
                             T.StructField("hour", T.IntegerType()), T.StructField("usual_wait", T.DoubleType())])

COMPARED_SCHEMA = T.StructType([
    *[f for f in INGESTED_SCHEMA if f.name in ("poll_id", "item_pos", "entity_id", "entity_name", "wait_minutes", "observed_at", "obs_date")],
    T.StructField("usual_wait", T.DoubleType()), T.StructField("difference", T.DoubleType())])


def with_weekday_and_hour(log: DataFrame) -> DataFrame:
    local = with_local_time(log).withColumn("weekday", tf.iso_weekday("local_date").cast("int"))
    return local.withColumn("hour", F.col("hour").cast("int"))


def usual_waits(log: DataFrame) -> DataFrame:
    """Mean wait of each ride per ISO weekday and local hour."""
    return with_weekday_and_hour(log.where("wait_minutes is not null")).groupBy("entity_id", "weekday", "hour").agg(
        F.avg("wait_minutes").alias("usual_wait"))


def start_comparison(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, older: DataFrame, available_now: bool = False,
                     trigger: str = POLL_INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Compare each open ride's wait with what is usual for its weekday and hour in ``older``, a typed log, summarised by the first start."""
    publish(usual_waits(older), f"{out_dir}/usual", HISTORY)

    def compare(batch: DataFrame, batch_id: int) -> None:
        added = take_in(batch, batch_id, out_dir).where((F.col("status") == OPERATING) & F.col("wait_minutes").isNotNull())
        usual = read_or_empty(batch.sparkSession, f"{out_dir}/usual", USUAL_SCHEMA).select(*USUAL_SCHEMA.fieldNames())
        compared = with_weekday_and_hour(added).join(usual, ["entity_id", "weekday", "hour"], "left").withColumn(
            "difference", F.col("wait_minutes") - F.col("usual_wait"))
        publish_in_parts(compared.select(*COMPARED_SCHEMA.fieldNames()), f"{out_dir}/compared", load_name(batch, batch_id), "obs_date")

    return start_batches(stream_polls(spark, landing_dir, max_files_per_trigger), compare, f"{checkpoint_dir}/comparison", available_now, trigger)


def read_compared(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/compared", COMPARED_SCHEMA).select(*COMPARED_SCHEMA.fieldNames()).drop("obs_date")


ALERTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    *[f for f in INGESTED_SCHEMA if f.name in ("poll_id", "item_pos", "entity_id", "entity_name", "wait_minutes", "observed_at", "obs_date")]])

#: Is a queue short?  Unknown waits and closed rides are not.
IS_SHORT = f"status = '{OPERATING}' and coalesce(wait_minutes < {bands.WAIT_BAND_LIMITS[0]}, false)"


def newly_short(rows: DataFrame, newest: DataFrame) -> DataFrame:
    """Observations of whole UTC dates with a short queue whose predecessor had none.

    The first observation of a date follows the last of the ride's date before, which ``newest`` (the newest rows of each day) holds.
    """
    order = F.struct("observed_at", "obs_id")
    last = newest.groupBy("entity_id", "obs_date").agg(F.max_by(F.expr(IS_SHORT), order).alias("last"))
    before = last.select("entity_id", "obs_date", F.lag("last").over(Window.partitionBy("entity_id").orderBy("obs_date")).alias("short_before"))
    previous = F.lag("short").over(Window.partitionBy("entity_id", "obs_date").orderBy("observed_at", "obs_id"))
    judged = rows.withColumn("short", F.expr(IS_SHORT)).withColumn("previous", previous).join(before, ["entity_id", "obs_date"], "left")
    return judged.where(F.col("short") & ~F.coalesce("previous", "short_before", F.lit(False)))


def dates_to_judge(added: DataFrame, newest: DataFrame) -> list[dt.date]:
    """The dates of new observations, and each ride's next date, whose first observation has a new predecessor."""
    own = added.select("entity_id", "obs_date").distinct()
    later = newest.select("entity_id", F.col("obs_date").alias("later")).join(own, "entity_id").where("later > obs_date")
    following = later.groupBy("entity_id", "obs_date").agg(F.min("later").alias("obs_date_after")).select("obs_date_after")
    return values_of(own.select("obs_date").union(following), F.col("obs_date"))


def start_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, watch_lists: DataFrame, available_now: bool = False,
                 trigger: str = POLL_INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of alerts: a ride on a saved selection whose queue has become short.

    A poll that lands late can add alerts or withdraw earlier ones; only the dates that it can change are judged again.
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = take_in(batch, batch_id, out_dir)
        kept.keep(added, out_dir, load_name(batch, batch_id), (kept.NEWEST,))
        newest = kept.read_kept(session, out_dir, kept.NEWEST)
        dates = dates_to_judge(added, newest)
        if not dates:
            return
        rows = read_in_parts(session, f"{out_dir}/log", INGESTED_SCHEMA, "obs_date", dates)
        alerts = newly_short(rows, newest).join(bounded_broadcast(watched_names(watch_lists)), "entity_name").select(*ALERTS_SCHEMA.fieldNames())
        # A row without a list for every date, so that a date whose alerts are all withdrawn is overwritten too.
        marks = session.createDataFrame([(None,) * (len(ALERTS_SCHEMA) - 1) + (date,) for date in dates], ALERTS_SCHEMA)
        write_partitioned(alerts.union(marks), f"{out_dir}/alerts", "obs_date")

    return start_batches(stream_polls(spark, landing_dir, max_files_per_trigger), judge, f"{checkpoint_dir}/alerts", available_now, trigger)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/alerts", ALERTS_SCHEMA).select(*ALERTS_SCHEMA.fieldNames()).where("list_id is not null").drop("obs_date")


POLLED_CTE = POLL_OUTCOMES_CTE + """
, polled AS (
  SELECT f.poll_id, f.item_pos, (f.poll_id << 20) + f.item_pos AS obs_id, f.entity_id, f.entity_name, f.wait_minutes, f.status,
         date_trunc('second', o.received_at) AS observed_at
  FROM fields f JOIN outcomes o ON o.poll_id = f.poll_id WHERE o.reason IS NULL AND f.kept)
"""

LIVE_TIMETABLE_SQL = POLLED_CTE + """
, readings AS (
  SELECT CAST(c.observed_at + INTERVAL 9 HOUR AS DATE) AS local_date, c.observed_at + INTERVAL 9 HOUR AS local_ts,
         COALESCE(l.label, c.entity_name) AS label, c.wait_minutes
  FROM (SELECT entity_name, wait_minutes, observed_at FROM polled
        UNION ALL SELECT attraction_name, wait_minutes, CAST(fetched_at AS TIMESTAMP) FROM wait_log) c
  LEFT JOIN name_labels l ON l.entity_name = c.entity_name
  WHERE c.wait_minutes IS NOT NULL
    AND CAST(c.observed_at + INTERVAL 9 HOUR AS DATE) IN (SELECT CAST(observed_at + INTERVAL 9 HOUR AS DATE) FROM polled))
""" + timetable.TIMETABLE_CELLS_CTE + """
SELECT local_date, slot, label, is_footer, mean_wait FROM cells UNION ALL SELECT local_date, slot, label, is_footer, mean_wait FROM foot
"""

WAITS_VS_USUAL_SQL = POLLED_CTE + """
, usual AS (
  SELECT attraction_id AS entity_id, isodow(CAST(fetched_at AS TIMESTAMP) + INTERVAL 9 HOUR) AS weekday,
         hour(CAST(fetched_at AS TIMESTAMP) + INTERVAL 9 HOUR) AS hour, avg(wait_minutes) AS usual_wait
  FROM wait_log WHERE wait_minutes IS NOT NULL GROUP BY ALL)
SELECT p.poll_id, p.item_pos, p.entity_id, p.entity_name, p.wait_minutes, p.observed_at, u.usual_wait,
       p.wait_minutes - u.usual_wait AS difference
FROM polled p LEFT JOIN usual u ON u.entity_id = p.entity_id AND u.weekday = isodow(p.observed_at + INTERVAL 9 HOUR)
  AND u.hour = hour(p.observed_at + INTERVAL 9 HOUR)
WHERE p.status = 'OPERATING' AND p.wait_minutes IS NOT NULL
"""

LOW_WAIT_ALERTS_SQL = POLLED_CTE + """
, judged AS (SELECT *, status = 'OPERATING' AND COALESCE(wait_minutes < 20, false) AS short FROM polled)
, alerts AS (
  SELECT * FROM (SELECT *, lag(short) OVER (PARTITION BY entity_id ORDER BY observed_at, obs_id) AS previous FROM judged) t
  WHERE short AND NOT COALESCE(previous, false))
SELECT l.list_id, a.poll_id, a.item_pos, a.entity_id, a.entity_name, a.wait_minutes, a.observed_at
FROM alerts a JOIN (SELECT DISTINCT list_id, entity_name FROM watch_lists) l ON l.entity_name = a.entity_name
"""
