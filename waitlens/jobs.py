"""Named jobs: each reads the tables in one folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables ``wait_log``, ``feed_polls``, ``name_labels``, ``tier_lists`` and
``watch_lists`` (one ``<name>.parquet`` each).  Jobs are lazy unless they must
write (load, materialise or stream); those write below the session's shared
folder (see :mod:`waitlens.session`) and return a reader of what they wrote.

Parameters that a report takes from its user (a ride, a period, "now") default
to values derived from the data, so every job runs over the whole tables:
the busiest ride, the whole logged period, and the newest observation as "now".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens import session as ws
from waitlens.functions import time as tf
from waitlens.operators import aggregates as agg
from waitlens.operators import catalog, history, ingest, performances, quality, sequences, snapshot
from waitlens.operators.enrich import labelled_readings
from waitlens.plans import board, clusters, crowds, forecast, heatmap, kept, spillover, store, timetable, trend
from waitlens.sources import dims
from waitlens.sources import log as logsrc
from waitlens.sources import polls as polls_src
from waitlens.streaming import ingest as s_ingest
from waitlens.streaming import kept as s_kept
from waitlens.streaming import live


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A table as the source of a file stream, which accepts a single file only as a pattern."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logsrc.typed_log(logsrc.read_stored_log(spark, table_path(tables_dir, "wait_log")))


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.read_labels(spark, table_path(tables_dir, "name_labels"))


def _tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.read_tiers(spark, table_path(tables_dir, "tier_lists"))


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.read_watch_lists(spark, table_path(tables_dir, "watch_lists"))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_readings(_log(spark, tables_dir), _labels(spark, tables_dir))


# ---------------------------------------------------------------- parameters


def busiest_entity(spark: SparkSession, tables_dir: str) -> str | None:
    """The ride with the most rows (smallest id on ties)."""
    stored = logsrc.read_stored_log(spark, table_path(tables_dir, "wait_log"))
    row = (stored.groupBy("attraction_id").count()
           .orderBy(F.col("count").desc(), F.col("attraction_id")).select("attraction_id").first())
    return row[0] if row else None


def logged_period(spark: SparkSession, tables_dir: str) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest observed_at of the log (from the footers' min/max where possible)."""
    row = _log(spark, tables_dir).agg(F.min("observed_at"), F.max("observed_at")).first()
    if row is None or row[0] is None:
        return None
    return row[0], row[1]


# ---------------------------------------------------------------- scans and snapshot


def typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log with real types and the UTC date."""
    ws.prepare(spark)
    return _log(spark, tables_dir)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride's newest rows, longest wait first."""
    ws.prepare(spark)
    return snapshot.latest_snapshot(_log(spark, tables_dir))


def last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting and row count per ride."""
    ws.prepare(spark)
    return snapshot.last_seen(_log(spark, tables_dir))


# ---------------------------------------------------------------- catalog


def entity_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.entity_catalog(_log(spark, tables_dir))


def canonical_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.canonical_names(_log(spark, tables_dir))


def entity_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.entity_renames(_log(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.name_collisions(_log(spark, tables_dir))


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.display_labels(_log(spark, tables_dir), _labels(spark, tables_dir))


def classify_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.classify_tiers(_log(spark, tables_dir), _tiers(spark, tables_dir))


def untiered_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.untiered_entities(_log(spark, tables_dir), _tiers(spark, tables_dir), _labels(spark, tables_dir))


def selection_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return catalog.selection_order(_log(spark, tables_dir), _tiers(spark, tables_dir), _labels(spark, tables_dir))


#: Switches of the standard selection: no runner-up rides, but two names by themselves.
STANDARD_TIERS = {"runner_up": False}
STANDARD_NAMES = {"Character Greeting": True, "Captain\u2019s Voyage": True}


def resolve_selection(spark: SparkSession, tables_dir: str, select_all: bool | None = None,
                      tiers_on: dict | None = STANDARD_TIERS, names_on: dict | None = STANDARD_NAMES) -> DataFrame:
    """The rides that reports show under the given switches, with their labels, in display order."""
    chosen = catalog.resolve_selection(selection_order(spark, tables_dir), select_all, tiers_on, names_on)
    return chosen.join(_labels(spark, tables_dir), "entity_name", "left").select(
        "position", "entity_name", F.coalesce("label", "entity_name").alias("label"))


# ---------------------------------------------------------------- history


def entity_history(spark: SparkSession, tables_dir: str, entity_id: str | None = None,
                   start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """One ride's readings between two UTC times (inclusive); defaults: busiest ride, whole period."""
    ws.prepare(spark)
    entity_id = entity_id if entity_id is not None else busiest_entity(spark, tables_dir)
    log = logsrc.scan_log(spark, table_path(tables_dir, "wait_log"), start, end)
    return history.entity_history(log, entity_id)


def range_history(spark: SparkSession, tables_dir: str, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """Every ride's readings between two UTC times (inclusive); default: whole period."""
    ws.prepare(spark)
    return history.range_history(logsrc.scan_log(spark, table_path(tables_dir, "wait_log"), start, end))


def local_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return history.local_day_rows(_log(spark, tables_dir))


def relative_day_history(spark: SparkSession, tables_dir: str, now_utc: dt.datetime | None = None,
                         days_back: int = 0) -> DataFrame:
    """Readings of local today / yesterday / the day before; "now" defaults to the newest observation."""
    ws.prepare(spark)
    if now_utc is None:
        period = logged_period(spark, tables_dir)
        now_utc = period[1] if period else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    day = tf.relative_local_day(now_utc, days_back)
    log = logsrc.scan_local_days(spark, table_path(tables_dir, "wait_log"), day, day)
    return history.relative_day_history(log, now_utc, days_back)


def watch_list_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return history.watch_list_history(_log(spark, tables_dir), _lists(spark, tables_dir))


# ---------------------------------------------------------------- aggregates


def slot_means(spark: SparkSession, tables_dir: str, minutes: int = agg.DEFAULT_SLOT_MINUTES) -> DataFrame:
    ws.prepare(spark)
    return agg.slot_means(_readings(spark, tables_dir), minutes)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.hourly_profile(_readings(spark, tables_dir))


def entity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.entity_stats(_readings(spark, tables_dir))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.daily_summary(_readings(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.weekday_hour_profile(_readings(spark, tables_dir))


def band_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.band_share_daily(_readings(spark, tables_dir))


def daily_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.daily_uptime(_log(spark, tables_dir))


def top_waits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.top_waits_daily(_readings(spark, tables_dir))


def daily_peak_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.daily_peak_slot(_readings(spark, tables_dir))


def approx_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.approx_wait_percentiles(_readings(spark, tables_dir))


def approx_distinct_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.approx_distinct_daily(_log(spark, tables_dir))


def data_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return agg.data_availability(_log(spark, tables_dir))


# ---------------------------------------------------------------- ordered series and quality


def wait_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return sequences.wait_changes(_log(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return sequences.status_transitions(_log(spark, tables_dir))


def downtime_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return sequences.downtime_episodes(_log(spark, tables_dir))


def late_backfills(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return sequences.late_backfills(_log(spark, tables_dir))


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return quality.repeated_readings(_log(spark, tables_dir))


# ---------------------------------------------------------------- reports


def current_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rides with their current wait, label and band, shortest wait first."""
    ws.prepare(spark)
    return board.current_board(_log(spark, tables_dir), _labels(spark, tables_dir))


def board_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open count, longest and mean wait of the current board."""
    ws.prepare(spark)
    return board.board_kpis(board.open_rows(_log(spark, tables_dir)))


def watch_list_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return board.watch_list_board(_log(spark, tables_dir), _lists(spark, tables_dir), _labels(spark, tables_dir))


def timetable_report(spark: SparkSession, tables_dir: str, minutes: int = agg.DEFAULT_SLOT_MINUTES) -> DataFrame:
    ws.prepare(spark)
    return timetable.timetable_report(_readings(spark, tables_dir), minutes)


def slot_footer(spark: SparkSession, tables_dir: str, minutes: int = agg.DEFAULT_SLOT_MINUTES) -> DataFrame:
    ws.prepare(spark)
    return timetable.slot_footer(_readings(spark, tables_dir), minutes)


def watch_list_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return timetable.watch_list_timetable(_log(spark, tables_dir), _lists(spark, tables_dir),
                                          _labels(spark, tables_dir))


def slot_pivot(spark: SparkSession, tables_dir: str, list_id: int | None = None,
               day: dt.date | None = None) -> DataFrame:
    """One selection's timetable for one day as a wide table (default: first list, its latest day)."""
    ws.prepare(spark)
    table = watch_list_timetable(spark, tables_dir)
    if list_id is None:
        list_id = table.agg(F.min("list_id")).first()[0]
    table = table.where(F.col("list_id") == F.lit(list_id))
    if day is None:
        day = table.agg(F.max("local_date")).first()[0]
    return timetable.slot_pivot(table.where(F.col("local_date") == F.lit(day)))


def heatmap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return heatmap.heatmap_report(_readings(spark, tables_dir))


def watch_list_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return heatmap.watch_list_heatmap(_log(spark, tables_dir), _lists(spark, tables_dir), _labels(spark, tables_dir))


def hourly_pivot(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """One local day's heatmap as a wide table (default: the latest day with readings)."""
    ws.prepare(spark)
    readings = _readings(spark, tables_dir)
    if day is None:
        day = readings.agg(F.max("local_date")).first()[0]
    return heatmap.hourly_pivot(heatmap.heatmap_report(readings.where(F.col("local_date") == F.lit(day))))


def watch_list_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    kept = timetable.list_readings(_log(spark, tables_dir), _lists(spark, tables_dir), _labels(spark, tables_dir))
    return agg.daily_summary(kept, extra_keys=("list_id",))


def resample_trend(spark: SparkSession, tables_dir: str, width_seconds: int = 3_600) -> DataFrame:
    ws.prepare(spark)
    return trend.resample_trend(_log(spark, tables_dir), _labels(spark, tables_dir), width_seconds)


def trend_report(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> DataFrame:
    """Per saved selection, series over local dates first_day..last_day (default: the whole log)."""
    ws.prepare(spark)
    log = _log(spark, tables_dir)
    if first_day is None or last_day is None:
        period = logged_period(spark, tables_dir)
        if period is None:
            return trend.trend_report(log, log, _lists(spark, tables_dir), _labels(spark, tables_dir),
                                      dt.date(2000, 1, 1), dt.date(2000, 1, 1))
        first_day = first_day or (period[0] + dt.timedelta(hours=tf.LOCAL_OFFSET_HOURS)).date()
        last_day = last_day or (period[1] + dt.timedelta(hours=tf.LOCAL_OFFSET_HOURS)).date()
    period_log = logsrc.scan_local_days(spark, table_path(tables_dir, "wait_log"), first_day, last_day)
    return trend.trend_report(log, period_log, _lists(spark, tables_dir), _labels(spark, tables_dir),
                              first_day, last_day)


# ---------------------------------------------------------------- landed polls


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polls_src.spread(polls_src.read_polls(spark, table_path(tables_dir, "feed_polls")))


def payload_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return ingest.payload_source(_polls(spark, tables_dir))


def payload_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return ingest.payload_items(_polls(spark, tables_dir))


def ingest_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every landed poll: write the observation rows, per-poll counts and rejects; return the rows."""
    ws.prepare(spark)
    out_dir = out_dir or ws.new_run_dir(spark, "ingest")
    store.ingest_polls(spark, _polls(spark, tables_dir), out_dir)
    return store.read_ingested(spark, out_dir).select("poll_id", "item_pos", "obs_id", "entity_id", "entity_name", "wait_minutes", "status",
                         "observed_at")


def rejected_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return ingest.rejected_polls(_polls(spark, tables_dir))


def poll_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return ingest.poll_counts(_polls(spark, tables_dir))


def feed_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws.prepare(spark)
    return ingest.feed_health_daily(_polls(spark, tables_dir))


# ---------------------------------------------------------------- stored tables


def _table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def load_log(spark: SparkSession, tables_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Create the partitioned observation table if absent, append the stored log, create again; return its content.

    The default is a new table in the shared folder.
    """
    ws.prepare(spark)
    location = location or ws.new_run_dir(spark, "observation_log")
    return store.load_log(spark, _log(spark, tables_dir), table or _table_name("observation_log"), location)


def append_polls_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log plus the rows ingested from landed polls, in one partitioned table."""
    ws.prepare(spark)
    location = ws.new_run_dir(spark, "observation_log")
    outcomes = ingest.poll_outcomes(_polls(spark, tables_dir))
    return store.append_polls_to_log(spark, _log(spark, tables_dir), outcomes, _table_name("observation_log"),
                                     location)


def daily_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every day's timetable, heatmap and summary by local_date; return the summary."""
    ws.prepare(spark)
    out_dir = out_dir or ws.new_run_dir(spark, "daily_reports")
    return store.daily_reports(spark, _readings(spark, tables_dir), out_dir)


def dedup_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log without repeated readings (first stored row kept), partitioned by obs_date."""
    ws.prepare(spark)
    out_dir = out_dir or ws.new_run_dir(spark, "clean_log")
    return store.write_clean_log(spark, quality.dedup_log(_log(spark, tables_dir)), out_dir)


# ---------------------------------------------------------------- streams
#
# Each stream job treats a landing location as a file stream, runs until the
# input is exhausted (availableNow), and returns a reader of its output.  The
# landing location defaults to the table file itself; point ``landing`` at a
# folder that files keep landing in for continuous use, and pass
# ``available_now=False`` to trigger every poll interval instead.


def _stream_dirs(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or ws.new_run_dir(spark, name)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _ingested(spark: SparkSession, tables_dir: str, landing: str | None, work_dir: str | None, available_now: bool,
              max_files_per_trigger: int | None) -> str:
    """Run streaming ingestion and return the folder of its tables."""
    ws.prepare(spark)
    work = _stream_dirs(spark, "stream_ingest", work_dir)
    query = s_ingest.start_ingest(spark, landing or stream_path(tables_dir, "feed_polls"), f"{work}/tables",
                                  f"{work}/checkpoints", available_now=available_now,
                                  max_files_per_trigger=max_files_per_trigger)
    if available_now:
        _await([query])
    return f"{work}/tables"


def stream_ingest(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed polls as a stream into the observation log (rejects kept apart)."""
    tables = _ingested(spark, tables_dir, landing, work_dir, available_now, max_files_per_trigger)
    return store.read_ingested(spark, tables).drop("obs_date")


def stream_rejected_polls(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rejected polls and their reasons, once per poll, as landed responses stream in."""
    return store.read_rejected(spark, _ingested(spark, tables_dir, landing, work_dir, available_now, max_files_per_trigger))


def stream_poll_counts(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved and operating counts per poll, once per poll, as landed responses stream in."""
    return store.read_counts(spark, _ingested(spark, tables_dir, landing, work_dir, available_now, max_files_per_trigger))


def _kept_by_stream(spark: SparkSession, tables_dir: str, table: kept.Kept, landing: str | None, work_dir: str | None, available_now: bool,
                    max_files_per_trigger: int | None) -> str:
    """Keep one table current from the log read as a stream; returns the folder of kept tables."""
    ws.prepare(spark)
    work = _stream_dirs(spark, f"stream_{table.name}", work_dir)
    query = s_kept.start_keeping(spark, landing or stream_path(tables_dir, "wait_log"), f"{work}/kept", f"{work}/checkpoints", [table],
                                 available_now=available_now, max_files_per_trigger=max_files_per_trigger)
    if available_now:
        _await([query])
    return f"{work}/kept"


def stream_latest(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest-row snapshot kept current from the log read as a stream."""
    root = _kept_by_stream(spark, tables_dir, kept.NEWEST, landing, work_dir, available_now, max_files_per_trigger)
    return kept.snapshot_rows(kept.read_parts(spark, root, kept.NEWEST)).drop("obs_date")


def stream_current_board(spark: SparkSession, tables_dir: str, landing: str | None = None,
                         work_dir: str | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The current board, derived from the stream-maintained snapshot."""
    snap = stream_latest(spark, tables_dir, landing, work_dir, available_now, max_files_per_trigger)
    return board.board_from_snapshot(snap, _labels(spark, tables_dir))


def stream_slot_means(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day 10-minute slot means kept current from the log read as a stream; late rows merge."""
    root = _kept_by_stream(spark, tables_dir, kept.SLOTS, landing, work_dir, available_now, max_files_per_trigger)
    return kept.slot_means(kept.read_parts(spark, root, kept.SLOTS), _labels(spark, tables_dir))


def daily_stats_upsert(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-day, per-ride statistics table, brought up to date batch by batch from the log."""
    root = _kept_by_stream(spark, tables_dir, kept.DAYS, landing, work_dir, available_now, max_files_per_trigger)
    return kept.read_kept(spark, root, kept.DAYS)


def _live(spark: SparkSession, tables_dir: str, name: str, start, landing: str | None, work_dir: str | None, available_now: bool,
          max_files_per_trigger: int | None, *inputs: DataFrame) -> str:
    """Run a job that follows landed polls and return the folder of its tables."""
    ws.prepare(spark)
    work = _stream_dirs(spark, name, work_dir)
    query = start(spark, landing or stream_path(tables_dir, "feed_polls"), f"{work}/tables", f"{work}/checkpoints", *inputs,
                  available_now=available_now, max_files_per_trigger=max_files_per_trigger)
    if available_now:
        _await([query])
    return f"{work}/tables"


def live_reports(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in landed polls and renew the stored reports of the days they touch; returns those days' timetables."""
    tables = _live(spark, tables_dir, "live_reports", live.start_live_reports, landing, work_dir, available_now, max_files_per_trigger,
                   _log(spark, tables_dir), _labels(spark, tables_dir))
    return logsrc.read_or_empty(spark, f"{tables}/reports/timetable", live.TIMETABLE_SCHEMA).select(*live.TIMETABLE_SCHEMA.fieldNames())


def stream_waits_vs_usual(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each open ride's wait beside what is usual for its weekday and hour, as polls arrive."""
    return live.read_compared(spark, _live(spark, tables_dir, "waits_vs_usual", live.start_comparison, landing, work_dir, available_now,
                                           max_files_per_trigger, _log(spark, tables_dir)))


def stream_low_wait_alerts(spark: SparkSession, tables_dir: str, landing: str | None = None, work_dir: str | None = None,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rides on saved selections whose queue has become short, as polls arrive."""
    return live.read_alerts(spark, _live(spark, tables_dir, "low_wait_alerts", live.start_alerts, landing, work_dir, available_now,
                                         max_files_per_trigger, _lists(spark, tables_dir)))


# ---------------------------------------------------------------- kept tables
#
# These answer from tables that every load of the log keeps up.  By default they load the whole log
# first; give ``root`` to read tables that are kept up already.


def _kept_root(spark: SparkSession, tables_dir: str, root: str | None, table: kept.Kept) -> str:
    ws.prepare(spark)
    if root is None:
        root = ws.new_run_dir(spark, f"kept_{table.name}")
        kept.append_to_kept_log(_log(spark, tables_dir), root, tables=[table])
    return root


def kept_board(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current board from each day's newest rows."""
    newest = kept.read_parts(spark, _kept_root(spark, tables_dir, root, kept.NEWEST), kept.NEWEST)
    return board.board_from_snapshot(kept.snapshot_rows(newest), _labels(spark, tables_dir))


def kept_entity_stats(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Mean, longest, shortest and count per label over all days, from the slot sums."""
    slots = kept.read_parts(spark, _kept_root(spark, tables_dir, root, kept.SLOTS), kept.SLOTS)
    return kept.label_stats(slots, _labels(spark, tables_dir))


def kept_renames(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every name of every ride with its sightings, from the kept catalog."""
    return kept.renames(kept.read_kept(spark, _kept_root(spark, tables_dir, root, kept.NAMES), kept.NAMES))


def kept_wait_percentiles(spark: SparkSession, tables_dir: str, root: str | None = None, first_day: dt.date | None = None,
                          last_day: dt.date | None = None) -> DataFrame:
    """Median and 90th percentile per label and local hour of any period, from daily sketches."""
    waits = kept.read_parts(spark, _kept_root(spark, tables_dir, root, kept.WAITS), kept.WAITS)
    if first_day is not None:
        waits = waits.where(F.col("local_date") >= F.lit(first_day))
    if last_day is not None:
        waits = waits.where(F.col("local_date") <= F.lit(last_day))
    return kept.wait_percentiles(waits, _labels(spark, tables_dir))


# ---------------------------------------------------------------- models


def wait_forecast(spark: SparkSession, tables_dir: str, holdout_days: int = forecast.DEFAULT_HOLDOUT_DAYS) -> DataFrame:
    """Seasonal forecast per ride, local date and hour for the last ``holdout_days`` days, scored."""
    ws.prepare(spark)
    log = _log(spark, tables_dir)
    period = logged_period(spark, tables_dir)
    if period is None:
        return forecast.wait_forecast(log, dt.date(2000, 1, 1))
    first_day, last_day = ((t + dt.timedelta(hours=tf.LOCAL_OFFSET_HOURS)).date() for t in period)
    return forecast.wait_forecast(log, forecast.first_held_out_day(first_day, last_day, holdout_days))


def profile_clusters(spark: SparkSession, tables_dir: str, k: int = clusters.DEFAULT_CLUSTERS) -> DataFrame:
    """Rides grouped by the shape of their hourly congestion profile (k-means)."""
    ws.prepare(spark)
    return clusters.profile_clusters(_readings(spark, tables_dir), k)


def forecast_scores(spark: SparkSession, tables_dir: str, holdout_days: int = forecast.DEFAULT_HOLDOUT_DAYS) -> DataFrame:
    """Per ride, mean absolute and root-mean-square error of the seasonal forecast on the held-out days."""
    return forecast.forecast_scores(wait_forecast(spark, tables_dir, holdout_days))


# ---------------------------------------------------------------- upkeep and planning


def wait_volatility_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each ride's wait went up and down on each local day, to spot erratic queues."""
    ws.prepare(spark)
    return sequences.wait_volatility_daily(_log(spark, tables_dir))


def wait_outliers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move implausible waits from the log to a quarantine table and return them."""
    ws.prepare(spark)
    found = store.split_outliers(spark, quality.with_wait_limits(_log(spark, tables_dir)), out_dir or ws.new_run_dir(spark, "wait_outliers"))
    return found.select("obs_id", "entity_id", "entity_name", "observed_at", "wait_minutes", "upper_limit")


def stale_settings_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in tiers, labels and saved selections that no ride carries any more, with replacements."""
    ws.prepare(spark)
    return catalog.stale_settings_names(_log(spark, tables_dir), _tiers(spark, tables_dir), _labels(spark, tables_dir),
                                        _lists(spark, tables_dir))


def park_crowd_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How crowded each park was on every local day, compared with its usual waits."""
    ws.prepare(spark)
    return crowds.park_crowd_calendar(_log(spark, tables_dir), _polls(spark, tables_dir))


def breakdown_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which queues grow when a ride breaks down, so that visitors and staff know where its guests go."""
    ws.prepare(spark)
    return spillover.breakdown_spillover(_log(spark, tables_dir), _polls(spark, tables_dir))


def show_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performances of every show on each local day, as last announced."""
    ws.prepare(spark)
    return performances.show_schedule(_polls(spark, tables_dir))


def nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the landed polls and renew the summary of every local day that they touch."""
    ws.prepare(spark)
    path = table_path(tables_dir, "wait_log")
    return store.nightly_refresh(spark, lambda days: logsrc.scan_chosen_days(spark, path, days), _polls(spark, tables_dir),
                                 _labels(spark, tables_dir), out_dir or ws.new_run_dir(spark, "nightly_refresh"))
