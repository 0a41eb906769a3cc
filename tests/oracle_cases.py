"""Jobs paired with the DuckDB statement of what they return."""

from __future__ import annotations

from waitlens import jobs
from waitlens.operators import aggregates, catalog, ingest, performances, snapshot
from waitlens.plans import board, heatmap, store, timetable, trend
from waitlens.streaming import live

CASES = {
    "latest_snapshot": (jobs.latest_snapshot, snapshot.LATEST_SNAPSHOT_SQL),
    "last_seen": (jobs.last_seen, snapshot.LAST_SEEN_SQL),
    "entity_catalog": (jobs.entity_catalog, catalog.ENTITY_CATALOG_SQL),
    "canonical_name": (jobs.canonical_name, catalog.CANONICAL_NAME_SQL),
    "entity_renames": (jobs.entity_renames, catalog.ENTITY_RENAMES_SQL),
    "name_collisions": (jobs.name_collisions, catalog.NAME_COLLISIONS_SQL),
    "display_labels": (jobs.display_labels, catalog.DISPLAY_LABELS_SQL),
    "classify_tiers": (jobs.classify_tiers, catalog.CLASSIFY_TIERS_SQL),
    "untiered_entities": (jobs.untiered_entities, catalog.UNTIERED_ENTITIES_SQL),
    "selection_order": (jobs.selection_order, catalog.SELECTION_ORDER_SQL),
    "slot_means": (jobs.slot_means, aggregates.SLOT_MEANS_SQL),
    "hourly_profile": (jobs.hourly_profile, aggregates.HOURLY_PROFILE_SQL),
    "entity_stats": (jobs.entity_stats, aggregates.ENTITY_STATS_SQL),
    "summary_report": (jobs.summary_report, aggregates.SUMMARY_REPORT_SQL),
    "weekday_hour_profile": (jobs.weekday_hour_profile, aggregates.WEEKDAY_HOUR_PROFILE_SQL),
    "band_share_daily": (jobs.band_share_daily, aggregates.BAND_SHARE_DAILY_SQL),
    "daily_uptime": (jobs.daily_uptime, aggregates.DAILY_UPTIME_SQL),
    "top_waits_daily": (jobs.top_waits_daily, aggregates.TOP_WAITS_DAILY_SQL),
    "daily_peak_slot": (jobs.daily_peak_slot, aggregates.DAILY_PEAK_SLOT_SQL),
    "data_availability": (jobs.data_availability, aggregates.DATA_AVAILABILITY_SQL),
    "current_board": (jobs.current_board, board.CURRENT_BOARD_SQL),
    "board_kpis": (jobs.board_kpis, board.BOARD_KPIS_SQL),
    "watch_list_board": (jobs.watch_list_board, board.WATCH_LIST_BOARD_SQL),
    "timetable_report": (jobs.timetable_report, timetable.TIMETABLE_REPORT_SQL),
    "slot_footer": (jobs.slot_footer, timetable.SLOT_FOOTER_SQL),
    "watch_list_timetable": (jobs.watch_list_timetable, timetable.WATCH_LIST_TIMETABLE_SQL),
    "heatmap_report": (jobs.heatmap_report, heatmap.HEATMAP_REPORT_SQL),
    "watch_list_heatmap": (jobs.watch_list_heatmap, heatmap.WATCH_LIST_HEATMAP_SQL),
    "watch_list_summary": (jobs.watch_list_summary, aggregates.WATCH_LIST_SUMMARY_SQL),
    "resample_trend": (jobs.resample_trend, trend.RESAMPLE_TREND_SQL),
    "trend_report": (jobs.trend_report, trend.TREND_REPORT_SQL),
    "payload_source": (jobs.payload_source, ingest.PAYLOAD_SOURCE_SQL),
    "payload_items": (jobs.payload_items, ingest.PAYLOAD_ITEMS_SQL),
    "ingest_payloads": (jobs.ingest_payloads, ingest.INGEST_PAYLOADS_SQL),
    "rejected_polls": (jobs.rejected_polls, ingest.REJECTED_POLLS_SQL),
    "poll_counts": (jobs.poll_counts, ingest.POLL_COUNTS_SQL),
    "feed_health_daily": (jobs.feed_health_daily, ingest.FEED_HEALTH_DAILY_SQL),
    "load_log": (jobs.load_log, store.LOAD_LOG_SQL),
    "append_polls_to_log": (jobs.append_polls_to_log, store.APPEND_POLLS_TO_LOG_SQL),
    "daily_reports": (jobs.daily_reports, aggregates.SUMMARY_REPORT_SQL),
    "stale_settings_names": (jobs.stale_settings_names, catalog.STALE_SETTINGS_NAMES_SQL),
    "show_schedule": (jobs.show_schedule, performances.SHOW_SCHEDULE_SQL),
    "nightly_refresh": (jobs.nightly_refresh, store.NIGHTLY_REFRESH_SQL),
    "live_reports": (jobs.live_reports, live.LIVE_TIMETABLE_SQL),
    "stream_waits_vs_usual": (jobs.stream_waits_vs_usual, live.WAITS_VS_USUAL_SQL),
    "stream_low_wait_alerts": (jobs.stream_low_wait_alerts, live.LOW_WAIT_ALERTS_SQL),
    "kept_board": (jobs.kept_board, board.CURRENT_BOARD_SQL),
    "kept_entity_stats": (jobs.kept_entity_stats, aggregates.ENTITY_STATS_SQL),
    "kept_renames": (jobs.kept_renames, catalog.ENTITY_RENAMES_SQL),
}
